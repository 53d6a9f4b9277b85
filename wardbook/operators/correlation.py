"""Means, variances and covariance for every pair of variables, using pairwise-complete observations.

A self-join of the long-format table would emit one row per entity and variable pair. Instead, each
task pivots a bounded block of entities into a matrix and computes the sums for all pairs with a few
matrix products. Only those partial aggregates are shuffled again and merged.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.operators.joins import lookup_join, get_shuffle_partitions
from wardbook.storage.scratch import materialize

BLOCK_ENTITIES = 4096
BLOCK_VARIABLES = 512

_MOMENT_COLUMNS = ("mean_a", "mean_b", "squares_a", "squares_b", "products")
_BLOCK_SCHEMA = "a {kind}, b {kind}, n long, " + ", ".join(
    f"{name} double" for name in _MOMENT_COLUMNS
)

# A centred sum of squares below this fraction of the raw sum is unreliable due to catastrophic cancellation.
_CANCELLATION_THRESHOLD = 1e-6


def compute_pairwise_moments(
    cells: DataFrame,
    min_entities: int,
    *,
    block_entities: int = BLOCK_ENTITIES,
    block_variables: int = BLOCK_VARIABLES,
) -> DataFrame:
    """Compute moments for variable pairs ``a`` < ``b`` from different families sharing at least ``min_entities``.

    ``cells`` has one non-null ``value`` per ``entity`` and ``variable``, and the variable's ``family``.
    The result contains ``n``, both means, the centred sums ``squares_a``, ``squares_b`` and ``products``,
    and the ``correlation``, which is null if either variable is constant over the shared entities.
    """
    cells = materialize(cells.select("entity", "family", "variable", "value"))
    num_entities = cells.agg(F.approx_count_distinct("entity")).first()[0]
    eligible_variables = materialize(
        cells.groupBy("variable").count().where(F.col("count") >= min_entities)
    )
    cells = lookup_join(cells, eligible_variables, ["variable"], "left_semi")
    num_variables = eligible_variables.count()
    num_partitions = get_shuffle_partitions(cells)
    num_blocks = max(
        math.ceil(num_entities / block_entities),
        min(num_partitions, num_entities // 1024),
        1,
    )
    num_bands = max(math.ceil(num_variables / block_variables), 1)

    # If there are too many variables for one matrix, hash them into bands and process one band pair per task.
    banded_df = cells.select(
        "*",
        F.pmod(F.hash("variable"), F.lit(num_bands)).alias("band"),
        F.explode(F.sequence(F.lit(0), F.lit(num_bands - 1))).alias("partner"),
    )
    band_pair = F.least("band", "partner").cast("long") * num_bands + F.greatest(
        "band", "partner"
    )
    tasks_df = banded_df.withColumn(
        "task", band_pair * num_blocks + F.pmod(F.xxhash64("entity"), F.lit(num_blocks))
    )
    repartitioned_df = tasks_df.withColumn(
        "slot", (F.col("task") % num_partitions).cast("int")
    ).repartitionById(num_partitions, "slot")
    schema = _BLOCK_SCHEMA.format(kind=dict(cells.dtypes)["variable"])
    block_moments = repartitioned_df.groupBy("task", "slot").applyInArrow(
        _compute_block_moments, schema
    )
    return _merge_block_moments(materialize(block_moments)).where(
        F.col("n") >= min_entities
    )


def _merge_block_moments(block_moments: DataFrame) -> DataFrame:
    """Merge per-block moments by adding the within-block and between-block sums of squares and products."""

    def pooled_mean(name: str) -> Column:
        # Pass identical means through unchanged so that a constant variable keeps a variance of exactly 0.
        weighted_mean = F.sum(F.col(name) * F.col("n")) / F.sum("n")
        return (
            F.when(F.min(name) == F.max(name), F.min(name))
            .otherwise(weighted_mean)
            .alias(f"pooled_{name}")
        )

    means_df = block_moments.groupBy("a", "b").agg(
        pooled_mean("mean_a"), pooled_mean("mean_b")
    )
    shift_a, shift_b = (
        F.col(name) - F.col(f"pooled_{name}") for name in ("mean_a", "mean_b")
    )
    between_block_terms = {
        "squares_a": shift_a * shift_a,
        "squares_b": shift_b * shift_b,
        "products": shift_a * shift_b,
    }
    pooled_df = (
        block_moments.join(means_df, ["a", "b"])
        .groupBy("a", "b")
        .agg(
            *[
                F.sum(F.col(name) + F.col("n") * term).alias(name)
                for name, term in between_block_terms.items()
            ],
            F.sum("n").alias("n"),
            *[F.max(f"pooled_{name}").alias(name) for name in ("mean_a", "mean_b")],
        )
    )
    correlation = F.try_divide(
        F.col("products"), F.sqrt("squares_a") * F.sqrt("squares_b")
    )
    clamped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))
    return pooled_df.withColumn(
        "correlation", F.when(correlation.isNotNull() & ~F.isnan(correlation), clamped)
    )


def _compute_block_moments(cells: pa.Table) -> pa.Table:
    """Compute the moments of all eligible variable pairs within one block of entities."""
    entities = pc.unique(cells["entity"])
    variables = pc.unique(cells["variable"]).sort()
    row_indices = pc.index_in(cells["entity"], entities).to_numpy()
    col_indices = pc.index_in(cells["variable"], variables).to_numpy()
    values = np.full((len(entities), len(variables)), np.nan, order="F")
    values[row_indices, col_indices] = cells["value"].to_numpy()
    is_observed = ~np.isnan(values)

    centre = np.nanmedian(values, axis=0)
    mask = is_observed.astype(float)
    centred = np.where(is_observed, values - centre, 0.0)
    counts = mask.T @ mask
    sums = centred.T @ mask
    squares = (centred**2).T @ mask
    products = centred.T @ centred

    variable_metadata = cells.take(np.unique(col_indices, return_index=True)[1])
    family = variable_metadata["family"].to_numpy()
    band = variable_metadata["band"].to_numpy()
    is_cross_band = band[0] != variable_metadata["partner"][0].as_py()
    is_eligible = (
        (counts > 0)
        & (family[:, None] != family)
        & ((band[:, None] != band) == is_cross_band)
    )
    a, b = np.nonzero(np.triu(is_eligible))

    n = counts[a, b]
    shift_a, shift_b = sums[a, b] / n, sums[b, a] / n
    squares_a = squares[a, b] - n * shift_a**2
    squares_b = squares[b, a] - n * shift_b**2
    moments = np.column_stack(
        [
            centre[a] + shift_a,
            centre[b] + shift_b,
            squares_a,
            squares_b,
            products[a, b] - n * shift_a * shift_b,
        ]
    )
    is_unstable = (squares_a < _CANCELLATION_THRESHOLD * squares[a, b]) | (
        squares_b < _CANCELLATION_THRESHOLD * squares[b, a]
    )
    for pair in np.flatnonzero(is_unstable):
        both_observed = is_observed[:, a[pair]] & is_observed[:, b[pair]]
        moments[pair] = _compute_two_pass_moments(
            values[both_observed, a[pair]], values[both_observed, b[pair]]
        )

    pairs = {"a": variables.take(a), "b": variables.take(b), "n": n.astype("int64")}
    return pa.table(pairs | dict(zip(_MOMENT_COLUMNS, moments.T, strict=True)))


def _compute_two_pass_moments(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    mean_x = x[0] + (x - x[0]).mean()
    mean_y = y[0] + (y - y[0]).mean()
    dx, dy = x - mean_x, y - mean_y
    return mean_x, mean_y, dx @ dx, dy @ dy, dx @ dy
