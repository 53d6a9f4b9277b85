"""Model fitting on contingency tables, such as state by hospital type.

Spark first aggregates the rows into table cells, so fitting never reads row-level data.
"""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.operators.columns import create_local_df
from wardbook.storage.scratch import materialize

# At this size, the reduced normal equations for the lower-cardinality factor take 32 MB.
MAX_COUPLED_LEVELS = 2048

_ITERATIONS_PER_JOB = 5


def rake(cells: DataFrame, margins: Mapping[str, str], sweeps: int) -> DataFrame:
    """Add a per-member ``weight`` to cells with a ``members`` count, using iterative proportional fitting.

    ``margins`` maps each grouping column to the column holding its target total. Weights start at 1, and each
    iteration rescales them to match each margin in turn. Each window partition is one row or column of the table.
    """
    cells = cells.withColumn("weight", F.lit(1.0))
    for iteration in range(sweeps):
        if iteration % _ITERATIONS_PER_JOB == 0:
            cells = materialize(cells)
        for group_col, target_col in margins.items():
            weighted_total = F.sum(F.col("weight") * F.col("members")).over(
                Window.partitionBy(group_col)
            )
            cells = cells.withColumn(
                "weight", F.col("weight") * F.col(target_col) / weighted_total
            )
    return cells


def fit_ridge_effects(cells: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Estimate the ``effect`` of each ``level`` of two additive factors by ridge regression.

    Each cell has a level for both ``factors`` (strings that are unique across the two), a ``members`` count,
    and ``excess``, the sum of its members' deviations from the baseline.

    Given one factor's effects, the other's have a closed-form solution. Spark therefore eliminates the
    higher-cardinality factor, regardless of its size, and aggregates the reduced normal equations. These are
    solved directly, so there is no risk of non-convergence.
    """
    level_counts = dict(
        zip(factors, cells.agg(*map(F.count_distinct, factors)).first(), strict=True)
    )
    coupled, eliminated = sorted(factors, key=level_counts.get)
    if level_counts[coupled] > MAX_COUPLED_LEVELS:
        raise ValueError(
            f"One of the factors must have at most {MAX_COUPLED_LEVELS} levels, but they have {level_counts}."
        )
    cells = cells.select(
        F.col(coupled).alias("level"),
        F.col(eliminated).alias("group"),
        "members",
        "excess",
    )

    coupled_effects = create_local_df(
        cells.sparkSession,
        _solve_equations(_build_reduced_equations(cells)),
        "level string, effect double",
    )
    eliminated_effect = F.sum(F.col("excess") - F.col("members") * F.col("effect")) / (
        F.sum("members") + 1
    )
    return coupled_effects.union(
        cells.join(F.broadcast(coupled_effects), "level")
        .groupBy("group")
        .agg(eliminated_effect)
    )


def _build_reduced_equations(cells: DataFrame) -> DataFrame:
    """Build the Schur complement, without the remaining factor's ridge penalty.

    Each pair of levels has a matrix ``entry``; diagonal entries also hold the right-hand side in ``target``.
    """
    groups_df = cells.groupBy("group").agg(
        (F.sum("members") + 1).alias("diagonal"),
        F.sum("excess").alias("excess"),
        F.collect_list(F.struct("level", "members", "excess")).alias("cells"),
    )
    pairs_df = groups_df.withColumn("a", F.explode("cells")).withColumn(
        "b", F.explode("cells")
    )
    return pairs_df.groupBy(
        F.col("a.level").alias("row"), F.col("b.level").alias("column")
    ).agg(
        F.expr(
            "sum(if(a.level = b.level, a.members, 0) - a.members / diagonal * b.members) AS entry"
        ),
        F.expr(
            "sum(if(a.level = b.level, a.excess - a.members / diagonal * excess, 0)) AS target"
        ),
    )


def _solve_equations(equations: DataFrame) -> list[tuple[str, float]]:
    row, column, entry, target = (
        arrow_col.to_numpy() for arrow_col in equations.toArrow().columns
    )
    levels = np.unique(row)
    row = np.searchsorted(levels, row)
    column = np.searchsorted(levels, column)
    matrix = np.eye(len(levels))
    matrix[row, column] += entry
    return list(
        zip(
            levels,
            np.linalg.solve(matrix, np.bincount(row, target)).tolist(),
            strict=True,
        )
    )
