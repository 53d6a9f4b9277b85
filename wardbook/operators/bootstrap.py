"""Distributed classical bootstrap of the mean, for groups too large for one task.

A resample is fully described by the draw count of each distinct value, so the computation runs on a
histogram split into chunks. Each chunk needs its share of the group's draws. Chunks derive consistent
shares without coordination: each bisects the group's position range in the same way, and splits the
draws at every step with a binomial sample whose seed depends only on that step.
"""

import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardbook.operators.joins import get_shuffle_partitions
from wardbook.operators.ordering import with_cumulative_counts

CHUNK_SIZE = 2048


def bootstrap_means(
    histogram_df: DataFrame,
    group_cols: Sequence[str],
    replicates: int,
    seed: int,
    chunk_places: int = CHUNK_SIZE,
) -> DataFrame:
    """Compute the ``mean`` of a full-size resample for each ``histogram`` group and ``replicate``.

    The result is deterministic for the same data and seed, regardless of partitioning.
    """

    def resample_chunk(key: tuple, chunk: pd.DataFrame) -> pd.DataFrame:
        chunk = chunk.sort_values("below")
        frequency = chunk["frequency"].to_numpy()
        group_size = int(chunk["group_size"].iat[0])
        start = int(chunk["below"].iat[0])
        end = start + int(frequency.sum())
        entropy = [seed, zlib.crc32("\0".join(map(str, key[:-1])).encode())]
        draws = _count_draws_below(
            end, group_size, replicates, entropy
        ) - _count_draws_below(start, group_size, replicates, entropy)
        value_counts = np.random.default_rng([*entropy, 1, start, end]).multinomial(
            draws, frequency / (end - start)
        )
        contributions = {
            "replicate": np.arange(replicates),
            "share": value_counts @ chunk["value"].to_numpy() / group_size,
        }
        return pd.DataFrame(
            dict(zip(group_cols, key[:-1], strict=True)) | contributions
        )

    schema = (
        StructType([histogram_df.schema[name] for name in group_cols])
        .add("replicate", "long")
        .add("share", "double")
    )
    chunked_df = with_cumulative_counts(histogram_df, group_cols).withColumn(
        "chunk", F.floor(F.col("below") / chunk_places)
    )
    repartitioned_df = chunked_df.repartition(
        get_shuffle_partitions(histogram_df), *group_cols, "chunk"
    )
    contributions_df = repartitioned_df.groupBy(*group_cols, "chunk").applyInPandas(
        resample_chunk, schema
    )
    return contributions_df.groupBy(*group_cols, "replicate").agg(
        F.sum("share").alias("mean")
    )


def _count_draws_below(
    position: int, size: int, replicates: int, entropy: list[int]
) -> np.ndarray:
    """Count, per replicate, how many of ``size`` uniform draws from ``range(size)`` are below ``position``."""
    low, high = 0, size
    draws_below = np.zeros(replicates, dtype=np.int64)
    draws_in_range = np.full(replicates, size)
    while low < position < high:
        middle = (low + high) // 2
        left_draws = np.random.default_rng([*entropy, 0, low, high]).binomial(
            draws_in_range, (middle - low) / (high - low)
        )
        if position < middle:
            high, draws_in_range = middle, left_draws
        else:
            low = middle
            draws_below = draws_below + left_draws
            draws_in_range = draws_in_range - left_draws
    return draws_below + draws_in_range if position >= high else draws_below
