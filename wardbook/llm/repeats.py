"""Detect hot keys: keys with so many duplicate rows that sending them all to one task would cause skew."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.llm.tables import stored
from wardbook.operators.joins import get_shuffle_partitions


class HotKeys(NamedTuple):
    """Duplicated ``keys`` that each account for more than one shuffle partition's share of the ``total`` size.

    There are fewer hot keys than shuffle partitions, so they are always small enough to broadcast.
    """

    keys: DataFrame
    total: int

    @classmethod
    def measure(cls, sizes_df: DataFrame) -> "HotKeys":
        """Find hot keys from each row's non-null ``key`` and its ``size``. Scans ``sizes_df`` twice."""
        total = sizes_df.agg(F.sum("size")).first()[0] or 0
        key_stats_df = sizes_df.groupBy("key").agg(
            F.count("*").alias("copies"), F.sum("size").alias("size")
        )
        hot_df = key_stats_df.where(
            (F.col("copies") > 1)
            & (F.col("size") > total // get_shuffle_partitions(sizes_df))
        )
        return cls(stored(hot_df.select("key")), total)

    def among(self, df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(self.keys), "key", "left_semi")

    def removed_from(self, df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(self.keys), "key", "left_anti")
