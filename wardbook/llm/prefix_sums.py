"""Global running totals in key order, without a single-partition window."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from wardbook.operators.joins import get_shuffle_partitions


@dataclass(frozen=True)
class PrefixSums:
    """A range partitioning on ``key``, with each partition's starting offset for every summed column.

    The offsets, one per shuffle partition, are computed from the key and value columns only. Full rows are then
    assigned to partitions by binary search, so they are shuffled only once.
    """

    partition: Column
    partitions: int
    carried: Mapping[str, Sequence[int]]

    @classmethod
    def measure(cls, df: DataFrame, *value_columns: str) -> "PrefixSums":
        """Compute partition offsets for ``value_columns``, which must be non-null integers. Scans ``df`` three times."""
        ranged_df = df.select("key").repartitionByRange(
            get_shuffle_partitions(df), "key"
        )
        bounds_df = ranged_df.groupBy(F.spark_partition_id()).agg(
            F.min("key").alias("key")
        )
        bounds_json, count = bounds_df.agg(
            F.to_json(F.sort_array(F.collect_list("key"))), F.count("*")
        ).first()
        partition = _binary_search_floor(
            F.from_json(F.lit(bounds_json), ArrayType(df.schema["key"].dataType)), count
        )

        sums_df = df.groupBy(partition.alias("partition")).agg(
            *[F.sum(name).alias(name) for name in value_columns]
        )
        totals = {row["partition"]: row for row in sums_df.collect()}
        offsets = {
            name: list(
                accumulate(
                    (
                        totals[index][name] if index in totals else 0
                        for index in range(count)
                    ),
                    initial=0,
                )
            )
            for name in value_columns
        }
        return cls(partition, max(count, 1), offsets)

    def total(self, column: str) -> int:
        return self.carried[column][-1]

    def attach(self, df: DataFrame) -> DataFrame:
        """Add exclusive prefix sums as ``<column>_before``. ``df`` holds the measured rows, plus any extra columns."""
        window = (
            Window.partitionBy("partition")
            .orderBy("key")
            .rowsBetween(Window.unboundedPreceding, -1)
        )

        def sum_preceding(column: str) -> Column:
            offsets = F.from_json(F.lit(str(self.carried[column])), "array<long>")
            return F.get(offsets, "partition") + F.zeroifnull(
                F.sum(column).over(window)
            )

        ranged_df = df.withColumn("partition", self.partition).repartitionById(
            self.partitions, "partition"
        )
        return ranged_df.withColumns(
            {f"{name}_before": sum_preceding(name) for name in self.carried}
        ).drop("partition")


def _binary_search_floor(sorted_bounds: Column, length: int) -> Column:
    """Return the index of the last element of ``sorted_bounds`` that is <= the row's ``key``, or 0 if none is."""
    steps = F.array(*[F.lit(1 << bit) for bit in range(length.bit_length(), -1, -1)])

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_bounds, index + step) <= F.col("key"), index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)
