"""Exact row numbers, running totals and medians within groups of any size.

A window function sends each group to a single task, which causes skew when one measure or frequently
revised key dominates a table. Instead, rows are range-partitioned on the group *and* sort keys into evenly
sized slices. Each slice is processed independently, then adjusted using a small summary of preceding slices.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.operators.joins import attach, join_null_safe
from wardbook.storage.scratch import materialize

_SLICE_COLUMN = "_slice"
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def with_row_number(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    """Add each row's one-based row number within its group as ``place``, along with the ``group_size``.

    ``order_cols`` must be unique within a group, which also lets a very frequent value be split across slices.
    """
    sorted_df = materialize(
        df.repartitionByRange(*group_cols, *order_cols)
        .sortWithinPartitions(*group_cols, *order_cols)
        .withColumns(
            {
                _SLICE_COLUMN: F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    slice_stats_df = sorted_df.groupBy(*group_cols, _SLICE_COLUMN).agg(
        F.min("_serial").alias("_first"), F.count("*").alias("_rows")
    )
    group_window = Window.partitionBy(*group_cols)
    preceding_count = F.sum("_rows").over(group_window.orderBy(_SLICE_COLUMN)) - F.col(
        "_rows"
    )
    offsets_df = slice_stats_df.select(
        *group_cols,
        _SLICE_COLUMN,
        (preceding_count + 1 - F.col("_first")).alias("_offset"),
        F.sum("_rows").over(group_window).alias("group_size"),
    )
    row_number = (F.col("_serial") + F.col("_offset")).alias("place")
    return attach(sorted_df, offsets_df, [*group_cols, _SLICE_COLUMN]).select(
        *df.columns, row_number, "group_size"
    )


def ntile_from_rank(rank: Column, group_size: Column, num_tiles: int) -> Column:
    """Compute ``ntile(num_tiles)`` from a one-based rank. Tile sizes differ by at most one, larger tiles first."""
    base_size = _integer_divide(group_size, F.lit(num_tiles))
    num_large_tiles = group_size % num_tiles
    in_large_tile = rank <= num_large_tiles * (base_size + 1)
    tile = F.when(in_large_tile, _integer_divide(rank - 1, base_size + 1))
    return (
        tile.otherwise(_integer_divide(rank - 1 - num_large_tiles, base_size)) + 1
    ).cast("int")


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate function and a function to merge two partial results, either of which may cover no rows."""

    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


SUM = MergeableAggregate(
    F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
)
MAX = MergeableAggregate(F.max, F.greatest)
MIN = MergeableAggregate(F.min, F.least)


@dataclass(frozen=True)
class _WindowAggregate:
    """An aggregate of ``value`` over a window ``frame`` within each group, sorted in the given ``direction``."""

    fold: MergeableAggregate
    value: Column
    direction: Callable[[str], Column]
    frame: tuple[int, int] = _PRECEDING_FRAME

    def over(
        self, column: Column, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(
            *map(self.direction, order_cols)
        )
        return self.fold.aggregate(column).over(window.rowsBetween(*self.frame))


@dataclass(frozen=True)
class OrderedGroups:
    """Groups of rows in ascending order of the ``order`` columns, which must be unique within a group."""

    sliced: DataFrame
    by: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
    ) -> "OrderedGroups":
        sliced_df = materialize(
            df.repartitionByRange(*group_cols, *order_cols).withColumn(
                _SLICE_COLUMN, F.spark_partition_id()
            )
        )
        return cls(sliced_df, group_cols, order_cols)

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE_COLUMN)

    def where(self, condition: Column) -> "OrderedGroups":
        return replace(self, sliced=materialize(self.sliced.where(condition)))

    def before(
        self,
        output_col: str,
        agg: MergeableAggregate,
        value: Column,
        total_col: str | None = None,
    ) -> "OrderedGroups":
        """Aggregate ``value`` over the group's preceding rows and, optionally, over all its rows as ``total_col``."""
        total_specs = (
            {total_col: _WindowAggregate(agg, value, F.asc, _UNBOUNDED_FRAME)}
            if total_col
            else {}
        )
        return self._scan(
            {output_col: _WindowAggregate(agg, value, F.asc), **total_specs}
        )

    def after(
        self, output_col: str, agg: MergeableAggregate, value: Column
    ) -> "OrderedGroups":
        """Aggregate ``value`` over the group's following rows."""
        return self._scan({output_col: _WindowAggregate(agg, value, F.desc)})

    def around(self, values: Mapping[str, Column]) -> "OrderedGroups":
        """Add each value's max over preceding rows (``<name>_before``) and min over following rows (``<name>_after``)."""
        before = {
            f"{name}_before": _WindowAggregate(MAX, value, F.asc)
            for name, value in values.items()
        }
        after = {
            f"{name}_after": _WindowAggregate(MIN, value, F.desc)
            for name, value in values.items()
        }
        return self._scan(before | after)

    def _scan(self, specs: Mapping[str, _WindowAggregate]) -> "OrderedGroups":
        """Compute window aggregates per group and slice, then merge in partial results from the group's other slices.

        All aggregates share one shuffle of the rows.
        """
        slice_keys = [*self.by, _SLICE_COLUMN]
        df = self.sliced.withColumns(
            {
                name: spec.over(spec.value, slice_keys, self.order)
                for name, spec in specs.items()
            }
        )
        partials_df = (
            self._outermost_runs()
            .groupBy(*slice_keys)
            .agg(
                *[
                    spec.fold.aggregate(spec.value).alias(f"_carried_{name}")
                    for name, spec in specs.items()
                ]
            )
        )
        carry_df = partials_df.withColumns(
            {
                f"_carried_{name}": specs[name].over(
                    F.col(f"_carried_{name}"), self.by, [_SLICE_COLUMN]
                )
                for name in specs
            }
        )

        def merge_partials(name: str) -> Column:
            merge = (
                specs[name].fold.merge
                if specs[name].frame == _PRECEDING_FRAME
                else F.coalesce
            )
            return merge(F.col(f"_carried_{name}"), F.col(name))

        # Safe to broadcast: at most two rows per partition.
        df = join_null_safe(df, F.broadcast(carry_df), slice_keys, "left")
        return replace(
            self,
            sliced=df.select(
                *self.sliced.columns,
                *[merge_partials(name).alias(name) for name in specs],
            ),
        )

    def _outermost_runs(self) -> DataFrame:
        """Return the rows of each slice's first and last group, the only groups that can span multiple slices."""
        group_key = F.struct(*self.by)
        # Safe to broadcast: one row per partition.
        bounds_df = F.broadcast(
            self.sliced.groupBy(_SLICE_COLUMN).agg(
                F.min(group_key).alias("_first"), F.max(group_key).alias("_last")
            )
        )
        return self.sliced.join(bounds_df, _SLICE_COLUMN).where(
            (group_key == F.col("_first")) | (group_key == F.col("_last"))
        )


def histogram(
    df: DataFrame, group_cols: Sequence[str], value_col: str = "value"
) -> DataFrame:
    """Return each group's distinct non-null values with their ``frequency``."""
    return (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("frequency"))
    )


def with_cumulative_counts(
    histogram_df: DataFrame, group_cols: Sequence[str], value_col: str = "value"
) -> DataFrame:
    """Add ``below`` (the count of smaller values) and ``group_size`` to a ``histogram``."""
    return (
        OrderedGroups.of(histogram_df, group_cols, [value_col])
        .before("below", SUM, F.col("frequency"), "group_size")
        .rows
    )


def value_at_rank(rank: Column, value_col: str = "value") -> Column:
    """Build an aggregate that selects the value at a one-based ascending ``rank`` from a cumulative histogram."""
    return F.max(
        F.when(
            rank.between(F.col("below") + 1, F.col("below") + F.col("frequency")),
            F.col(value_col),
        )
    )


def compute_medians(
    histogram_df: DataFrame,
    group_cols: Sequence[str],
    output_col: str,
    value_col: str = "value",
) -> DataFrame:
    """Compute each group's exact median from a ``histogram``, averaging the two middle values for even counts."""
    group_size = F.col("group_size")
    low, high = (
        value_at_rank(_integer_divide(group_size + offset, F.lit(2)), value_col)
        for offset in (1, 2)
    )
    return (
        with_cumulative_counts(histogram_df, group_cols, value_col)
        .groupBy(*group_cols)
        .agg((low / 2 + high / 2).alias(output_col))
    )
