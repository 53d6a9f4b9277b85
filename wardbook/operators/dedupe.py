"""Deterministic deduplication: keep one row per key according to an explicit ordering.

``dropDuplicates`` keeps an arbitrary row. These aggregations are deterministic, and because they combine
on the map side, a heavily duplicated key shuffles only one row per task.
``order_by`` must be non-null and unique within each key, so that all columns come from the same row.
"""

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.operators.columns import quoted
from wardbook.operators.joins import (
    attach,
    count_rows_per_bucket,
    get_shuffle_partitions,
)

SortKey = Column | str | list[Column | str]

# Maximum number of ways to split a task's rows to make use of idle cores.
_MAX_TASK_SPLIT = 16


def latest_first_order(timestamp_col: str, sequence_col: str) -> list[Column]:
    """Return an ascending sort key that puts the latest timestamp first, breaking ties by highest sequence number."""
    return [
        F.lit("1970-01-01").cast("timestamp_ntz") - F.col(timestamp_col),
        F.bitwise_not(sequence_col),
    ]


def keep_first(
    df: DataFrame, key_cols: Sequence[str], order_by: SortKey, *extra_aggs: Column
) -> DataFrame:
    """Return the full row, including nulls, with the lowest ``order_by`` per key, plus any ``extra_aggs``."""
    return _keep_one_per_key("min_by", df, key_cols, order_by, extra_aggs)


def keep_last(
    df: DataFrame, key_cols: Sequence[str], order_by: SortKey, *extra_aggs: Column
) -> DataFrame:
    """Return the full row, including nulls, with the highest ``order_by`` per key, plus any ``extra_aggs``."""
    return _keep_one_per_key("max_by", df, key_cols, order_by, extra_aggs)


def keep_first_colocated(
    df: DataFrame, key_cols: Sequence[str], order_by: SortKey, rows_per_task: int
) -> DataFrame:
    """Apply ``keep_first`` in tasks of about ``rows_per_task`` rows, partitioned by the first key column.

    Partitioning by the full key would scatter related rows more widely as the task count grows, making later
    partial aggregations on that column less effective. A counting pass sets the task count and detects skewed hash
    buckets too large for one task. Only their rows are combined on the map side and partitioned by the full key.
    """
    bucket, bucket_counts = count_rows_per_bucket(df, key_cols[:1])
    total_rows = sum(bucket_counts.values())
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    required_tasks = total_rows / rows_per_task
    num_tasks = math.ceil(
        max(1, required_tasks, min(num_cores, required_tasks * _MAX_TASK_SPLIT))
    )
    skewed_buckets = [
        bucket_id
        for bucket_id, count in bucket_counts.items()
        if count > total_rows / min(num_tasks, get_shuffle_partitions(df))
    ]

    def deduplicate_colocated(subset_df: DataFrame) -> DataFrame:
        return keep_first(
            subset_df.repartition(num_tasks, key_cols[0]), key_cols, order_by
        )

    if not skewed_buckets:
        return deduplicate_colocated(df)
    return deduplicate_colocated(df.where(~bucket.isin(skewed_buckets))).union(
        keep_first(df.where(bucket.isin(skewed_buckets)), key_cols, order_by)
    )


def find_duplicate_rows(
    df: DataFrame, key_cols: Sequence[str], order_by: str, first_order_col: str
) -> DataFrame:
    """Return the rows that ``keep_first`` drops, with the retained row's ``order_by`` value in ``first_order_col``."""
    key_stats = df.groupBy(*key_cols).agg(
        F.min(order_by).alias(first_order_col), F.count("*").alias("_copies")
    )
    duplicate_keys = key_stats.where("_copies > 1").drop("_copies")
    return attach(df, duplicate_keys, key_cols).where(
        F.col(order_by) != F.col(first_order_col)
    )


def deduplicate_within_batches(df: DataFrame, key_col: str) -> DataFrame:
    """Keep the first row per key in each Arrow batch, without a shuffle or state.

    Streaming ``dropDuplicates`` does not combine on the map side. Running this first means that a hot key
    shuffles only one row per batch of thousands.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            batch.take(pc.index_in(batch[key_col].unique(), batch[key_col]))
            for batch in batches
        )

    return df.mapInArrow(deduplicate_batches, df.schema)


def _keep_one_per_key(
    agg_func: str,
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: SortKey,
    extra_aggs: Sequence[Column],
) -> DataFrame:
    value_cols = [quoted(name) for name in df.columns if name not in key_cols]
    if isinstance(order_by, list):
        row_agg = F.call_function(
            agg_func, F.struct(*value_cols), F.struct(*order_by)
        ).alias("_row")
        deduplicated_df = df.groupBy(*key_cols).agg(row_agg, *extra_aggs)
        return deduplicated_df.select(
            ["_row.*" if name == "_row" else name for name in deduplicated_df.columns]
        )
    # One aggregate per column lets the optimizer prune unused columns and use hash rather than sort
    # aggregation for numeric types.
    grouped = df.withColumn(
        "_order", F.col(order_by) if isinstance(order_by, str) else order_by
    ).groupBy(*key_cols)
    return grouped.agg(
        *[F.expr(f"{agg_func}({name}, _order) AS {name}") for name in value_cols],
        *extra_aggs,
    )
