"""Bitset encoding of value sets, so that one narrow row replaces up to 64 wide rows in an aggregation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.operators.columns import create_local_df
from wardbook.storage.scratch import materialize

WORD_BITS = 64


def with_dense_index(df: DataFrame, order_col: str, index_col: str) -> DataFrame:
    """Materialize ``df`` with a contiguous 0-based index by ``order_col``. Gaps would make the bitsets sparse."""
    id_columns = {
        index_col: F.monotonically_increasing_id(),
        "_task": F.spark_partition_id(),
    }
    indexed_df = materialize(df.orderBy(order_col).withColumns(id_columns))
    gaps, preceding_rows = [], 0
    for partition_id, min_id, count in sorted(
        indexed_df.groupBy("_task").agg(F.min(index_col), F.count("*")).collect()
    ):
        gaps.append((partition_id, min_id - preceding_rows))
        preceding_rows += count
    if any(gap for _, gap in gaps):
        indexed_df = indexed_df.join(
            F.broadcast(
                create_local_df(df.sparkSession, gaps, "_task int, _gap bigint")
            ),
            "_task",
        )
        indexed_df = indexed_df.withColumn(index_col, F.col(index_col) - F.col("_gap"))
    return indexed_df.drop("_task", "_gap")


def word_offset(index_col: str) -> Column:
    """Return the starting index of the 64-bit word that contains this index."""
    return F.col(index_col) - F.col(index_col) % WORD_BITS


def bit_mask(index_col: str) -> Column:
    """Return a 64-bit mask with only this index's bit set."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), (F.col(index_col) % WORD_BITS).cast("int")
    )


def explode_set_bits(df: DataFrame, word_col: str, position_col: str) -> DataFrame:
    """Return one row per set bit in ``word_col``, with the bit position in ``position_col``."""
    exploded_df = df.where(F.col(word_col) != 0).withColumn(
        position_col, F.explode(F.sequence(F.lit(0), F.lit(WORD_BITS - 1)))
    )
    return exploded_df.where(F.getbit(word_col, position_col) == 1)
