"""Split a corpus into contiguous shards of roughly equal byte size, using only DataFrame functions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.llm.prefix_sums import PrefixSums
from wardbook.llm.repeats import HotKeys
from wardbook.llm.tables import id_as_long, integer_divide, stored, row_as_struct
from wardbook.operators.columns import quoted


def assign_shards(
    docs_df: DataFrame,
    shards: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add each row's ``size``, zero-based ``shard`` and zero-based ``slot`` (position within the shard).

    Documents are ordered by id and sized as their UTF-8 byte length plus one. The cumulative size is split into
    ``shards`` equal ranges, and each document is assigned to the range containing its midpoint, so no shard
    deviates from the target size by more than the largest document. Each shard is processed by multiple tasks,
    as are heavily duplicated rows, and the text is shuffled only once.

    Null text has size 1. Null ids sort first, ties on id are broken by a hash of the text, and duplicate rows
    get separate slots. Shards may be empty if there are too few documents or one document spans several ranges.
    Empty input returns no rows. Existing ``size``, ``shard`` and ``slot`` columns are replaced.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    text = F.col(quoted(text_column)).cast("string")
    default_salt = F.lit(0).cast("long").alias("copy")
    keyed_df = docs_df.select(
        row_as_struct(docs_df, "size", "shard", "slot"),
        F.struct(
            id_as_long(id_column).alias("id"),
            F.xxhash64(text).alias("tie"),
            default_salt,
        ).alias("key"),
        (F.zeroifnull(F.octet_length(text)).cast("long") + 1).alias("size"),
        F.lit(1).alias("rows"),
    )
    keyed_df, sizes_df = _salt_hot_keys(keyed_df, stored(keyed_df.drop("row")))
    prefix_sums = PrefixSums.measure(sizes_df, "size", "rows")

    doubled_midpoint = (2 * F.col("size_before") + F.col("size")).cast("decimal(20,0)")
    shard = integer_divide(
        doubled_midpoint * shards, 2 * max(prefix_sums.total("size"), 1)
    ).cast("int")
    # One row per shard, so this is small enough to broadcast.
    offsets_df = stored(
        prefix_sums.attach(sizes_df)
        .groupBy(shard.alias("shard"))
        .agg(F.min("rows_before").alias("first"))
    )
    sharded_df = (
        prefix_sums.attach(keyed_df)
        .withColumn("shard", shard)
        .join(F.broadcast(offsets_df), "shard", "left")
    )
    return sharded_df.select(
        "row.*", "size", "shard", (F.col("rows_before") - F.col("first")).alias("slot")
    )


def write_shards(sharded_df: DataFrame, out_dir: str) -> None:
    """Write ``assign_shards`` output to a new directory as Parquet, partitioned by shard with files sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        out_dir
    )


def _salt_hot_keys(
    keyed_df: DataFrame, sizes_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt hot keys in both DataFrames so that rows sharing a key can be split across ranges.

    The salted rows are materialized because a retried task could generate different salts.
    """
    hot_keys = HotKeys.measure(sizes_df)
    if hot_keys.keys.isEmpty():
        return keyed_df, sizes_df
    salted_df = stored(
        hot_keys.among(keyed_df).withColumn(
            "key", F.col("key").withField("copy", F.monotonically_increasing_id())
        )
    )
    return hot_keys.removed_from(keyed_df).unionByName(
        salted_df
    ), hot_keys.removed_from(sizes_df).unionByName(salted_df.drop("row"))
