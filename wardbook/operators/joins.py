"""Skew-resistant joins that keep partitions balanced when there are hot keys."""

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions.arithmetic import sum_columns
from wardbook.operators.columns import quoted, create_local_df
from wardbook.storage.scratch import materialize

TILE_ROWS = 500

_BUCKETS_PER_TASK = 16

# Blocked Bloom filter sizing: 16 words per block and 8 bits per key, capped at 32 MB.
_BLOOM_WORDS_PER_BLOCK = 16
_BLOOM_KEYS_PER_BLOCK = 128
_MAX_BLOOM_BLOCKS = 1 << 18


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on columns of the same name, treating nulls as equal."""
    aliases = {name: f"_right_{name}" for name in on}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return left_df.join(right_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def attach(
    df: DataFrame, summary_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a per-group summary using ``lookup_join``, materializing it first so that its size is known."""
    return lookup_join(df, materialize(summary_df), on, how)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join ``df`` to a materialized lookup table without sending a hot key to a single task.

    The table is broadcast if its size is within the session's threshold. Otherwise a counting pass finds
    the hash buckets of ``df`` that are larger than an average partition; their rows are salted, and the
    matching lookup rows are replicated per salt. Adaptive query execution (AQE) alone is not enough: it
    does not split a hot key in a chain of joins, before an aggregation or in a streaming query.
    """
    if _fits_broadcast(lookup_df):
        return join_null_safe(df, F.broadcast(lookup_df), on, how)

    bucket, bucket_counts = count_rows_per_bucket(df, on)
    rows_per_task = sum(bucket_counts.values()) / get_shuffle_partitions(df)
    salt_counts = [
        (bucket_id, math.ceil(2 * n / rows_per_task))
        for bucket_id, n in bucket_counts.items()
        if n > rows_per_task
    ]
    if not salt_counts:
        return join_null_safe(df, lookup_df, on, how)
    # Safe to broadcast: there are always fewer hot buckets than shuffle partitions.
    hot_buckets_df = F.broadcast(
        create_local_df(df.sparkSession, salt_counts, "_bucket bigint, _salts int")
    )

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = side_df.join(
            hot_buckets_df, bucket == F.col("_bucket"), "left"
        ).fillna(1, "_salts")
        return joined_df.withColumn("_salt", salt).drop("_bucket", "_salts")

    # The row hash spreads a key concentrated in one partition, and the partition id spreads duplicate rows. Both
    # are deterministic across task retries, which the last digits of a computed double may not be.
    hash_cols = [
        quoted(name)
        for name, dtype in df.dtypes
        if not re.search("double|float|map<", dtype)
    ]
    salted_df = add_salt(
        df,
        F.pmod(
            F.xxhash64(*hash_cols) % F.col("_salts") + F.spark_partition_id(), "_salts"
        ),
    )
    replicated_df = add_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    )
    return join_null_safe(salted_df, replicated_df, [*on, "_salt"], how).drop("_salt")


def count_rows_per_bucket(
    df: DataFrame, on: Sequence[str]
) -> tuple[Column, dict[int, int]]:
    """Hash the keys into several buckets per shuffle partition and return the bucket expression and row counts."""
    bucket = F.pmod(
        F.xxhash64(*on), F.lit(_BUCKETS_PER_TASK * get_shuffle_partitions(df))
    )
    return bucket, dict(df.groupBy(bucket).count().collect())


def _fits_broadcast(df: DataFrame) -> bool:
    """Check whether the measured data size, not the compressed file size, is within the broadcast threshold."""
    threshold = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").lower()
    amount, unit = re.match(r"\s*(-?[0-9]+)([kmgtp]?)", threshold).groups()
    threshold_bytes = int(amount) << 10 * "bkmgtp".index(unit)

    def estimate_bytes(name: str, dtype: str) -> Column:
        payload = (
            F.to_json(quoted(name))
            if "<" in dtype
            else quoted(name) if dtype in ("string", "binary") else F.lit("")
        )
        return 8 + F.zeroifnull(F.octet_length(payload)).cast("long")

    total_bytes = F.zeroifnull(
        F.sum(sum_columns(estimate_bytes(name, dtype) for name, dtype in df.dtypes))
    )
    return threshold_bytes >= 0 and df.agg(total_bytes).first()[0] <= threshold_bytes


def bloom_anti_join(df: DataFrame, keys_df: DataFrame, key_count: int) -> DataFrame:
    """Run an exact anti join on the columns of ``keys_df``, shuffling only the rows that might match.

    A size-capped Bloom filter, sized for about ``key_count`` keys, lets most rows skip the shuffle. The rest
    are joined, so a saturated filter affects performance but not correctness. Both inputs are read twice.
    """
    on = keys_df.columns
    num_blocks = min(key_count // _BLOOM_KEYS_PER_BLOCK + 1, _MAX_BLOOM_BLOCKS)
    block_idx = F.pmod(F.shiftright("_hash", 24), F.lit(num_blocks)).alias("_block")
    word_idx = F.pmod(F.shiftright("_hash", 18), F.lit(_BLOOM_WORDS_PER_BLOCK)).cast(
        "int"
    )
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    words = F.array(
        [
            F.bit_or(F.when(word_idx == i, bitmask).otherwise(0))
            for i in range(_BLOOM_WORDS_PER_BLOCK)
        ]
    )
    bloom_df = (
        keys_df.select(F.xxhash64(*on).alias("_hash"))
        .groupBy(block_idx)
        .agg(words.alias("_words"))
    )

    probed_df = (
        df.withColumn("_hash", F.xxhash64(*on))
        .select("*", block_idx)
        .join(F.broadcast(bloom_df), "_block", "left")
    )
    may_match = F.col("_words")[word_idx].bitwiseAND(bitmask).eqNullSafe(bitmask)
    unmatched_df, candidates_df = (
        probed_df.where(cond).select(*map(quoted, df.columns))
        for cond in (~may_match, may_match)
    )
    return candidates_df.join(keys_df, on, "left_anti").unionByName(unmatched_df)


def tiled_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Run a many-to-many inner join, splitting hot keys into tiles of about ``tile_rows`` rows per side.

    AQE splits partitions by input size, so it misses keys with few input rows but a large join fan-out.
    Here each side of such a key is salted into stripes and replicated across the other side's stripes,
    so every pair of rows is joined in exactly one tile. Both inputs are read twice.
    """
    keys_df = left_df.select(*on, F.lit(True).alias("_is_left")).union(
        right_df.select(*on, F.lit(False))
    )
    stripe_counts_df = keys_df.groupBy(*on).agg(
        F.ceil(F.count_if("_is_left") / tile_rows).alias("_left_stripes"),
        F.ceil(F.count_if(~F.col("_is_left")) / tile_rows).alias("_right_stripes"),
    )
    hot_keys_df = materialize(
        stripe_counts_df.where("_left_stripes * _right_stripes > 1")
    )
    if hot_keys_df.isEmpty():
        return left_df.join(right_df, list(on))

    tile_keys = [*on, "_left_stripe", "_right_stripe"]
    # An explicit partition count stops AQE from coalescing tiles, whose input size is small.
    num_partitions = get_shuffle_partitions(left_df)

    def salt_and_replicate(df: DataFrame, side: str, other_side: str) -> DataFrame:
        joined_df = lookup_join(df, hot_keys_df, on, "left").fillna(
            1, ["_left_stripes", "_right_stripes"]
        )
        return joined_df.select(
            *df.columns,
            F.pmod(F.xxhash64(*df.columns), f"_{side}_stripes").alias(
                f"_{side}_stripe"
            ),
            F.explode(F.sequence(F.lit(0), F.col(f"_{other_side}_stripes") - 1)).alias(
                f"_{other_side}_stripe"
            ),
        ).repartition(num_partitions, *tile_keys)

    pairs_df = salt_and_replicate(left_df, "left", "right").join(
        salt_and_replicate(right_df, "right", "left"), tile_keys
    )
    return pairs_df.drop("_left_stripe", "_right_stripe")


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
