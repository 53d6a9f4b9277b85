"""Primary key, foreign key and not-null checks, run as Spark jobs because Parquet enforces no constraints."""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.operators.bitsets import (
    bit_mask,
    with_dense_index,
    explode_set_bits,
    word_offset,
)
from wardbook.operators.columns import union_all
from wardbook.operators.joins import attach, lookup_join
from wardbook.operators.reshape import conditional_aggregates, melt
from wardbook.schema import TableSchema
from wardbook.session import map_concurrently
from wardbook.storage.scratch import materialize


class ConstraintError(ValueError):
    """Raised when a table violates its constraints and must not be published."""


def has_null_required_column(table: TableSchema) -> Column:
    """Return a predicate matching rows with a null in a key column or another required column."""
    return F.expr(
        " OR ".join(f"{name} IS NULL" for name in (*table.key, *table.required))
    )


def _row_count() -> Column:
    return F.count("*").alias("row_count")


class _Tally(NamedTuple):
    """Bitset-encoded key counts shared by the constraint checks.

    ``members`` is the dense index of the last key column's values. ``words`` holds the materialized counts
    per key prefix and bitset word.
    """

    members: DataFrame
    words: DataFrame
    has_surplus: bool
    has_unnumbered: bool


def _count_keys(table: TableSchema, dfs: Mapping[str, DataFrame]) -> _Tally | None:
    """Count a table's keys for all key checks, or return None unless the key is composite and ends in a foreign key.

    Each key prefix occurs with many values of that foreign key, such as a fact table's measure. Aggregating them
    into bitsets avoids a hash table entry and a shuffled row per key. If ``dfs`` contains the parent table to build
    the index from, the table is scanned only once. A row that sets no new bit counts as surplus: either its key is
    a duplicate, or its foreign key value is not in the index.
    """
    *key_prefix, last_key_col = table.key
    if not key_prefix or last_key_col not in table.parents:
        return None
    df = dfs[table.name]
    index_df = with_dense_index(
        dfs.get(table.parents[last_key_col], df).select(last_key_col).distinct(),
        last_key_col,
        "_number",
    )
    counts_df = (
        _encode_keys(table, df, index_df)
        .groupBy(*key_prefix, "_word")
        .agg(
            _row_count(),
            (F.count("*") - F.zeroifnull(F.bit_count(F.bit_or("_bit")))).alias(
                "_surplus"
            ),
            F.bit_or("_bit").bitwiseXOR(F.bit_xor("_bit")).alias("_even"),
        )
    )
    words_df = materialize(counts_df)
    num_surplus_words, num_unindexed_words = (
        words_df.where("_surplus > 0")
        .agg(F.count("*"), F.count_if(F.isnull("_word")))
        .first()
    )
    return _Tally(index_df, words_df, num_surplus_words > 0, num_unindexed_words > 0)


def _encode_keys(table: TableSchema, df: DataFrame, index_df: DataFrame) -> DataFrame:
    keys_df = lookup_join(df.select(*table.key), index_df, table.key[-1:], "left")
    return keys_df.withColumns(
        {"_word": word_offset("_number"), "_bit": bit_mask("_number")}
    )


def find_duplicate_keys(
    table: TableSchema, df: DataFrame, key_counts: _Tally | None = None
) -> DataFrame:
    """The complete keys that occur more than once, with their ``row_count``. A ``tally`` of the rows is reused."""
    keys_df = df.select(*table.key).dropna()
    key_prefix = list(table.key[:-1])

    def count_duplicates(subset_df: DataFrame) -> DataFrame:
        return subset_df.groupBy(*table.key).agg(_row_count()).where("row_count > 1")

    key_counts = key_counts or _count_keys(table, {table.name: keys_df})
    if key_counts is None:
        return count_duplicates(keys_df)
    if not key_counts.has_surplus:
        return count_duplicates(keys_df.limit(0))

    # If a word has one surplus row per even-count key, those keys occur exactly twice and the rest once.
    # Any other word is ambiguous and must be recounted.
    surplus_words = key_counts.words.where("_surplus > 0").dropna(subset=key_prefix)
    is_resolved = F.col("_surplus").eqNullSafe(F.bit_count("_even"))
    duplicate_bits = explode_set_bits(
        surplus_words.where(is_resolved), "_even", "_place"
    ).withColumn("_number", F.expr("_word + _place"))
    decoded_df = lookup_join(duplicate_bits, key_counts.members, ["_number"]).select(
        *table.key, F.lit(2).cast("long").alias("row_count")
    )
    encoded_df = _encode_keys(table, keys_df, key_counts.members)
    unresolved_words = surplus_words.where(~is_resolved).select(*key_prefix, "_word")
    return decoded_df.union(
        count_duplicates(
            lookup_join(
                encoded_df, unresolved_words, [*key_prefix, "_word"], "left_semi"
            )
        )
    )


def find_orphan_values(
    df: DataFrame, parent_df: DataFrame, column: str, weight_col: str | None = None
) -> DataFrame:
    """Return the distinct non-null values of ``column`` missing from ``parent_df``, with their ``row_count``.

    For pre-aggregated input, ``weight_col`` holds the number of source rows that each row represents.
    """
    row_count = F.sum(weight_col).alias("row_count") if weight_col else _row_count()
    value_counts = df.dropna(subset=column).groupBy(column).agg(row_count)
    # Avoid an anti join: the optimizer may push it below the aggregation, where the join key can be skewed.
    parent_keys = parent_df.select(column, F.lit(True).alias("_known"))
    return (
        value_counts.join(parent_keys, column, "left")
        .where("_known IS NULL")
        .drop("_known")
    )


def find_violating_keys(table: TableSchema, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return the key values that violate a constraint, each with its ``check_name`` and ``row_count``.

    ``dfs`` holds the table and its parents by name; parents missing from it are not checked. A foreign key
    violation populates only the column with the orphan value.
    """
    df = dfs[table.name]
    key_counts = _count_keys(table, dfs)
    *key_prefix, last_key_col = table.key

    def find_orphans(column: str, parent_df: DataFrame) -> DataFrame:
        if key_counts and column in key_prefix:
            return find_orphan_values(key_counts.words, parent_df, column, "row_count")
        all_matched = (
            key_counts and column == last_key_col and not key_counts.has_unnumbered
        )
        return find_orphan_values(df.limit(0) if all_matched else df, parent_df, column)

    violations = [
        (
            "not_null",
            df.where(has_null_required_column(table))
            .groupBy(*table.key)
            .agg(_row_count()),
        ),
        ("primary_key", find_duplicate_keys(table, df, key_counts)),
    ]
    for column, parent_name in table.parents.items():
        if parent_name in dfs:
            violations.append(("foreign_key", find_orphans(column, dfs[parent_name])))
    table_name = F.lit(table.name).alias("table_name")
    return union_all(
        keys_df.select(table_name, F.lit(check).alias("check_name"), "*")
        for check, keys_df in violations
    )


def validate_constraints(
    tables: Iterable[TableSchema], dfs: Mapping[str, DataFrame]
) -> None:
    """Raise ``ConstraintError`` if any table has violations, with a row count and example key per failed check."""

    def collect_errors(table: TableSchema) -> list[str]:
        by_check = find_violating_keys(table, dfs).groupBy("check_name")
        failures = by_check.agg(
            F.sum("row_count"), F.min(F.to_json(F.struct(*table.key)))
        ).collect()
        return [
            f"{count} rows of {table.name} fail {check}, such as {key}"
            for check, count, key in sorted(failures)
        ]

    spark = next(iter(dfs.values())).sparkSession
    if errors := [
        error
        for table_errors in map_concurrently(spark, collect_errors, tables)
        for error in table_errors
    ]:
        raise ConstraintError("; ".join(errors))


def find_violating_rows(table: TableSchema, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return the rows that violate a constraint, once per failed ``check_name``."""
    df = dfs[table.name]
    violations = [
        ("not_null", df.where(has_null_required_column(table))),
        (
            "primary_key",
            attach(df, find_duplicate_keys(table, df), table.key, "left_semi"),
        ),
    ]
    orphans_by_column = {}
    for column, parent_name in table.parents.items():
        orphan_values = materialize(find_orphan_values(df, dfs[parent_name], column))
        orphan_rows = lookup_join(df, orphan_values, [column], "left_semi")
        # Report a row only once, even if it violates several foreign keys.
        for reported_col, reported_values in orphans_by_column.items():
            orphan_rows = lookup_join(
                orphan_rows, reported_values, [reported_col], "left_anti"
            )
        orphans_by_column[column] = orphan_values
        violations.append(("foreign_key", orphan_rows))
    return union_all(
        failed_df.withColumn("check_name", F.lit(check))
        for check, failed_df in violations
    )


def count_violations(table: TableSchema, violations_df: DataFrame) -> DataFrame:
    """Count violations per check in the output of ``find_violating_rows``, excluding one row per duplicate key."""
    allowed_rows = (F.col("check_name") == "primary_key").cast("int")
    per_key_df = violations_df.groupBy("check_name", *table.key).agg(
        (F.count("*") - allowed_rows).alias("violations")
    )
    checks = {
        check: F.col("check_name") == check
        for check in ("not_null", "primary_key", "foreign_key")
    }
    totals_df = per_key_df.agg(
        *conditional_aggregates(F.sum, F.col("violations"), checks)
    ).fillna(0)
    table_name = F.lit(table.name).alias("table_name")
    return melt(
        totals_df,
        [table_name],
        ["check_name", "violations"],
        [(check, F.col(check)) for check in checks],
    )
