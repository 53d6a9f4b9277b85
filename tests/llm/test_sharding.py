"""Tests that shards are contiguous, balanced and independent of input order."""

from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    get_query_plan,
    with_clashing_columns,
)
from wardbook.llm.prefix_sums import PrefixSums
from wardbook.llm.queries import byte_balanced_shards
from wardbook.llm.sharding import assign_shards, write_shards


@pytest.mark.parametrize("shards", [1, 8, 500])
def test_assigns_shard_by_document_byte_midpoint(spark, shards):
    rows = make_edge_case_rows(long_words=3000)
    sharded_rows = sorted(
        assign_shards(documents(spark, rows), shards).collect(),
        key=lambda row: (row.shard, row.slot),
    )
    assert Counter((row.doc_id, row.text) for row in sharded_rows) == Counter(rows)
    sort_keys = [(row.doc_id is not None, row.doc_id or 0) for row in sharded_rows]
    assert sort_keys == sorted(sort_keys)

    sizes = [len((row.text or "").encode()) + 1 for row in sharded_rows]
    next_slots = Counter()
    for row, size, end_offset in zip(
        sharded_rows, sizes, accumulate(sizes), strict=True
    ):
        assert (row.size, row.shard, row.slot) == (
            size,
            (2 * end_offset - size) * shards // (2 * sum(sizes)),
            next_slots[row.shard],
        )
        next_slots[row.shard] += 1


def test_prefix_sums_are_distributed_and_accumulate_across_partitions(spark):
    df = spark.range(3000).selectExpr(
        "struct(if(id % 3 = 0, 0, id) AS id, id AS tie) AS key", "id % 5 AS size"
    )
    prefix_sums_df = (
        PrefixSums.measure(df, "size")
        .attach(df)
        .withColumn("task", F.spark_partition_id())
    )
    _, sizes, prefix_sums, partition_ids = zip(
        *collect_sorted_rows(prefix_sums_df), strict=True
    )
    assert list(prefix_sums) == list(accumulate(sizes[:-1], initial=0))
    assert max(Counter(partition_ids).values()) < 600


@pytest.mark.parametrize("repeated", [(500, "same"), (None, None)])
def test_skewed_duplicates_span_partitions_and_get_unique_slots(spark, repeated):
    rows = [(n, "x") for n in range(1000)] + [repeated] * 2000
    sharded_df = assign_shards(documents(spark, rows, partitions=1), 4)
    sharded_rows = sharded_df.withColumn("task", F.spark_partition_id()).collect()
    assert Counter((row.doc_id, row.text) for row in sharded_rows) == Counter(rows)
    assert (
        max(
            Counter(
                row.task for row in sharded_rows if (row.doc_id, row.text) == repeated
            ).values()
        )
        < 1000
    )
    for shard in range(4):
        rows_in_shard = [row for row in sharded_rows if row.shard == shard]
        assert sorted(row.slot for row in rows_in_shard) == list(
            range(len(rows_in_shard))
        )
        assert (
            abs(
                sum(row.size for row in rows_in_shard)
                - sum(row.size for row in sharded_rows) / 4
            )
            <= 5
        )


def test_preserves_extra_columns_and_handles_empty_input(spark):
    sharded_df = assign_shards(
        with_clashing_columns(documents(spark, [(1, "ab"), (2, "cd")])), 2
    )
    assert collect_sorted_rows(
        sharded_df, "key", "row", "`a.b`", "size", "shard", "slot"
    ) == [("extra",) * 3 + (3, n, 0) for n in (0, 1)]
    assert assign_shards(documents(spark, []), 8).collect() == []


def test_shards_round_trip_through_parquet(spark, tmp_path):
    sharded_df = assign_shards(documents(spark, make_edge_case_rows(long_words=10)), 3)
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "shards")), *sharded_df.columns
    ) == collect_sorted_rows(sharded_df)


def test_sample_corpus_is_sharded_evenly_without_python_udfs(spark, data_dir, capsys):
    sharded_df = byte_balanced_shards(spark, data_dir)
    totals, max_doc_sizes = zip(
        *collect_sorted_rows(
            sharded_df.groupBy("shard").agg(F.sum("size"), F.max("size")).drop("shard")
        ),
        strict=True,
    )
    assert len(totals) == 8 and all(
        abs(total - sum(totals) / 8) <= max(max_doc_sizes) for total in totals
    )
    assert (
        "Python" not in (plan := get_query_plan(sharded_df, capsys))
        and "Arrow" not in plan
        and "SinglePartition" not in plan
    )
