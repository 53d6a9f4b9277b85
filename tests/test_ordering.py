"""Sliced operators match standard window functions, even when a skewed group or value spans many slices."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_sorted_rows
from wardbook.operators.columns import create_local_df
from wardbook.operators.dedupe import keep_first, keep_last, find_duplicate_rows
from wardbook.operators.joins import attach, lookup_join, tiled_join
from wardbook.operators.ordering import (
    MAX,
    MIN,
    SUM,
    OrderedGroups,
    histogram,
    compute_medians,
    ntile_from_rank,
    with_row_number,
)
from wardbook.session import setting
from wardbook.storage.scratch import materialize

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def rows(spark):
    rng = random.Random(1)
    groups = ["hot"] * 6 + [None, None, "a", "z"]
    records = [
        (n, rng.choice(groups), rng.choice([0.0, -0.0, float(rng.randrange(-9, 60))]))
        for n in range(900)
    ]
    records += [(900 + n, f"lone{n}", 1.0) for n in range(5)]
    return create_local_df(
        spark, records, "id int, team string, value double"
    ).repartition(3)


def test_with_row_number_matches_window_row_number(rows):
    order_by = [F.desc("value"), "id"]
    team_window = Window.partitionBy("team")
    expected = rows.withColumns(
        {
            "place": F.row_number().over(team_window.orderBy(*order_by)).cast("long"),
            "group_size": F.count("*").over(team_window),
        }
    )
    assert_same_rows(with_row_number(rows, ["team"], order_by), expected)


@pytest.mark.parametrize("tiles", [1, 3, 4, 10])
def test_ntile_from_rank_matches_window_ntile_for_every_group_size(spark, tiles):
    ranks_df = spark.range(1, 45).select(
        "id", F.explode(F.sequence(F.lit(1), "id")).alias("place")
    )
    ntile = F.ntile(tiles).over(Window.partitionBy("id").orderBy("place"))
    comparison_df = ranks_df.withColumn(
        "same", ntile_from_rank(F.col("place"), F.col("id"), tiles) == ntile
    )
    assert collect_sorted_rows(comparison_df.select("same").distinct()) == [(True,)]


def test_running_aggregates_carry_across_slices(rows):
    value = F.when(F.col("id") % 7 > 0, F.col("value"))
    groups = OrderedGroups.of(rows, ["team"], ["id"])
    assert groups.sliced.where("team = 'hot'").select("_slice").distinct().count() > 3
    running_aggs = (
        groups.before("sum", SUM, value, "total")
        .before("max", MAX, value)
        .after("min", MIN, value)
    )

    team_window = Window.partitionBy("team")
    preceding, following = (
        team_window.orderBy(sort_fn("id")).rowsBetween(Window.unboundedPreceding, -1)
        for sort_fn in (F.asc, F.desc)
    )
    expected = {
        "sum": F.zeroifnull(F.sum(value).over(preceding)),
        "total": F.sum(value).over(team_window),
        "max": F.max(value).over(preceding),
        "min": F.min(value).over(following),
    }
    assert_same_rows(running_aggs.rows, rows.withColumns(expected))


def test_medians_are_exact(rows):
    df = rows.withColumn("value", F.col("value") + F.col("id") % 50)
    expected = df.groupBy("team").agg(F.median("value").alias("median"))
    assert_same_rows(
        compute_medians(histogram(df, ["team"]), ["team"], "median"), expected
    )


def test_deduplication_takes_all_columns_from_same_row(spark):
    df = create_local_df(
        spark,
        [("k", 2, "b", 1.0), ("k", 1, None, 2.0), ("k", 3, "c", None)],
        "k string, n int, t string, v double",
    )
    for order_by in ("n", ["n"]):
        assert collect_sorted_rows(
            keep_first(df, ["k"], order_by, F.count("*").alias("c"))
        ) == [("k", 1, None, 2.0, 3)]
        assert collect_sorted_rows(keep_last(df, ["k"], order_by)) == [
            ("k", 3, "c", None)
        ]
    assert collect_sorted_rows(
        find_duplicate_rows(df, ["k"], "n", "first"), "n", "first"
    ) == [(2, 1), (3, 1)]


def test_attach_matches_null_join_keys(rows):
    group_sizes = rows.groupBy("team").count()
    assert_same_rows(
        attach(rows, group_sizes, ["team"]),
        rows.withColumn("count", F.count("*").over(Window.partitionBy("team"))),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, rows, how):
    teams = create_local_df(
        spark, [("hot", 1), ("a", 2), ("unused", 3)], "team string, floor int"
    )
    assert_same_rows(
        lookup_join(rows.select("team", "id"), teams, ["team"], how),
        rows.drop("value").join(teams, "team", how),
    )


def test_lookup_join_spreads_identical_hot_key_rows_across_tasks(spark):
    keys_df = spark.range(0, 9000, numPartitions=24).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    joined_df = lookup_join(keys_df, spark.range(9000).toDF("key"), ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    assert max(
        collect_sorted_rows(joined_df.where("key = 0").groupBy("task").count(), "count")
    ) <= (1500,)


def test_lookup_join_spreads_hot_key_from_single_partition_across_tasks(spark):
    keys_df = (
        spark.range(9000)
        .selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
        .repartition(8, "key")
    )
    joined_df = lookup_join(keys_df, spark.range(9000).toDF("key"), ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    assert joined_df.where("key = 0").select("task").distinct().count() > 2


def test_large_table_that_compresses_well_is_not_broadcast(spark, capsys):
    compressible_df = materialize(
        spark.range(0, 200, numPartitions=1).withColumn("text", F.lit("x" * 1000))
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "100k"):
        for lookup_df, should_broadcast in (
            (compressible_df, False),
            (compressible_df.select("id"), True),
        ):
            lookup_join(spark.range(10), lookup_df, ["id"]).explain(extended=True)
            assert ("strategy=broadcast" in capsys.readouterr().out) == should_broadcast


def test_tiled_join_matches_plain_join_and_spreads_hot_key(rows):
    left_df = rows.select("team", "id")
    right_df = rows.where("id < 200").selectExpr("team", "id AS other")
    joined_df = tiled_join(left_df, right_df, ["team"], tile_rows=40)
    assert_same_rows(joined_df, left_df.join(right_df, "team"))
    assert (
        joined_df.withColumn("task", F.spark_partition_id())
        .where("team = 'hot'")
        .select("task")
        .distinct()
        .count()
        > 4
    )
