"""Tests for reading a table whose upserted changes are too large to broadcast."""

import pytest

from tests.comparing import collect_sorted_rows, count_shuffled_rows
from wardbook.operators.joins import bloom_anti_join
from wardbook.storage.warehouse import Warehouse


@pytest.mark.usefixtures("many_partitions")
def test_unchanged_rows_are_not_shuffled(spark, out_dir):
    warehouse = Warehouse(spark, out_dir)
    warehouse.overwrite("pairs", spark.range(300_000).selectExpr("id", "0 AS value"))
    changes = spark.range(0, 310_000, 10).selectExpr(
        "id", "1 AS value", "id % 20 = 0 AS deleted"
    )
    warehouse.upsert("pairs", changes, ["id"])
    merged_df = warehouse.read("pairs")
    expected = dict.fromkeys(range(300_000), 0) | dict.fromkeys(
        range(0, 310_000, 10), 1
    )
    assert collect_sorted_rows(merged_df) == sorted(
        pair for pair in expected.items() if pair[0] % 20
    )
    assert (
        count_shuffled_rows(spark, lambda: warehouse.read("pairs").toArrow()) < 100_000
    )


@pytest.mark.parametrize("stated_count", [0, 2000, 10**12])
def test_bloom_anti_join_matches_left_anti_join_for_any_filter_size(
    spark, stated_count
):
    df = spark.range(6000).selectExpr(
        "nullif(id % 3000, 7) AS a", "string(id % 2) AS b", "id"
    )
    keys_df = spark.range(2000).selectExpr("nullif(id, 7) AS a", "string(id % 3) AS b")
    assert collect_sorted_rows(
        bloom_anti_join(df, keys_df, stated_count)
    ) == collect_sorted_rows(df.join(keys_df, ["a", "b"], "left_anti"))
