"""Check that an upsert collects its layer's row count and delete flag during the write."""

import uuid

import pytest

from wardbook.storage.warehouse import Warehouse


def test_upsert_does_not_rescan_written_layer(spark, out_dir):
    context = spark.sparkContext
    job_group = uuid.uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        Warehouse(spark, out_dir).upsert("scores", spark.range(10), ["id"])
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert len(context.statusTracker().getJobIdsForGroup(job_group)) == 1


@pytest.mark.parametrize(
    ("kept", "layers"),
    [
        ("true", [(5, True)]),
        ("NOT deleted", [(3, False)]),
        ("deleted IS NULL", [(1, True)]),
        ("false", []),
    ],
)
def test_layer_stats_handle_null_keys_duplicate_keys_and_empty_input(
    spark, out_dir, kept, layers
):
    changes_df = spark.sql(
        "VALUES (1, false), (1, false), (NULL, false), (2, true), (3, NULL) AS t(id, deleted)"
    )
    warehouse = Warehouse(spark, out_dir)
    written_df = warehouse.upsert("scores", changes_df.where(kept), ["id"])
    assert [
        (layer["rows"], layer["removes"]) for layer in warehouse._layers("scores")
    ] == layers
    assert written_df.count() == sum(count for count, _ in layers)


def test_upsert_adds_no_layer_when_input_is_empty_after_shuffle(spark, out_dir):
    ids_df = spark.range(10).selectExpr("id % 3 AS id")
    warehouse = Warehouse(spark, out_dir)
    warehouse.upsert(
        "scores", ids_df.join(spark.range(3), "id", "left_anti").distinct(), ["id"]
    )
    assert warehouse.changes("scores") is None
