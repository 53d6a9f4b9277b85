"""Merges avoid redundant scans of stored tables."""

import pytest

from tests.comparing import collect_sorted_rows, count_scanned_rows
from wardbook.jobs.publishing import check_changed
from wardbook.operators.columns import create_local_df
from wardbook.schema import HOSPITALS, PAYMENT_REDUCTION
from wardbook.storage.warehouse import Warehouse


def test_foreign_key_check_scans_upserted_parent_table_once(spark, out_dir):
    warehouse = Warehouse(spark, out_dir)
    warehouse.overwrite(
        HOSPITALS.name, spark.range(60_000).selectExpr("string(id) AS facility_id")
    )
    warehouse.upsert(
        HOSPITALS.name,
        spark.range(40_000, 70_000).selectExpr("string(id) AS facility_id"),
        HOSPITALS.key,
    )
    flags_df = create_local_df(
        spark,
        [(facility_id, 2026, "No") for facility_id in ("1", "50000", "69999")],
        PAYMENT_REDUCTION.ddl,
    )
    assert (
        count_scanned_rows(
            spark, lambda: check_changed(warehouse, PAYMENT_REDUCTION, flags_df)
        )
        < 91_000
    )


@pytest.mark.parametrize("deleted", [False, True, None])
def test_key_values_match_table_with_null_duplicate_and_deleted_keys(
    spark, out_dir, deleted
):
    warehouse = Warehouse(spark, out_dir)
    warehouse.overwrite(
        "ids", create_local_df(spark, zip([1, 1, 2, 2, None]), "id int")
    )
    warehouse.upsert(
        "ids",
        create_local_df(spark, [(1, deleted), (3, False)], "id int, deleted boolean"),
        ["id"],
    )
    assert set(collect_sorted_rows(warehouse.key_values("ids", "id"))) == set(
        collect_sorted_rows(warehouse.read("ids"))
    )
