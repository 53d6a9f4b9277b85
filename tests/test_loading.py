"""Tests for warehouse state after load jobs, including rejected loads, interrupted loads and reruns."""

import json
from pathlib import Path

import pyarrow.csv
import pyarrow.parquet
import pytest

from tests.comparing import collect_sorted_rows
from tests.samples import make_score_row
from wardbook.jobs.publishing import ensure_warehouse_loaded
from wardbook.jobs.resume import LoadStopped, load_facts_by_source
from wardbook.schema import FACTS, HOSPITALS, MEASURES
from wardbook.storage.warehouse import Warehouse


def read_stored_facts(spark, out_dir: str) -> list[tuple]:
    return collect_sorted_rows(
        Warehouse(spark, out_dir).read(FACTS.name), "facility_id", "measure_id", "value"
    )


@pytest.mark.parametrize("build", [load_facts_by_source])
def test_stale_tables_are_replaced_in_same_release(spark, tables, out_dir, build):
    ensure_warehouse_loaded(
        spark,
        tables(infections_2026=[make_score_row("1", "A", 1)]),
        out_dir,
        [HOSPITALS, FACTS],
    )
    build(spark, tables(infections_2026=[make_score_row("2", "A", 2)]), out_dir)
    warehouse = Warehouse(spark, out_dir)
    assert (
        read_stored_facts(spark, out_dir) == [("000002", "HAIS__A", 2.0)]
        and MEASURES.name not in warehouse
    )
    assert collect_sorted_rows(warehouse.read(HOSPITALS.name), "facility_id") == [
        ("000002",)
    ]


def test_interrupted_load_is_not_resumed_with_different_input(spark, tables, out_dir):
    with pytest.raises(LoadStopped):
        first_input_dir = tables(complications_2026=[make_score_row("1", "A", 1)])
        load_facts_by_source(
            spark,
            first_input_dir,
            out_dir,
            stop_requested=lambda topic: topic == "HAIs",
        )
    load_facts_by_source(
        spark, tables(infections_2026=[make_score_row("2", "B", 2)]), out_dir
    )
    assert read_stored_facts(spark, out_dir) == [("000002", "HAIS__B", 2.0)]
