"""Helpers for comparing a Spark result with its SQL definition or with another Spark result."""

import uuid
from collections.abc import Callable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wardbook.definitions import sql_definition


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def run_sql_definition(name: str, data_dir: str) -> pa.Table:
    return run_sql(sql_definition(name), data_dir)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats get a tolerance for summation order."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in exact_cols + float_cols])
        for table in (actual, expected)
    )
    for name in exact_cols:
        pairs = zip(actual[name].to_pylist(), expected[name].to_pylist(), strict=True)
        assert [pair for pair in pairs if pair[0] != pair[1]][:5] == [], name
    for name in float_cols:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        np.testing.assert_allclose(
            actual[name].to_numpy(), expected[name].to_numpy(), 1e-9, 1e-9, err_msg=name
        )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the number of shuffle records written by its Spark jobs."""
    return sum(
        stage.shuffleWriteRecords() for stage in _get_action_stages(spark, action)
    )


def count_scanned_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the number of input records read by its Spark jobs."""
    return sum(stage.inputRecords() for stage in _get_action_stages(spark, action))


def _get_action_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    context = spark.sparkContext._jsc.sc()
    tag = uuid.uuid4().hex
    context.addJobTag(tag)
    try:
        action()
    finally:
        context.removeJobTag(tag)
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        context.statusTracker().getJobIdsForTag(tag),
    )
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if context.statusTracker().getStageInfo(stage_id).nonEmpty()
    }
    assert stage_ids
    return [context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]


def get_warehouse_size_bytes(warehouse_dir: str) -> int:
    """Return the total size of all Parquet files in a warehouse, including those of old table versions."""
    return sum(path.stat().st_size for path in Path(warehouse_dir).rglob("*.parquet"))
