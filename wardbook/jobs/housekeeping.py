"""Warehouse maintenance jobs: list tables, find unused folders and compact tables."""

from pyspark.sql import DataFrame, SparkSession

from wardbook.jobs.publishing import measure_by_measure
from wardbook.operators.columns import create_local_df
from wardbook.registry import job
from wardbook.schema import FACTS
from wardbook.storage.warehouse import Warehouse


@job
def list_tables(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """List the tables in the latest release, with the folder of each partition and change layer."""
    warehouse = Warehouse(spark, warehouse_dir)
    parts = [
        (name, *part)
        for name in warehouse.names
        for part in warehouse.folders(name).items()
    ]
    return create_local_df(
        spark, parts, "table_name string, part string, folder string"
    )


@job
def list_unused_folders(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """List table folders left by earlier releases and failed jobs. They are safe to delete when no job is running."""
    folders = Warehouse(spark, warehouse_dir).unused_folders()
    return create_local_df(spark, [(folder,) for folder in folders], "folder string")


@job
def compact_tables(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Compact each table's change layers into its base files and return the ``list_tables`` result.

    Table contents are unchanged. Run this when accumulated merges slow down reports.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    for name in warehouse.names:
        warehouse.fold(
            name, measure_by_measure if name == FACTS.name else lambda df: df
        )
    warehouse.publish()
    return list_tables(spark, warehouse_dir)
