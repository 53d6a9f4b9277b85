"""Locate and read input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wardbook.sources.csv_files import read_csv_text
from wardbook.storage import files


def parquet_path(data_dir: str, table: str) -> str:
    return files.join(data_dir, f"{table}.parquet")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<table>.parquet`` if it exists, otherwise ``<table>.csv``. Either may be a file or a directory."""
    parquet_location = parquet_path(data_dir, table)
    csv_location = files.join(data_dir, f"{table}.csv")
    if files.exists(spark, parquet_location):
        return spark.read.parquet(parquet_location)
    if files.exists(spark, csv_location):
        return read_csv_text(spark, csv_location)
    raise FileNotFoundError(f"Found neither {parquet_location} nor {csv_location}.")
