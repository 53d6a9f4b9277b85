"""Streaming ingestion of CSV downloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.registry import job
from wardbook.sources.downloads import (
    DOWNLOADS_SCHEMA,
    DOWNLOADS_TABLE,
    FACT_COLUMNS_WITH_LINEAGE,
    Downloads,
)
from wardbook.storage.warehouse import Warehouse
from wardbook.streaming.runner import (
    Pace,
    append_batch,
    read_parquet_stream,
    run_stream,
)

FILE_FACTS_TABLE = "streamed/file_facts"
FILE_LEDGER_TABLE = "streamed/file_ledger"
REJECTED_FILES_TABLE = "quarantine/streamed_files"


@job
def stream_extract_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = Pace()
) -> DataFrame:
    """Append each new file's facts exactly once, quarantine invalid files, and return the ledger of all files."""
    warehouse = Warehouse(spark, out_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        downloads = Downloads(batch_df)
        rejected_df = append_batch(
            warehouse, REJECTED_FILES_TABLE, downloads.rejected_files, batch_id
        )
        facts_df = append_batch(
            warehouse,
            FILE_FACTS_TABLE,
            downloads.facts.select(*FACT_COLUMNS_WITH_LINEAGE),
            batch_id,
        )
        counts_df = facts_df.groupBy("file_id").agg(
            F.count("*").alias("facts"),
            F.count_if(F.col("value").isNull()).alias("null_values"),
            F.count_distinct("facility_id").alias("facilities"),
        )
        statuses_df = batch_df.select("file_id").join(
            rejected_df.select("file_id", "status"), "file_id", "left"
        )
        append_batch(
            warehouse,
            FILE_LEDGER_TABLE,
            statuses_df.fillna("ok").join(counts_df, "file_id", "left").fillna(0),
            batch_id,
        )

    stream_df = read_parquet_stream(
        spark, data_dir, DOWNLOADS_TABLE, DOWNLOADS_SCHEMA, pace
    )
    run_stream(
        warehouse,
        "extract_files",
        stream_df.dropDuplicates(["file_id"]),
        process_batch,
        pace,
    )
    return warehouse.read(FILE_LEDGER_TABLE)
