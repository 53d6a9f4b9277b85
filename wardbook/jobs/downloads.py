"""Jobs to validate, stage and merge batches of downloaded CSV files. Invalid files never fail a run."""

from pyspark.sql import DataFrame, SparkSession

from wardbook.jobs.contacts import get_contact_changes, merge_contacts
from wardbook.jobs.merging import (
    DOWNLOAD,
    change_id_for_origin,
    merge_feeds,
    quarantine_downloads,
)
from wardbook.jobs.publishing import (
    add_to_quarantine,
    ensure_warehouse_loaded,
    invalidate_exports,
)
from wardbook.registry import job
from wardbook.schema import FACTS, HOSPITALS
from wardbook.session import run_concurrently
from wardbook.sources.downloads import FACT_COLUMNS_WITH_LINEAGE, Downloads
from wardbook.storage.scratch import materialize
from wardbook.storage.warehouse import Warehouse


@job
def validate_extract_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine files that cannot be loaded and return each file's status, column count and record count.

    The status is the first match among ``unknown_topic``, ``empty``, ``malformed`` (invalid quoting, an
    overlong record or a duplicate header name), ``missing_column`` and ``ok``. The result is written to
    ``staged_files``.
    """
    downloads = Downloads.in_folder(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    statuses = warehouse.overwrite("staged_files", downloads.statuses)
    rejected = statuses.where("status != 'ok'").select("file_id", "status")
    add_to_quarantine(
        warehouse,
        "files",
        downloads.files.join(materialize(rejected), "file_id"),
        ["file_id"],
    )
    warehouse.publish()
    return statuses


@job
def ingest_extract_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a batch to ``staged_facts`` with file and record lineage, and quarantine rejected files and records."""
    downloads = Downloads.in_folder(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    facts = downloads.facts.select(*FACT_COLUMNS_WITH_LINEAGE)
    staged, _ = run_concurrently(
        spark,
        lambda: warehouse.overwrite("staged_facts", facts),
        lambda: quarantine_downloads(warehouse, downloads),
    )
    warehouse.publish()
    return staged


@job
def refresh_facts_from_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert a batch into the fact table and return all facts with their ``source_file_id``.

    The latest file takes precedence, even with a null value, unless a later revision has been merged. New
    hospitals and measures are inserted to preserve referential integrity, and contact details are updated. An
    empty warehouse is first loaded from the extracts in ``data_dir``.
    """
    facts = merge_feeds(
        ensure_warehouse_loaded(spark, data_dir, out_dir),
        Downloads.in_folder(spark, data_dir),
        None,
    )
    return facts.select(
        *FACTS.columns, change_id_for_origin(DOWNLOAD).alias("source_file_id")
    )


@job
def refresh_hospitals_from_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert a batch's contact details into the hospitals table. Missing values never overwrite existing ones.

    Each field independently takes its latest downloaded value. Returns all hospitals' details with their
    ``change_kind`` since the load. A warehouse without hospitals is first loaded from the extracts in ``data_dir``.
    """
    warehouse = ensure_warehouse_loaded(spark, data_dir, out_dir, [HOSPITALS])
    merge_contacts(warehouse, Downloads.in_folder(spark, data_dir))
    invalidate_exports(warehouse)
    warehouse.publish()
    return get_contact_changes(warehouse)
