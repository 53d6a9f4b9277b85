"""Jobs that load and backfill warehouse data from the 2022 archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.jobs.publishing import (
    validate_written_tables,
    insert_missing_rows,
    ledger_name,
    ensure_warehouse_loaded,
    invalidate_exports,
    write_dimension,
    write_facts,
)
from wardbook.plans.catalog import measures_of
from wardbook.plans.quarantine import rejected_archive_rows
from wardbook.plans.star import PublishedStarSchema
from wardbook.registry import job
from wardbook.schema import FACTS, FLAG_COLUMNS, HOSPITALS, MEASURES
from wardbook.session import run_concurrently
from wardbook.sources.archive import Archive
from wardbook.sources.layouts import ARCHIVE, DIRECTORY
from wardbook.storage.warehouse import Warehouse


@job
def load_archive_snapshot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite and return the stored 2022 facts, leaving the files for other years untouched.

    Invalid rows are quarantined. If the hospital and measure dimensions exist, entries found only in the
    archive are inserted. These hospitals have both year flags set to 0, so other jobs skip them.
    """
    archive = Archive.in_folder(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    facts, _ = run_concurrently(
        spark,
        lambda: write_facts(warehouse, ARCHIVE.topic, archive.facts),
        lambda: warehouse.overwrite(
            "quarantine/archive_rows", rejected_archive_rows(archive)
        ),
    )
    if HOSPITALS.name in warehouse:
        zero_flags = dict.fromkeys(FLAG_COLUMNS, F.lit(0))
        insert_missing_rows(
            warehouse,
            HOSPITALS,
            facts.select("facility_id").distinct().withColumns(zero_flags),
        )
    if MEASURES.name in warehouse:
        insert_missing_rows(warehouse, MEASURES, measures_of(archive.extract))
    validate_written_tables(warehouse, [FACTS], topics=[ARCHIVE.topic])
    invalidate_exports(warehouse)
    warehouse.publish()
    return facts


@job
def backfill_beds_and_location(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill bed counts, coordinates and missing ownership in the hospital dimension from the archive.

    The 2026 files no longer include these attributes. Returns them for every hospital, along with the source
    year of the ownership. If the warehouse has no hospitals, it is first loaded from the extracts in ``data_dir``.
    """
    warehouse = ensure_warehouse_loaded(spark, data_dir, out_dir, [HOSPITALS])
    ledger_table = ledger_name(HOSPITALS, "archive")
    hospitals = PublishedStarSchema(warehouse).hospitals
    original_ownership = F.col("hospital_ownership")
    if ledger_table in warehouse:
        # Do not treat ownership set by a previous backfill as the hospital's original value.
        previous_backfill = warehouse.read(ledger_table).select(
            "facility_id", "ownership_year"
        )
        hospitals = hospitals.join(previous_backfill, "facility_id", "left")
        original_ownership = F.when(
            ~F.col("ownership_year").eqNullSafe(ARCHIVE.year), original_ownership
        )

    archive_attributes = Archive.in_folder(spark, data_dir).attributes
    year = F.when(F.col("own").isNotNull(), DIRECTORY.year).when(
        F.col("hospital_ownership").isNotNull(), ARCHIVE.year
    )
    backfilled = warehouse.overwrite(
        ledger_table,
        hospitals.select("facility_id", original_ownership.alias("own"))
        .join(archive_attributes, "facility_id", "left")
        .withColumns(
            {
                "hospital_ownership": F.coalesce("own", "hospital_ownership"),
                "ownership_year": year,
            }
        )
        .drop("own"),
    )
    base_hospitals = warehouse.read(HOSPITALS.name).drop(*backfilled.columns[1:])
    write_dimension(
        warehouse, HOSPITALS, base_hospitals.join(backfilled, "facility_id", "left")
    )
    validate_written_tables(warehouse, [HOSPITALS])
    invalidate_exports(warehouse)
    warehouse.publish()
    return backfilled
