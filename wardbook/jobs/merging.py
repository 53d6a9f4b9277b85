"""Incrementally merge downloads and revisions into the star schema using a shared precedence order.

Each updated or deleted fact is stored with the change that produced it. A new change applies only if it takes
precedence over the stored one, so merges are idempotent and independent of feed order and batching.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.jobs.contacts import merge_contacts
from wardbook.jobs.publishing import (
    add_to_quarantine,
    check_changed,
    insert_missing_rows,
    ensure_warehouse_loaded,
    invalidate_exports,
)
from wardbook.operators.columns import create_empty_df, union_all
from wardbook.operators.constraints import find_orphan_values
from wardbook.operators.dedupe import keep_first, latest_first_order
from wardbook.operators.joins import lookup_join
from wardbook.plans.star import PublishedStarSchema, extract_topic
from wardbook.registry import job
from wardbook.schema import FACTS, MEASURES
from wardbook.session import run_concurrently
from wardbook.sources.downloads import DOWNLOADS_TABLE, Downloads
from wardbook.sources.layouts import CURRENT_YEAR, MEASURE_SOURCES
from wardbook.sources.revisions import (
    REVISIONS_TABLE,
    read_feed,
    get_revisions_for_facilities,
    get_rejected_revisions,
    get_valid_revisions,
)
from wardbook.sources.tables import parquet_path
from wardbook.storage import files
from wardbook.storage.scratch import materialize
from wardbook.storage.warehouse import DELETED, Warehouse

LOAD = "load"
DOWNLOAD = "download"
REVISION = "revision"

_REJECTED_REVISIONS = "quarantine/revisions"
_UNKNOWN_FACILITY = "unknown_facility"
_CHANGES_SCHEMA = (
    f"{FACTS.ddl}, origin string, origin_id bigint, changed_at timestamp_ntz, "
    f"record_no bigint, header_name string, measure_name string, {DELETED} boolean"
)


@job
def merge_downloads_and_revisions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge whichever feeds exist in ``data_dir`` and return all facts with their lineage.

    If a download and a revision change the same fact, the later one wins, and ties go to the revision. ``origin`` is
    ``load``, ``download`` or ``revision``. An empty warehouse is first loaded from the extracts in ``data_dir``.
    """
    has_downloads, has_revisions = (
        files.exists(spark, parquet_path(data_dir, table))
        for table in (DOWNLOADS_TABLE, REVISIONS_TABLE)
    )
    if not has_downloads and not has_revisions:
        raise FileNotFoundError(
            f"{data_dir} holds neither {DOWNLOADS_TABLE} nor {REVISIONS_TABLE}."
        )
    return merge_feeds(
        ensure_warehouse_loaded(spark, data_dir, out_dir),
        Downloads.in_folder(spark, data_dir) if has_downloads else None,
        read_feed(spark, data_dir) if has_revisions else None,
    )


def merge_feeds(
    warehouse: Warehouse, downloads: Downloads | None, revision_feed: DataFrame | None
) -> DataFrame:
    """Merge the feeds, validate the changed rows and publish.

    Returns the 2011 and 2026 facts with ``origin``, ``origin_id`` and ``changed_at``. Feeds never modify the archive.
    """
    spark = warehouse.spark
    change_dfs = [create_empty_df(spark, _CHANGES_SCHEMA)]
    if downloads:
        run_concurrently(
            spark,
            lambda: merge_contacts(warehouse, downloads),
            lambda: quarantine_downloads(warehouse, downloads),
        )
        change_dfs.append(_get_download_changes(downloads))
    change_dfs += _prepare_revision_changes(warehouse, revision_feed)

    upserted_facts = _apply_changes(warehouse, union_all(change_dfs)).where(
        ~F.col(DELETED)
    )
    unmatched_facts = lookup_join(
        upserted_facts, warehouse.read(MEASURES.name), MEASURES.key, "left_anti"
    )
    new_measures = keep_first(unmatched_facts, MEASURES.key, ["origin", _precedence()])
    insert_missing_rows(
        warehouse,
        MEASURES,
        new_measures.withColumn("topic", extract_topic(F.col("measure_id"))),
    )
    check_changed(warehouse, FACTS, upserted_facts)
    invalidate_exports(warehouse)
    warehouse.publish()

    facts_with_lineage = warehouse.read(
        FACTS.name, [layout.topic for layout in MEASURE_SOURCES], traced=True
    )
    facts = union_all(
        [create_empty_df(spark, _CHANGES_SCHEMA), facts_with_lineage]
    ).fillna(LOAD, "origin")
    return facts.select(*FACTS.columns, "origin", "origin_id", "changed_at")


def change_id_for_origin(origin: str) -> Column:
    """Return ``origin_id`` for facts written by ``origin``, and null otherwise."""
    return F.when(F.col("origin") == origin, F.col("origin_id"))


def quarantine_downloads(warehouse: Warehouse, downloads: Downloads) -> None:
    """Quarantine files that cannot be loaded, and records in valid files that are missing an id or a code."""
    run_concurrently(
        warehouse.spark,
        lambda: add_to_quarantine(
            warehouse, "files", downloads.rejected_files, ["file_id"]
        ),
        lambda: add_to_quarantine(
            warehouse, "records", downloads.rejected_records, ["file_id", "record_no"]
        ),
    )


def _precedence() -> Column:
    """Return the sort key (lowest wins): latest time, revisions first, highest id, then record number and header."""
    age, inverted_id = latest_first_order("changed_at", "origin_id")
    return F.struct(
        age, F.col("origin") != REVISION, inverted_id, "record_no", "header_name"
    )


def _get_download_changes(downloads: Downloads) -> DataFrame:
    facts = downloads.facts.drop("topic").withColumnsRenamed(
        {"file_id": "origin_id", "received_at": "changed_at"}
    )
    return facts.withColumns({"origin": F.lit(DOWNLOAD), DELETED: F.lit(False)})


def _prepare_revision_changes(
    warehouse: Warehouse, revision_feed: DataFrame | None
) -> list[DataFrame]:
    """Return any changes from ``revision_feed`` and from quarantined revisions whose hospital now exists.

    Quarantines revisions that are invalid or reference an unknown hospital, and releases those that now match one.
    """
    hospitals = PublishedStarSchema(warehouse).hospital_ids
    batches = [] if revision_feed is None else [revision_feed]
    if _REJECTED_REVISIONS in warehouse:
        pending = (
            warehouse.read(_REJECTED_REVISIONS)
            .where(F.col("reason") == _UNKNOWN_FACILITY)
            .drop("reason")
        )
        released = get_revisions_for_facilities(pending, hospitals).withColumns(
            {"reason": F.lit(_UNKNOWN_FACILITY), DELETED: F.lit(True)}
        )
        batches.append(
            warehouse.upsert(_REJECTED_REVISIONS, released, ["revision_id"]).select(
                pending.columns
            )
        )
    if not batches:
        return []

    revisions = union_all(batches)
    orphan_ids = materialize(
        find_orphan_values(get_valid_revisions(revisions), hospitals, "facility_id")
    )
    unmatched = get_revisions_for_facilities(revisions, orphan_ids).withColumn(
        "reason", F.lit(_UNKNOWN_FACILITY)
    )
    rejected = get_rejected_revisions(revisions).unionByName(unmatched).distinct()
    add_to_quarantine(warehouse, "revisions", rejected, ["revision_id"])
    accepted = lookup_join(
        get_valid_revisions(revisions), orphan_ids, ["facility_id"], "left_anti"
    )
    return [
        accepted.select(
            *FACTS.key,
            F.lit(CURRENT_YEAR).alias("file_year"),
            "value",
            F.lit(REVISION).alias("origin"),
            F.col("revision_id").alias("origin_id"),
            F.col("revised_at").alias("changed_at"),
            F.substring_index("measure_id", "__", -1).alias("measure_name"),
            F.col("withdrawn").alias(DELETED),
        )
    ]


def _apply_changes(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Upsert and return the highest-precedence change for each key, if it supersedes the stored change."""
    key = list(FACTS.key)
    stored_changes = warehouse.changes(FACTS.name)
    latest_changes = keep_first(changes, key, [_precedence()])
    if stored_changes is not None:
        latest_changes = materialize(latest_changes)
        existing = stored_changes.join(latest_changes, key, "left_semi").select(
            *key, _precedence().alias("rival")
        )
        should_apply = F.col("rival").isNull() | (_precedence() < F.col("rival"))
        latest_changes = (
            latest_changes.join(existing, key, "left").where(should_apply).drop("rival")
        )
    return warehouse.upsert(
        FACTS.name, latest_changes, key, extract_topic(F.col("measure_id"))
    )
