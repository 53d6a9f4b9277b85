"""Merge contact details from downloaded records into the hospital dimension.

For every facility seen in a download, a ledger stores the originally ``loaded`` attributes and the latest
downloaded ``text`` of each, in a struct that starts with the record's precedence fields. The greatest struct
takes precedence, so the result does not depend on the order in which batches are merged.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.jobs.publishing import check_changed, ledger_name
from wardbook.operators.columns import prevent_pushdown
from wardbook.plans.star import PublishedStarSchema, has_era_flag
from wardbook.schema import CONTACT_COLUMNS, FLAG_COLUMNS, HOSPITALS
from wardbook.sources.downloads import Downloads
from wardbook.storage.scratch import materialize
from wardbook.storage.warehouse import Warehouse

_LEDGER = ledger_name(HOSPITALS, "downloads")


def merge_contacts(warehouse: Warehouse, downloads: Downloads) -> None:
    """Upsert hospitals that have new contact data in a download batch. Nulls never overwrite existing values."""
    incoming = materialize(_get_latest_contacts(downloads))
    existing = materialize(
        warehouse.read(HOSPITALS.name).join(incoming, "facility_id", "left_semi")
    )
    loaded_contacts = existing.where(has_era_flag()).select(
        "facility_id", F.struct(*CONTACT_COLUMNS).alias("loaded")
    )
    entries = incoming.join(loaded_contacts, "facility_id", "left")
    if _LEDGER in warehouse:
        entries = _get_ledger_updates(
            entries, warehouse.read(_LEDGER).join(incoming, "facility_id", "left_semi")
        )

    latest = warehouse.upsert(_LEDGER, entries, HOSPITALS.key).select(
        "facility_id", F.struct("*").alias("latest")
    )
    updates = {
        name: F.coalesce(f"latest.{name}.text", name) for name in CONTACT_COLUMNS
    } | {"in_2026_data": F.lit(1)}
    updated = (
        latest.join(existing, "facility_id", "left")
        .withColumns(updates)
        .fillna(0, list(FLAG_COLUMNS))
    )
    check_changed(
        warehouse,
        HOSPITALS,
        warehouse.upsert(HOSPITALS.name, HOSPITALS.conform(updated), HOSPITALS.key),
    )


def get_contact_changes(warehouse: Warehouse) -> DataFrame:
    """Return each hospital's contact details, with a ``change_kind`` relative to the originally loaded values."""
    entries = warehouse.read(_LEDGER).select(
        "facility_id", "loaded", F.lit(True).alias("downloaded")
    )
    is_unchanged = F.col("downloaded").isNull() | (
        F.col("loaded") == F.struct(*CONTACT_COLUMNS)
    )
    change_kind = (
        F.when(is_unchanged, "unchanged")
        .when(F.col("loaded").isNull(), "inserted")
        .otherwise("updated")
    )
    joined = PublishedStarSchema(warehouse).hospitals.join(
        entries, "facility_id", "left"
    )
    return joined.select(
        "facility_id", *CONTACT_COLUMNS, change_kind.alias("change_kind")
    )


def _get_latest_contacts(downloads: Downloads) -> DataFrame:
    precedence_cols = [
        "received_at",
        "file_id",
        (-F.col("record_no")).alias("earliness"),
    ]
    contact_structs = [
        F.when(
            F.col(name).isNotNull(),
            F.struct(*precedence_cols, F.col(name).alias("text")),
        ).alias(name)
        for name in CONTACT_COLUMNS
    ]
    candidates = downloads.records.select(
        prevent_pushdown(F.col("facility_id")).alias("facility_id"), *contact_structs
    )
    by_facility = candidates.where("facility_id IS NOT NULL").groupBy("facility_id")
    return by_facility.agg(*[F.max(name).alias(name) for name in CONTACT_COLUMNS])


def _get_ledger_updates(entries: DataFrame, ledger: DataFrame) -> DataFrame:
    """Merge incoming entries with the ledger and return only new or changed rows."""
    joined = entries.join(
        ledger.select("facility_id", F.struct(*entries.columns).alias("earlier")),
        "facility_id",
        "left",
    )
    merged_cols = {
        name: F.greatest(name, f"earlier.{name}") for name in CONTACT_COLUMNS
    }
    merged_cols["loaded"] = F.when(
        F.col("earlier").isNull(), F.col("loaded")
    ).otherwise(F.col("earlier.loaded"))
    return (
        joined.withColumns(merged_cols)
        .where(~F.struct(*entries.columns).eqNullSafe(F.col("earlier")))
        .drop("earlier")
    )
