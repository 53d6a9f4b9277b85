"""Merge score corrections and withdrawals into the fact table."""

from pyspark.sql import DataFrame, SparkSession

from wardbook.jobs.merging import REVISION, change_id_for_origin, merge_feeds
from wardbook.jobs.publishing import ensure_warehouse_loaded
from wardbook.registry import job
from wardbook.schema import FACTS
from wardbook.sources.revisions import read_feed


@job
def upsert_score_revisions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the revision feed to the fact table and return all facts with their ``revision_id``.

    The latest change by event time wins: a late-arriving older revision neither overwrites a newer revision or
    download nor restores a withdrawn fact. Invalid revisions are quarantined. Revisions for unknown hospitals
    are quarantined until the hospital exists. New measures are added to the catalog with their code as the name.
    An empty warehouse is first loaded from ``data_dir``.
    """
    facts = merge_feeds(
        ensure_warehouse_loaded(spark, data_dir, out_dir),
        None,
        read_feed(spark, data_dir),
    )
    return facts.select(
        *FACTS.columns, change_id_for_origin(REVISION).alias("revision_id")
    )
