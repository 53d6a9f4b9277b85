"""Timeliness audit for the revision feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.operators.ordering import MAX, OrderedGroups
from wardbook.registry import job
from wardbook.schema import FACTS
from wardbook.sources.revisions import read_feed, revision_order, get_valid_revisions


@job
def late_revision_audit(
    spark: SparkSession, data_dir: str, *, late_after_hours: float = 24
) -> DataFrame:
    """Count revisions that arrived late, early or already superseded, by topic and arrival date."""
    revisions = (
        get_valid_revisions(read_feed(spark, data_dir))
        .drop("value", "withdrawn")
        .distinct()
    )
    # When arrival times tie, sort the newest revision last so it does not mark the others as outdated.
    ordered_revisions = OrderedGroups.of(
        revisions, FACTS.key, ["received_at", "revised_at", "revision_id"]
    )
    delay_seconds = (
        (F.col("received_at") - F.col("revised_at"))
        .cast("decimal(20, 6)")
        .cast("double")
    )
    return (
        ordered_revisions.before("newest_so_far", MAX, revision_order())
        .rows.groupBy("topic", F.col("received_at").cast("date").alias("received_day"))
        .agg(
            F.count("*").alias("revisions"),
            F.count_if(delay_seconds > late_after_hours * 3600).alias("late"),
            F.count_if(delay_seconds < 0).alias("early"),
            F.count_if(F.col("newest_so_far") > revision_order()).alias("outdated"),
            F.max(delay_seconds).alias("max_delay_seconds"),
        )
    )
