"""Score history and point-in-time reports built from the correction feed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.operators.columns import union_all
from wardbook.operators.dedupe import keep_last
from wardbook.operators.ordering import MAX, MIN, OrderedGroups
from wardbook.plans.star import StarSource, open_star
from wardbook.registry import job
from wardbook.schema import FACTS
from wardbook.sources.revisions import read_feed, revision_order, get_valid_revisions
from wardbook.storage.scratch import materialize


def build_score_versions(revisions: DataFrame) -> DataFrame:
    """Build each score's SCD Type 2 history, from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).

    A revision that repeats the previous value creates no version, and a withdrawal only closes the current one.
    """
    timeline = revisions.select(
        *FACTS.key, "revised_at", "revision_id", "value", "withdrawn"
    )
    deduplicated = keep_last(timeline, [*FACTS.key, "revised_at"], "revision_id")
    is_unchanged = F.expr(
        "previous.withdrawn <=> withdrawn AND previous.value <=> value"
    )
    changes = (
        OrderedGroups.of(deduplicated, FACTS.key, ["revised_at"])
        .before("previous", MAX, F.struct("revised_at", "withdrawn", "value"))
        .where(~is_unchanged)
        .after("valid_to", MIN, F.col("revised_at"))
    )
    valid_from = F.col("revised_at").alias("valid_from")
    return changes.rows.where("NOT withdrawn").select(
        *FACTS.key, valid_from, "valid_to", "value", "revision_id"
    )


def _with_validity_intervals(
    base_values: DataFrame, revised_values: DataFrame
) -> DataFrame:
    """Union base and month-end values with their validity intervals, ``[since, until)``. Null means unbounded."""
    # Each key has at most one row per calendar month here, regardless of how often it was revised.
    until = F.lead("since").over(Window.partitionBy(*FACTS.key).orderBy("since"))
    first_revisions = materialize(
        revised_values.groupBy(*FACTS.key).agg(F.min("since").alias("until"))
    )
    return union_all(
        [
            revised_values.withColumn("until", until),
            base_values.join(first_revisions, list(FACTS.key), "left"),
        ]
    )


@job
def month_end_score_means(
    spark: SparkSession, data_dir: str, *, source: StarSource | None = None
) -> DataFrame:
    """Compute each measure's national mean as of the end of every month with revisions.

    Values are pre-aggregated by measure and validity interval. Only those aggregates are exploded by
    month, so the facts are scanned once regardless of the number of months.
    The feed comes from ``data_dir``, and the unrevised facts from ``source`` if it is given.
    """
    star = open_star(spark, source or data_dir)
    revisions = get_valid_revisions(read_feed(spark, data_dir))
    month = F.trunc(F.col("revised_at").cast("date"), "month").alias("since")
    # A withdrawal has a null value, which excludes the withdrawn fact from the mean.
    month_end_values = revisions.groupBy(*FACTS.key, month).agg(
        F.max_by("value", revision_order()).alias("value")
    )
    hospitals = star.hospital_ids.select(
        "facility_id", F.lit(True).alias("is_hospital")
    )
    monthly_revisions = materialize(
        month_end_values.join(hospitals, "facility_id", "left")
    )
    interval_totals = (
        _with_validity_intervals(star.values(), monthly_revisions.where("is_hospital"))
        .where("value IS NOT NULL")
        .groupBy("measure_id", "since", "until")
        .agg(F.count("*").alias("values"), F.sum("value").alias("total"))
    )

    revision_months = monthly_revisions.agg(F.collect_set("since")).scalar()
    return (
        interval_totals.withColumn("calendar", revision_months)
        .withColumn("month_start", F.explode("calendar"))
        .where(
            "(since IS NULL OR since <= month_start) AND (until IS NULL OR month_start < until)"
        )
        .groupBy("month_start", "measure_id")
        .agg(
            F.sum("values").alias("reported"),
            F.sum(
                F.when(F.col("since").isNotNull(), F.col("values")).otherwise(0)
            ).alias("revised"),
            (F.sum("total") / F.sum("values")).alias("mean_value"),
        )
    )
