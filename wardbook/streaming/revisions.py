"""Streaming jobs over the revision feed.

None of these jobs sets a watermark, because revisions must be applied and duplicates detected no matter
how late they arrive. Their state therefore grows by one small entry per revision and is kept off-heap
in the RocksDB state store.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.arithmetic import percent
from wardbook.measures import AMI_MORTALITY, HEADLINE_IDS
from wardbook.operators.columns import union_all
from wardbook.operators.dedupe import deduplicate_within_batches
from wardbook.operators.joins import lookup_join
from wardbook.operators.league import rank_group_totals
from wardbook.operators.sums import combine_addends, decompose_addends, compute_totals
from wardbook.plans.star import StarSource, open_star
from wardbook.registry import job
from wardbook.reports.distributions import with_upper_quartile_cutoff
from wardbook.reports.standard import format_state_ranking
from wardbook.schema import FACTS
from wardbook.sources.revisions import (
    REVISIONS_SCHEMA,
    REVISIONS_TABLE,
    revision_order,
    get_rejected_revisions,
    get_valid_revisions,
)
from wardbook.storage.warehouse import DELETED, Warehouse
from wardbook.streaming.runner import (
    Pace,
    append_batch,
    read_parquet_stream,
    run_stream,
)

CLEAN_REVISIONS_TABLE = "streamed/revisions"
REJECTED_REVISIONS_TABLE = "quarantine/streamed_revisions"
LATEST_SCORES_TABLE = "streamed/latest_scores"
DAILY_COMPLETENESS_TABLE = "streamed/daily_completeness"
HOSPITAL_RATES_TABLE = "streamed/hospital_rates"
STATE_SUMS_TABLE = "streamed/state_sums"
STATE_RANKING_TABLE = "streamed/state_ranking"
WATCHED_SCORES_TABLE = "streamed/watched_scores"
ALERTS_TABLE = "streamed/alerts"


def _read_revision_stream(spark: SparkSession, data_dir: str, pace: Pace) -> DataFrame:
    return read_parquet_stream(spark, data_dir, REVISIONS_TABLE, REVISIONS_SCHEMA, pace)


def _deduplicate_revisions(revisions_df: DataFrame) -> DataFrame:
    return deduplicate_within_batches(revisions_df, "revision_id").dropDuplicates(
        ["revision_id"]
    )


@job
def stream_clean_revisions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Deduplicate revisions, clean and append the valid ones, and quarantine the rest with a rejection reason."""
    warehouse = Warehouse(spark, out_dir)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(
            warehouse, CLEAN_REVISIONS_TABLE, get_valid_revisions(batch_df), batch_id
        )
        append_batch(
            warehouse,
            REJECTED_REVISIONS_TABLE,
            get_rejected_revisions(batch_df),
            batch_id,
        )

    run_stream(
        warehouse,
        "clean_revisions",
        _deduplicate_revisions(_read_revision_stream(spark, data_dir, pace)),
        write_batch,
        pace,
    )
    return warehouse.read(CLEAN_REVISIONS_TABLE)


@job
def stream_latest_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert the latest value and revision count for each revised score.

    A withdrawn score is deleted from the table but retained in the streaming state, so a late-arriving
    older revision cannot reinsert it.
    """
    warehouse = Warehouse(spark, out_dir)
    latest_revision = F.max_by(
        F.struct("value", "revision_id", "revised_at", "withdrawn"), revision_order()
    )
    latest_scores_df = (
        _deduplicate_revisions(
            get_valid_revisions(_read_revision_stream(spark, data_dir, pace))
        )
        .groupBy(*FACTS.key)
        .agg(latest_revision.alias("deciding"), F.count("*").alias("revisions"))
        .select(*FACTS.key, "deciding.*", "revisions")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.upsert(
            LATEST_SCORES_TABLE,
            batch_df.withColumnRenamed("withdrawn", DELETED),
            FACTS.key,
        )

    run_stream(warehouse, "latest_scores", latest_scores_df, write_batch, pace)
    return warehouse.read(LATEST_SCORES_TABLE)


@job
def stream_daily_completeness(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain counts of reported values, missing values and withdrawals by revision date and topic."""
    warehouse = Warehouse(spark, out_dir)
    daily_counts_df = (
        _deduplicate_revisions(
            get_valid_revisions(_read_revision_stream(spark, data_dir, pace))
        )
        .groupBy(F.col("revised_at").cast("date").alias("revised_day"), "topic")
        .agg(
            F.count("*").alias("revisions"),
            F.count_if("withdrawn").alias("withdrawals"),
            F.count("value").alias("reported"),
        )
        .withColumn(
            "missing", F.col("revisions") - F.col("withdrawals") - F.col("reported")
        )
        .withColumn(
            "pct_missing",
            percent(F.col("missing"), F.col("reported") + F.col("missing")),
        )
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.upsert(DAILY_COMPLETENESS_TABLE, batch_df, ["revised_day", "topic"])

    run_stream(warehouse, "daily_completeness", daily_counts_df, write_batch, pace)
    return warehouse.read(DAILY_COMPLETENESS_TABLE)


@job
def stream_state_mortality(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    source: StarSource | None = None,
    measure: str = AMI_MORTALITY,
    min_hospitals: int = 5,
    pace: Pace = Pace(),
) -> DataFrame:
    """Incrementally update the ranking of states by heart attack mortality rate as revisions arrive.

    The first run loads hospitals and their rates from ``source``, which defaults to ``data_dir``. Each batch
    then upserts only the changed rates and applies the deltas to each state's exact sum.
    """
    warehouse = Warehouse(spark, out_dir)
    if HOSPITAL_RATES_TABLE not in warehouse:
        star = open_star(spark, source or data_dir)
        initial_rates_df = star.hospitals_with({"value": measure}, how="left").select(
            "facility_id", "state", "value"
        )
        rates_df = warehouse.overwrite(HOSPITAL_RATES_TABLE, initial_rates_df)
        warehouse.overwrite(
            STATE_SUMS_TABLE,
            combine_addends(decompose_addends(rates_df, ["state"], "value"), ["state"]),
        )

    # Duplicates do not affect the latest value, so no deduplication is needed. A withdrawal sets it to null.
    revisions_df = get_valid_revisions(
        _read_revision_stream(spark, data_dir, pace)
    ).where(F.col("measure_id") == measure)
    latest_rates_df = revisions_df.groupBy("facility_id").agg(
        F.max_by("value", revision_order()).alias("value")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        joined_df = (
            warehouse.read(HOSPITAL_RATES_TABLE)
            .withColumnRenamed("value", "earlier")
            .join(batch_df, "facility_id")
        )
        changed_df = warehouse.upsert(
            HOSPITAL_RATES_TABLE,
            joined_df.where("NOT value <=> earlier"),
            ["facility_id"],
        )
        addend_dfs = [
            warehouse.read(STATE_SUMS_TABLE),
            decompose_addends(changed_df, ["state"], "value"),
            decompose_addends(changed_df, ["state"], "earlier", -1),
        ]
        state_totals_df = compute_totals(
            warehouse.overwrite(
                STATE_SUMS_TABLE, combine_addends(union_all(addend_dfs), ["state"])
            ),
            ["state"],
        )
        warehouse.overwrite(
            STATE_RANKING_TABLE,
            format_state_ranking(
                rank_group_totals(state_totals_df, [], "state", min_hospitals)
            ),
        )

    run_stream(warehouse, "state_mortality", latest_rates_df, write_batch, pace)
    return warehouse.read(STATE_RANKING_TABLE).orderBy(
        "worst_to_best_rank", F.asc_nulls_last("state")
    )


@job
def stream_worst_quartile_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    source: StarSource | None = None,
    measures: Collection[str] = HEADLINE_IDS,
    pace: Pace = Pace(),
) -> DataFrame:
    """Append an alert for each revision that would move a hospital into the published worst quartile.

    The first run snapshots the published values and quartile cutoffs from ``source``, which defaults to ``data_dir``.
    """
    warehouse = Warehouse(spark, out_dir)
    if WATCHED_SCORES_TABLE not in warehouse:
        published_df = with_upper_quartile_cutoff(
            open_star(spark, source or data_dir).values(measures)
        )
        below_cutoff_df = published_df.where("value < cut_value").withColumnRenamed(
            "value", "published_value"
        )
        warehouse.overwrite(WATCHED_SCORES_TABLE, below_cutoff_df)
    revisions_df = get_valid_revisions(
        _read_revision_stream(spark, data_dir, pace)
    ).withColumnRenamed("value", "new_value")
    candidates_df = revisions_df.where(
        F.col("measure_id").isin(list(measures)) & F.col("new_value").isNotNull()
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        worst_quartile_df = lookup_join(
            batch_df, warehouse.read(WATCHED_SCORES_TABLE), FACTS.key
        ).where("new_value >= cut_value")
        alerts_df = worst_quartile_df.select(
            "revision_id",
            *FACTS.key,
            "published_value",
            "new_value",
            "cut_value",
            "revised_at",
        )
        append_batch(warehouse, ALERTS_TABLE, alerts_df, batch_id)

    run_stream(
        warehouse,
        "worst_quartile_alerts",
        _deduplicate_revisions(candidates_df),
        write_batch,
        pace,
    )
    return warehouse.read(ALERTS_TABLE)
