"""Read and validate the score revision feed. Batch and streaming jobs share these transformations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.cells import number, padded_id, present, slug
from wardbook.functions.labels import look_up
from wardbook.operators.columns import prevent_pushdown
from wardbook.operators.joins import lookup_join
from wardbook.sources.layouts import SCORED_TOPICS
from wardbook.sources.tables import parquet_path

REVISIONS_TABLE = "score_revisions"
REVISIONS_SCHEMA = (
    "revision_id bigint, facility_id string, topic string, measure_id string, score string, "
    "withdrawn boolean, revised_at timestamp_ntz, received_at timestamp_ntz"
)


def _with_rejection_reason(feed_df: DataFrame) -> DataFrame:
    """Add ``clean_id``, ``clean_measure_id`` and a rejection ``reason`` that is null for valid records."""
    prefix = look_up(
        F.col("topic"),
        {layout.topic: layout.measure_prefix for layout in SCORED_TOPICS},
    )
    keys = F.struct(
        padded_id("raw_id").alias("clean_id"), slug("raw_code").alias("code_slug")
    )
    reason = (
        F.when(F.col("clean_id").isNull(), "no_id")
        .when(F.col("code_slug").isNull(), "no_code")
        .when(F.col("revised_at").isNull(), "no_revised_at")
        .when(prefix.isNull(), "unknown_topic")
    )
    return (
        feed_df.withColumns(
            {"raw_id": present("facility_id"), "raw_code": present("measure_id")}
        )
        .withColumn("keys", prevent_pushdown(keys))
        .select("*", "keys.*")
        .withColumns(
            {"clean_measure_id": F.concat(prefix, "code_slug"), "reason": reason}
        )
    )


def revision_order() -> Column:
    """Return the sort key for a score's revisions: event time, then revision ID. Arrival time is ignored."""
    return F.struct("revised_at", "revision_id")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(REVISIONS_SCHEMA).parquet(
        parquet_path(data_dir, REVISIONS_TABLE)
    )


def get_valid_revisions(feed_df: DataFrame) -> DataFrame:
    """Return valid revisions with normalized keys and numeric values. Does not deduplicate."""
    is_withdrawn = F.coalesce("withdrawn", F.lit(False))
    return (
        _with_rejection_reason(feed_df)
        .where("reason IS NULL")
        .select(
            "revision_id",
            F.col("clean_id").alias("facility_id"),
            "topic",
            F.col("clean_measure_id").alias("measure_id"),
            F.when(~is_withdrawn, number("score")).alias("value"),
            is_withdrawn.alias("withdrawn"),
            "revised_at",
            "received_at",
        )
    )


def get_rejected_revisions(feed_df: DataFrame) -> DataFrame:
    """Return invalid revisions with their raw values and rejection ``reason``."""
    return (
        _with_rejection_reason(feed_df)
        .where("reason IS NOT NULL")
        .select(*feed_df.columns, "reason")
    )


def get_revisions_for_facilities(
    feed_df: DataFrame, facilities_df: DataFrame
) -> DataFrame:
    """Return valid revisions, with their raw values, for the facilities in a materialized table."""
    ids_df = facilities_df.selectExpr("facility_id AS clean_id")
    return lookup_join(
        _with_rejection_reason(feed_df).where("reason IS NULL"),
        ids_df,
        ["clean_id"],
        "left_semi",
    ).select(feed_df.columns)
