"""Audits for conflicting hospital attributes that are not visible in the reconciled dimension."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.cells import letters_and_digits
from wardbook.operators.reshape import melt
from wardbook.plans.hospitals import (
    CONTACT_SOURCES,
    select_best_contact_records,
    get_contact_rows,
    build_directory_records,
)
from wardbook.registry import job
from wardbook.sources.archive import Archive
from wardbook.sources.extracts import Extracts
from wardbook.sources.layouts import (
    COMPLICATIONS,
    DIRECTORY,
    INFECTIONS,
    TOPICS,
    Layout,
)

TRACKED_ATTRIBUTES = ("hospital_name", "address", "city", "state", "phone_number")


@job
def attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contact attributes with conflicting values in a hospital's 2026 rows, across or within topics."""
    rows = get_contact_rows(Extracts.in_folder(spark, data_dir).each(TOPICS))
    # Long-format topics repeat the attributes on every row, so aggregate before unpivoting each row into seven.
    records = rows.groupBy("facility_id", *CONTACT_SOURCES).agg(
        F.count("*").alias("rows"),
        F.bit_or(F.expr("shiftleft(1, source_no)")).alias("topics"),
    )
    attribute_cols = [(source, F.col(name)) for name, source in CONTACT_SOURCES.items()]
    value_counts = (
        melt(
            records,
            ["facility_id", "rows", "topics"],
            ["attribute_name", "value"],
            attribute_cols,
        )
        .where("value IS NOT NULL")
        .groupBy("facility_id", "attribute_name", "value")
        .agg(F.sum("rows").alias("rows"), F.bit_or("topics").alias("topics"))
    )
    # Two values occur in the same topic if and only if their topic bitmasks overlap.
    within_topic = F.sum(F.bit_count("topics")) > F.bit_count(F.bit_or("topics"))
    attributes = value_counts.groupBy("facility_id", "attribute_name").agg(
        F.count("*").alias("distinct_values"),
        F.min(F.struct(-F.col("rows"), "value"))["value"].alias("top_value"),
        F.max("rows").alias("top_rows"),
        within_topic.alias("within_topic"),
    )
    return attributes.where("distinct_values > 1")


@job
def hospital_attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes to hospital names, addresses and phone numbers since 2011, ignoring case and punctuation."""
    directory, *topics = Extracts.in_folder(spark, data_dir).each([DIRECTORY, *TOPICS])
    joined = (
        build_directory_records(directory)
        .alias("old")
        .join(select_best_contact_records(topics).alias("new"), "facility_id")
    )
    attribute_cols = [
        (name, F.col(f"old.{name}"), F.col(f"new.{name}"))
        for name in TRACKED_ATTRIBUTES
    ]
    attributes = melt(
        joined,
        ["facility_id"],
        ["attribute_name", "value_2011", "value_2026"],
        attribute_cols,
    )
    changed = attributes.where("value_2011 != value_2026")
    return changed.where(
        letters_and_digits("value_2011") != letters_and_digits("value_2026")
    )


@job
def archive_ownership_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hospitals whose normalized ownership differs between the two 2022 topic files."""

    def get_topic_value(layout: Layout, col_name: str) -> Column:
        return F.max(F.when(F.col("topic") == layout.topic, F.col(col_name)))

    return (
        Archive.in_folder(spark, data_dir)
        .records.groupBy("facility_id")
        .agg(
            get_topic_value(COMPLICATIONS, "hospital_name").alias("hospital_name"),
            get_topic_value(COMPLICATIONS, "hospital_ownership").alias(
                "deaths_ownership"
            ),
            get_topic_value(INFECTIONS, "hospital_ownership").alias(
                "infections_ownership"
            ),
        )
        .where("deaths_ownership != infections_ownership")
    )
