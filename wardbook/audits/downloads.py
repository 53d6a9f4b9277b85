"""Audits that compare downloads with each other and with the loaded data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.operators.joins import attach
from wardbook.operators.ordering import with_cumulative_counts, histogram
from wardbook.plans.star import StarSource, open_star
from wardbook.registry import job
from wardbook.schema import FACTS
from wardbook.sources.downloads import Downloads, fact_precedence, is_metric
from wardbook.sources.layouts import TOPICS
from wardbook.storage.scratch import materialize


@job
def extract_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: when each column was first and last seen in a topic's valid downloads.

    A high ``files_before`` indicates an added column, and a high ``files_since`` a dropped column.
    """
    files = materialize(
        Downloads.in_folder(spark, data_dir).sound_files.select(
            "topic", "received_at", "header"
        )
    )
    file_counts = with_cumulative_counts(
        histogram(files, ["topic"], "received_at"), ["topic"], "received_at"
    )
    return (
        attach(files, file_counts, ["topic", "received_at"])
        .withColumn("header_name", F.explode(F.array_remove("header", "")))
        .groupBy("topic", "header_name")
        .agg(
            is_metric(F.col("header_name")).alias("is_metric"),
            F.count("*").alias("files_with"),
            (F.max("group_size") - F.count("*")).alias("files_without"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
            F.min("below").alias("files_before"),
            F.min(F.col("group_size") - F.col("below") - F.col("frequency")).alias(
                "files_since"
            ),
        )
    )


@job
def preview_download_changes(
    spark: SparkSession, data_dir: str, *, source: StarSource | None = None
) -> DataFrame:
    """Compare a batch of downloaded facts with the loaded facts per measure, without merging them.

    A high ``blanked`` count or a large ``mean_shift`` suggests a corrupt or rescaled column. The batch is read
    from ``data_dir``, and the loaded facts from ``source`` if provided.
    """
    facts = Downloads.in_folder(spark, data_dir).facts
    incoming = facts.groupBy(*FACTS.key).agg(
        F.min_by("value", F.struct(*fact_precedence())).alias("offered")
    )
    joined = incoming.join(
        open_star(spark, source or data_dir).facts(TOPICS), list(FACTS.key), "left"
    )
    old_value = F.col("value")
    new_value = F.col("offered")
    key_exists = F.col("file_year").isNotNull()
    change_conditions = {
        "inserted": ~key_exists,
        "confirmed": key_exists & old_value.eqNullSafe(new_value),
        "changed": old_value != new_value,
        "filled": key_exists & old_value.isNull() & new_value.isNotNull(),
        "blanked": old_value.isNotNull() & new_value.isNull(),
    }
    counts = [
        F.count_if(condition).alias(name)
        for name, condition in change_conditions.items()
    ]
    return joined.groupBy("measure_id").agg(
        *counts, F.avg(new_value - old_value).alias("mean_shift")
    )
