"""Search measures by name and validate the measure ids that reports reference."""

import re
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.measures import AMI_MORTALITY_2011, HEADLINE_IDS
from wardbook.operators.columns import create_local_df
from wardbook.operators.joins import lookup_join
from wardbook.operators.reshape import melt
from wardbook.plans.catalog import is_secondary_metric
from wardbook.plans.star import StarSource, open_star
from wardbook.registry import job
from wardbook.reports.standard import compare_ownerships
from wardbook.sources.layouts import COMPLICATIONS, get_layout
from wardbook.storage.scratch import materialize

# Name patterns that legacy reports used to select each mortality rate.
MORTALITY_RATE_PATTERNS = {
    "ami_mortality": "AMI%",
    "hf_mortality": "Heart failure%",
    "copd_mortality": "%COPD%",
    "stroke_mortality": "%stroke%",
}

# Measure ids from the 2022 layout that older saved reports still reference.
RETIRED_IDS = (
    "COMPLICATIONS_AND_DEATHS__AMI_30_DAY_MORTALITY_RATE_MORT_30_AMI",
    "HAIS__CLABSI_SIR",
    "HAIS__CAUTI_SIR",
    "HAIS__MRSA_SIR",
)
REPORTED_IDS = (AMI_MORTALITY_2011, *HEADLINE_IDS, *RETIRED_IDS)


def name_matches(pattern: str) -> Column:
    """Match ``measure_name`` against a pattern with ``%`` wildcards, ignoring case for ASCII characters only."""
    literals = [re.escape(part) for part in pattern.split("%")]
    return F.col("measure_name").rlike(rf"(?is)\A{'.*'.join(literals)}\z")


@job
def search_measures_by_name(
    spark: SparkSession,
    source: StarSource,
    *,
    patterns: Collection[str] = tuple(MORTALITY_RATE_PATTERNS.values()),
) -> DataFrame:
    """Return the measures matching each name pattern, with the count and mean of their values."""
    star = open_star(spark, source)
    row_specs = [
        (pattern, name_matches(pattern)) for pattern in dict.fromkeys(patterns)
    ]
    match_flags_df = melt(
        star.measures(),
        ["measure_id", "measure_name", "topic"],
        ["name_pattern", "matches"],
        row_specs,
    )
    matched_df = materialize(match_flags_df.where("matches"))
    stats = lookup_join(
        star.values(), matched_df.select("measure_id"), ["measure_id"], "left_semi"
    ).groupBy("measure_id")
    stats = stats.agg(
        F.count("*").alias("reported"), F.avg("value").alias("mean_value")
    )
    return (
        matched_df.join(stats, "measure_id", "left")
        .fillna(0, "reported")
        .select(
            "name_pattern",
            "measure_id",
            "measure_name",
            "topic",
            "reported",
            "mean_value",
        )
    )


@job
def ownership_outcomes_by_name(
    spark: SparkSession,
    source: StarSource,
    *,
    patterns: Mapping[str, str] = MORTALITY_RATE_PATTERNS,
    topic: str = COMPLICATIONS.topic,
    min_hospitals: int = 20,
    secondary_metrics: bool = False,
) -> DataFrame:
    """Compute ``ownership_outcomes`` with measures matched by name, so it still works if measure codes change.

    A score's denominator and estimates share its name. They are excluded unless ``secondary_metrics`` is set.
    """
    star = open_star(spark, source)
    catalog_df = star.measures([get_layout(topic)])
    if not secondary_metrics:
        catalog_df = catalog_df.where(~is_secondary_metric())
    match_flags_df = catalog_df.select(
        "measure_id",
        *[name_matches(pattern).alias(name) for name, pattern in patterns.items()],
    )
    matched_df = materialize(
        match_flags_df.where(F.array_contains(F.array(*patterns), True))
    )
    values_df = lookup_join(star.facts([get_layout(topic)]), matched_df, ["measure_id"])
    return compare_ownerships(
        star, topic, values_df, {name: F.col(name) for name in patterns}, min_hospitals
    )


@job
def check_report_bindings(
    spark: SparkSession, source: StarSource, *, measures: Collection[str] = REPORTED_IDS
) -> DataFrame:
    """Classify each measure referenced by reports as ``ok``, ``no_values`` or ``unknown`` in the loaded data.

    A report that references a missing measure silently returns an empty result instead of failing.
    """
    star = open_star(spark, source)
    referenced_df = create_local_df(
        spark,
        [(measure_id,) for measure_id in dict.fromkeys(measures)],
        "measure_id string",
    )
    catalog_df = star.measures(measure_ids=measures).select("measure_id", "topic")
    counts = star.facts(measure_ids=measures).groupBy("measure_id")
    counts = counts.agg(F.count("*").alias("facts"), F.count("value").alias("reported"))
    status = (
        F.when(F.col("topic").isNull(), "unknown")
        .when(F.col("reported") == 0, "no_values")
        .otherwise("ok")
    )
    return (
        referenced_df.join(catalog_df, "measure_id", "left")
        .join(counts, "measure_id", "left")
        .fillna(0, ["facts", "reported"])
        .select("measure_id", "facts", "reported", status.alias("status"))
    )
