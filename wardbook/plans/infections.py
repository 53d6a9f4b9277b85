"""Pivot the three metrics published for each infection into columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.operators.reshape import conditional_aggregates
from wardbook.plans.star import Star
from wardbook.sources.layouts import INFECTIONS

# Measure code suffix for each metric, e.g. SEEN in HAI_5_SEEN.
CODE_SUFFIXES = {
    "cases_seen": "SEEN",
    "cases_expected": "DUE",
    "published_ratio": "SIR",
}


def get_infection_counts(star: Star) -> DataFrame:
    """Return observed cases, expected cases and the published ratio per hospital and ``infection`` (e.g. HAI_5)."""
    pattern = (
        rf"\A{INFECTIONS.measure_prefix}(.+)_(?:{'|'.join(CODE_SUFFIXES.values())})\z"
    )
    facts_df = star.facts([INFECTIONS]).withColumn(
        "infection", F.regexp_extract("measure_id", pattern, 1)
    )
    metric_conditions = {
        name: F.col("measure_id").endswith(f"_{suffix}")
        for name, suffix in CODE_SUFFIXES.items()
    }
    return (
        facts_df.where("value IS NOT NULL AND infection != ''")
        .groupBy("facility_id", "infection")
        .agg(*conditional_aggregates(F.max, F.col("value"), metric_conditions))
    )
