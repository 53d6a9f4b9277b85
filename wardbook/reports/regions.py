"""Reports aggregated at the county, state and national level."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.measures import MORTALITY_RATE_IDS, HEADLINE_IDS
from wardbook.operators.league import rank_group_means
from wardbook.operators.reshape import melt
from wardbook.plans.infections import get_infection_counts
from wardbook.plans.star import StarSource, open_star
from wardbook.registry import job


@job
def state_rankings_all_measures(
    spark: SparkSession, source: StarSource, *, min_hospitals: int = 5
) -> DataFrame:
    """Rank states on every measure and compare each with the national mean."""
    star = open_star(spark, source)
    values = star.values().join(star.hospitals, "facility_id")
    return rank_group_means(
        values, ["measure_id"], "state", min_hospitals
    ).withColumnsRenamed(
        {
            "group_mean": "state_avg",
            "members": "hospitals_reporting",
            "overall_mean": "national_avg",
            "gap": "diff_vs_national",
            "rank": "high_to_low_rank",
        }
    )


@job
def worst_in_state(
    spark: SparkSession,
    source: StarSource,
    *,
    measures: Collection[str] = HEADLINE_IDS,
    top: int = 5,
) -> DataFrame:
    """Return each state's worst-performing hospitals on each headline measure.

    Spark also applies the ``row_number`` limit before the shuffle, so even a large state shuffles only
    ``top`` rows per task to each window partition.
    """
    values = open_star(spark, source).hospital_values(
        measures, "state", "hospital_name"
    )
    rank_window = Window.partitionBy("measure_id", "state").orderBy(
        F.desc("value"), "facility_id"
    )
    ranked = values.withColumn("place", F.row_number().over(rank_window)).where(
        F.col("place") <= top
    )
    return ranked.select(
        "measure_id", "state", "place", "facility_id", "hospital_name", "value"
    )


@job
def county_mortality_rollup(
    spark: SparkSession,
    source: StarSource,
    *,
    measures: Collection[str] = MORTALITY_RATE_IDS,
) -> DataFrame:
    """Compute case-weighted and unweighted mortality rates at the county, state and national level."""
    columns, variants = {}, []
    for i, measure_id in enumerate(measures):
        columns |= {f"rate_{i}": measure_id, f"cases_{i}": f"{measure_id}__DENOMINATOR"}
        variants.append((measure_id, F.col(f"rate_{i}"), F.col(f"cases_{i}")))
    hospitals = open_star(spark, source).hospitals_with(columns)
    rates = melt(
        hospitals, ["state", "county"], ["measure_id", "rate", "cases"], variants
    )
    group_keys = ["measure_id", "state", "county"]
    grain = (
        F.when(F.grouping("state") == 1, "nation")
        .when(F.grouping("county") == 1, "state")
        .otherwise("county")
    )
    return (
        rates.where("rate IS NOT NULL AND cases > 0")
        .groupingSets([group_keys, group_keys[:2], group_keys[:1]], *group_keys)
        .agg(
            grain.alias("grain"),
            F.count("*").alias("hospitals"),
            (F.sum(F.col("rate") * F.col("cases")) / F.sum("cases")).alias(
                "weighted_rate"
            ),
            F.sum("cases").alias("cases"),
            F.avg("rate").alias("plain_rate"),
        )
        .select(
            "measure_id",
            "grain",
            "state",
            "county",
            "hospitals",
            "cases",
            "weighted_rate",
            "plain_rate",
        )
    )


@job
def pooled_infection_ratios(spark: SparkSession, source: StarSource) -> DataFrame:
    """Compute state infection ratios from pooled cases, including hospitals too small to have their own ratio."""
    star = open_star(spark, source)
    counts = get_infection_counts(star).where(
        "cases_seen IS NOT NULL AND cases_expected > 0"
    )
    state_totals = (
        counts.join(star.hospitals, "facility_id")
        .groupBy("state", "infection")
        .agg(
            F.count("*").alias("hospitals"),
            F.sum("cases_seen").alias("cases_seen"),
            F.sum("cases_expected").alias("cases_expected"),
        )
    )
    national_window = Window.partitionBy("infection")
    return state_totals.withColumns(
        {
            "pooled_ratio": F.col("cases_seen") / F.col("cases_expected"),
            "national_ratio": F.sum("cases_seen").over(national_window)
            / F.sum("cases_expected").over(national_window),
        }
    )
