"""The eight standard reports. Measures and thresholds are parameters that default to the standard values."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.arithmetic import percent, stable_round
from wardbook.functions.labels import look_up
from wardbook.measures import (
    AMI_MORTALITY,
    AMI_MORTALITY_2011,
    MORTALITY_RATES,
    INFECTION_RATIOS,
    MRSA_RATIO,
)
from wardbook.operators.league import rank_group_means
from wardbook.operators.reshape import conditional_aggregates
from wardbook.plans.star import StarSource, Star, measure_conditions, open_star
from wardbook.registry import job
from wardbook.reports.distributions import with_ntiles
from wardbook.sources.layouts import (
    COMPLICATIONS,
    CURRENT_YEAR,
    FACT_SOURCES,
    get_layout,
)


def format_state_ranking(ranking: DataFrame, by: str = "state") -> DataFrame:
    """Apply the report's column names to a single measure's ranking and sort by descending mean."""
    return ranking.select(
        by,
        F.col("group_mean").alias("avg_mortality_rate"),
        F.col("members").alias("hospitals_reporting"),
        F.col("overall_mean").alias("national_avg"),
        F.col("gap").alias("diff_vs_national"),
        F.col("rank").alias("worst_to_best_rank"),
    ).orderBy("worst_to_best_rank", F.asc_nulls_last(by))


@job
def state_mortality_ranking(
    spark: SparkSession,
    source: StarSource,
    *,
    measure: str = AMI_MORTALITY,
    by: str = "state",
    min_hospitals: int = 5,
) -> DataFrame:
    """Rank states by mean heart attack mortality rate and compare each with the mean of all hospitals."""
    values = open_star(spark, source).hospital_values([measure], by)
    return format_state_ranking(
        rank_group_means(values, ["measure_id"], by, min_hospitals), by
    )


@job
def then_vs_now(
    spark: SparkSession,
    source: StarSource,
    *,
    measure_then: str = AMI_MORTALITY_2011,
    measure_now: str = AMI_MORTALITY,
    top: int = 20,
) -> DataFrame:
    """Return the hospitals with the largest increase in heart attack mortality rate from 2011 to 2026."""
    rate_columns = {
        "mortality_rate_2011": measure_then,
        "mortality_rate_2026": measure_now,
    }
    change = stable_round(
        F.col("mortality_rate_2026") - F.col("mortality_rate_2011"), 2
    )
    return (
        open_star(spark, source)
        .hospitals_with(rate_columns)
        .dropna(subset=list(rate_columns))
        .select(
            "facility_id",
            "hospital_name",
            "state",
            *rate_columns,
            change.alias("change_in_rate"),
        )
        .orderBy(F.desc("change_in_rate"), "facility_id")
        .limit(top)
    )


@job
def joint_worst_quartile(
    spark: SparkSession,
    source: StarSource,
    *,
    infection_measure: str = MRSA_RATIO,
    death_measure: str = AMI_MORTALITY,
    tiles: int = 4,
) -> DataFrame:
    """Return hospitals in the worst national quartile for both MRSA infections and heart attack mortality.

    Each measure's quartiles are computed over all hospitals that report it, whether or not they report the other.
    """
    star = open_star(spark, source)
    columns = {"mrsa_sir": infection_measure, "ami_mortality_rate": death_measure}
    worst_tile = with_ntiles(star.values(list(columns.values())), tiles).where(
        "tile = 1"
    )
    wide_df = worst_tile.groupBy("facility_id").agg(
        *conditional_aggregates(F.max, F.col("value"), measure_conditions(columns))
    )
    return (
        wide_df.dropna()
        .join(star.hospitals, "facility_id")
        .select("facility_id", "hospital_name", "state", *columns)
        .orderBy(F.desc("mrsa_sir"), "facility_id")
    )


def compare_ownerships(
    star: Star,
    topic: str,
    values: DataFrame,
    predicates: Mapping[str, Column],
    min_hospitals: int,
) -> DataFrame:
    """Count a topic's listed hospitals by ownership type and average their ``values`` matching each predicate."""
    value = F.col("value")
    hospital_totals = values.groupBy("facility_id").agg(
        *conditional_aggregates(
            F.sum,
            value,
            {f"sum_{name}": predicate for name, predicate in predicates.items()},
        ),
        *conditional_aggregates(
            F.count,
            value,
            {f"count_{name}": predicate for name, predicate in predicates.items()},
        ),
    )
    means = {
        f"avg_{name}": F.try_divide(F.sum(f"sum_{name}"), F.sum(f"count_{name}"))
        for name in predicates
    }
    return (
        star.listed_in(get_layout(topic))
        .join(star.categories.where("hospital_ownership IS NOT NULL"), "facility_id")
        .join(hospital_totals, "facility_id", "left")
        .groupBy("hospital_ownership")
        .agg(
            F.count("*").alias("num_hospitals"),
            *[stable_round(mean, 2).alias(name) for name, mean in means.items()],
        )
        .where(F.col("num_hospitals") >= min_hospitals)
        .orderBy(F.desc_nulls_last(next(iter(means))), "hospital_ownership")
    )


@job
def ownership_outcomes(
    spark: SparkSession,
    source: StarSource,
    *,
    measures: Mapping[str, str] = MORTALITY_RATES,
    topic: str = COMPLICATIONS.topic,
    min_hospitals: int = 20,
) -> DataFrame:
    """Compare four mortality rates by ownership type, counting hospitals with any fact in the topic, even a null."""
    star = open_star(spark, source)
    return compare_ownerships(
        star,
        topic,
        star.values(measures.values()),
        measure_conditions(measures),
        min_hospitals,
    )


@job
def completeness_by_topic(spark: SparkSession, source: StarSource) -> DataFrame:
    """Count the reported and missing values among each topic's facts."""
    facts = open_star(spark, source).facts()
    return (
        facts.groupBy("topic", "file_year")
        .agg(F.count("*").alias("total_cells"), F.count("value").alias("reported"))
        .withColumn("missing", F.col("total_cells") - F.col("reported"))
        .withColumn("pct_missing", percent(F.col("missing"), F.col("total_cells")))
        .orderBy(F.desc("pct_missing"), "topic")
    )


@job
def penalty_vs_infections(
    spark: SparkSession,
    source: StarSource,
    *,
    measures: Mapping[str, str] = INFECTION_RATIOS,
    places: int = 3,
) -> DataFrame:
    """Compare the mean infection ratios of hospitals with and without a payment penalty."""
    star = open_star(spark, source)
    means = [
        stable_round(F.avg(name), places).alias(f"avg_{name}") for name in measures
    ]
    return (
        star.payment_reduction.where("payment_reduction IS NOT NULL")
        .join(star.profiles(measures), "facility_id", "left")
        .groupBy("payment_reduction")
        .agg(F.count("*").alias("num_hospitals"), *means)
    )


@job
def name_conflict_audit(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return hospitals whose name differs across the 2026 topic files."""
    conflicts = open_star(spark, source).hospitals.where("has_name_conflict_2026 = 1")
    return conflicts.select(
        "facility_id", "hospital_name", "state", "has_name_conflict_2026"
    )


@job
def topic_coverage_by_state(
    spark: SparkSession,
    source: StarSource,
    *,
    year: int = CURRENT_YEAR,
    by: str = "state",
    min_hospitals: int = 10,
    top: int = 15,
) -> DataFrame:
    """Return the top states by mean topics reported per hospital, excluding hospitals that report none."""
    star = open_star(spark, source)
    reported_topics = star.reporting_in(
        [layout for layout in FACT_SOURCES if layout.year == year]
    )
    # A topic bitmask turns the distinct count into a regular aggregate, which saves a shuffle.
    topic_bit = look_up(
        F.col("topic"), {layout.topic: 1 << i for i, layout in enumerate(FACT_SOURCES)}
    )
    coverage = reported_topics.groupBy("facility_id").agg(
        F.bit_or(topic_bit).alias("topics")
    )
    return (
        coverage.join(star.hospitals, "facility_id")
        .groupBy(by)
        .agg(
            stable_round(F.avg(F.bit_count("topics")), 2).alias("avg_topics_reported"),
            F.count("*").alias("num_hospitals"),
        )
        .where(F.col("num_hospitals") >= min_hospitals)
        .orderBy(F.desc("avg_topics_reported"), F.asc_nulls_last(by))
        .limit(top)
    )


STANDARD_REPORTS = {
    report.__name__: report
    for report in (
        state_mortality_ranking,
        then_vs_now,
        joint_worst_quartile,
        ownership_outcomes,
        completeness_by_topic,
        penalty_vs_infections,
        name_conflict_audit,
        topic_coverage_by_state,
    )
}
