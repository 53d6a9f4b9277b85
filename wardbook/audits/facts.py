"""Data quality audits for duplicate, inconsistent, implausible and missing facts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.arithmetic import round_float_noise
from wardbook.measures import TOTAL_HAC_SCORE
from wardbook.operators.columns import union_all
from wardbook.operators.joins import attach
from wardbook.operators.ordering import histogram, compute_medians
from wardbook.operators.reshape import conditional_aggregates, melt
from wardbook.plans.facts import repeated_facts
from wardbook.plans.infections import get_infection_counts
from wardbook.plans.star import StarSource, open_star
from wardbook.registry import job
from wardbook.reports.distributions import with_upper_quartile_cutoff
from wardbook.schema import FACTS
from wardbook.session import map_concurrently
from wardbook.sources.extracts import Extracts
from wardbook.sources.layouts import COMPLICATIONS, MEASURE_SOURCES
from wardbook.storage.scratch import materialize

# The upper quartile of the standard normal distribution, used to scale a robust z-score to match a standard one.
NORMAL_QUARTILE = 0.6745


@job
def duplicate_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact keys delivered more than once. ``distinct_values`` of 1 is a harmless repeat; null counts."""
    extracts = Extracts.in_folder(spark, data_dir).each(MEASURE_SOURCES)
    duplicates = union_all(map_concurrently(spark, repeated_facts, extracts))
    value_counts = duplicates.groupBy(*FACTS.key, "value").agg(
        F.count("*").alias("copies"),
        F.min("row_no").alias("first_row"),
        F.max("row_no").alias("last_row"),
    )
    return value_counts.groupBy(*FACTS.key).agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("distinct_values"),
        F.min_by("value", "first_row").alias("kept_value"),
        F.max_by("value", "last_row").alias("latest_value"),
    )


@job
def infection_ratio_audit(
    spark: SparkSession, source: StarSource, *, tolerance: float = 0.001
) -> DataFrame:
    """Find published infection ratios that do not match their observed and expected case counts."""
    counts = get_infection_counts(open_star(spark, source)).dropna()
    ratio = F.when(
        F.col("cases_expected") > 0, F.col("cases_seen") / F.col("cases_expected")
    )
    abs_error = round_float_noise(
        F.abs(F.col("computed_ratio") - F.col("published_ratio"))
    )
    return counts.withColumn("computed_ratio", ratio).where(
        F.col("computed_ratio").isNull() | (abs_error > tolerance)
    )


@job
def estimate_bounds_audit(spark: SparkSession, source: StarSource) -> DataFrame:
    """Find scores that fall outside their published lower and higher estimates.

    ``likely_score`` is the score with its decimal point shifted by up to three places, if that puts it within bounds.
    """
    suffix = F.split_part("measure_id", F.lit("__"), F.lit(3))
    conditions = {
        "score": suffix == "",
        **{
            name: suffix == name.upper()
            for name in ("lower_estimate", "higher_estimate")
        },
    }
    scores = (
        open_star(spark, source)
        .facts([COMPLICATIONS])
        .groupBy(
            "facility_id", F.substring_index("measure_id", "__", 2).alias("measure_id")
        )
        .agg(*conditional_aggregates(F.max, F.col("value"), conditions))
    )

    def is_within_bounds(score: Column) -> Column:
        return score.between(F.col("lower_estimate"), F.col("higher_estimate"))

    shifted_scores = [
        round_float_noise(F.col("score") * 10.0**exponent)
        for exponent in (-1, 1, -2, 2, -3, 3)
    ]
    likely_score = F.coalesce(
        *[F.when(is_within_bounds(score), score) for score in shifted_scores]
    )
    return scores.where(~is_within_bounds(F.col("score"))).withColumn(
        "likely_score", likely_score
    )


@job
def penalty_flag_audit(
    spark: SparkSession, source: StarSource, *, measure: str = TOTAL_HAC_SCORE
) -> DataFrame:
    """Find hospitals whose penalty flag violates the rule that the worst quartile by total score is penalized.

    ``cut_value`` is the lowest score in that quartile. Either flag is valid for a hospital exactly at the cutoff.
    """
    star = open_star(spark, source)
    scores = with_upper_quartile_cutoff(star.values([measure])).join(
        star.payment_reduction, "facility_id"
    )
    is_mismatch = "payment_reduction = 'Yes' AND value < cut_value OR payment_reduction = 'No' AND value > cut_value"
    return scores.where(is_mismatch).selectExpr(
        "facility_id", "payment_reduction", "value AS total_score", "cut_value"
    )


@job
def measure_outliers(
    spark: SparkSession, source: StarSource, *, limit: float = 3.5
) -> DataFrame:
    """Find outliers in each measure by robust z-score, such as values with a misplaced decimal point.

    The score is scaled by the median absolute deviation (MAD), which is robust to outliers. Both
    exact medians are computed from a histogram of the values to avoid sorting the facts.
    """
    group_cols = ["measure_id"]
    values = materialize(open_star(spark, source).values())
    value_counts = materialize(histogram(values, group_cols))
    deviation = F.col("value") - F.col("median_value")
    deviation_counts = (
        attach(
            value_counts,
            compute_medians(value_counts, group_cols, "median_value"),
            group_cols,
        )
        .groupBy(*group_cols, "median_value", F.abs(deviation).alias("value"))
        .agg(F.sum("frequency").alias("frequency"))
    )
    mad_stats = compute_medians(
        deviation_counts, [*group_cols, "median_value"], "median_deviation"
    ).where("median_deviation > 0")
    robust_z = F.try_divide(NORMAL_QUARTILE * deviation, F.col("median_deviation"))
    scored = attach(values, mad_stats, group_cols).withColumn("robust_z", robust_z)
    # Rounding is expensive, so evaluate the unrounded comparison first.
    return scored.where(
        (F.abs("robust_z") > limit - 1e-9)
        & (F.abs(round_float_noise(F.col("robust_z"))) > limit)
    )


@job
def reporting_gaps(spark: SparkSession, source: StarSource) -> DataFrame:
    """For each measure, count the hospitals in its data year that have a value, a null value or no row."""
    star = open_star(spark, source)
    year_flags = [(2011, F.col("in_2011_data")), (2026, F.col("in_2026_data"))]
    hospital_years = melt(
        star.hospital_ids, ["facility_id"], ["file_year", "in_era"], year_flags
    )
    eligible = materialize(hospital_years.where("in_era = 1").drop("in_era"))
    fact_counts = (
        star.facts(MEASURE_SOURCES)
        .join(eligible, ["facility_id", "file_year"])
        .groupBy("measure_id")
        .agg(F.count("*").alias("listed"), F.count("value").alias("reported"))
    )
    return (
        star.measures(MEASURE_SOURCES)
        .join(
            eligible.groupBy("file_year").agg(F.count("*").alias("eligible")),
            "file_year",
            "left",
        )
        .join(fact_counts, "measure_id", "left")
        .fillna(0)
        .selectExpr(
            "measure_id",
            "topic",
            "eligible",
            "reported",
            "listed - reported AS listed_unreported",
            "eligible - listed AS not_listed",
        )
    )
