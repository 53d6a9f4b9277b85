"""Correlations between measures and their associations with payment penalties."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.arithmetic import round_float_noise
from wardbook.measures import INFECTION_RATIO_IDS
from wardbook.operators.bootstrap import bootstrap_means
from wardbook.operators.correlation import compute_pairwise_moments
from wardbook.operators.ordering import histogram
from wardbook.operators.reshape import conditional_aggregates
from wardbook.operators.sums import decompose_addends, compute_totals
from wardbook.plans.star import StarSource, Star, open_star
from wardbook.registry import job
from wardbook.storage.scratch import materialize


@job
def measure_correlations(
    spark: SparkSession, source: StarSource, *, min_hospitals: int = 20
) -> DataFrame:
    """Compute the Pearson correlation of each cross-topic measure pair over hospitals that report both."""
    facts_df = open_star(spark, source).facts().where("value IS NOT NULL")
    observations_df = facts_df.withColumnsRenamed(
        {"facility_id": "entity", "topic": "family", "measure_id": "variable"}
    )
    moments_df = compute_pairwise_moments(observations_df, min_hospitals)
    return moments_df.selectExpr(
        "a AS measure_a", "b AS measure_b", "n AS hospitals", "correlation"
    )


def _get_cohort_values(star: Star, measures: Collection[str] | None) -> DataFrame:
    """Return measure values for hospitals whose penalty flag is exactly ``Yes`` or ``No``."""
    flags_df = star.payment_reduction.where(
        F.col("payment_reduction").isin("Yes", "No")
    )
    cohorts_df = flags_df.select(
        "facility_id", (F.col("payment_reduction") == "Yes").alias("penalised")
    )
    return star.values(measures).join(cohorts_df, "facility_id")


def _aggregate_by_cohort(prefix: str, agg_func, value: Column) -> list[Column]:
    is_penalised = F.col("penalised")
    return conditional_aggregates(
        agg_func, value, {f"{prefix}_yes": is_penalised, f"{prefix}_no": ~is_penalised}
    )


@job
def penalty_gap_by_measure(spark: SparkSession, source: StarSource) -> DataFrame:
    """Compute Welch's t-statistic comparing penalised and unpenalised hospitals on each measure."""
    value = F.col("value")
    cohort_stats_df = (
        _get_cohort_values(open_star(spark, source), None)
        .groupBy("measure_id")
        .agg(
            *_aggregate_by_cohort("n", F.count, value),
            *_aggregate_by_cohort("mean", F.avg, value),
            *_aggregate_by_cohort("variance", F.var_samp, value),
            *_aggregate_by_cohort(
                "varies", lambda values: F.min(values) < F.max(values), value
            ),
        )
    )
    std_error = F.sqrt(
        F.col("variance_yes") / F.col("n_yes") + F.col("variance_no") / F.col("n_no")
    )
    mean_diff = F.col("mean_yes") - F.col("mean_no")
    welch_t = F.when(
        F.col("varies_yes") | F.col("varies_no"), F.try_divide(mean_diff, std_error)
    )
    return cohort_stats_df.where("n_yes >= 2 AND n_no >= 2").select(
        "measure_id", "n_yes", "n_no", "mean_yes", "mean_no", welch_t.alias("welch_t")
    )


@job
def penalty_gap_bootstrap(
    spark: SparkSession,
    source: StarSource,
    *,
    measures: Collection[str] = INFECTION_RATIO_IDS,
    replicates: int = 2000,
    seed: int = 0,
) -> DataFrame:
    """Estimate the difference in mean infection ratios (penalised minus unpenalised) with a 95% bootstrap CI."""
    cohort_keys = ["measure_id", "penalised"]
    histogram_df = materialize(
        histogram(_get_cohort_values(open_star(spark, source), measures), cohort_keys)
    )
    observed_df = (
        compute_totals(
            decompose_addends(histogram_df, cohort_keys, "value", F.col("frequency")),
            cohort_keys,
        )
        .groupBy("measure_id")
        .agg(
            *_aggregate_by_cohort("n", F.max, F.col("members")),
            *_aggregate_by_cohort("total", F.max, F.col("total")),
        )
    )
    signed_mean = F.when(F.col("penalised"), F.col("mean")).otherwise(-F.col("mean"))
    intervals_df = (
        bootstrap_means(histogram_df, cohort_keys, replicates, seed)
        .groupBy("measure_id", "replicate")
        .agg(round_float_noise(F.sum(signed_mean), places=12).alias("gap"))
        .groupBy("measure_id")
        .agg(F.percentile("gap", [0.025, 0.975]).alias("interval"))
    )
    return (
        observed_df.where("n_yes >= 2 AND n_no >= 2")
        .join(intervals_df, "measure_id")
        .select(
            "measure_id",
            "n_yes",
            "n_no",
            F.expr("total_yes / n_yes - total_no / n_no").alias("mean_gap"),
            F.col("interval")[0].alias("ci_low"),
            F.col("interval")[1].alias("ci_high"),
        )
    )
