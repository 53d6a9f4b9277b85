"""Reports comparing hospital results between 2011 and 2026."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.functions.arithmetic import sum_columns, stable_round
from wardbook.measures import AMI_MORTALITY_2022, ERA_MEASURE_PAIRS, HF_MORTALITY_2022
from wardbook.operators.columns import union_all
from wardbook.operators.ordering import compute_medians
from wardbook.operators.reshape import conditional_aggregates, melt
from wardbook.plans.star import StarSource, measure_conditions, open_star
from wardbook.registry import job
from wardbook.reports.distributions import with_ntiles
from wardbook.sources.archive import Archive
from wardbook.sources.layouts import OUTCOMES
from wardbook.storage.scratch import materialize

_PAIRED_COLUMNS = {
    f"{condition}_{year}": measure_id
    for condition, pair in ERA_MEASURE_PAIRS.items()
    for year, measure_id in zip((2011, 2026), pair, strict=True)
}


def _unpivot_by_condition(
    wide_df: DataFrame, id_columns: list[str], column_2011: str, column_2026: str
) -> DataFrame:
    """Unpivot ``_PAIRED_COLUMNS`` to one row per hospital and condition with a value in both years."""
    variants = [
        (name, F.col(f"{name}_2011"), F.col(f"{name}_2026"))
        for name in ERA_MEASURE_PAIRS
    ]
    return melt(
        wide_df, id_columns, ["condition_name", column_2011, column_2026], variants
    ).dropna(subset=[column_2011, column_2026])


@job
def snapshot_overlap(spark: SparkSession, source: StarSource) -> DataFrame:
    """Count hospitals that closed, opened or remained between 2011 and 2026, per state and overall."""
    in_2011 = F.col("in_2011_data") == 1
    in_2026 = F.col("in_2026_data") == 1
    predicates = {
        "hospitals": F.lit(True),
        "in_2011": in_2011,
        "in_2026": in_2026,
        "in_both": in_2011 & in_2026,
        "only_2011": in_2011 & ~in_2026,
        "only_2026": in_2026 & ~in_2011,
        "name_conflicts": F.col("has_name_conflict_2026") == 1,
    }
    hospitals = open_star(spark, source).hospitals
    state_counts = hospitals.groupBy("state").agg(
        *[F.count_if(predicate).alias(name) for name, predicate in predicates.items()]
    )
    # A rollup of empty input returns no rows, so add a row of zeros to guarantee a grand total.
    zero_row = spark.range(0, 1, numPartitions=1).select(
        [F.lit(0).alias(name) for name in predicates]
    )
    grain = F.when(F.grouping("state") == 1, "all").otherwise("state").alias("grain")
    totals = (
        union_all([state_counts, zero_row])
        .rollup("state")
        .agg(grain, *[F.sum(name).alias(name) for name in predicates])
    )
    return totals.where("grain = 'all' OR hospitals > 0").select(
        "grain", "state", *predicates
    )


@job
def era_change_by_state(
    spark: SparkSession, source: StarSource, *, min_hospitals: int = 5
) -> DataFrame:
    """Compare each state's 2011 and 2026 mortality rates, using hospitals that reported in both years."""
    hospitals = open_star(spark, source).hospitals_with(_PAIRED_COLUMNS)
    rate_2011 = F.col("rate_2011")
    rate_2026 = F.col("rate_2026")
    return (
        _unpivot_by_condition(hospitals, ["state"], "rate_2011", "rate_2026")
        .groupBy("state", "condition_name")
        .agg(
            F.count("*").alias("hospitals"),
            F.avg(rate_2011).alias("mean_2011"),
            F.avg(rate_2026).alias("mean_2026"),
            F.count_if(rate_2026 > rate_2011).alias("rose"),
            F.count_if(rate_2026 < rate_2011).alias("fell"),
            F.count_if(rate_2026 == rate_2011).alias("unchanged"),
        )
        .where(F.col("hospitals") >= min_hospitals)
    )


@job
def quartile_transitions(spark: SparkSession, source: StarSource) -> DataFrame:
    """Count hospital transitions between mortality quartiles, which stay comparable across methodology changes."""
    quartiles = with_ntiles(
        open_star(spark, source).values(list(_PAIRED_COLUMNS.values())), 4
    )
    wide_df = quartiles.groupBy("facility_id").agg(
        *conditional_aggregates(
            F.max, F.col("tile"), measure_conditions(_PAIRED_COLUMNS)
        )
    )
    transitions = (
        _unpivot_by_condition(wide_df, [], "quartile_2011", "quartile_2026")
        .groupBy("condition_name", "quartile_2011", "quartile_2026")
        .agg(F.count("*").alias("hospitals"))
    )
    start_quartile_total = F.sum("hospitals").over(
        Window.partitionBy("condition_name", "quartile_2011")
    )
    return transitions.withColumn("share", F.col("hospitals") / start_quartile_total)


@job
def survivor_bias(spark: SparkSession, source: StarSource) -> DataFrame:
    """Compare the 2011 results of hospitals absent from the 2026 data with those still present."""
    star = open_star(spark, source)
    cohort = (
        F.when(F.col("in_2026_data") == 1, "survived")
        .otherwise("closed")
        .alias("cohort")
    )
    cohorts = star.hospital_ids.where("in_2011_data = 1").select("facility_id", cohort)
    group_keys = ["measure_id", "cohort"]
    facts = star.facts([OUTCOMES]).join(cohorts, "facility_id")
    value_counts = materialize(
        facts.groupBy(*group_keys, "value").agg(F.count("*").alias("frequency"))
    )
    reported_count = F.sum(
        F.when(F.col("value").isNotNull(), F.col("frequency")).otherwise(0)
    )
    summary = value_counts.groupBy(*group_keys).agg(
        F.sum("frequency").alias("listed"),
        reported_count.alias("reported"),
        F.try_divide(F.sum(F.col("value") * F.col("frequency")), reported_count).alias(
            "mean_value"
        ),
    )
    return summary.join(
        compute_medians(value_counts.dropna(), group_keys, "median_value"),
        group_keys,
        "left",
    )


@job
def mortality_trend_three_eras(
    spark: SparkSession, data_dir: str, *, source: StarSource | None = None
) -> DataFrame:
    """Compute each hospital's annual mortality trend as the least-squares slope over 2011, 2022 and 2026.

    The 2022 rates come from the archive in ``data_dir``, the others from ``source`` if it is given.
    """
    archive_measures = {
        "heart_attack": AMI_MORTALITY_2022,
        "heart_failure": HF_MORTALITY_2022,
    }
    years = (2011, 2022, 2026)
    columns = {
        f"{condition}_{year}": _PAIRED_COLUMNS.get(f"{condition}_{year}", measure_2022)
        for condition, measure_2022 in archive_measures.items()
        for year in years
    }
    star_values = open_star(spark, source or data_dir).values(
        set(columns.values()) - set(archive_measures.values())
    )
    facts = union_all([star_values, Archive.in_folder(spark, data_dir).facts])
    wide_df = facts.groupBy("facility_id").agg(
        *conditional_aggregates(F.max, F.col("value"), measure_conditions(columns))
    )
    rate_columns = [f"rate_{year}" for year in years]
    variants = [
        (name, *[F.col(f"{name}_{year}") for year in years])
        for name in archive_measures
    ]
    rates = melt(
        wide_df, ["facility_id"], ["condition_name", *rate_columns], variants
    ).dropna(thresh=2, subset=rate_columns)

    # The least-squares slope is the mean of the pairwise slopes, weighted by the squared span in years.
    pairwise_deltas = [
        (end - start, F.col(f"rate_{end}") - F.col(f"rate_{start}"))
        for start, end in combinations(years, 2)
    ]
    numerator = sum_columns(
        F.zeroifnull(change * span) for span, change in pairwise_deltas
    )
    denominator = sum_columns(
        F.when(change.isNotNull(), span * span).otherwise(0)
        for span, change in pairwise_deltas
    )
    return rates.withColumn("slope_per_year", stable_round(numerator / denominator, 4))
