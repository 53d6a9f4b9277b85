"""Adjust hospital mortality rates for historical performance, location and survivorship bias."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.arithmetic import weighted_sum
from wardbook.jobs.publishing import publish_tables
from wardbook.measures import (
    AMI_MORTALITY,
    AMI_MORTALITY_2011,
    MORTALITY_RATE_IDS,
    RATES_2011,
)
from wardbook.operators.columns import create_local_df
from wardbook.operators.cross_tables import rake, fit_ridge_effects
from wardbook.operators.joins import attach, join_null_safe
from wardbook.operators.moments import Moments
from wardbook.operators.reshape import melt
from wardbook.plans.star import StarSource, open_star
from wardbook.registry import job
from wardbook.storage.scratch import materialize


@job
def mortality_regression(
    spark: SparkSession,
    source: StarSource,
    out_dir: str | None = None,
    *,
    target: str = AMI_MORTALITY,
    predictors: Sequence[str] = RATES_2011,
) -> DataFrame:
    """Return each hospital's actual heart attack mortality rate and the rate predicted from its 2011 results.

    The least-squares coefficients and the proportion of variance explained (R-squared) are written to
    ``models/mortality_regression``.
    """
    features = {f"input_{i}": measure_id for i, measure_id in enumerate(predictors)}
    columns = {**features, "actual_rate": target}
    hospitals_df = materialize(
        open_star(spark, source).profiles(columns, complete=True)
    )
    moments = Moments.of(hospitals_df, list(columns))
    slopes, r_squared = moments.regress_last()
    intercept = float(moments.means[-1] - slopes @ moments.means[:-1])
    terms = [("intercept", intercept), *zip(predictors, slopes, strict=True)]
    model_df = create_local_df(
        spark,
        [(*term, r_squared, moments.count) for term in terms],
        "term string, coefficient double, variance_explained double, hospitals bigint",
    )
    publish_tables(spark, out_dir, {"models/mortality_regression": model_df})
    expected_rate = intercept + weighted_sum(map(F.col, features), slopes)
    return hospitals_df.select(
        "facility_id", "actual_rate", expected_rate.alias("expected_rate")
    )


@job
def adjusted_ownership_effects(
    spark: SparkSession,
    source: StarSource,
    *,
    measures: Collection[str] = MORTALITY_RATE_IDS,
) -> DataFrame:
    """Jointly estimate ownership and state effects on each mortality rate, so each controls for the other.

    Each rate is modeled as the overall mean plus both effects. A ridge penalty of 1 makes the solution unique.
    """
    factors = {"state": "state", "ownership": "hospital_ownership"}
    values_df = (
        open_star(spark, source).hospital_values(measures, *factors.values()).dropna()
    )
    totals_df = values_df.groupBy("measure_id", *factors.values()).agg(
        F.count("*").alias("members"), F.sum("value").alias("total")
    )
    # Include the measure id in each level key so that a single solve fits all measures independently.
    level_keys = {
        f"{factor}_level": F.to_json(F.struct("measure_id", column))
        for factor, column in factors.items()
    }
    cells_df = materialize(totals_df.withColumns(level_keys))
    # One row per requested measure, so this is small enough to broadcast.
    means_df = F.broadcast(
        cells_df.groupBy("measure_id").agg(
            (F.sum("total") / F.sum("members")).alias("mean")
        )
    )
    residual_sum = F.col("total") - F.col("members") * F.col("mean")
    effects_df = fit_ridge_effects(
        cells_df.join(means_df, "measure_id").withColumn("excess", residual_sum),
        list(level_keys),
    )

    unpivot_specs = [
        (factor, F.col(column), F.col(f"{factor}_level"))
        for factor, column in factors.items()
    ]
    group_stats_df = (
        melt(
            cells_df,
            ["measure_id", "members", "total"],
            ["factor", "group_name", "level"],
            unpivot_specs,
        )
        .groupBy("measure_id", "factor", "group_name", "level")
        .agg(
            F.sum("members").alias("hospitals"),
            (F.sum("total") / F.sum("members")).alias("raw_mean"),
        )
    )
    return group_stats_df.join(effects_df, "level").drop("level")


@job
def reweight_survivors(
    spark: SparkSession, source: StarSource, *, sweeps: int = 20
) -> DataFrame:
    """Compute raking weights so that hospitals rated in both periods match the 2011 population by state and type."""
    star = open_star(spark, source)
    rates = {"rate_2011": AMI_MORTALITY_2011, "rate_2026": AMI_MORTALITY}
    margins = {"state": "state_total", "hospital_type": "type_total"}
    hospitals_df = star.hospitals_with(rates, how="left").where("in_2011_data = 1")
    population_df = materialize(hospitals_df.select("facility_id", *margins, *rates))
    in_panel = F.col("rate_2011").isNotNull() & F.col("rate_2026").isNotNull()
    cells_df = (
        population_df.where(in_panel)
        .groupBy(*margins)
        .agg(F.count("*").alias("members"))
    )
    for column, total_column in margins.items():
        cells_df = join_null_safe(
            cells_df,
            population_df.groupBy(column).agg(F.count("*").alias(total_column)),
            [column],
        )
    weights_df = rake(cells_df, margins, sweeps).select(*margins, "weight")
    return attach(population_df.where(in_panel), weights_df, list(margins))
