"""Predict payment penalty risk using only infection and mortality measures."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.arithmetic import sum_columns, mean_ignore_nulls
from wardbook.functions.cells import yes_no
from wardbook.jobs.publishing import publish_tables
from wardbook.measures import MORTALITY_RATES, INFECTION_RATIOS
from wardbook.operators.logistic import (
    cross_fit,
    assign_fold,
    evaluate_held_out,
    with_probability,
)
from wardbook.plans.star import StarSource, Star, open_star
from wardbook.registry import job
from wardbook.storage.scratch import materialize
from wardbook.storage.warehouse import Warehouse

MODEL_TABLE = "models/payment_penalty"
MODEL_QUALITY_TABLE = "models/payment_penalty_quality"

# Additional observed-to-expected harm ratios published outside the penalty program.
OTHER_RATIOS = {
    "lung_infection_sir": "HAIS__HAI_7_SIR",
    "gut_infection_sir": "HAIS__HAI_8_SIR",
    "safety_index": "COMPLICATIONS_AND_DEATHS__SAFE_ALL",
}


def _excess(ratio: Column) -> Column:
    """Map a ratio to [-1, 1] so that outliers such as misplaced decimal points cannot dominate. Nulls become 0."""
    return F.zeroifnull(1 - 2 / (1 + F.when(ratio < 0, 0.0).otherwise(ratio)))


def _feature_columns() -> dict[str, Column]:
    ratios = [F.col(name) for name in INFECTION_RATIOS]
    mean_asinh_mortality = mean_ignore_nulls(
        [F.asinh(name) for name in MORTALITY_RATES]
    )
    return {
        "mean_ratio_excess": _excess(mean_ignore_nulls(ratios)),
        **{
            f"{name}_excess": _excess(F.col(name))
            for name in (*INFECTION_RATIOS, *OTHER_RATIOS)
        },
        "ratios_reported": sum_columns(
            ratio.isNotNull().cast("double") for ratio in ratios
        ),
        "log_death_rate": F.zeroifnull(mean_asinh_mortality),
        "deaths_unreported": mean_asinh_mortality.isNull().cast("double"),
    }


def _build_hospital_features(star: Star) -> DataFrame:
    """Return the fold and features for each hospital that reports at least one headline infection ratio."""
    profiles_df = star.profiles({**INFECTION_RATIOS, **OTHER_RATIOS, **MORTALITY_RATES})
    features = [feature.alias(name) for name, feature in _feature_columns().items()]
    reporting_df = profiles_df.dropna(how="all", subset=list(INFECTION_RATIOS))
    return reporting_df.select(
        "facility_id", assign_fold("facility_id").alias("fold"), *features
    )


@job
def predict_payment_penalty(
    spark: SparkSession, source: StarSource, out_dir: str | None = None
) -> DataFrame:
    """Predict each hospital's out-of-fold ``penalty_risk`` using logistic regression.

    The model is saved for ``score_payment_penalty``, along with its held-out evaluation metrics.
    """
    star = open_star(spark, source)
    features_df = _build_hospital_features(star)
    labels_df = star.payment_reduction.select(
        "facility_id", yes_no("payment_reduction").alias("label")
    )
    hospitals_df = materialize(features_df.join(labels_df, "facility_id", "left"))
    models_df = cross_fit(hospitals_df, features_df.drop("facility_id", "fold").columns)
    scored_df = with_probability(hospitals_df, models_df, "penalty_risk")
    publish_tables(
        spark,
        out_dir,
        {
            MODEL_TABLE: models_df,
            MODEL_QUALITY_TABLE: evaluate_held_out(scored_df, "penalty_risk"),
        },
    )
    return scored_df.select("facility_id", "label", "penalty_risk")


@job
def score_payment_penalty(
    spark: SparkSession, source: StarSource, model_dir: str
) -> DataFrame:
    """Predict ``penalty_risk`` for hospitals in another load, using the model saved in the ``model_dir`` warehouse."""
    models_df = Warehouse(spark, model_dir).read(MODEL_TABLE)
    scored_df = with_probability(
        _build_hospital_features(open_star(spark, source)), models_df, "penalty_risk"
    )
    return scored_df.select("facility_id", "penalty_risk")
