"""Impute suppressed scores and store the estimates separately from the published facts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.measures import HEADLINE_MEASURES
from wardbook.operators.imputation import impute_values
from wardbook.operators.logistic import FOLDS, assign_fold
from wardbook.plans.star import StarSource, open_star
from wardbook.registry import job
from wardbook.storage.scratch import materialize
from wardbook.storage.warehouse import Warehouse

ESTIMATES_TABLE = "models/score_estimates"
ESTIMATE_ERRORS_TABLE = "models/score_estimate_errors"


@job
def impute_missing_scores(
    spark: SparkSession,
    source: StarSource,
    out_dir: str | None = None,
    *,
    measures: Mapping[str, str] = HEADLINE_MEASURES
) -> DataFrame:
    """Estimate every headline score from the hospital's other results, holding out the score itself.

    Estimates are written to a separate table, leaving nulls in the fact table unchanged. A second table reports
    each measure's held-out RMSE alongside the baseline RMSE of predicting the mean.
    """
    profiles_df = (
        open_star(spark, source)
        .profiles(measures)
        .withColumn("fold", assign_fold("facility_id"))
    )
    imputed_df = impute_values(
        materialize(profiles_df), "facility_id", list(measures), FOLDS
    )
    measure_id = F.lit(list(measures.values()))[F.col("column_no")].alias("measure_id")

    warehouse = Warehouse(spark, out_dir)
    estimates_df = warehouse.overwrite(
        ESTIMATES_TABLE,
        imputed_df.select("facility_id", measure_id, "observed", "estimate"),
    )
    errors_df = estimates_df.groupBy("measure_id").agg(
        F.count("observed").alias("observed_cells"),
        F.sqrt(F.avg((F.col("estimate") - F.col("observed")) ** 2)).alias(
            "held_out_rmse"
        ),
        F.stddev_pop("observed").alias("rmse_of_mean"),
    )
    warehouse.overwrite(ESTIMATE_ERRORS_TABLE, errors_df)
    warehouse.publish()
    return estimates_df
