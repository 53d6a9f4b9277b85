"""Hospital ranks and quantiles, computed exactly or approximated with sketches."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.measures import AMI_MORTALITY, HEADLINE_IDS, MRSA_RATIO
from wardbook.operators.joins import attach
from wardbook.operators.ordering import (
    with_cumulative_counts,
    histogram,
    ntile_from_rank,
    value_at_rank,
    with_row_number,
)
from wardbook.plans.star import StarSource, open_star
from wardbook.registry import job
from wardbook.storage.scratch import materialize

# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1000


def with_ntiles(values_df: DataFrame, num_tiles: int) -> DataFrame:
    """Add the rank (``place``) and ntile (``tile``) per measure, by descending value with ties going to the lower id."""
    ranked_df = with_row_number(
        values_df, ["measure_id"], [F.desc("value"), "facility_id"]
    )
    return ranked_df.withColumn(
        "tile", ntile_from_rank(F.col("place"), F.col("group_size"), num_tiles)
    ).drop("group_size")


def with_upper_quartile_cutoff(values_df: DataFrame) -> DataFrame:
    """Add each measure's exact ``cut_value``: the lowest value in its highest quartile."""
    values_df = materialize(values_df)
    group_cols = ["measure_id"]
    cutoff_rank = F.col("group_size") + 1 - F.ceil(F.col("group_size") / 4)
    cutoffs_df = (
        with_cumulative_counts(histogram(values_df, group_cols), group_cols)
        .groupBy(*group_cols)
        .agg(value_at_rank(cutoff_rank).alias("cut_value"))
    )
    return attach(values_df, cutoffs_df, group_cols)


@job
def measure_quartiles(
    spark: SparkSession, source: StarSource, *, measures: Collection[str] | None = None
) -> DataFrame:
    """Compute each hospital's exact national rank and quartile per measure; quartile 1 has the highest values."""
    return with_ntiles(open_star(spark, source).values(measures), 4).withColumnRenamed(
        "tile", "quartile"
    )


@job
def peer_percentiles(
    spark: SparkSession, source: StarSource, *, measures: Collection[str] = HEADLINE_IDS
) -> DataFrame:
    """Compute the peer mean and percent rank for each headline result among hospitals of the same type."""
    star = open_star(spark, source)
    peer_keys = ["measure_id", "hospital_type"]
    enriched_df = star.values(measures).join(star.categories, "facility_id", "left")
    values_df = materialize(enriched_df.select("facility_id", *peer_keys, "value"))
    cumulative_df = with_cumulative_counts(histogram(values_df, peer_keys), peer_keys)
    means_df = values_df.groupBy(*peer_keys).agg(F.avg("value").alias("peer_mean"))
    return attach(
        attach(values_df, cumulative_df, [*peer_keys, "value"]), means_df, peer_keys
    ).select(
        *values_df.columns,
        F.col("group_size").alias("peers"),
        "peer_mean",
        (F.col("below") / F.greatest(F.col("group_size") - 1, F.lit(1))).alias(
            "share_below"
        ),
    )


@job
def approx_measure_quantiles(
    spark: SparkSession, source: StarSource, *, accuracy: int = SKETCH_ACCURACY
) -> DataFrame:
    """Approximate each measure's quartile cutoffs with mergeable sketches, without sorting the facts."""
    summaries_df = (
        open_star(spark, source)
        .values()
        .groupBy("measure_id")
        .agg(
            F.count("*").alias("reported"),
            F.min("value").alias("min_value"),
            F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("cuts"),
            F.max("value").alias("max_value"),
        )
    )
    quartile_cols = [
        F.col("cuts")[i].alias(name) for i, name in enumerate(("p25", "p50", "p75"))
    ]
    return summaries_df.select(
        "measure_id", "reported", "min_value", *quartile_cols, "max_value"
    )


@job
def approx_joint_worst_quartile(
    spark: SparkSession,
    source: StarSource,
    *,
    infection_measure: str = MRSA_RATIO,
    death_measure: str = AMI_MORTALITY,
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Screen for hospitals at or above the approximate 75th percentile on both measures."""
    measure_cols = {"mrsa_sir": infection_measure, "ami_mortality_rate": death_measure}
    profiles_df = materialize(open_star(spark, source).profiles(measure_cols))
    cutoffs = profiles_df.agg(
        *[F.percentile_approx(name, 0.75, accuracy) for name in measure_cols]
    ).first()
    mrsa_cutoff, ami_cutoff = (F.lit(cutoff).cast("double") for cutoff in cutoffs)
    worst_df = profiles_df.where(
        (F.col("mrsa_sir") >= mrsa_cutoff) & (F.col("ami_mortality_rate") >= ami_cutoff)
    )
    return worst_df.withColumns({"mrsa_cut": mrsa_cutoff, "ami_cut": ami_cutoff})
