"""Multivariate hospital comparisons: nearest neighbours, peer clusters and a composite quality index."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.arithmetic import round_float_noise, weighted_sum
from wardbook.jobs.publishing import publish_tables
from wardbook.measures import MORTALITY_RATES, HEADLINE_MEASURES
from wardbook.operators.columns import create_empty_df, create_local_df
from wardbook.operators.kmeans import fit_kmeans
from wardbook.operators.moments import Moments
from wardbook.operators.neighbors import nearest_neighbors
from wardbook.plans.star import StarSource, open_star
from wardbook.registry import job
from wardbook.storage.scratch import materialize


def _build_standardised_profiles(
    spark: SparkSession, source: StarSource, measures: Mapping[str, str]
) -> tuple[DataFrame, Moments]:
    """Return the ``id`` and standardised values of hospitals that report every measure, and the moments used."""
    profiles = materialize(open_star(spark, source).profiles(measures, complete=True))
    moments = Moments.of(profiles, list(measures))
    return (
        profiles.withColumns(moments.standardised()).withColumnRenamed(
            "facility_id", "id"
        ),
        moments,
    )


@job
def similar_hospitals(
    spark: SparkSession,
    source: StarSource,
    *,
    measures: Mapping[str, str] = MORTALITY_RATES,
    neighbors: int = 5,
) -> DataFrame:
    """Find each hospital's exact nearest neighbours by standardised mortality rates."""
    features_df, _ = _build_standardised_profiles(spark, source, measures)
    neighbors_df = nearest_neighbors(
        features_df, features_df, list(measures), neighbors
    )
    return neighbors_df.withColumnsRenamed(
        {"id": "facility_id", "neighbor": "neighbor_id"}
    )


@job
def composite_quality_index(
    spark: SparkSession,
    source: StarSource,
    out_dir: str | None = None,
    *,
    measures: Mapping[str, str] = HEADLINE_MEASURES,
) -> DataFrame:
    """Score each hospital on the first principal component of its measures; higher is worse.

    The weights and the explained variance ratio are written to ``models/quality_index``.
    """
    features_df, moments = _build_standardised_profiles(spark, source, measures)
    weights, variance_explained = moments.first_component()
    terms = zip(
        measures.values(), moments.means, moments.deviations, weights, strict=True
    )
    model_df = create_local_df(
        spark,
        [(*term, variance_explained) for term in terms],
        "measure_id string, mean double, deviation double, weight double, variance_explained double",
    )
    publish_tables(spark, out_dir, {"models/quality_index": model_df})
    quality_index = weighted_sum(map(F.col, measures), weights)
    return features_df.select(
        F.col("id").alias("facility_id"), quality_index.alias("quality_index")
    )


@job
def hospital_peer_clusters(
    spark: SparkSession,
    source: StarSource,
    out_dir: str | None = None,
    *,
    measures: Mapping[str, str] = HEADLINE_MEASURES,
    clusters: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Run k-means on the standardised measures and return each hospital's cluster and distance to its centroid.

    Clusters are numbered in order of their lowest facility id. Their sizes and centroids, in the measures'
    original units, are written to ``models/peer_clusters``.
    """
    features_df, moments = _build_standardised_profiles(spark, source, measures)
    assignments_df = create_empty_df(
        spark, "facility_id string, cluster_no int, distance double"
    )
    summary = []
    if moments.count:
        model = fit_kmeans(features_df, list(measures), clusters, seed)
        cluster_numbers = [
            sorted(model.lowest_ids).index(lowest_id) + 1
            for lowest_id in model.lowest_ids
        ]
        unscaled_centroids = moments.means + moments.deviations * model.means
        summary = sorted(
            zip(
                cluster_numbers,
                model.sizes,
                *np.transpose(unscaled_centroids),
                strict=True,
            )
        )
        assignments_df = features_df.withColumn("cluster", model.cluster()).select(
            F.col("id").alias("facility_id"),
            F.lit(cluster_numbers)[F.col("cluster")].alias("cluster_no"),
            round_float_noise(model.distance_to_mean(F.col("cluster"))).alias(
                "distance"
            ),
        )
    schema = ", ".join(
        ["cluster_no int, hospitals bigint", *[f"{name} double" for name in measures]]
    )
    publish_tables(
        spark,
        out_dir,
        {"models/peer_clusters": create_local_df(spark, summary, schema)},
    )
    return assignments_df
