"""K-means whose result does not depend on how the rows are partitioned.

MLlib initialises from a sample that changes with the partitioning and needs a full fit per restart. Here all
restarts share each scan of the points: first for k-means++ initialisation, sampled by hashing the ids, and then
for Lloyd iterations, until all converge. The best restart is then refined alone. Only centroids are collected.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RESTARTS = 16

_MAX_ITERATIONS = 100
_IMPROVEMENT_TOLERANCE = 0.005
_REASSIGNMENT_TOLERANCE = 0.01


@dataclass(frozen=True)
class Clustering:
    """A fitted k-means model.

    Points are assigned to the nearest of ``centres``; ``means`` and ``sizes`` describe the resulting clusters.
    """

    axes: Sequence[str]
    centres: np.ndarray
    means: np.ndarray
    sizes: list[int]
    lowest_ids: list[str]

    def cluster(self) -> Column:
        """Return each row's zero-based cluster index."""
        return _nearest_centroid(self.axes, self.centres)

    def distance_to_mean(self, cluster: Column) -> Column:
        return F.sqrt(_squared_distances(self.axes, self.means)[cluster])


def fit_kmeans(
    df: DataFrame,
    features: Sequence[str],
    k: int,
    seed: int = 0,
    num_restarts: int = RESTARTS,
) -> Clustering:
    """Fit up to ``k`` non-empty clusters to a non-empty DataFrame of ``id`` and standardised ``features``.

    Refinement stops when at most 1% of the points are closer to another cluster's mean than to their own.
    """
    restart_centroids = _init_centroids(df, features, k, seed, num_restarts)
    costs = np.inf
    for _ in range(_MAX_ITERATIONS):
        prev_costs, (costs, restart_centroids) = costs, _run_lloyd_step(
            df, features, restart_centroids
        )
        if (prev_costs - costs <= _IMPROVEMENT_TOLERANCE * costs).all():
            break
    centroids = restart_centroids[costs.argmin()]
    current, _ = _assign_clusters(df, features, centroids, centroids)
    for _ in range(_MAX_ITERATIONS):
        refined, num_reassigned = _assign_clusters(
            df, features, current.means, current.centres
        )
        if num_reassigned <= _REASSIGNMENT_TOLERANCE * sum(current.sizes) or len(
            refined.sizes
        ) < len(current.sizes):
            break
        current = refined
    return current


def _squared_distances(features: Sequence[str], centroids: np.ndarray) -> Column:
    def build_distance_sql(centroid: np.ndarray) -> str:
        diffs = [
            f"({name} - {float(coordinate)!r}D)"
            for name, coordinate in zip(features, centroid, strict=True)
        ]
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    return F.expr(f"array({', '.join(map(build_distance_sql, centroids))})")


def _nearest_centroid(features: Sequence[str], centroids: np.ndarray) -> Column:
    distances = _squared_distances(features, centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _assign_clusters(
    df: DataFrame,
    features: Sequence[str],
    centroids: np.ndarray,
    prev_centroids: np.ndarray,
) -> tuple[Clustering, int]:
    """Assign points to ``centroids`` in one pass and count those assigned differently under ``prev_centroids``."""
    clusters_df = (
        df.withColumns(
            {
                "cluster": _nearest_centroid(features, centroids),
                "earlier": _nearest_centroid(features, prev_centroids),
            }
        )
        .groupBy("cluster")
        .agg(
            F.array([F.round(F.avg(name), 10) for name in features]),
            F.count("*"),
            F.min("id"),
            F.count_if(F.col("cluster") != F.col("earlier")),
        )
    )
    cluster_idx, means, sizes, lowest_ids, reassigned = map(
        list, zip(*sorted(clusters_df.collect()), strict=True)
    )
    return Clustering(
        features, centroids[cluster_idx], np.array(means), sizes, lowest_ids
    ), sum(reassigned)


def _compute_restart_distances(
    df: DataFrame, features: Sequence[str], restart_centroids: np.ndarray
) -> DataFrame:
    """Return one row per point and ``restart``, with the squared ``distances`` to that restart's centroids.

    The centroids are passed as data rather than inlined in the expression, so all passes reuse the generated code.
    """

    def build_distance_sql(centroid_idx: int) -> str:
        diffs = [
            f"({name} - centres[{centroid_idx}][{i}])"
            for i, name in enumerate(features)
        ]
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    centroids_col = F.from_json(
        F.lit(json.dumps(restart_centroids.tolist())), "array<array<array<double>>>"
    )
    distances = F.expr(
        f"array({', '.join(map(build_distance_sql, range(restart_centroids.shape[1])))})"
    ).cast("array<double>")
    exploded_df = df.select(
        "id", *features, F.posexplode(centroids_col).alias("restart", "centres")
    )
    return exploded_df.withColumn("distances", distances)


def _init_centroids(
    df: DataFrame, features: Sequence[str], k: int, seed: int, num_restarts: int
) -> np.ndarray:
    """Sample up to ``k`` distinct points per restart, weighted by squared distance to the nearest chosen centroid.

    For weighted sampling, each point draws an exponential key with its weight as the rate; the smallest is selected.
    """
    centroids = np.empty((num_restarts, 0, len(features)))
    for step in range(k):
        weight = F.coalesce(F.array_min("distances"), F.lit(1.0))
        uniform = (
            F.pmod(
                F.xxhash64(F.lit(seed), F.lit(step), "restart", "id"), F.lit(1 << 52)
            )
            + 0.5
        ) / (1 << 52)
        candidates_df = (
            _compute_restart_distances(df, features, centroids)
            .where(weight > 0)
            .withColumn("wait", -F.log(uniform) / weight)
        )
        sampled_rows = (
            candidates_df.groupBy("restart")
            .agg(*[F.min_by(name, "wait") for name in features])
            .collect()
        )
        if len(sampled_rows) < num_restarts:
            break
        centroids = np.concatenate(
            [centroids, np.array(sorted(sampled_rows))[:, None, 1:]], axis=1
        )
    return centroids


def _run_lloyd_step(
    df: DataFrame, features: Sequence[str], restart_centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run one Lloyd iteration for all restarts; return the pre-update mean squared distances and new centroids."""
    min_distance = F.array_min("distances")
    grouped = _compute_restart_distances(df, features, restart_centroids).groupBy(
        "restart", F.array_position("distances", min_distance) - 1
    )
    stats = np.array(
        grouped.agg(
            F.count("*"),
            F.sum(min_distance),
            *[F.round(F.avg(name), 10) for name in features],
        ).collect()
    )
    (restart_idx, cluster_idx), new_centroids = (
        stats[:, :2].astype(int).T,
        restart_centroids.copy(),
    )
    new_centroids[restart_idx, cluster_idx] = stats[:, 4:]
    return (
        np.round(
            np.bincount(restart_idx, stats[:, 3])
            / np.bincount(restart_idx, stats[:, 2]),
            9,
        ),
        new_centroids,
    )
