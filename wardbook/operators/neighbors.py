"""Exact k-nearest-neighbour search for low-dimensional data.

Space is partitioned into cells with roughly equal point counts, even for skewed data. The first pass
searches each query's own cell to get an upper bound on the distance to its true neighbours. The second
pass searches the cells within that bound, usually one or a few. Each task repeats this locally with
smaller cells, so a query is only ever compared with a small block of points at a time.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.operators.columns import create_empty_df
from wardbook.operators.joins import get_shuffle_partitions
from wardbook.session import map_concurrently
from wardbook.storage.scratch import materialize

CELL_POINTS = 16_384

_MAX_CELLS = 32_768
_SAMPLE_PER_CELL = 32
_BLOCK_POINTS = 128
_RESULT_SCHEMA = "id string, neighbor string, distance double"


@dataclass(frozen=True)
class DistanceMetric:
    """Conversions between Euclidean distance and the distance used for reporting and ranking.

    ``report`` must be monotonically non-decreasing in Euclidean distance. ``reach`` maps a reported
    distance to a Euclidean search radius that covers every point within that reported distance.
    """

    report: Callable[[np.ndarray], np.ndarray]
    reach: Callable[[np.ndarray], np.ndarray]


EUCLIDEAN = DistanceMetric(
    report=lambda euclidean: euclidean, reach=lambda distance: distance * (1 + 1e-9)
)


class SpatialPartitioner:
    """A k-d tree whose leaf cells cover all space, built by median splits until each leaf holds few points."""

    def __init__(self, points: np.ndarray, max_points: int):
        unbounded = np.full(points.shape[1], np.inf)
        nodes = [(-unbounded, unbounded, points)]
        splits = []
        for low, high, node_points in nodes:
            extent = np.ptp(node_points, axis=0)
            if len(node_points) <= max_points or not extent.any():
                splits.append((-1, 0))
                continue
            axis = extent.argmax()
            coords = node_points[:, axis]
            split_value = max(np.median(coords), coords[coords > coords.min()].min())
            axis_mask = np.arange(len(extent)) == axis
            splits.append((len(nodes), axis))
            nodes.append(
                (
                    low,
                    np.where(axis_mask, split_value, high),
                    node_points[coords < split_value],
                )
            )
            nodes.append(
                (
                    np.where(axis_mask, split_value, low),
                    high,
                    node_points[coords >= split_value],
                )
            )
        self._low, self._high = (
            np.array([node[side] for node in nodes]) for side in (0, 1)
        )
        self._lower_half, self._axis = np.array(splits).T

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the id of the cell containing each point."""
        nodes = np.zeros(len(points), dtype=np.int64)
        while len(active_idx := np.flatnonzero(self._lower_half[nodes] >= 0)):
            left_child = self._lower_half[nodes[active_idx]]
            axis = self._axis[nodes[active_idx]]
            nodes[active_idx] = left_child + (
                points[active_idx, axis] >= self._high[left_child, axis]
            )
        return nodes

    def within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of point indices and the ids of the cells within each point's radius."""
        point_idx = np.arange(len(points))
        nodes = np.zeros(len(points), dtype=np.int64)
        while (is_internal := self._lower_half[nodes] >= 0).any():
            left_child = self._lower_half[nodes[is_internal]]
            point_idx = np.concatenate(
                [
                    point_idx[~is_internal],
                    point_idx[is_internal],
                    point_idx[is_internal],
                ]
            )
            nodes = np.concatenate([nodes[~is_internal], left_child, left_child + 1])
            gap = np.maximum(
                self._low[nodes] - points[point_idx],
                points[point_idx] - self._high[nodes],
            ).clip(min=0)
            in_radius = np.linalg.norm(gap, axis=1) <= radii[point_idx]
            point_idx = point_idx[in_radius]
            nodes = nodes[in_radius]
        return point_idx, nodes


def nearest_neighbors(
    queries_df: DataFrame,
    points_df: DataFrame,
    coord_cols: Sequence[str],
    k: int,
    *,
    scale: DistanceMetric = EUCLIDEAN,
    max_distance: float = math.inf,
    cell_points: int = CELL_POINTS,
) -> DataFrame:
    """Return each query's ``k`` nearest points as ``id``, ``place``, ``neighbor`` and ``distance``.

    Both inputs must have a string ``id`` and finite coordinates in ``coord_cols``. Ties are broken by
    lowest id. Self-matches, where the point and the query have the same id, are excluded.
    """
    spark, coord_cols, num_candidates = queries_df.sparkSession, list(coord_cols), k + 1
    # Among points with identical coordinates, only the k + 1 with the lowest ids can appear in the result.
    duplicate_rank = F.row_number().over(Window.partitionBy(*coord_cols).orderBy("id"))
    points_df = materialize(
        points_df.withColumn("_no", duplicate_rank)
        .where(F.col("_no") <= num_candidates)
        .select("id", *coord_cols)
    )
    num_points = points_df.count()
    if not num_points:
        return create_empty_df(
            spark, "id string, place int, neighbor string, distance double"
        )
    partitioner = _build_partitioner(points_df, coord_cols, num_points, cell_points)

    def assign_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (
            batch.assign(cell=partitioner.locate(batch[coord_cols].to_numpy()))
            for batch in batches
        )

    def route_queries(
        queries_pdf: pd.DataFrame, points_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        coords = queries_pdf[coord_cols].to_numpy()
        bounds = np.minimum(
            _LocalNeighborSearch(
                points_pdf[coord_cols].to_numpy(), num_candidates, scale
            ).bound(coords),
            max_distance,
        )
        query_idx, cell_ids = partitioner.within(coords, scale.reach(bounds))
        return (
            queries_pdf.assign(bound=bounds)
            .iloc[query_idx]
            .assign(cell=cell_ids)
            .drop(columns="shard")
        )

    def search_cell(
        queries_pdf: pd.DataFrame, points_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        points_pdf = points_pdf.sort_values("id")
        searcher = _LocalNeighborSearch(
            points_pdf[coord_cols].to_numpy(), num_candidates, scale
        )
        query_idx, point_idx, distances = searcher.nearest(
            queries_pdf[coord_cols].to_numpy(), queries_pdf["bound"].to_numpy()
        )
        return pd.DataFrame(
            {
                "id": queries_pdf["id"].values[query_idx],
                "neighbor": points_pdf["id"].values[point_idx],
                "distance": distances,
            }
        )

    cell_schema = ", ".join(
        ["id string", *[f"{name} double" for name in coord_cols], "cell long"]
    )
    queries_df, points_df = map_concurrently(
        spark,
        lambda df: materialize(
            df.select("id", *coord_cols).mapInPandas(assign_cells, cell_schema)
        ),
        [queries_df, points_df],
    )
    routed_df = materialize(
        _apply_per_cell(
            queries_df,
            points_df,
            route_queries,
            f"{cell_schema}, bound double",
            cell_points,
        )
    )
    candidates_df = _apply_per_cell(
        routed_df, points_df, search_cell, _RESULT_SCHEMA, cell_points
    ).where("id != neighbor")
    rank = F.row_number().over(Window.partitionBy("id").orderBy("distance", "neighbor"))
    return candidates_df.select(
        "id", rank.alias("place"), "neighbor", "distance"
    ).where(F.col("place") <= k)


def _build_partitioner(
    points_df: DataFrame, coord_cols: list[str], num_points: int, cell_points: int
) -> SpatialPartitioner:
    """Build a partitioner from a bounded sample. The sample affects only load balancing, not the result."""
    num_cells = max(
        math.ceil(num_points / cell_points),
        min(get_shuffle_partitions(points_df), num_points // (4 * _BLOCK_POINTS)),
    )
    sample_size = min(num_cells, _MAX_CELLS) * _SAMPLE_PER_CELL
    sample = (
        points_df.select(coord_cols)
        .sample(min(1.0, sample_size / num_points), seed=0)
        .limit(2 * sample_size)
        .collect()
    )
    return SpatialPartitioner(
        np.array(sample or [[0.0] * len(coord_cols)]), _SAMPLE_PER_CELL
    )


def _apply_per_cell(
    queries_df: DataFrame, points_df: DataFrame, func, schema: str, max_queries: int
) -> DataFrame:
    """Apply ``func`` to each cell's cogrouped queries and points. Cells with many queries are sharded across tasks."""
    # Safe to broadcast: one row per cell, and the cells are built from a bounded sample.
    shard_counts_df = F.broadcast(
        queries_df.groupBy("cell").agg(
            F.ceil(F.count("*") / max_queries).alias("shards")
        )
    )
    shard_exprs = {
        queries_df: F.pmod(F.xxhash64("id"), "shards"),
        points_df: F.explode(F.sequence(F.lit(0), F.col("shards") - 1)),
    }
    grouped_queries, grouped_points = (
        df.join(shard_counts_df, "cell")
        .select(*df.columns, shard.alias("shard"))
        .repartition(get_shuffle_partitions(df), "cell", "shard")
        .groupBy("cell", "shard")
        for df, shard in shard_exprs.items()
    )
    return grouped_queries.cogroup(grouped_points).applyInPandas(func, schema)


class _LocalNeighborSearch:
    """In-memory nearest-neighbour search over one task's points. Ties are broken by lowest point index."""

    def __init__(self, points: np.ndarray, k: int, scale: DistanceMetric):
        self.points, self.k, self.scale = points, k, scale
        self.blocks = SpatialPartitioner(points, max(_BLOCK_POINTS, 4 * k))
        self.members = _group_indices_by_value(self.blocks.locate(points))

    def bound(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's k-th neighbour distance, or infinity given fewer than ``k`` points."""
        bounds = np.full(len(queries), np.inf)
        if len(self.points) >= self.k:
            for block_id, query_idx in _group_indices_by_value(
                self.blocks.locate(queries)
            ).items():
                candidate_idx = np.union1d(self.members[block_id], np.arange(self.k))
                bounds[query_idx] = np.partition(
                    self._distances(queries[query_idx], candidate_idx), self.k - 1
                )[:, self.k - 1]
        return bounds

    def nearest(
        self, queries: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return query indices, point indices and distances for each query's ``k`` nearest points within its bound."""
        pair_query_idx, block_ids = self.blocks.within(
            queries, self.scale.reach(bounds)
        )
        candidates = [(pair_query_idx[:0], pair_query_idx[:0], bounds[:0])]
        for block_id, pair_idx in _group_indices_by_value(block_ids).items():
            query_idx = pair_query_idx[pair_idx]
            point_idx = self.members[block_id]
            distances = self._distances(queries[query_idx], point_idx)
            row, column = np.nonzero(distances <= bounds[query_idx, None])
            candidates.append(
                self._best(query_idx[row], point_idx[column], distances[row, column])
            )
        return self._best(*map(np.concatenate, zip(*candidates, strict=True)))

    def _distances(self, queries: np.ndarray, point_idx: np.ndarray) -> np.ndarray:
        squared = sum(
            np.subtract.outer(q, p) ** 2
            for q, p in zip(queries.T, self.points[point_idx].T, strict=True)
        )
        return self.scale.report(np.sqrt(squared))

    def _best(
        self, query_idx: np.ndarray, point_idx: np.ndarray, distances: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        order = np.lexsort((point_idx, distances, query_idx))
        top_k = order[
            np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
            < self.k
        ]
        return query_idx[top_k], point_idx[top_k], distances[top_k]


def _group_indices_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    return pd.Series(values).groupby(values).indices
