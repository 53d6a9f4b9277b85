"""Find near-duplicate embeddings by collision counting over sorted random projections (Huang et al., 2015).

Two unit vectors that are close stay close under nearly every random projection. Each projection is sorted, a
window is centred on every vector in turn, and the vectors inside it count as collisions. Cosine similarity is
only computed for pairs that reach a collision threshold, which is derived from the target recall.

A window covers a fixed fraction of the sorted vectors, so counting over a whole table would be quadratic. The
projections are therefore sorted within cells: locality-sensitive hashing (LSH) buckets defined by random
hyperplanes, whose number grows with the table. Hashing is repeated for enough rounds that a close pair shares a
cell with the probability the target recall requires.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.llm.arrays import matrix_to_lists, lists_to_matrix, chunk_slices
from wardbook.llm.duplicates import (
    LINKS_SCHEMA,
    build_nodes,
    row_key,
    summarize_links,
    with_components,
)
from wardbook.llm.tables import id_as_long, stored
from wardbook.llm.vectors import is_finite
from wardbook.operators.columns import quoted
from wardbook.operators.joins import lookup_join, get_shuffle_partitions

MIN_COSINE = 0.9
RECALL = 0.999
PROJECTIONS = 32
CELL_ROWS = 750

# Window half-width, in standard deviations of the projected difference of a pair at the cosine threshold.
_WINDOW_DEVIATIONS = 2.0
_MIN_SPLITS = 2
_QUERY_BATCH_SIZE = 64
_CELL_KEY = ["length", "cutting", "cell"]
_TILE_KEY = [*_CELL_KEY, "low_stripe", "high_stripe"]


@dataclass(frozen=True)
class CollisionPlan:
    """Search parameters that achieve the target recall for pairs at ``min_cosine``, and higher for closer pairs.

    ``cuttings`` is the number of LSH rounds and ``cuts`` is the number of hyperplanes per round.
    """

    min_cosine: float
    projections: int
    half_window: float
    min_collisions: int
    cuts: int
    cuttings: int
    seed: int

    @classmethod
    def calibrate(
        cls, min_cosine: float, recall: float, projections: int, cells: float, seed: int
    ) -> "CollisionPlan":
        """Build a plan for ``recall``, splitting the false-negative budget evenly between collision counting and LSH."""
        if not (0 < min_cosine < 1 and 0 < recall < 1 and 0 < projections < 256):
            raise ValueError(
                "min_cosine and recall must lie between 0 and 1, and projections between 0 and 256."
            )
        miss_budget = (1 - recall) / 2
        p_collision = math.erf(_WINDOW_DEVIATIONS / math.sqrt(2))
        binomial_pmf = [
            math.comb(projections, n)
            * p_collision**n
            * (1 - p_collision) ** (projections - n)
            for n in range(projections + 1)
        ]
        n_hyperplanes = max(math.ceil(math.log2(max(cells, 1))), _MIN_SPLITS)
        p_same_cell = (1 - math.acos(min_cosine) / math.pi) ** n_hyperplanes
        return cls(
            min_cosine,
            projections,
            half_window=_WINDOW_DEVIATIONS * math.sqrt(2 - 2 * min_cosine),
            min_collisions=int(
                np.searchsorted(np.cumsum(binomial_pmf), miss_budget, "right")
            ),
            cuts=n_hyperplanes,
            cuttings=math.ceil(math.log(miss_budget) / math.log1p(-p_same_cell)),
            seed=seed,
        )

    def project(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Project the vectors onto random directions, returning one row per projection."""
        return (
            np.random.default_rng([self.seed, 0]).normal(
                size=(self.projections, unit_vectors.shape[1])
            )
            @ unit_vectors.T
        )

    def cells(self, unit_vectors: np.ndarray, lsh_round: int) -> np.ndarray:
        hyperplanes = np.random.default_rng([self.seed, 1, lsh_round]).normal(
            size=(unit_vectors.shape[1], self.cuts)
        )
        return (unit_vectors @ hyperplanes > 0) @ (1 << np.arange(self.cuts))


def embedding_components(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    recall: float = RECALL,
    projections: int = PROJECTIONS,
    cell_rows: int = CELL_ROWS,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Cluster near-duplicate vectors, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each.

    Vectors are linked only if the search finds their double-precision cosine similarity to be at least
    ``min_cosine``. A component is identified by its smallest ID, and the vector with that ID is kept. Exact
    duplicates are searched once, and cells larger than twice ``cell_rows`` are split into tiles so that skew does
    not increase task size.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links. Vectors of
    different lengths are never linked. Duplicate rows count as separate vectors that link to each other. Null IDs
    stay null, and ``component_id`` is null only if every ID in the component is null. Empty input returns no rows.
    Other columns are ignored.
    """
    vector = F.col(quoted(vector_column))
    is_valid = is_finite(vector) & F.exists(vector, lambda x: x != 0)
    fingerprint = F.struct(
        F.xxhash64(vector).alias("low"), F.xxhash64(F.lit(1), vector).alias("high")
    )
    members = vectors.select(
        row_key(id_as_long(id_column), vector).alias("key"),
        F.when(is_valid, fingerprint).alias("fingerprint"),
        vector.alias("vector"),
    )
    nodes = build_nodes(members, vector=F.first("vector"))
    plan = CollisionPlan.calibrate(
        min_cosine, recall, projections, nodes.count() / cell_rows, seed
    )

    tiles = _assign_tiles(nodes, plan, stripe_rows=2 * cell_rows).repartition(
        get_shuffle_partitions(nodes), *_TILE_KEY
    )
    links = tiles.groupBy(*_TILE_KEY).applyInArrow(
        lambda tile: _find_tile_links(tile, plan), LINKS_SCHEMA
    )
    return with_components(members.drop("vector"), nodes, links).select(
        F.col("key.id").alias("vec_id"),
        "n_links",
        F.col("leader.id").alias("component_id"),
        F.col("key.id").eqNullSafe(F.col("leader.id")).alias("kept"),
    )


def count_collisions(
    queries: np.ndarray, candidates: np.ndarray, half_window: float
) -> np.ndarray:
    """For each query and candidate, count the projections where the candidate falls within the query's window.

    Both inputs have one row per projection. In a sorted projection a window is a range of ranks, so unsigned
    wraparound lets a single comparison check both bounds.
    """
    order = np.argsort(candidates, axis=1)
    sorted_projections = np.take_along_axis(candidates, order, axis=1)
    rank_dtype = np.min_scalar_type(candidates.shape[1])
    ranks = np.argsort(order, axis=1).astype(rank_dtype)

    def find_ranks(bounds: np.ndarray, side: str) -> np.ndarray:
        return np.array(
            [
                row.searchsorted(bound, side)
                for row, bound in zip(sorted_projections, bounds, strict=True)
            ],
            rank_dtype,
        )

    start = find_ranks(queries - half_window, "left")
    width = find_ranks(queries + half_window, "right") - start
    counts = np.empty((queries.shape[1], candidates.shape[1]), np.uint8)
    for batch in chunk_slices(len(counts), _QUERY_BATCH_SIZE):
        in_window = ranks[:, None, :] - start[:, batch, None] < width[:, batch, None]
        counts[batch] = in_window.view(np.uint8).sum(axis=0, dtype=np.uint8)
    return counts


def _assign_tiles(nodes: DataFrame, plan: CollisionPlan, stripe_rows: int) -> DataFrame:
    """Replicate each node per LSH round and tile. Cells are hash-partitioned into stripes; each stripe pair is a tile."""

    @F.arrow_udf("array<long>")
    def assign_cells(vectors: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(vectors).to_numpy()
        cells = np.empty((len(vectors), plan.cuttings), np.int64)
        for length in np.unique(lengths):
            unit_vectors = _normalize_vectors(vectors.filter(lengths == length))
            cells[lengths == length] = np.column_stack(
                [
                    plan.cells(unit_vectors, lsh_round)
                    for lsh_round in range(plan.cuttings)
                ]
            )
        return matrix_to_lists(cells)

    with_cells = stored(
        nodes.select(
            "node",
            "copies",
            "vector",
            F.size("vector").alias("length"),
            assign_cells("vector").alias("cells"),
        )
    )
    exploded = with_cells.select(
        "node",
        "copies",
        "vector",
        "length",
        F.posexplode("cells").alias("cutting", "cell"),
    )
    stripe_counts = exploded.groupBy(*_CELL_KEY).agg(
        F.ceil(F.count("*") / stripe_rows).alias("stripes")
    )
    striped = lookup_join(
        exploded, stored(stripe_counts.where("stripes > 1")), _CELL_KEY, "left"
    ).fillna(1, "stripes")
    paired = striped.withColumns(
        {
            "stripe": F.pmod(F.xxhash64("vector"), "stripes"),
            "other": F.explode(F.sequence(F.lit(0), F.col("stripes") - 1)),
        }
    )
    stripe_pair = F.least("stripe", "other").alias("low_stripe"), F.greatest(
        "stripe", "other"
    ).alias("high_stripe")
    return paired.select("node", "copies", "vector", "stripe", *_CELL_KEY, *stripe_pair)


def _find_tile_links(tile: pa.Table, plan: CollisionPlan) -> pa.Table:
    """Find links between a tile's two stripes. A pair only counts in the first LSH round where it shares a cell."""
    unit_vectors = _normalize_vectors(tile["vector"])
    stripes = tile["stripe"].to_numpy()
    left, right = (
        np.flatnonzero(stripes == tile[name][0].as_py())
        for name in ("low_stripe", "high_stripe")
    )
    projected = plan.project(unit_vectors)
    is_candidate = (
        count_collisions(projected[:, left], projected[:, right], plan.half_window)
        >= plan.min_collisions
    )
    if tile["low_stripe"][0] == tile["high_stripe"][0]:
        is_candidate = np.triu(is_candidate, 1)

    row_mask = is_candidate.any(axis=1)
    column_mask = is_candidate.any(axis=0)
    left = left[row_mask]
    right = right[column_mask]
    is_candidate = is_candidate[row_mask][:, column_mask]
    for earlier_round in range(tile["cutting"][0].as_py()):
        if not is_candidate.any():
            break
        is_candidate &= plan.cells(unit_vectors[left], earlier_round)[
            :, None
        ] != plan.cells(unit_vectors[right], earlier_round)
    row, column = np.nonzero(
        is_candidate & (unit_vectors[left] @ unit_vectors[right].T >= plan.min_cosine)
    )
    return summarize_links(
        tile["node"].to_numpy(), tile["copies"].to_numpy(), left[row], right[column]
    )


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize the vectors. Exact prescaling by a power of two avoids overflow and underflow when squaring."""
    matrix = lists_to_matrix(vectors).astype(float)
    scaled = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
