"""Exact top-k maximum inner product search using tiled matrix multiplication.

Queries are hash-partitioned into blocks and candidates into shards, both of bounded size, so neither side is
broadcast. Each task multiplies a block by a shard and keeps the top k per query. The partial results are then
merged by tree aggregation.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from wardbook.llm.arrays import lists_to_matrix, find_run_starts, chunk_slices
from wardbook.llm.tables import id_as_long, integer_divide, stored
from wardbook.llm.vectors import is_finite
from wardbook.operators.columns import quoted
from wardbook.operators.joins import get_shuffle_partitions

# 32 MB for each side of a tile.
TILE_COMPONENTS = 1 << 22
FAN_IN = 16

_PRODUCT_QUERIES, _PRODUCT_CANDIDATES = 256, 4096
_MAX_EXACT_DOUBLE = 2.0**52
_MAX_LONG = (1 << 63) - 1


def top_inner_products(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int,
    exclude_own_id: bool = True,
    tile_components: int = TILE_COMPONENTS,
    fan_in: int = FAN_IN,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return up to ``k`` top candidates for each ``query_id``, with their ``rank``, ``vec_id`` and ``score``.

    Ranks start at 1, and ties are broken by ascending id. If both inputs have integer vectors, scores are exact
    longs clamped to +/-(2^63 - 1); otherwise they are doubles. Only vectors of equal length are compared.

    Rows are dropped if the id is null or the vector is null, empty or has a null or non-finite component.
    Ids are deduplicated by keeping the lexicographically smallest vector. If either input is empty, the result
    is empty. Other columns are ignored.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1 and fan_in at least 2.")
    element_types = (
        df.select(quoted(vector_column)).schema[0].dataType.elementType
        for df in (queries_df, candidates_df)
    )
    numeric_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries_df, candidates_df = (
        stored(_prepare_vectors(df, id_column, vector_column, numeric_type))
        for df in (queries_df, candidates_df)
    )

    num_partitions = get_shuffle_partitions(candidates_df)
    num_blocks = _compute_num_blocks(queries_df, tile_components)
    num_shards = max(
        _compute_num_blocks(candidates_df, tile_components),
        math.ceil(num_partitions / num_blocks),
    )

    def group_by_tile(df: DataFrame, block: Column, shard: Column):
        tiles_df = df.select(
            "*",
            block.alias("block"),
            shard.alias("shard"),
            F.size("vector").alias("length"),
        )
        return tiles_df.repartition(num_partitions, "length", "block", "shard").groupBy(
            "length", "block", "shard"
        )

    def search_tile(
        key: tuple[pa.Scalar, ...], block: pa.Table, shard: pa.Table
    ) -> pa.Table:
        query_ids, top_hits = _search_block_top_k(block, shard, k, exclude_own_id)
        return pa.table(
            {
                "query_id": query_ids,
                "shard": np.full(len(query_ids), key[2].as_py()),
                "best": top_hits,
            }
        )

    def hash_to_bucket(num_buckets: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(num_buckets)).cast("int")

    def explode_buckets(num_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))

    tiles = group_by_tile(
        queries_df, hash_to_bucket(num_blocks), explode_buckets(num_shards)
    ).cogroup(
        group_by_tile(
            candidates_df, explode_buckets(num_blocks), hash_to_bucket(num_shards)
        )
    )
    top_k_df = tiles.applyInArrow(
        search_tile,
        f"query_id long, shard long, best array<struct<loss: {numeric_type}, id: long>>",
    )
    while num_shards > 1:
        merged_hits = F.slice(
            F.sort_array(F.flatten(F.collect_list("best"))), 1, k
        ).alias("best")
        top_k_df = top_k_df.groupBy(
            "query_id", integer_divide(F.col("shard"), fan_in).alias("shard")
        ).agg(merged_hits)
        num_shards = math.ceil(num_shards / fan_in)
    return top_k_df.select(
        "query_id", F.posexplode("best").alias("place", "hit")
    ).selectExpr(
        "query_id", "place + 1 AS rank", "hit.id AS vec_id", "-hit.loss AS score"
    )


def _prepare_vectors(
    df: DataFrame, id_column: str, vector_column: str, numeric_type: str
) -> DataFrame:
    vector = F.col(quoted(vector_column)).cast(f"array<{numeric_type}>")
    vectors_df = df.select(id_as_long(id_column).alias("id"), vector.alias("vector"))
    valid_df = vectors_df.where(F.col("id").isNotNull() & is_finite(F.col("vector")))
    return valid_df.groupBy("id").agg(F.min("vector").alias("vector"))


def _compute_num_blocks(df: DataFrame, tile_components: int) -> int:
    return math.ceil(
        (df.agg(F.sum(F.size("vector"))).first()[0] or 1) / tile_components
    )


def _search_block_top_k(
    block: pa.Table, shard: pa.Table, k: int, exclude_own_id: bool
) -> tuple[np.ndarray, pa.Array]:
    """Return the ids of queries with hits, and their top ``k`` hits as (negated score, id) structs, best first."""
    query_ids = block["id"].to_numpy()
    candidate_ids = shard["id"].to_numpy()
    score_dtype = block.schema.field("vector").type.value_type.to_pandas_dtype()
    empty_hits = np.empty(
        0, [("query", np.int64), ("loss", score_dtype), ("id", np.int64)]
    )
    hit_batches = [empty_hits]
    if len(block) and len(shard):
        queries = lists_to_matrix(block["vector"])
        candidates = lists_to_matrix(shard["vector"])
        for query_slice in chunk_slices(len(queries), _PRODUCT_QUERIES):
            top_hits = empty_hits
            for candidate_slice in chunk_slices(len(candidates), _PRODUCT_CANDIDATES):
                scores = _compute_inner_products(
                    queries[query_slice], candidates[candidate_slice]
                )
                # Keep the top k + 1 in case one of them is a self-match.
                cutoff_index = max(scores.shape[1] - k - 1, 0)
                row, column = np.nonzero(
                    scores
                    >= np.partition(scores, cutoff_index, axis=1)[:, cutoff_index, None]
                )
                fields = (
                    query_ids[query_slice][row],
                    -scores[row, column],
                    candidate_ids[candidate_slice][column],
                )
                hits = np.rec.fromarrays(fields, empty_hits.dtype)
                top_hits = _top_k_per_query(
                    np.append(
                        top_hits,
                        hits[hits["id"] != hits["query"]] if exclude_own_id else hits,
                    ),
                    k,
                )
            hit_batches.append(top_hits)
    hits = np.concatenate(hit_batches)
    starts = find_run_starts(hits["query"])
    structs = pa.StructArray.from_arrays(
        [hits["loss"].copy(), hits["id"].copy()], ["loss", "id"]
    )
    return hits["query"][starts], pa.ListArray.from_arrays(
        np.append(starts, len(hits)).astype(np.int32), structs
    )


def _top_k_per_query(hits: np.ndarray, k: int) -> np.ndarray:
    hits = hits[np.lexsort((hits["id"], hits["loss"], hits["query"]))]
    return hits[
        np.arange(len(hits)) - np.searchsorted(hits["query"], hits["query"]) < k
    ]


def _compute_inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute inner products as doubles for speed, then exactly recompute integer results that may be imprecise."""
    left = queries.astype(float)
    right = candidates.astype(float)
    products = left @ right.T
    if queries.dtype.kind == "f":
        return products
    maybe_inexact = (
        np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
        >= _MAX_EXACT_DOUBLE
    )
    products[maybe_inexact] = 0
    scores = products.astype(np.int64)
    for row in np.flatnonzero(maybe_inexact.any(axis=1)):
        exact_scores = candidates[maybe_inexact[row]].astype(object) @ queries[
            row
        ].astype(object)
        scores[row, maybe_inexact[row]] = np.clip(exact_scores, -_MAX_LONG, _MAX_LONG)
    return scores
