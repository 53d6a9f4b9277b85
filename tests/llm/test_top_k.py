"""Tests for tiled top-k search against a brute-force reference."""

import math

import numpy as np
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql
from tests.llm.corpus import with_clashing_columns
from wardbook.llm.definitions import EXACT_TOP_MATCHES
from wardbook.llm.queries import exact_top_matches
from wardbook.llm.top_k import top_inner_products
from wardbook.llm.vectors import quantize
from wardbook.operators.columns import create_local_df

MAX_LONG = 2**63 - 1


def create_vectors_df(spark, rows: list[tuple], element_type: str = "long"):
    return with_clashing_columns(
        create_local_df(
            spark, rows, f"vec_id long, embedding array<{element_type}>"
        ).repartition(3)
    )


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    matches = []
    for query_id, query in sorted(queries):
        eligible_candidates = [
            (candidate_id, vector)
            for candidate_id, vector in candidates
            if candidate_id != query_id and len(vector) == len(query)
        ]
        scores = sorted(
            (-max(-MAX_LONG, min(math.sumprod(query, vector), MAX_LONG)), candidate_id)
            for candidate_id, vector in eligible_candidates
        )
        matches += [
            (query_id, rank, candidate_id, -neg_score)
            for rank, (neg_score, candidate_id) in enumerate(scores[:k], 1)
        ]
    return matches


def test_matches_brute_force_with_ties_small_tiles_and_deep_merge_tree(
    spark, monkeypatch
):
    monkeypatch.setattr("wardbook.llm.top_k._PRODUCT_QUERIES", 7)
    monkeypatch.setattr("wardbook.llm.top_k._PRODUCT_CANDIDATES", 11)
    rows = list(
        enumerate(np.random.default_rng(0).integers(-2, 3, (400, 3)).tolist(), -50)
    )
    rows += [(n, [2, 2, 2]) for n in range(1000, 1200)] + [
        (2000, [1, 1]),
        (2001, [-1, 0]),
        (2002, [5]),
    ]
    queries = rows[::5] + rows[-2:]
    matches_df = top_inner_products(
        create_vectors_df(spark, queries),
        create_vectors_df(spark, rows),
        5,
        tile_components=120,
        fan_in=3,
    )
    assert collect_sorted_rows(matches_df) == brute_force_top_k(queries, rows, 5)


def test_scores_are_exact_beyond_double_precision(spark):
    rows = [
        (0, [2**30, 1]),
        *[(n, [2**30, n]) for n in range(1, 9)],
        (9, [2**62, 2**62]),
        (10, [-(2**62), 0]),
    ]
    assert collect_sorted_rows(
        top_inner_products(
            create_vectors_df(spark, rows), create_vectors_df(spark, rows), 20
        )
    ) == brute_force_top_k(rows, rows, 20)


def test_ignores_invalid_vectors_and_deduplicates_rows(spark):
    valid_rows = [(1, [0.5, -0.25]), (2, [0.0, 0.0]), (3, [-1.5, 2.0])]
    invalid_rows = [
        (4, None),
        (5, []),
        (6, [1.0, None]),
        (7, [math.nan, 1.0]),
        (8, [1.0, -math.inf]),
        (None, [1.0, 1.0]),
    ]
    vectors_df = create_vectors_df(
        spark, [*valid_rows, *invalid_rows, valid_rows[0], (3, [9.0, 9.0])], "float"
    )
    assert collect_sorted_rows(
        top_inner_products(vectors_df, vectors_df, 5)
    ) == brute_force_top_k(valid_rows, valid_rows, 5)
    assert collect_sorted_rows(
        top_inner_products(
            vectors_df.where("vec_id = 1"), vectors_df, 1, exclude_own_id=False
        )
    ) == [(1, 1, 1, 0.3125)]
    quantized_df = (
        vectors_df.where("vec_id >= 3").select(quantize(F.col("embedding"), 3)).dropna()
    )
    assert collect_sorted_rows(quantized_df) == [([-5, 6],), ([27, 27],)]


def test_empty_queries_or_candidates_return_no_rows(spark):
    single_row_df = create_vectors_df(spark, [(1, [1])])
    empty_df = create_vectors_df(spark, [])
    assert [
        top_inner_products(*inputs, 5).count()
        for inputs in (
            (single_row_df, empty_df),
            (empty_df, single_row_df),
            (single_row_df, single_row_df),
        )
    ] == [0, 0, 0]


def test_top_k_on_sample_embeddings_matches_sql_definition(spark, data_dir):
    assert_same_rows(
        exact_top_matches(spark, data_dir), run_sql(EXACT_TOP_MATCHES, data_dir)
    )
