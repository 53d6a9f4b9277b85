"""Test embedding deduplication by collision counting against brute-force cosine similarity."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.corpus import with_clashing_columns
from tests.llm.linking import expected_components
from wardbook.llm.embedding_dedup import (
    CollisionPlan,
    count_collisions,
    embedding_components,
)
from wardbook.llm.queries import embedding_near_duplicates
from wardbook.operators.columns import create_local_df


def create_vectors_df(spark, rows: list[tuple]):
    return with_clashing_columns(
        create_local_df(
            spark, rows, "vec_id long, embedding array<double>"
        ).repartition(3)
    )


def units(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def generate_similar_vectors(
    rng: np.random.Generator, originals: np.ndarray, cosine: float
) -> np.ndarray:
    noise = rng.normal(size=originals.shape)
    orthogonal = units(
        noise - (noise * originals).sum(axis=1, keepdims=True) * originals
    )
    return cosine * originals + math.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize("others", [1, 255, 256, 300])
def test_count_collisions_counts_projections_within_window(others):
    rng = np.random.default_rng(0)
    queries, candidates = (
        rng.integers(-8, 8, (9, count)) / 4 for count in (70, others)
    )
    assert (
        count_collisions(queries, candidates, 0.5)
        == (abs(queries[:, :, None] - candidates[:, None]) <= 0.5).sum(axis=0)
    ).all()


def test_collision_threshold_has_high_recall_and_few_false_positives():
    rng = np.random.default_rng(0)
    plan = CollisionPlan.calibrate(0.9, 0.99, 32, cells=1, seed=0)
    originals = units(rng.normal(size=(2000, 64)))
    counts = count_collisions(
        plan.project(originals),
        plan.project(generate_similar_vectors(rng, originals, 0.9)),
        plan.half_window,
    )
    assert (np.diag(counts) >= plan.min_collisions).mean() > 0.99 and (
        counts >= plan.min_collisions
    ).mean() < 0.002


def test_matches_pairs_just_above_threshold_but_not_below(spark):
    rng = np.random.default_rng(1)
    originals = units(rng.normal(size=(1500, 64)))
    matrix = np.concatenate(
        [
            originals,
            generate_similar_vectors(rng, originals[:1000], 0.9001),
            generate_similar_vectors(rng, originals[1000:], 0.8999),
        ]
    )
    components_df = embedding_components(
        create_vectors_df(spark, list(enumerate(matrix.tolist()))), cell_rows=100
    )
    duplicates = collect_sorted_rows(
        components_df.where("NOT kept"), "component_id", "vec_id", "n_links"
    )
    assert len(duplicates) >= 990 and set(duplicates) <= {
        (n, n + 1500, 1) for n in range(1000)
    }


@pytest.mark.usefixtures("many_partitions")
def test_counts_each_edge_once_for_dense_cluster_chain_and_duplicates(spark):
    rng = np.random.default_rng(2)
    originals = units(rng.normal(size=(400, 32)))
    chain = [originals[1:2]]
    for _ in range(12):
        chain.append(generate_similar_vectors(rng, chain[-1], 0.94))
    cluster = generate_similar_vectors(rng, originals[[0] * 300], 0.99)
    matrix = np.concatenate(
        [
            originals,
            cluster,
            *chain[1:],
            originals[[2] * 200],
            cluster[:5],
            3 * originals[3:9],
        ]
    )
    ids = rng.permutation(len(matrix)).tolist()
    components_df = embedding_components(
        create_vectors_df(spark, list(zip(ids, matrix.tolist(), strict=True))),
        cell_rows=40,
    )
    expected = expected_components(ids, units(matrix) @ units(matrix).T >= 0.9)
    assert Counter(collect_sorted_rows(components_df.drop("kept"))) == expected


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    valid_rows = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (None, [2.0, 2.0]),
        (22, [1.0, 1.0, 0.0]),
        (None, [-1.0]),
    ]
    components_df = embedding_components(
        create_vectors_df(
            spark,
            [
                *enumerate(invalid_vectors),
                *valid_rows,
                (23, [1.0, -1.0]),
                (23, [1.0, -1.0]),
            ],
        )
    )
    assert collect_sorted_rows(components_df) == [
        (None, 0, None, True),
        (None, 2, 20, False),
        *[(n, 0, n, True) for n in range(12)],
        (20, 2, 20, True),
        (21, 2, 20, False),
        (22, 0, 22, True),
        *[(23, 1, 23, True)] * 2,
    ]
    assert embedding_components(create_vectors_df(spark, [])).collect() == []


def test_sample_embedding_components_match_brute_force(spark, data_dir):
    ids, matrix = zip(
        *collect_sorted_rows(
            spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id", "embedding"
        ),
        strict=True,
    )
    expected = expected_components(
        ids, units(np.array(matrix)) @ units(np.array(matrix)).T >= 0.9
    )
    assert (
        Counter(
            collect_sorted_rows(embedding_near_duplicates(spark, data_dir).drop("kept"))
        )
        == expected
    )
