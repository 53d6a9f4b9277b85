"""Check that the optimized search operators return the same results as brute-force pairwise comparison."""

import math
import random
import subprocess
import sys

import numpy as np
import pandas as pd
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows
from wardbook.operators.columns import create_local_df
from wardbook.operators.components import connected_components
from wardbook.operators.correlation import compute_pairwise_moments
from wardbook.operators.edit_distance import find_candidate_pairs, edit_distance_join
from wardbook.operators.geo import GREAT_CIRCLE, find_nearest_locations
from wardbook.operators.neighbors import SpatialPartitioner, nearest_neighbors

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.mark.parametrize("max_edits", [0, 1, 3])
def test_edit_distance_join_matches_brute_force_across_string_lengths(spark, max_edits):
    rng = random.Random(max_edits)

    def apply_random_edits(text: str) -> str:
        for _ in range(rng.randrange(6)):
            pos = rng.choice([0, len(text), rng.randrange(len(text) + 1)])
            text = (
                text[:pos]
                + rng.choice(["", "", "A", "B", "_"])
                + text[pos + rng.randrange(2) :]
            )
        return text

    lengths = [*range(12), 30, *range(60, 68), *range(125, 131), 1030] * 2
    base_texts = ["".join(rng.choices("ABCDEFG", k=length)) for length in lengths]
    base_texts += [base + "_GENERAL_HOSPITAL" for base in base_texts[:12]]
    left_df, right_df = (
        create_local_df(
            spark,
            [
                (town, apply_random_edits(base))
                for base in base_texts * 3
                for town in ("x", "y", None)
            ],
            "town string, text string",
        )
        for _ in range(2)
    )
    all_pairs_df = (
        left_df.toDF("town", "left_text")
        .join(right_df.toDF("town", "right_text"), "town")
        .distinct()
    )
    expected_df = all_pairs_df.withColumn(
        "distance", F.levenshtein("left_text", "right_text")
    ).where(f"distance <= {max_edits}")
    assert collect_sorted_rows(
        edit_distance_join(left_df, right_df, ["town"], max_edits)
    ) == collect_sorted_rows(expected_df)


def test_skewed_join_key_with_similar_names_yields_few_candidate_pairs(spark):
    rng = random.Random(0)
    names = [
        (
            "hot",
            f"SAINT_{''.join(rng.choices('BCDFGHKLMNPRSTAEIOU', k=9))}_GENERAL_HOSPITAL",
        )
        for _ in range(6000)
    ]
    left_df, right_df = (
        create_local_df(spark, rows, "town string, text string")
        for rows in (names[:3000], names[3000:])
    )
    assert find_candidate_pairs(left_df, right_df, ["town"], 3).count() < 20 * 3000


def test_connected_components_on_chain_star_and_ring_graphs(spark):
    chain = [f"c{n}" for n in range(150)]
    star = [f"s{n}" for n in range(80)]
    ring = ["r0", "r1", "r2"]
    edges = [
        *zip(chain, chain[1:]),
        *[(leaf, "s0") for leaf in star] * 2,
        *zip(ring, ring[1:] + ring[:1]),
        ("x", "x"),
    ]
    components_df = connected_components(
        create_local_df(spark, edges, "a string, b string")
    )
    groups = (
        components_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )
    assert sorted(nodes for _, nodes in groups) == sorted(
        map(sorted, [chain, star, ring])
    )
    assert all(component in nodes for component, nodes in groups)


def test_connected_components_ignores_self_loops_and_null_nodes(spark):
    components_df = connected_components(
        create_local_df(spark, [(1, 1), (None, 2)], "a long, b long")
    )
    assert (
        components_df.dtypes == [("node", "bigint"), ("component", "bigint")]
        and components_df.isEmpty()
    )


@pytest.mark.parametrize(
    ("count", "cell_points"), [(1, 50), (4, 50), (1500, 50), (1500, 5000)]
)
def test_nearest_neighbors_handles_clustered_and_duplicate_points(
    spark, count, cell_points
):
    rng = np.random.default_rng(3)
    coords = np.rint(
        rng.normal(size=(count, 3)) * rng.choice([0, 2, 2, 500], size=(count, 1))
    )
    ids = [f"{n:04d}" for n in range(count)]
    points_df = create_local_df(
        spark,
        [(i, *point) for i, point in zip(ids, coords)],
        "id string, x double, y double, z double",
    )

    distances = np.linalg.norm(coords[:, None] - coords, axis=2) + np.diag(
        [np.inf] * count
    )
    nearest = distances.argsort(axis=1, kind="stable")[:, : min(5, count - 1)]
    expected = [
        (ids[i], n, ids[j], distances[i, j])
        for i in range(count)
        for n, j in enumerate(nearest[i], 1)
    ]
    assert (
        collect_sorted_rows(
            nearest_neighbors(points_df, points_df, "xyz", 5, cell_points=cell_points)
        )
        == expected
    )


def test_find_nearest_locations_across_antimeridian_pole_and_cluster_gap(spark):
    rng = random.Random(5)

    def generate_points(prefix: str, *areas: tuple[float, float, float]) -> list[tuple]:
        coords = [
            (lat + rng.uniform(0, size), lon + rng.uniform(0, size))
            for lat, lon, size in areas * 120
        ]
        return [
            (f"{prefix}{n:04d}", lat, (lon + 180) % 360 - 180)
            for n, (lat, lon) in enumerate(coords)
        ]

    def haversine_km(start: tuple, end: tuple) -> float:
        (lat1, lon1), (lat2, lon2) = (
            map(math.radians, point[1:]) for point in (start, end)
        )
        hav = (
            math.sin((lat2 - lat1) / 2) ** 2
            + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
        )
        return math.floor(2 * 6371 * math.asin(math.sqrt(hav)) * 1000 + 0.5) / 1000

    origins = generate_points(
        "o", (10, 178, 2), (89, 100, 1), (40, 40, 0.001), (0, 0, 0.00002), (-60, 0, 5)
    )
    targets = generate_points(
        "p", (10, 180, 2), (89.5, -80, 0.5), (40.5, 40, 0.001), (0, 0, 0.00002)
    )
    nearest = {
        origin[0]: min((haversine_km(origin, target), target[0]) for target in targets)
        for origin in origins
    }
    expected = [
        (origin, 1, target, distance)
        for origin, (distance, target) in nearest.items()
        if distance <= 100
    ]
    input_dfs = (
        create_local_df(spark, rows, "id string, lat double, lon double")
        for rows in (origins, targets)
    )
    assert 0 < len(expected) < len(origins)
    assert (
        collect_sorted_rows(
            find_nearest_locations(*input_dfs, k=1, max_km=100, cell_points=40)
        )
        == expected
    )


@pytest.mark.parametrize("blocks", [{}, {"block_entities": 60, "block_variables": 3}])
def test_pairwise_moments_match_pandas(spark, blocks):
    rng = np.random.default_rng(2)
    base = rng.normal(size=300)
    subset_mask = np.arange(300) < 120
    columns = {
        f"f{n % 3}.noisy{n}": np.where(
            rng.random(300) < 0.7, base + rng.normal(size=300), np.nan
        )
        for n in range(6)
    }
    columns["f0.constant"] = np.full(300, 0.1)
    columns["f1.half"] = np.where(subset_mask, base, np.nan)
    columns["f2.constant_on_that_half"] = np.where(subset_mask, 0.3, base + 5)
    columns["f2.far_off_on_that_half"] = np.where(subset_mask, 1e7 + base, base)
    columns["f0.rare"] = np.where(np.arange(300) < 19, base, np.nan)
    wide_pdf = pd.DataFrame(columns)
    long_rows = [
        (str(entity), name[:2], name, value)
        for (entity, name), value in wide_pdf.stack().dropna().items()
    ]

    long_df = create_local_df(
        spark, long_rows, "entity string, family string, variable string, value double"
    )
    actual = {
        (row.a, row.b): row
        for row in compute_pairwise_moments(long_df, 20, **blocks).collect()
    }
    complete_cases = {
        (a, b): wide_pdf[[a, b]].dropna()
        for a in wide_pdf
        for b in wide_pdf
        if a[:2] < b[:2]
    }
    assert set(actual) == {
        pair for pair, pair_pdf in complete_cases.items() if len(pair_pdf) >= 20
    }
    for pair, row in actual.items():
        pair_pdf = complete_cases[pair]
        assert (row.n, row.mean_a, row.mean_b) == pytest.approx(
            (len(pair_pdf), *pair_pdf.mean())
        )
        assert row.correlation == (
            None
            if pair_pdf.nunique().min() == 1
            else pytest.approx(pair_pdf.corr().iat[0, 1], abs=1e-8)
        )


def test_task_code_deserializes_without_package_installed(tmp_path):
    script = "import pickle, sys; sys.modules['wardbook'] = None; pickle.load(sys.stdin.buffer)"
    serialized = cloudpickle.dumps([SpatialPartitioner(np.eye(3), 1), GREAT_CIRCLE])
    subprocess.run(
        [sys.executable, "-c", script],
        input=serialized,
        cwd=tmp_path,
        check=True,
        timeout=60,
    )
