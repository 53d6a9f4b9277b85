"""Tests for resampling and iterative fitting against analytical results or a dense solver."""

import math

import numpy as np
import pytest

from tests.comparing import collect_sorted_rows
from wardbook.operators.bootstrap import bootstrap_means
from wardbook.operators.columns import create_local_df
from wardbook.operators.cross_tables import rake, fit_ridge_effects
from wardbook.operators.kmeans import fit_kmeans
from wardbook.operators.logistic import adjust_for_base_rates
from wardbook.operators.moments import Moments
from wardbook.operators.sums import decompose_addends, compute_totals

BINS_SCHEMA = "team string, value double, frequency bigint"


@pytest.mark.parametrize("chunk_places", [1, 1000])
def test_bootstrap_preserves_sample_size_and_follows_binomial_distribution(
    spark, chunk_places
):
    bins_df = create_local_df(
        spark, [("a", 1.0, 2), ("a", 10.0, 1), ("a", 100.0, 2)], BINS_SCHEMA
    )
    means_df = bootstrap_means(
        bins_df, ["team"], 6000, seed=1, chunk_places=chunk_places
    )
    # The values are powers of ten, so each digit of a resample's total is the draw count for one value.
    totals = np.rint([row.mean * 5 for row in means_df.collect()]).astype(int)
    draw_counts = np.array([totals % 10, totals // 10 % 10, totals // 100])
    assert (draw_counts.sum(axis=0) == 5).all()
    for counts, p in zip(draw_counts, [0.4, 0.2, 0.4], strict=True):
        expected_pmf = [math.comb(5, n) * p**n * (1 - p) ** (5 - n) for n in range(6)]
        assert np.bincount(counts, minlength=6) / 6000 == pytest.approx(
            expected_pmf, abs=0.02
        )


def test_raking_alternates_row_and_column_scaling(spark):
    cells_df = create_local_df(
        spark,
        [
            ("a", "x", 3, 10, 12),
            ("a", None, 1, 10, 8),
            (None, "x", 2, 10, 12),
            (None, None, 5, 10, 8),
        ],
        "state string, kind string, members bigint, state_total bigint, kind_total bigint",
    )
    margins = {"state": "state_total", "kind": "kind_total"}
    counts = np.array([[5, 2], [1, 3]])
    weights = np.ones((2, 2))
    for _ in range(7):
        weights *= 10 / (weights * counts).sum(axis=1, keepdims=True)
        weights *= [8, 12] / (weights * counts).sum(axis=0)
    assert [
        row[-1] for row in collect_sorted_rows(rake(cells_df, margins, sweeps=7))
    ] == pytest.approx(weights.ravel(), rel=1e-12)


@pytest.mark.parametrize("factors", [["state", "kind"], ["kind", "state"]])
def test_ridge_effects_solve_the_normal_equations(spark, factors):
    cells = [
        ("a", "x", 4000, 900.0),
        ("a", "y", 1, -2.0),
        ("b", "x", 2, -1.0),
        ("b", "y", 3000, -897.0),
    ]
    design_matrix = np.array(
        [[level in cell[:2] for level in "abxy"] for cell in cells], dtype=float
    )
    counts, excess = np.array([cell[2:] for cell in cells]).T
    expected = np.linalg.solve(
        design_matrix.T * counts @ design_matrix + np.eye(4), design_matrix.T @ excess
    )
    cells_df = create_local_df(
        spark, cells, "state string, kind string, members bigint, excess double"
    )
    effects = collect_sorted_rows(fit_ridge_effects(cells_df, factors))
    assert [effect for _, effect in effects] == pytest.approx(expected, abs=1e-11)


def test_regression_handles_constant_and_collinear_features(spark):
    rows = [(float(n), 2.0 * n + 1, 0.1, 3.0 * n + n % 2) for n in range(20)]
    moments = Moments.of(
        create_local_df(
            spark, rows, "a double, b double, c double, y double"
        ).repartition(3),
        "abcy",
    )
    slopes, r_squared = moments.regress_last()
    data = np.array(rows)
    fitted = moments.means[-1] + (data[:, :3] - moments.means[:3]) @ slopes
    assert fitted == pytest.approx(
        np.polyval(np.polyfit(data[:, 0], data[:, 3], 1), data[:, 0])
    )
    assert slopes[2] == 0 and 0.99 < r_squared < 1


def test_kmeans_finds_small_outlier_cluster_regardless_of_partitioning(spark):
    rng = np.random.default_rng(0)
    points = np.concatenate(
        [
            rng.normal(centroid, 0.2, (size, 2))
            for centroid, size in ((-1, 2000), (1, 2000), (40, 2))
        ]
    )
    points_df = create_local_df(
        spark,
        [(f"{n:04d}", *point) for n, point in enumerate(points)],
        "id string, x double, y double",
    )
    model = fit_kmeans(points_df, "xy", 3)
    assert sorted(model.sizes) == [2, 2000, 2000]
    assert (fit_kmeans(points_df.repartition(7), "xy", 3).means == model.means).all()


def test_probabilities_are_adjusted_to_group_base_rates(spark):
    rng = np.random.default_rng(0)
    # Scores for the two classes are normal with means -1 and 1, and the model was trained on balanced classes.
    rows = [
        (
            is_rare,
            1 / (1 + math.exp(-2 * rng.normal(1 if rng.random() < base_rate else -1))),
        )
        for is_rare, base_rate in [(True, 0.05), (False, 0.7)] * 3000
    ]
    adjusted_df = adjust_for_base_rates(
        create_local_df(spark, rows, "is_rare boolean, risk double"),
        "risk",
        ["is_rare"],
        0.5,
    )
    assert dict(
        collect_sorted_rows(adjusted_df.groupBy("is_rare").avg())
    ) == pytest.approx({True: 0.05, False: 0.7}, abs=0.025)


def test_exact_sums_are_unaffected_by_row_order_or_retracting_a_large_value(spark):
    values = [
        *np.random.default_rng(0).normal(size=1000)
        * 10.0 ** np.arange(-5, 5).repeat(100),
        0.0,
        5e-324,
        2 - 2e-16,
    ]
    values_df = create_local_df(
        spark, [("a", value) for value in [*values, None]], "team string, value double"
    )
    retracted_df = create_local_df(
        spark, [("a", 1.7e308), ("b", 1.0)], "team string, value double"
    )
    [(_, total, count)] = baseline = collect_sorted_rows(
        compute_totals(decompose_addends(values_df, ["team"], "value"), ["team"])
    )
    assert (total, count) == (pytest.approx(math.fsum(values), rel=1e-14), len(values))
    addends_df = decompose_addends(
        values_df.union(retracted_df).repartition(7), ["team"], "value"
    ).union(decompose_addends(retracted_df, ["team"], "value", -1))
    assert collect_sorted_rows(compute_totals(addends_df, ["team"])) == baseline
