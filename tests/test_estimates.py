"""Tests for sketches and models against exact computations and held-out data."""

import numpy as np
import pandas as pd
import pytest

from tests.comparing import (
    assert_same_rows,
    run_sql_definition,
    collect_sorted_rows,
    run_sql,
)
from tests.samples import make_score_row
from wardbook.audits.extracts import approx_reporting_hospitals
from wardbook.definitions import sql_definition
from wardbook.models.imputation import impute_missing_scores
from wardbook.models.penalty import predict_payment_penalty
from wardbook.models.profiles import composite_quality_index, hospital_peer_clusters
from wardbook.reports.associations import penalty_gap_bootstrap


@pytest.fixture(scope="module", params=["data_dir", "messy_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def get_expected_by_facility(name: str, folder: str) -> pd.DataFrame:
    return run_sql_definition(name, folder).to_pandas().set_index("facility_id")


def collect_by_facility(df) -> pd.DataFrame:
    return df.toPandas().set_index("facility_id").sort_index()


def assert_is_near_quantile(
    estimate: float, values: pd.Series, probability: float
) -> None:
    ranks = np.flatnonzero(np.sort(values.dropna()) == estimate) + 1
    assert (
        np.abs(ranks - probability * values.count()).min() <= 0.01 * values.count() + 1
    )


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    num_positives = labels.sum()
    return (
        (scores.rank()[labels == 1].sum() - num_positives * (num_positives + 1) / 2)
        / num_positives
        / (len(labels) - num_positives)
    )


def test_approx_hospital_counts_are_exact_at_low_cardinality(spark, folder):
    exact_sql = f"""
        SELECT ['state_topic', 'state', 'topic', 'all'][1 + grouping(state, topic)] AS grain, state, topic,
            count(*) AS row_count, count(DISTINCT facility_id) AS approx_hospitals
        FROM ({sql_definition("reporting_rows")}) GROUP BY CUBE (state, topic)
    """
    assert_same_rows(
        approx_reporting_hospitals(spark, folder), run_sql(exact_sql, folder)
    )


def test_approx_hospital_counts_are_close_and_ignore_duplicates_at_high_cardinality(
    spark, tables
):
    rows = [make_score_row(str(n), "X", 1, state=f"S{n % 2}") for n in range(60_000)]
    counts, counts_with_duplicates = (
        collect_sorted_rows(
            approx_reporting_hospitals(spark, tables(infections_2026=input_rows)),
            "grain",
            "state",
            "approx_hospitals",
        )
        for input_rows in (rows, rows[::-1] + rows)
    )
    assert counts == counts_with_duplicates
    assert all(
        count == pytest.approx(30_000 if state else 60_000, rel=0.05)
        for _, state, count in counts
    )


def best_kmeans_cost(points: np.ndarray, k: int, num_runs: int) -> float:
    rng, costs = np.random.default_rng(4), []
    for _ in range(num_runs):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            weights = (np.linalg.norm(points[:, None] - centroids, axis=2) ** 2).min(
                axis=1
            )
            centroids = np.vstack(
                [centroids, rng.choice(points, p=weights / weights.sum())]
            )
        for _ in range(100):
            squared_distances = np.linalg.norm(points[:, None] - centroids, axis=2) ** 2
            centroids = (
                pd.DataFrame(points)
                .groupby(squared_distances.argmin(axis=1))
                .mean()
                .values
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


def test_duplicate_profiles_form_one_cluster_per_distinct_profile(spark, tables):
    folder = tables(
        infections_2026=[
            make_score_row(str(n), "A", 0.1 if n % 3 else 7) for n in range(9)
        ]
        + [make_score_row(str(n), "B", 0.1) for n in range(9)]
    )
    measures = {"a": "HAIS__A", "b": "HAIS__B"}
    clusters = collect_sorted_rows(
        hospital_peer_clusters(spark, folder, measures=measures)
    )
    assert [row[1:] for row in clusters] == [(1, 0.0), (2, 0.0), (2, 0.0)] * 3
    constant_index_df = composite_quality_index(
        spark, folder, measures={"b": "HAIS__B"}
    )
    assert set(collect_sorted_rows(constant_index_df, "quality_index")) == {(0.0,)}


def test_hospital_label_does_not_leak_into_its_predicted_risk(spark, tables):
    ratios = [make_score_row(str(n), "HAI_1_SIR", n / 20) for n in range(40)]

    def predict_risks(labels: list[str]) -> pd.Series:
        program_rows = [
            {"facility_id": str(n), "payment_reduction": label}
            for n, label in enumerate(labels)
        ]
        return collect_by_facility(
            predict_payment_penalty(
                spark, tables(infections_2026=ratios, hac_program_2026=program_rows)
            )
        ).penalty_risk

    before, after = (
        predict_risks([target_label] + ["No"] * 25 + ["Yes"] * 14)
        for target_label in ("No", "Yes")
    )
    assert before["000000"] == after["000000"] and not before.equals(after)
    assert set(predict_risks(["No"] * 40)) == {0.5}


def test_observed_score_does_not_leak_into_its_imputed_estimate(spark, tables):
    base_rows = [
        make_score_row(str(n), code, n * 0.1 + n % 3)
        for n in range(40)
        for code in ("HAI_1_SIR", "HAI_2_SIR")
    ]

    def compute_estimates(target_score: float) -> list[tuple]:
        folder = tables(
            infections_2026=[make_score_row("0", "HAI_1_SIR", target_score), *base_rows]
        )
        return collect_sorted_rows(
            impute_missing_scores(spark, folder),
            "facility_id",
            "measure_id",
            "estimate",
        )

    before = compute_estimates(1)
    after = compute_estimates(900)
    assert len(before) == 80 and before[0] == after[0] and before != after


@pytest.mark.parametrize(
    "job",
    [
        penalty_gap_bootstrap,
        predict_payment_penalty,
        hospital_peer_clusters,
        impute_missing_scores,
    ],
)
def test_results_are_independent_of_partitioning(spark, data_dir, request, job):
    baseline = collect_sorted_rows(job(spark, data_dir))
    request.getfixturevalue("many_partitions")
    assert collect_sorted_rows(job(spark, data_dir)) == baseline
