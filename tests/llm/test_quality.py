"""Test the quality classifier against a dense fit and on held-out documents. The low-quality text is synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from wardbook.llm.quality import (
    RIDGE_PENALTY,
    FourierFeatures,
    fit_quality_model,
    fit_isotonic_curve,
    filter_by_quality,
    score_quality,
)
from wardbook.llm.queries import quality_scores
from wardbook.llm.text_statistics import STATISTICS, TextStatisticsExtractor
from wardbook.operators.columns import create_local_df

LABELS_SCHEMA = "doc_id long, quality int"


def generate_labelled_texts(seed: int, count: int) -> list[tuple[str, int]]:
    rng = random.Random(seed)
    transforms = [
        str,
        str,
        str.upper,
        lambda text: text.replace(" ", "### "),
        lambda text: f"{text.split()[0]} " * 50,
    ]
    sampled = rng.choices(transforms, k=count)
    return [
        (transform(generate_text(rng, rng.randint(20, 200))), int(transform is str))
        for transform in sampled
    ]


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*generate_labelled_texts(0, 400), strict=True)
    label_rows = [
        *enumerate(labels),
        (3, labels[3]),
        (4, None),
        (5, 7),
        (None, 1),
        (999, 0),
    ]
    docs = documents(spark, [*enumerate(texts), (None, "no id"), (500, "no label")])
    return fit_quality_model(
        with_clashing_columns(docs),
        with_clashing_columns(create_local_df(spark, label_rows, LABELS_SCHEMA)),
    )


def test_text_statistics_match_hand_computed_values():
    [row, blank_row] = TextStatisticsExtractor().measure(
        pa.array(["BUY now now! #1\nBUY now now! #1\n", " \n"])
    )
    stats = dict(zip(STATISTICS, row, strict=True))
    assert stats["log_word_length"] == pytest.approx(np.log(3)) and not blank_row.any()
    assert [
        stats[f"{name}_share"]
        for name in ("letter", "capital", "symbol", "letterless_word")
    ] == [18 / 24, 5 / 18, 2 / 24, 2 / 8]
    assert [stats[f"repeated_{name}_share"] for name in ("word", "pair", "line")] == [
        4 / 8,
        3 / 8,
        1 / 2,
    ]


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(30, 4)) * [1, 10, 1, 1]
    features = FourierFeatures.draw(
        np.zeros(4), np.array([1, 10, 1, 1]), 20_000, seed=1
    ).of(points)
    kernel = np.exp(
        -(((points[:, None] - points) / [1, 10, 1, 1]) ** 2).sum(axis=2) / (2 * 4)
    )
    assert features @ features.T == pytest.approx(kernel, abs=0.04)


def test_isotonic_curve_matches_max_min_of_weighted_means():
    rates, weights = np.random.default_rng(0).uniform(0.1, 1, (2, 12))
    means = {
        (a, b): np.average(rates[a : b + 1], weights=weights[a : b + 1])
        for a in range(12)
        for b in range(a, 12)
    }
    expected = [
        max(min(means[a, b] for b in range(i, 12)) for a in range(i + 1))
        for i in range(12)
    ]
    assert fit_isotonic_curve(np.arange(12), rates, weights)[1] == pytest.approx(
        expected
    )


def test_aggregated_normal_equations_match_dense_solution(model):
    texts, labels = zip(*generate_labelled_texts(0, 400), strict=True)
    design = model.features.of(TextStatisticsExtractor().measure(pa.array(texts)))
    expected = np.linalg.solve(
        design.T @ design + RIDGE_PENALTY * np.eye(design.shape[1]),
        design.T @ (labels - np.mean(labels)),
    )
    assert model.examples == 400 and model.weights == pytest.approx(expected, abs=1e-8)
    assert (np.diff(model.scores) > 0).all() and (np.diff(model.chances) >= 0).all()


def test_filter_drops_only_low_quality_texts_on_unseen_data(spark, model):
    unseen_examples = generate_labelled_texts(1, 200)
    docs = with_clashing_columns(
        documents(spark, [(label, text) for text, label in unseen_examples])
    )
    assert collect_sorted_rows(filter_by_quality(docs, model)) == collect_sorted_rows(
        docs.where("doc_id = 1")
    )


def test_edge_case_scores_depend_only_on_text(spark, model):
    scored = score_quality(
        with_clashing_columns(documents(spark, make_edge_case_rows())), model
    ).collect()
    assert len(scored) == len(make_edge_case_rows())
    assert all(
        0 <= row.score <= 1
        and row.predicted == (row.score >= 0.7)
        and row.row == "extra"
        for row in scored
    )
    assert len({(row.text or "", round(row.score, 9)) for row in scored}) == len(
        {row.text or "" for row in scored}
    )
    assert score_quality(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("marks", "score"), [([], 0.5), ([(1, 1)], 1.0), ([(1, 0), (2, 0)], 0.0)]
)
def test_insufficient_labels_produce_constant_score(spark, marks, score):
    docs = documents(spark, [(1, "one"), (2, None), (3, "THREE!")])
    model = fit_quality_model(docs, create_local_df(spark, marks, LABELS_SCHEMA))
    assert collect_sorted_rows(score_quality(docs, model), "score") == [(score,)] * 3


def test_held_out_accuracy_and_calibration_on_sample_corpus(spark, data_dir):
    predictions_df = (
        quality_scores(spark, data_dir)
        .where("held_out")
        .join(spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id")
    )
    accuracy, brier_score = predictions_df.agg(
        F.avg(F.expr("int(predicted = quality)")),
        F.avg(F.expr("pow(score - quality, 2)")),
    ).first()
    assert accuracy > 0.97 and brier_score < 0.03
