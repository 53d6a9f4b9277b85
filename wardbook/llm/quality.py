"""A quality classifier: kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so training needs only the normal
equations, accumulated per partition over all labelled rows. Isotonic regression on out-of-fold scores then maps
a ridge score to the probability that a document is high quality (Zadrozny and Elkan, 2002).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.llm.arrays import matrix_to_lists, lists_to_matrix
from wardbook.llm.tables import id_as_long, stored, sanitize_text, row_as_struct
from wardbook.llm.text_statistics import STATISTICS, TextStatisticsExtractor
from wardbook.operators.columns import quoted

NUM_FEATURES = 384
RIDGE_PENALTY = 0.05
NUM_FOLDS = 5
THRESHOLD = 0.7

# Bin width for calibrating ridge scores, which are clipped to [-1, 2].
_CALIBRATION_STEP = 1 / 200
# Most statistics are ratios. Floor the scale so that low training variance does not amplify small changes.
_MIN_SCALE = 0.05


@dataclass(frozen=True)
class FourierFeatures:
    """Random cosine features whose inner products approximate a Gaussian kernel on standardised statistics."""

    centre: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, centre: np.ndarray, scale: np.ndarray, num_features: int, seed: int
    ) -> "FourierFeatures":
        """Sample random features. The kernel bandwidth is the typical distance of a row from the centre."""
        rng = np.random.default_rng(seed)
        frequencies = rng.normal(size=(len(centre), num_features)) / (
            np.sqrt(len(centre)) * scale[:, None]
        )
        return cls(centre, frequencies, rng.uniform(0, 2 * np.pi, num_features))

    def of(self, statistics: np.ndarray) -> np.ndarray:
        return np.sqrt(2 / len(self.phases)) * np.cos(
            (statistics - self.centre) @ self.frequencies + self.phases
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` with ``base_rate`` as the intercept, plus an isotonic calibration curve.

    The curve maps ridge ``scores`` to the probabilities in ``chances``.
    """

    examples: int
    features: FourierFeatures
    base_rate: float
    weights: np.ndarray
    scores: np.ndarray
    chances: np.ndarray

    def chance(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(
            self.base_rate + self.features.of(statistics) @ self.weights,
            self.scores,
            self.chances,
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    num_features: int = NUM_FEATURES,
    ridge_penalty: float = RIDGE_PENALTY,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Fit the model on all documents labelled 0 or 1, using only text statistics as inputs.

    Statistics are extracted before the join, so no text is shuffled. The driver collects only one set of normal
    equations per fold and a score histogram, regardless of the row count.

    Other labels and null ids are ignored, labels for a duplicate id are averaged, and documents are not
    deduplicated. With a single class the model always predicts that label, and with no labels it predicts 0.5.
    """
    examples_df = stored(
        _build_training_examples(docs, labels, id_column, text_column, label_column)
    )
    columns = [F.col("statistics")[index] for index in range(len(STATISTICS))]
    count, base_rate, centre, scale = examples_df.agg(
        F.count("*"),
        F.avg("label"),
        F.array(*[F.zeroifnull(F.avg(column)) for column in columns]),
        F.array(
            *[F.greatest(F.stddev_pop(column), F.lit(_MIN_SCALE)) for column in columns]
        ),
    ).first()
    fourier = FourierFeatures.draw(
        np.array(centre), np.array(scale), num_features, seed
    )
    if not count:
        return QualityModel(
            0, fourier, 0.5, np.zeros(num_features), np.zeros(1), np.full(1, 0.5)
        )

    def solve_ridge(equations: np.ndarray) -> np.ndarray:
        return np.linalg.solve(
            equations[:, :-1] + ridge_penalty * np.eye(num_features), equations[:, -1]
        )

    fold_equations = _compute_normal_equations(examples_df, fourier, base_rate)
    total_equations = fold_equations.sum(axis=0)
    out_of_fold_weights = np.stack(
        [solve_ridge(total_equations - held_out) for held_out in fold_equations]
    )
    histogram = _compute_score_histogram(
        examples_df, fourier, base_rate, out_of_fold_weights
    )
    return QualityModel(
        count,
        fourier,
        base_rate,
        solve_ridge(total_equations),
        *fit_isotonic_curve(*histogram)
    )


def predict_quality(text: Column, model: QualityModel) -> Column:
    """Return the probability that ``text``, which must be non-null, is high quality."""

    @F.arrow_udf("double")
    def quality_score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        extractor = TextStatisticsExtractor()
        for texts in batches:
            yield pa.array(model.chance(extractor.measure(texts)))

    return quality_score(text)


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Add a 0-to-1 ``score`` for each row's full text, and ``predicted``: 1 if it is at least ``threshold``, else 0.

    Requires no shuffle. Null text is scored as an empty string. Duplicate rows get identical scores, empty input
    gives empty output, and existing ``score`` and ``predicted`` columns are overwritten.
    """
    score = predict_quality(sanitize_text(text_column), model).alias("score")
    scored_df = docs.select(row_as_struct(docs, "score", "predicted"), score)
    return scored_df.select(
        "row.*", "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def filter_by_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Keep the rows that ``score_quality`` classifies as high quality, leaving their columns unchanged."""
    return docs.where(predict_quality(sanitize_text(text_column), model) >= threshold)


def fit_isotonic_curve(
    scores: np.ndarray, rates: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ascending ``scores`` and a non-decreasing fit to ``rates``, using pool adjacent violators (PAVA)."""
    pools: list[tuple[float, float, int]] = []
    for rate, weight in zip(rates, weights, strict=True):
        size = 1
        while pools and pools[-1][0] > rate:
            prev_rate, prev_weight, prev_size = pools.pop()
            rate = (prev_rate * prev_weight + rate * weight) / (prev_weight + weight)
            weight = prev_weight + weight
            size = prev_size + size
        pools.append((rate, weight, size))
    pooled_rates, _, sizes = zip(*pools, strict=True)
    return scores, np.repeat(pooled_rates, sizes)


def _build_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str,
    text_column: str,
    label_column: str,
) -> DataFrame:
    """Return ``statistics``, ``label`` and ``fold`` for each labelled document. Duplicate texts share a fold."""

    def extract_statistics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        extractor = TextStatisticsExtractor()
        for batch in batches:
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "statistics": matrix_to_lists(extractor.measure(batch["text"])),
                }
            )

    texts_df = docs.select(
        id_as_long(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    numeric_labels_df = labels.select(
        id_as_long(id_column).alias("id"),
        F.col(quoted(label_column)).try_cast("double").alias("label"),
    )
    targets_df = (
        numeric_labels_df.where(F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.avg("label").alias("label"))
    )
    joined_df = texts_df.mapInArrow(
        extract_statistics, "id long, statistics array<double>"
    ).join(targets_df, "id")
    return joined_df.select(
        "statistics",
        "label",
        F.pmod(F.xxhash64("statistics"), F.lit(NUM_FOLDS)).alias("fold"),
    )


def _compute_normal_equations(
    examples_df: DataFrame, fourier: FourierFeatures, base_rate: float
) -> np.ndarray:
    """Compute each fold's augmented Gram matrix ``[X.T @ X | X.T @ y]``, where ``y`` is the centred label."""
    shape = NUM_FOLDS, len(fourier.phases), len(fourier.phases) + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            design = np.column_stack(
                [
                    fourier.of(lists_to_matrix(batch["statistics"])),
                    batch["label"].to_numpy() - base_rate,
                ]
            )
            for fold in range(NUM_FOLDS):
                rows = design[batch["fold"].to_numpy() == fold]
                sums[fold] += rows[:, :-1].T @ rows
        if sums.any():
            rows = sums.transpose(1, 0, 2).reshape(shape[1], -1)
            yield pa.record_batch(
                {"feature": np.arange(len(rows)), "sums": matrix_to_lists(rows)}
            )

    def merge_sums(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            lists_to_matrix(batch["sums"]).sum(axis=0, keepdims=True)
            for batch in batches
        )
        yield pa.record_batch(
            {"feature": [key[0].as_py()], "sums": matrix_to_lists(total)}
        )

    schema = "feature long, sums array<double>"
    totals = (
        examples_df.mapInArrow(sum_partition, schema)
        .groupBy("feature")
        .applyInArrow(merge_sums, schema)
        .toArrow()
    )
    return (
        lists_to_matrix(totals.sort_by("feature")["sums"])
        .reshape(shape[1], NUM_FOLDS, -1)
        .transpose(1, 0, 2)
    )


def _compute_score_histogram(
    examples_df: DataFrame,
    fourier: FourierFeatures,
    base_rate: float,
    weights_by_fold: np.ndarray,
) -> np.ndarray:
    """Bin the out-of-fold ridge scores and return the mean scores, mean labels and row counts in bin order."""

    @F.arrow_udf("double")
    def score_out_of_fold(statistics: pa.Array, fold: pa.Array) -> pa.Array:
        weighted = (
            fourier.of(lists_to_matrix(statistics)) * weights_by_fold[fold.to_numpy()]
        )
        return pa.array(np.clip(base_rate + weighted.sum(axis=1), -1, 2))

    scored_df = examples_df.select(
        score_out_of_fold("statistics", "fold").alias("score"), "label"
    )
    bins_df = scored_df.groupBy(F.floor(F.col("score") / _CALIBRATION_STEP)).agg(
        F.avg("score"), F.avg("label"), F.count("*")
    )
    return np.array(sorted(bins_df.collect()))[:, 1:].T
