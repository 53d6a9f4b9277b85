"""Cross-fitted logistic regression: every row is scored by a model trained on the other folds."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions.arithmetic import sum_columns
from wardbook.operators.columns import create_local_df
from wardbook.session import map_concurrently

FOLDS = 5

# Coefficients are rounded because their trailing digits depend on task completion order.
_COEFFICIENT_PLACES = 6
_RISK_BINS = 2000
_BASE_RATE_ITERATIONS = 200


def assign_fold(key: str, num_folds: int = FOLDS) -> Column:
    """Assign each row a deterministic fold by hashing ``key``."""
    return F.pmod(F.xxhash64(key), F.lit(num_folds)).cast("int")


def cross_fit(
    df: DataFrame, features: Sequence[str], num_folds: int = FOLDS
) -> DataFrame:
    """Fit one model per ``fold`` on the other folds, returning its ``intercept`` and a coefficient per feature.

    ``df`` must have a ``fold``, non-null ``features`` and a ``label`` of 0, 1 or null. If the training folds
    lack either class, the model cannot be fitted and predicts 0.5.
    """
    labelled_df = df.where("label IS NOT NULL")
    counts = labelled_df.groupBy("fold", "label").count().collect()
    vectors_df = labelled_df.select(
        "fold", "label", array_to_vector(F.array(*features)).alias("features")
    )

    def fit_fold(fold: int) -> tuple:
        class_counts = [
            sum(
                n
                for row_fold, label, n in counts
                if row_fold != fold and label == target
            )
            for target in (0, 1)
        ]
        if not all(class_counts):
            return fold, *[0.0] * (len(features) + 1)
        # A standard normal prior on the standardised weights keeps them finite under perfect separation.
        estimator = LogisticRegression(regParam=1 / sum(class_counts), tol=1e-5)
        model = estimator.fit(vectors_df.where(F.col("fold") != fold))
        return (
            fold,
            *np.round(
                [model.intercept, *model.coefficients.toArray()], _COEFFICIENT_PLACES
            ).tolist(),
        )

    schema = ", ".join(
        ["fold int", *[f"{name} double" for name in ("intercept", *features)]]
    )
    return create_local_df(
        df.sparkSession,
        map_concurrently(df.sparkSession, fit_fold, range(num_folds)),
        schema,
    )


def with_probability(df: DataFrame, models_df: DataFrame, output_col: str) -> DataFrame:
    """Add the positive-class probability predicted by the model for each row's ``fold``."""
    features = [
        column for column in models_df.columns if column not in ("fold", "intercept")
    ]
    # Safe to broadcast: one row per fold.
    weights_df = F.broadcast(
        models_df.select("fold", F.struct("intercept", *features).alias("_model"))
    )
    margin = F.col("_model.intercept") + sum_columns(
        F.col(f"_model.{name}") * F.col(name) for name in features
    )
    return (
        df.join(weights_df, "fold")
        .withColumn(output_col, 1 / (1 + F.exp(-margin)))
        .drop("_model")
    )


def adjust_for_base_rates(
    scored_df: DataFrame,
    probability_col: str,
    flag_cols: Sequence[str],
    train_base_rate: float,
) -> DataFrame:
    """Adjust probabilities for segments whose base rate differs from the training base rate.

    The base rate is estimated from the probabilities themselves, for each combination of the
    boolean ``flag_cols``, by expectation maximisation (Saerens, Latinne and Decaestecker, 2002).
    """
    clipped = F.greatest(F.least(probability_col, F.lit(1 - 1e-12)), F.lit(1e-12))
    log_likelihood_ratio = F.log(clipped / (1 - clipped)) - math.log(
        train_base_rate / (1 - train_base_rate)
    )
    segment = sum_columns(
        F.col(flag).cast("int") * (1 << i) for i, flag in enumerate(flag_cols)
    )
    bins = np.array(
        sorted(
            scored_df.groupBy(segment, F.round(log_likelihood_ratio, 1))
            .count()
            .collect()
        ),
        dtype=float,
    ).reshape(-1, 3)

    def estimate_prior_log_odds(segment_bins: np.ndarray) -> float:
        log_odds, (_, log_ratios, counts) = 0.0, segment_bins.T
        for _ in range(_BASE_RATE_ITERATIONS):
            expected_positives = counts @ (1 / (1 + np.exp(-log_ratios - log_odds)))
            log_odds = math.log(
                (expected_positives + 1) / (counts.sum() - expected_positives + 1)
            )
        return log_odds

    prior_log_odds = F.lit(
        [
            estimate_prior_log_odds(bins[bins[:, 0] == i])
            for i in range(1 << len(flag_cols))
        ]
    )
    return scored_df.withColumn(
        probability_col,
        1 / (1 + F.exp(-log_likelihood_ratio - prior_log_odds[segment])),
    )


def evaluate_held_out(scored_df: DataFrame, probability_col: str) -> DataFrame:
    """Return one row of classification metrics for the labelled rows. Precision and recall use a 0.5 threshold."""
    probability = F.col(probability_col)
    label = F.col("label")
    bins_df = (
        scored_df.where(label.isNotNull())
        .groupBy(F.floor(probability * _RISK_BINS).alias("bin"))
        .agg(
            F.sum(label),
            F.sum(1 - label),
            F.sum(probability),
            F.sum((probability - label) ** 2),
        )
    )
    bin_idx, positives, negatives, probability_sums, squared_errors = (
        np.array(sorted(bins_df.collect()), dtype=float).reshape(-1, 5).T
    )
    num_rows = positives.sum() + negatives.sum()
    predicted_positive = bin_idx >= _RISK_BINS / 2
    ratios = {
        "label_share": (positives.sum(), num_rows),
        "mean_probability": (probability_sums.sum(), num_rows),
        "brier_score": (squared_errors.sum(), num_rows),
        "area_under_roc": (
            positives @ (negatives.cumsum() - negatives / 2),
            positives.sum() * negatives.sum(),
        ),
        "precision": (
            positives[predicted_positive].sum(),
            (positives + negatives)[predicted_positive].sum(),
        ),
        "recall": (positives[predicted_positive].sum(), positives.sum()),
    }
    metrics = [
        float(numerator / denominator) if denominator else None
        for numerator, denominator in ratios.values()
    ]
    schema = ", ".join(["labelled bigint", *[f"{name} double" for name in ratios]])
    return create_local_df(scored_df.sparkSession, [(int(num_rows), *metrics)], schema)
