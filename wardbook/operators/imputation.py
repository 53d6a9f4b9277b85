"""Regression imputation: estimate each value of a wide table from the other columns of its row.

The columns are modelled as multivariate normal, so the estimate is a linear regression on the row's
other non-null values. Values are clipped first, so that outliers neither weaken the correlations nor
distort the estimates. Clipping bounds and correlations are fitted out of fold, which makes the error
on observed values a true held-out error.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wardbook.functions.arithmetic import (
    LOG_STEPS_PER_UNIT,
    sum_columns,
    round_float_noise,
    log_bucket,
)
from wardbook.operators.columns import create_local_df
from wardbook.operators.moments import build_symmetric_matrix
from wardbook.operators.reshape import melt

# A regression is fitted for every subset of the columns, so the model count grows exponentially.
MAX_COLUMNS = 10

_TAIL_QUANTILE = 0.01
# Row count at which a correlation is shrunk by half. Shrinkage is negligible for much larger samples.
_SHRINKAGE_STRENGTH = 10
_MIN_EIGENVALUE = 0.01


def impute_values(
    df: DataFrame, key: str, columns: Sequence[str], num_folds: int
) -> DataFrame:
    """Return ``observed`` and ``estimate`` per ``key`` and ``column_no``, skipping all-null columns.

    ``df`` must have a ``fold`` less than ``num_folds``. A column with no values outside a row's fold is estimated as 0.
    """
    if len(columns) > MAX_COLUMNS:
        raise ValueError(
            f"At most {MAX_COLUMNS} columns can be estimated from each other."
        )
    other_folds = F.array_remove(F.lit(list(range(num_folds))), F.col("fold"))
    train_df = df.select(F.explode(other_folds).alias("fold"), *columns)
    clipped_cols = _clip_outliers(train_df, columns, num_folds)
    populated_indices = [
        i for i, count in enumerate(df.agg(*map(F.count, columns)).first()) if count
    ]
    models_df = _fit_imputation_models(
        train_df.withColumns(clipped_cols), columns, num_folds
    ).where(F.col("column_no").isin(populated_indices))

    # Each value's model is looked up by a bitmask of the other non-null columns in its row.
    non_null_mask = sum_columns(
        F.col(name).isNotNull().cast("int") * (1 << i) for i, name in enumerate(columns)
    )
    features = {
        f"_input_{i}": F.zeroifnull(clipped_cols[name])
        for i, name in enumerate(columns)
    }
    features_df = df.withColumns({"_known": non_null_mask, **features})
    melt_specs = [
        (i, F.col(name), F.col("_known").bitwiseAND(~(1 << i)))
        for i, name in enumerate(columns)
    ]
    long_df = melt(
        features_df,
        [key, "fold", *features],
        ["column_no", "observed", "known"],
        melt_specs,
    )
    estimate = F.col("intercept") + sum_columns(
        F.col("slopes")[i] * F.col(name) for i, name in enumerate(features)
    )
    # Safe to broadcast: the model table is bounded by the number of folds and MAX_COLUMNS.
    joined_df = long_df.join(F.broadcast(models_df), ["fold", "column_no", "known"])
    return joined_df.select(key, "column_no", "observed", estimate.alias("estimate"))


def _clip_outliers(
    train_df: DataFrame, columns: Sequence[str], num_folds: int
) -> dict[str, Column]:
    """Build expressions that clip each column to its fold's interquantile range, widened by half on each side."""
    quantile_exprs = [
        F.percentile(log_bucket(name), [_TAIL_QUANTILE, 1 - _TAIL_QUANTILE])
        for name in columns
    ]
    bounds = np.zeros((num_folds, len(columns), 2))
    for fold, *bucket_ranges in train_df.groupBy("fold").agg(*quantile_exprs).collect():
        quantiles = np.sinh(
            (np.array([pair or [0, 0] for pair in bucket_ranges]) + [-1, 1])
            / LOG_STEPS_PER_UNIT
        )
        bounds[fold] = quantiles + np.diff(quantiles) * [-0.5, 0.5]

    def get_bound(column_idx: int, side: int) -> Column:
        return F.lit(bounds[:, column_idx, side].tolist())[F.col("fold")]

    return {
        name: F.when(
            F.col(name).isNotNull(),
            F.least(F.greatest(name, get_bound(i, 0)), get_bound(i, 1)),
        )
        for i, name in enumerate(columns)
    }


def _fit_imputation_models(
    train_df: DataFrame, columns: Sequence[str], num_folds: int
) -> DataFrame:
    fold_stats = {
        row.fold: row for row in _compute_fold_statistics(train_df, columns).collect()
    }
    return create_local_df(
        train_df.sparkSession,
        [
            (fold, *model)
            for fold in range(num_folds)
            for model in _solve_regressions(fold_stats.get(fold), len(columns))
        ],
        "fold int, column_no int, known int, intercept double, slopes array<double>",
    )


def _compute_fold_statistics(train_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the column means and the pairwise-complete row counts and covariances for each fold."""
    pairs = list(combinations_with_replacement(columns, 2))
    return train_df.groupBy("fold").agg(
        F.array([round_float_noise(F.avg(name)) for name in columns]).alias("means"),
        F.expr(f"array({', '.join(f'count({a} + {b})' for a, b in pairs)})").alias(
            "overlaps"
        ),
        F.expr(f"array({', '.join(f'covar_pop({a}, {b})' for a, b in pairs)})").alias(
            "covariances"
        ),
    )


def _solve_regressions(
    stats: Row | None, num_columns: int
) -> Iterator[tuple[int, int, float, list[float]]]:
    """Yield (target index, predictor bitmask, intercept, slopes) for each column and each subset of the others."""
    means = np.zeros(num_columns)
    pair_counts = np.zeros((num_columns, num_columns))
    covariance = np.zeros((num_columns, num_columns))
    if stats:
        means, pair_counts, covariance = (
            np.nan_to_num(np.array(stat, dtype=float)) for stat in stats[1:]
        )
        pair_counts = build_symmetric_matrix(pair_counts, num_columns)
        covariance = build_symmetric_matrix(covariance, num_columns)
    stds = np.sqrt(np.diag(covariance))
    inv_stds = np.divide(
        1, stds, out=np.zeros(num_columns), where=stds > 1e-9 * np.abs(means)
    )
    corr = (
        (covariance * np.outer(inv_stds, inv_stds)).clip(-1, 1)
        * pair_counts
        / (pair_counts + _SHRINKAGE_STRENGTH)
    )
    np.fill_diagonal(corr, 1)
    # Pairwise correlations use different rows, so floor the eigenvalues to make the matrix positive definite.
    eigenvalues, eigenvectors = np.linalg.eigh(corr)
    corr = eigenvectors * eigenvalues.clip(min=_MIN_EIGENVALUE) @ eigenvectors.T

    for bitmask in range(1 << num_columns):
        is_predictor = (bitmask >> np.arange(num_columns) & 1).astype(bool)
        standardised_slopes = np.zeros((num_columns, num_columns))
        standardised_slopes[is_predictor] = np.linalg.solve(
            corr[np.ix_(is_predictor, is_predictor)], corr[is_predictor]
        )
        # Round to single precision to drop the digits that depend on summation order.
        slopes = (
            (standardised_slopes * np.outer(inv_stds, stds))
            .astype(np.float32)
            .astype(float)
        )
        for target in np.flatnonzero(~is_predictor):
            yield int(target), bitmask, means[target] - means @ slopes[
                :, target
            ], slopes[:, target].tolist()
