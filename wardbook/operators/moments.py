"""Linear statistics for a few columns, computed in one Spark pass. Only the moments are collected to the driver."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Eigenvalues below this fraction of the largest are treated as exact collinearity.
_COLLINEARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Moments:
    """Means, population standard deviations and correlations. The last two are 0 for a constant column."""

    columns: list[str]
    count: int
    means: np.ndarray
    deviations: np.ndarray
    correlations: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> "Moments":
        """Compute the moments of ``columns``, which must not contain nulls."""
        pairs = list(combinations_with_replacement(columns, 2))
        count, means, has_variance, covariances = df.selectExpr(
            "count(*)",
            _array_sql(f"avg({name})" for name in columns),
            _array_sql(f"min({name}) < max({name})" for name in columns),
            _array_sql(f"covar_pop({a}, {b})" for a, b in pairs),
        ).first()
        covariance = build_symmetric_matrix(
            np.nan_to_num(np.array(covariances, dtype=float)), len(columns)
        )
        stds = np.sqrt(np.diag(covariance)) * np.array(has_variance, dtype=bool)
        scale = np.outer(stds, stds)
        correlations = np.divide(
            covariance, scale, out=np.zeros_like(scale), where=scale > 0
        )
        return cls(
            list(columns),
            count,
            np.nan_to_num(np.array(means, dtype=float)),
            stds,
            correlations,
        )

    def standardised(self) -> dict[str, Column]:
        """Return a z-score expression for each column, or 0 for a constant column."""
        return {
            name: (F.col(name) - float(mean)) / float(std) if std else F.lit(0.0)
            for name, mean, std in zip(
                self.columns, self.means, self.deviations, strict=True
            )
        }

    def first_component(self) -> tuple[np.ndarray, float | None]:
        """Return the first principal component (unit length, signed to a positive sum) and explained variance ratio."""
        eigenvalues, eigenvectors = np.linalg.eigh(self.correlations)
        weights = eigenvectors[:, -1] * (1 if eigenvectors[:, -1].sum() >= 0 else -1)
        total_variance = np.trace(self.correlations)
        return weights, (
            float(eigenvalues[-1] / total_variance) if total_variance else None
        )

    def regress_last(self) -> tuple[np.ndarray, float | None]:
        """Regress the last column on the others by least squares and return the slopes and R-squared.

        If the solution is not unique, the minimum-norm solution on the standardised scale is used.
        """
        feature_corr = self.correlations[:-1, :-1]
        target_corr = self.correlations[:-1, -1]
        standardised_slopes = (
            np.linalg.pinv(feature_corr, rcond=_COLLINEARITY_TOLERANCE, hermitian=True)
            @ target_corr
        )
        stds = self.deviations[:-1]
        slopes = np.divide(
            standardised_slopes * self.deviations[-1],
            stds,
            out=np.zeros_like(stds),
            where=stds > 0,
        )
        return slopes, (
            float(standardised_slopes @ target_corr) if self.deviations[-1] else None
        )


def build_symmetric_matrix(upper_triangle: np.ndarray, size: int) -> np.ndarray:
    """Build a symmetric matrix from its upper triangle, given in row-major order."""
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = upper_triangle
    return matrix + np.triu(matrix, 1).T


def _array_sql(expressions) -> str:
    return f"array({', '.join(expressions)})"
