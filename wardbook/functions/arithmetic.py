"""Rounding and ratio helpers for published metrics."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

LOG_STEPS_PER_UNIT = 50


def round_float_noise(value: Column, places: int = 9) -> Column:
    """Round away floating-point error that depends on summation order."""
    return F.round(value, places)


def stable_round(value: Column, places: int) -> Column:
    """Round half away from zero, giving the same result regardless of partitioning."""
    return F.round(round_float_noise(value), places)


def percent(numerator: Column, denominator: Column, places: int = 1) -> Column:
    """Return ``numerator`` as a rounded percentage of ``denominator``, or null if ``denominator`` is 0."""
    return stable_round(F.try_divide(numerator * 100.0, denominator), places)


def log_bucket(value: Column | str) -> Column:
    """Assign a value to a log-scale bucket about 2% wide, limiting the state needed for exact percentiles."""
    return F.rint(F.asinh(value) * LOG_STEPS_PER_UNIT)


def sum_columns(columns: Iterable[Column]) -> Column:
    return reduce(operator.add, columns)


def weighted_sum(columns: Iterable[Column], weights: Iterable[float]) -> Column:
    return sum_columns(
        column * float(weight) for column, weight in zip(columns, weights, strict=True)
    )


def mean_ignore_nulls(values: Sequence[Column]) -> Column:
    """Return the row-wise mean of the non-null values, or null if all are null."""
    return F.try_divide(
        sum_columns(map(F.zeroifnull, values)),
        sum_columns(value.isNotNull().cast("int") for value in values),
    )
