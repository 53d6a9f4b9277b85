"""Order-independent sums of doubles that support retracting values.

Every double is an integer multiple of a power of two. These integers are summed exactly per exponent,
so rounding occurs only when the few partial sums are combined.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A double's 52 fraction bits plus two guard bits, in case the logarithm rounds up.
_FRACTION_BITS = 54
_LOWEST_EXPONENT = -1074


def decompose_addends(
    df: DataFrame, group_cols: Sequence[str], value_col: str, weight: Column | int = 1
) -> DataFrame:
    """Decompose each finite value times ``weight`` into ``units * 2 ** exponent``, with the weight as ``members``."""
    exponent = F.greatest(
        F.floor(F.log2(F.abs(value_col))) - _FRACTION_BITS, F.lit(_LOWEST_EXPONENT)
    )
    units = (F.col(value_col) / F.pow(2, exponent)).cast("long").cast(
        "decimal(18,0)"
    ) * F.lit(weight).cast("decimal(19,0)")
    addend_cols = (
        exponent.alias("exponent"),
        units.alias("units"),
        F.lit(weight).cast("long").alias("members"),
    )
    return df.where(F.col(value_col).isNotNull()).select(*group_cols, *addend_cols)


def combine_addends(addends_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate the output of ``decompose_addends`` to one row per group and exponent."""
    sums_df = addends_df.groupBy(*group_cols, "exponent").agg(
        F.sum("units").alias("units"), F.sum("members").alias("members")
    )
    return sums_df.where("members != 0")


def compute_totals(addends_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each group's sum (``total``) and count (``members``) from decomposed addends."""
    terms = F.sort_array(
        F.collect_list(F.col("units").cast("double") * F.pow(2, "exponent"))
    )
    total = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
    return (
        combine_addends(addends_df, group_cols)
        .groupBy(*group_cols)
        .agg(total.alias("total"), F.sum("members").alias("members"))
    )
