"""League tables: rank groups by their mean and compare them with the overall mean."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions.arithmetic import stable_round


def rank_group_means(
    df: DataFrame,
    partition_cols: Sequence[str],
    group_col: str,
    min_group_size: int,
    decimals: int = 2,
) -> DataFrame:
    """Rank groups by rounded mean ``value`` within ``partition_cols``.

    Groups with fewer than ``min_group_size`` non-null values are omitted but count towards the overall mean.
    Gap and rank use the rounded means to keep the published figures consistent; ties share a rank. The
    windows run over one row per group, which gives the overall mean without a second scan.
    """
    totals_df = df.groupBy(*partition_cols, group_col).agg(
        F.sum("value").alias("total"), F.count("value").alias("members")
    )
    return rank_group_totals(
        totals_df, partition_cols, group_col, min_group_size, decimals
    )


def rank_group_totals(
    totals_df: DataFrame,
    partition_cols: Sequence[str],
    group_col: str,
    min_group_size: int,
    decimals: int = 2,
) -> DataFrame:
    """Rank groups as in ``rank_group_means``, using pre-aggregated ``total`` and ``members`` columns."""
    window = Window.partitionBy(*partition_cols)
    means_df = totals_df.select(
        *partition_cols,
        group_col,
        stable_round(F.try_divide("total", "members"), decimals).alias("group_mean"),
        "members",
        stable_round(
            F.try_divide(F.sum("total").over(window), F.sum("members").over(window)),
            decimals,
        ).alias("overall_mean"),
    )
    return means_df.where(F.col("members") >= max(min_group_size, 1)).withColumns(
        {
            "gap": stable_round(F.col("group_mean") - F.col("overall_mean"), decimals),
            "rank": F.rank().over(window.orderBy(F.desc("group_mean"))),
        }
    )
