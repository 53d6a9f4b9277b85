"""Unpivot and pivot helpers."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def melt(
    df: DataFrame,
    id_cols: Sequence[str | Column],
    output_cols: Sequence[str],
    row_specs: Iterable[Sequence],
) -> DataFrame:
    """Unpivot each input row into one output row per row spec, preserving nulls.

    Each row spec supplies a literal or column expression for each of ``output_cols``. Unlike
    ``DataFrame.unpivot``, this supports multiple value columns and preserves the input partitioning.
    """
    row_specs = [[F.lit(expr) for expr in spec] for spec in row_specs]
    if len(row_specs) == 1:
        return df.select(
            *id_cols,
            *[
                expr.alias(name)
                for expr, name in zip(row_specs[0], output_cols, strict=True)
            ]
        )
    stack_exprs = [expr for spec in row_specs for expr in spec]
    return df.select(
        *id_cols, F.stack(F.lit(len(row_specs)), *stack_exprs).alias(*output_cols)
    )


def conditional_aggregates(
    agg_func: Callable[[Column], Column],
    value: Column,
    conditions: Mapping[str, Column],
) -> list[Column]:
    """Build one named aggregate of ``value`` per condition for a single-pass pivot. Conditions may overlap."""
    return [
        agg_func(F.when(condition, value)).alias(name)
        for name, condition in conditions.items()
    ]
