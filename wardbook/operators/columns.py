"""Helpers for validating columns and aligning DataFrame schemas."""

from collections import Counter
from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardbook.functions.cells import present


class LayoutError(ValueError):
    """Raised when a table's columns do not match the expected layout."""


def quoted(name: str) -> str:
    """Quote a column name so it is safe in SQL even if it contains dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def require_columns(
    rows: DataFrame, required_cols: Iterable[str], table_name: str
) -> None:
    """Raise ``LayoutError`` if a required column is missing or any column name is duplicated."""
    column_counts = Counter(rows.columns)
    if missing_cols := [name for name in required_cols if name not in column_counts]:
        raise LayoutError(f"{table_name} lacks the required columns {missing_cols}.")
    if duplicate_cols := [name for name, count in column_counts.items() if count > 1]:
        raise LayoutError(
            f"{table_name} has the columns {duplicate_cols} more than once."
        )


def with_optional_columns(rows: DataFrame, names: Iterable[str]) -> DataFrame:
    """Add an all-null string column for each of ``names`` that is missing."""
    existing_cols = set(rows.columns)
    null_exprs = [
        f"CAST(NULL AS STRING) AS {quoted(name)}"
        for name in names
        if name not in existing_cols
    ]
    return rows.selectExpr("*", *null_exprs) if null_exprs else rows


def nullable_text_columns(rows: DataFrame, *names: str, **aliases: str) -> list[Column]:
    """Build select expressions for raw string columns, mapping missing values and missing columns to null."""
    existing_cols = set(rows.columns)
    column_mapping = {**{name: name for name in names}, **aliases}
    return [
        (
            present(source) if source in existing_cols else F.lit(None).cast("string")
        ).alias(name)
        for name, source in column_mapping.items()
    ]


def prevent_pushdown(expr: Column) -> Column:
    """Wrap ``expr`` so that downstream filters reuse its result instead of recomputing it.

    Predicate pushdown inlines a projected expression into the filter, however expensive it is. The
    optimizer does not push through a generator, so this uses one that yields exactly one row.
    """
    return F.explode(F.array(expr))


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognises as an empty relation."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .limit(0)
        .select([F.lit(None).cast(f.dataType).alias(f.name) for f in struct_type])
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, such as model parameters, readable without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    if not records:
        return create_empty_df(spark, struct_type)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(1)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
