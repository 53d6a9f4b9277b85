"""Shared helpers for the input, intermediate and output tables of the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.operators.columns import quoted
from wardbook.session import setting
from wardbook.storage.scratch import materialize


def id_as_long(column_name: str) -> Column:
    """Cast an id column to long."""
    return F.col(quoted(column_name)).cast("long")


def sanitize_text(column_name: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD so that Python can decode the column."""
    return F.coalesce(
        F.make_valid_utf8(F.col(quoted(column_name)).cast("string")), F.lit("")
    )


def row_as_struct(df: DataFrame, *excluded_columns: str) -> Column:
    """Pack all columns except ``excluded_columns`` into a ``row`` struct to avoid collisions with temporary columns."""
    return F.struct(
        *[quoted(name) for name in df.columns if name.lower() not in excluded_columns]
    ).alias("row")


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a scratch table on shared storage and immediately clean up its upstream shuffle files."""
    with setting(
        df.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        return materialize(df)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, avoiding the precision loss of doubles."""
    return F.call_function("div", dividend, F.lit(divisor))
