"""Read CSV files with headers as string columns, tracking row order, using Spark's built-in reader.

Double-quoted fields may contain commas, escaped (doubled) quotes and line breaks, and their contents are
preserved. Records end in LF or CRLF. Input that cannot be parsed losslessly raises an error.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.functions.cells import WHITE_SPACE, strip
from wardbook.functions.csv_text import has_odd_quotes
from wardbook.operators.columns import LayoutError
from wardbook.storage import files
from wardbook.storage.scratch import materialize

ROW_NO = "row_no"
# Lineage for input without row numbers: the source file and the 1-based record number within it.
LINEAGE_COLUMNS = ("csv_file", "csv_record_no")

_QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}


def read_csv_text(
    spark: SparkSession, path: str, single_line: bool = False
) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, as strings to preserve leading zeros.

    The text is parsed once into a scratch table, because jobs scan a table repeatedly, a few columns at a
    time. Unnamed columns are dropped. If the files have no ``row_no`` column, one is generated, ordered by
    file name and position in the file, and the ``LINEAGE_COLUMNS`` are added.

    Fields may contain line breaks, so by default each file is parsed by a single task. Setting ``single_line``
    validates that no record spans multiple lines and allows each file to be split across tasks.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(f"{path} does not exist.")
    line_ending = _detect_required_line_ending(spark, path, single_line)
    # An explicit lineSep prevents the parser from normalizing line breaks in quoted fields.
    options = {
        **_QUOTE_OPTIONS,
        "multiLine": not single_line,
        "lineSep": line_ending or "\n",
    }
    header = _read_header(spark, path, options)
    records = materialize(
        _read_records(spark, path, options, header, ends_may_vary=line_ending is None)
    )
    split_offsets = _compute_split_offsets(records)

    data_columns = [
        F.col(f"cell_{i}").alias(name)
        for i, name in enumerate(header)
        if name not in ("", ROW_NO)
    ]
    if ROW_NO in header:
        row_no = F.col(f"cell_{header.index(ROW_NO)}").try_cast("long")
        validated_row_no = F.coalesce(
            row_no, F.raise_error(f"A row of {path} has no {ROW_NO}.")
        )
        return records.where("NOT is_header").select(
            *data_columns, validated_row_no.alias(ROW_NO)
        )
    index_in_split = F.col("serial") - F.col("first_serial")
    numbered_records = records.join(split_offsets, ["csv_file", "split"]).withColumn(
        "csv_record_no", F.col("before_in_file") + index_in_split
    )
    return numbered_records.where("csv_record_no > 0").select(
        *data_columns,
        (F.col("before") + index_in_split).alias(ROW_NO),
        *LINEAGE_COLUMNS,
    )


def _detect_required_line_ending(
    spark: SparkSession, path: str, single_line: bool
) -> str | None:
    """Return the line ending that all records must use, or None if mixed line endings are allowed.

    Records can usually be split on LF, with any trailing CR trimmed from the fields. If a quoted field itself
    ends in CR, that CR is indistinguishable from a line ending, so the header's line ending is assumed throughout.
    """
    lines = spark.read.text(path, lineSep="\n")
    line = F.col("value")
    is_malformed = has_odd_quotes(line) if single_line else F.lit(False)
    quoted_cr_count, malformed_count = lines.agg(
        F.count_if(line.contains('\r"')), F.count_if(is_malformed)
    ).first()
    if malformed_count:
        raise LayoutError(
            f"{path} has a line break in a field or a stray quote, so it cannot be read line by line."
        )
    if not quoted_cr_count:
        return None
    return "\r\n" if lines.first().value.endswith("\r") else "\n"


def _read_header(spark: SparkSession, path: str, options: dict) -> list[str]:
    """Read, trim and validate the column names in the first record of one of the files."""
    header_row = spark.read.options(**options).csv(path).first()
    if not header_row:
        raise LayoutError(f"{path} has no header.")
    names = [(cell or "").strip(WHITE_SPACE) for cell in header_row]
    if any("\r" in name.replace("\r\n", "") for name in names):
        raise LayoutError(
            f"The records of {path} end in a lone CR; only LF and CRLF can be read."
        )
    if duplicates := sorted({name for name in names if name and names.count(name) > 1}):
        raise LayoutError(
            f"The header of {path} has the columns {duplicates} more than once."
        )
    return names


def _read_records(
    spark: SparkSession,
    path: str,
    options: dict,
    header: Sequence[str],
    ends_may_vary: bool,
) -> DataFrame:
    """Read all records, including headers, into positional columns plus ``surplus`` to detect extra fields."""
    columns = [f"cell_{i}" for i in range(len(header))]
    parsed_df = spark.read.options(**options).csv(
        path, ", ".join(f"{name} string" for name in (*columns, "surplus"))
    )
    if ends_may_vary:
        non_blank_df = parsed_df.where(~F.col("cell_0").eqNullSafe("\r"))
        parsed_df = non_blank_df.selectExpr(
            *[
                rf"nullif(trim(TRAILING '\r' FROM {name}), '') AS {name}"
                for name in parsed_df.columns
            ]
        )
    trimmed_cells = F.transform(
        F.array(*columns), lambda cell: F.coalesce(strip(cell), F.lit(""))
    )
    # Checking the first cell short-circuits the full header comparison for nearly every record.
    is_header = (F.coalesce(strip("cell_0"), F.lit("")) == header[0]) & (
        trimmed_cells == F.lit(list(header))
    )
    return parsed_df.select(
        "*",
        is_header.alias("is_header"),
        F.col("_metadata.file_path").alias("csv_file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("serial"),
    )


def _compute_split_offsets(records: DataFrame) -> DataFrame:
    """Compute each input split's record offset, both within its file and across all files."""
    splits = records.groupBy("csv_file", "split").agg(
        F.min("serial").alias("first_serial"),
        F.count("*").alias("records"),
        F.min_by("is_header", "serial").alias("opens_with_header"),
        F.count("surplus").alias("overlong"),
    )

    def count_preceding(window) -> Column:
        return F.sum("records").over(window) - F.col("records")

    # These windows process only one row per split.
    file_window = Window.partitionBy("csv_file").orderBy("split")
    global_window = Window.orderBy("csv_file", "split")
    splits = materialize(
        splits.withColumns(
            {
                "before_in_file": count_preceding(file_window),
                "before": count_preceding(global_window),
            }
        )
    )
    if invalid_split := splits.where(
        "before_in_file = 0 AND NOT opens_with_header OR overlong > 0"
    ).first():
        reason = (
            "a record with more fields than the header"
            if invalid_split.overlong
            else "another header than the other files"
        )
        raise LayoutError(f"{invalid_split.csv_file} has {reason}.")
    return splits
