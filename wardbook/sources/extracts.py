"""Raw extracts with standardized column names and derived key columns."""

import re
import threading
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.cells import WHITE_SPACE, padded_id, present, slug
from wardbook.operators.columns import (
    prevent_pushdown,
    quoted,
    require_columns,
    union_all,
    with_optional_columns,
)
from wardbook.session import map_concurrently
from wardbook.sources.csv_files import ROW_NO, LINEAGE_COLUMNS, read_csv_text
from wardbook.sources.layouts import (
    PLACEHOLDER_HEADER,
    Layout,
    column_name,
    column_to_header,
)
from wardbook.sources.tables import read_table


def _is_named_header(header: str) -> bool:
    """Return False for blank headers and for placeholders generated by spreadsheets or Spark."""
    is_placeholder = re.fullmatch("_c[0-9]+", header) or header.startswith(
        PLACEHOLDER_HEADER
    )
    return bool(column_name(header)) and not is_placeholder


class Extract:
    """A raw table and its layout. Accepts either published headers or standardized column names."""

    def __init__(self, layout: Layout, df: DataFrame):
        headers = {name: name.strip(WHITE_SPACE) for name in df.columns}
        column_mapping = {
            name: layout.column(header)
            for name, header in headers.items()
            if _is_named_header(header)
        }
        self.layout = layout
        self.raw = df.selectExpr(
            *[f"{quoted(old)} AS {quoted(new)}" for old, new in column_mapping.items()]
        )
        require_columns(
            self.raw,
            [ROW_NO, *map(layout.column, layout.required_headers)],
            layout.table,
        )
        self.metrics = layout.metric_columns(
            [
                name
                for name in column_mapping.values()
                if name not in (ROW_NO, *LINEAGE_COLUMNS)
            ]
        )
        self._published_headers = {
            new: headers[old]
            for old, new in column_mapping.items()
            if headers[old] != new
        }

    @property
    def key(self) -> list[str]:
        """The columns of ``rows`` that are expected to uniquely identify a row."""
        return ["facility_id", "code_slug"] if self.layout.is_long else ["facility_id"]

    @cached_property
    def rows(self) -> DataFrame:
        """All rows with their raw values and key columns. Missing declared metrics are added as nulls.

        ``raw_id`` and ``raw_code`` are the raw key values, null if missing; ``facility_id`` and ``code_slug``
        are their normalized forms. Wide extracts have null codes.
        """
        id_text = self.layout.id_text("raw_id") if self.layout.id_text else "raw_id"
        return self.cells.withColumn(
            "facility_id", prevent_pushdown(padded_id(id_text))
        )

    @cached_property
    def cells(self) -> DataFrame:
        """``rows`` without the normalized ``facility_id``, which the optimizer cannot prune when unused."""
        layout = self.layout
        null_code = F.lit(None).cast("string")
        raw_code = (
            present(layout.column(layout.code_header)) if layout.is_long else null_code
        )
        raw_keys = {
            "raw_id": present(layout.column(layout.id_header)),
            "raw_code": raw_code,
        }
        df = with_optional_columns(self.raw, self.metrics).withColumns(raw_keys)
        return df.withColumn(
            "code_slug", slug("raw_code") if layout.is_long else null_code
        )

    @cached_property
    def keyed_rows(self) -> DataFrame:
        """The rows with a non-null ID and, in a long extract, a non-null code."""
        return self.rows.where(
            " AND ".join(f"{column} IS NOT NULL" for column in self.key)
        )

    def metric_name(self, column: str) -> str:
        """Return the display name of a metric column."""
        display_names = {**self._published_headers, **self.layout.metric_names}
        return display_names.get(column) or column_to_header(column)


class Extracts:
    """The extracts of one delivery. Each is loaded lazily, so a job requires only those it reads."""

    def __init__(self, spark: SparkSession, reader: Callable[[str], DataFrame]):
        self.spark = spark
        self._read = reader
        self._opened: dict[Layout, Extract] = {}
        self._opening = threading.Lock()

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> "Extracts":
        return cls(spark, lambda table: read_table(spark, data_dir, table))

    @classmethod
    def in_files(
        cls,
        spark: SparkSession,
        paths: Mapping[str, str],
        single_line: Collection[str] = (),
    ) -> "Extracts":
        """Read extracts from CSV ``paths`` keyed by table. Tables in ``single_line`` are treated as splittable."""
        return cls(
            spark,
            lambda table: read_csv_text(spark, paths[table], table in single_line),
        )

    def __getitem__(self, layout: Layout) -> Extract:
        return self.each([layout])[0]

    def each(self, layouts: Sequence[Layout]) -> list[Extract]:
        """Return the extract for each layout, listing files and reading headers concurrently."""
        with self._opening:
            uncached = [layout for layout in layouts if layout not in self._opened]
            extracts = map_concurrently(
                self.spark,
                lambda layout: Extract(layout, self._read(layout.table)),
                uncached,
            )
            self._opened.update(zip(uncached, extracts, strict=True))
        return [self._opened[layout] for layout in layouts]


def union_extracts(extracts: Iterable[Extract], *columns: str) -> DataFrame:
    """Union the selected columns of several extracts, adding ``source_table`` and ``topic``."""
    return union_all(
        (extract.rows if "facility_id" in columns else extract.cells).select(
            F.lit(extract.layout.table).alias("source_table"),
            F.lit(extract.layout.topic).alias("topic"),
            *columns,
        )
        for extract in extracts
    )
