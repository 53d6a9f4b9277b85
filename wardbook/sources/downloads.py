"""Reader for subsequent downloads of the 2026 topics: one CSV file per table row, each with its own layout.

All transformations are row-level projections or explodes. There are no shuffles, so the same plans work
for batch and streaming, and their cost is linear in the size of the text.
"""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions import csv_text
from wardbook.functions.cells import number, padded_id, present, slug, strip
from wardbook.functions.labels import look_up
from wardbook.operators.columns import prevent_pushdown
from wardbook.operators.dedupe import latest_first_order
from wardbook.registry import job
from wardbook.schema import CONTACT_COLUMNS, FACTS
from wardbook.sources.layouts import (
    CONTACT_HEADERS,
    CURRENT_YEAR,
    LONG_TOPICS,
    TOPICS,
    Layout,
)
from wardbook.sources.tables import parquet_path

DOWNLOADS_TABLE = "extract_files"
DOWNLOADS_SCHEMA = "file_id bigint, topic string, file_name string, received_at timestamp_ntz, csv_text string"

FACT_COLUMNS_WITH_LINEAGE = ("file_id", "record_no", "header_name", *FACTS.columns)


def _dispatch_by_topic(build_expr: Callable[[Layout], Column]) -> Column:
    """Return the result of ``build_expr`` for the row's topic layout, or null for unknown topics."""
    return F.coalesce(
        *[
            F.when(F.col("topic") == layout.topic, build_expr(layout))
            for layout in TOPICS
        ]
    )


def _layout_attribute(attribute: str) -> Column:
    """Look up a layout attribute by the row's topic."""
    values_by_topic = {layout.topic: getattr(layout, attribute) for layout in TOPICS}
    return look_up(
        F.col("topic"),
        {topic: value for topic, value in values_by_topic.items() if value is not None},
    )


def _column_position(name: Column) -> Column:
    """Return a column's 1-based position in the file's header, or null if it is missing."""
    return F.nullif(F.array_position("header", name), F.lit(0)).cast("int")


def _field_at(position: Column) -> Column:
    return csv_text.unquote(F.try_element_at("fields", position))


class Downloads:
    """Validates downloaded files and parses the valid ones into records, metric columns and facts."""

    def __init__(self, files: DataFrame):
        self.files = files

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> "Downloads":
        return cls(
            spark.read.schema(DOWNLOADS_SCHEMA).parquet(
                parquet_path(data_dir, DOWNLOADS_TABLE)
            )
        )

    @cached_property
    def checked(self) -> DataFrame:
        """All files with their validation ``status``, ``body`` and, for ``ok`` files, parsed ``header``."""
        body, header = F.col("body"), F.col("header")
        header_names = F.transform(
            csv_text.fields(F.col("header_record")),
            lambda name: strip(csv_text.unquote(name)),
        )
        non_empty_names = F.array_remove(header, "")
        has_duplicate_names = F.size(F.array_distinct(non_empty_names)) < F.size(
            non_empty_names
        )
        status = (
            F.when(_layout_attribute("id_header").isNull(), "unknown_topic")
            .when(csv_text.has_no_record(body), "empty")
            .when(
                has_duplicate_names | ~csv_text.is_well_formed(body, F.size(header)),
                "malformed",
            )
            .when(
                F.size(F.array_except(_layout_attribute("required_headers"), header))
                > 0,
                "missing_column",
            )
            .otherwise("ok")
        )
        return (
            self.files.withColumn(
                "body", csv_text.strip_byte_order_mark(F.col("csv_text"))
            )
            .withColumn("header_record", csv_text.extract_first_record(body))
            .withColumn("header", header_names)
            .withColumn("status", prevent_pushdown(status))
            .withColumn("header", F.when(F.col("status") == "ok", header))
        )

    @property
    def statuses(self) -> DataFrame:
        """Each file's validation status, with column and record counts for ``ok`` files."""
        record_count = F.when(
            F.col("status") == "ok", F.size(csv_text.records(F.col("body"))) - 1
        )
        return self.checked.select(
            "file_id",
            "status",
            F.array_size("header").alias("column_count"),
            record_count.cast("long").alias("record_count"),
        )

    @property
    def rejected_files(self) -> DataFrame:
        return self.checked.where("status != 'ok'").select(
            *self.files.columns, "status"
        )

    @cached_property
    def sound_files(self) -> DataFrame:
        """Valid files, each with a ``metrics`` array of its metric columns' names, slugs and positions."""

        def get_metric_names(layout: Layout) -> Column:
            declared_metrics = list(layout.declared_metrics)
            return (
                F.lit(declared_metrics)
                if declared_metrics
                else F.filter("header", layout.is_metric_header)
            )

        def build_metric_struct(name: Column) -> Column:
            header_slug = F.coalesce(slug(name), F.lit(""))
            return F.struct(
                name.alias("header_name"),
                header_slug.alias("header_slug"),
                _column_position(name).alias("column_no"),
            )

        return self.checked.where("status = 'ok'").withColumn(
            "metrics",
            F.transform(_dispatch_by_topic(get_metric_names), build_metric_struct),
        )

    @cached_property
    def records(self) -> DataFrame:
        """Records from the valid files, normalized to a common schema regardless of column order.

        ``reason`` is null for records that produce facts, and ``no_id`` or ``no_code`` for rejected ones.
        """
        headers = {
            "raw_id": _layout_attribute("id_header"),
            **{name: F.lit(header) for name, header in CONTACT_HEADERS.items()},
            "code": _layout_attribute("code_header"),
            "label": _layout_attribute("label_header"),
        }
        files_with_positions = self.sound_files.withColumns(
            {f"{name}_no": _column_position(header) for name, header in headers.items()}
        )
        records = files_with_positions.select(
            "*", F.posexplode(csv_text.records(F.col("body"))).alias("place", "record")
        )
        parsed_df = (
            records.where("place > 0")
            .withColumn("fields", csv_text.fields(F.col("record")))
            .withColumns({name: _field_at(F.col(f"{name}_no")) for name in headers})
            .withColumns({name: present(name) for name in headers})
            .withColumns(
                {"facility_id": padded_id("raw_id"), "code_slug": slug("code")}
            )
        )
        is_missing_code = (
            F.col("topic").isin([layout.topic for layout in LONG_TOPICS])
            & F.col("code_slug").isNull()
        )
        return parsed_df.select(
            "file_id",
            F.col("place").cast("long").alias("record_no"),
            "topic",
            "received_at",
            "facility_id",
            *CONTACT_COLUMNS,
            "code",
            "code_slug",
            "label",
            F.when(F.col("facility_id").isNull(), "no_id")
            .when(is_missing_code, "no_code")
            .alias("reason"),
            "record",
            "fields",
            "metrics",
        )

    @property
    def rejected_records(self) -> DataFrame:
        records = self.records.select(
            "file_id",
            "record_no",
            "record",
            prevent_pushdown(F.col("reason")).alias("reason"),
        )
        return records.where("reason IS NOT NULL")

    @cached_property
    def facts(self) -> DataFrame:
        """One fact per valid record and metric column, with its lineage and measure name."""
        long_df = self.records.select(
            "*", F.inline(F.when(F.col("reason").isNull(), F.col("metrics")))
        )
        is_wide = F.col("code_slug").isNull()
        is_primary = F.col("header_name") == _layout_attribute("primary_metric")
        label = F.coalesce("label", "code")
        measure_suffix = F.when(is_wide, F.col("header_slug")).when(
            is_primary, F.col("code_slug")
        )
        measure_name = F.when(is_wide, F.col("header_name")).when(is_primary, label)
        measure_suffix = measure_suffix.otherwise(
            F.concat("code_slug", F.lit("__"), "header_slug")
        )
        measure_name = measure_name.otherwise(
            F.concat(label, F.lit(" ("), "header_name", F.lit(")"))
        )
        return long_df.select(
            "file_id",
            "record_no",
            "header_name",
            "facility_id",
            F.concat(_layout_attribute("measure_prefix"), measure_suffix).alias(
                "measure_id"
            ),
            F.lit(CURRENT_YEAR).alias("file_year"),
            number(_field_at(F.col("column_no"))).alias("value"),
            "topic",
            "received_at",
            measure_name.alias("measure_name"),
        )


def fact_precedence() -> list[Column | str]:
    """Return the sort order for deduplicating downloaded facts by key: latest file, then earliest record."""
    return [*latest_first_order("received_at", "file_id"), "record_no", "header_name"]


def is_metric(header_name: Column) -> Column:
    """Check whether a header name is a metric column in the row's topic."""
    return _dispatch_by_topic(lambda layout: layout.is_metric_header(header_name))


@job
def read_extract_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each record's ID, contact details and code from the valid downloads, resolving columns by name."""
    records = Downloads.in_folder(spark, data_dir).records
    return records.select(
        "file_id", "record_no", "topic", "facility_id", *CONTACT_COLUMNS, "code"
    )


@job
def discover_metric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each valid download's metric columns: those that its topic does not classify as metadata."""
    valid_files = Downloads.in_folder(spark, data_dir).sound_files
    # Use inline_outer: with inline, the optimizer would add a filter that evaluates the metrics a second time.
    return valid_files.select("file_id", F.inline_outer("metrics")).where(
        "header_name IS NOT NULL"
    )
