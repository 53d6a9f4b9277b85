"""The measure catalog, inferred from the extracts so that new measures require no code changes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions.cells import present, slug
from wardbook.operators.dedupe import keep_first
from wardbook.operators.reshape import melt
from wardbook.sources.extracts import Extract
from wardbook.sources.layouts import SCORED_TOPICS


def is_secondary_metric() -> Column:
    """Return a predicate matching a score's supporting metrics, such as its denominator, estimates or sample."""
    is_scored = F.col("topic").isin([layout.topic for layout in SCORED_TOPICS])
    return is_scored & (F.regexp_count("measure_id", F.lit("__")) > 1)


def measures_of(extract: Extract) -> DataFrame:
    """Return one measure per metric column for a wide extract, or per code and metric column for a long one."""
    layout = extract.layout
    if layout.is_long:
        codes_df = _get_first_labels(extract)
        measure_names = [
            F.concat(
                "label",
                F.lit(
                    f" ({extract.metric_name(name)})"
                    if layout.measure_suffix(name)
                    else ""
                ),
            )
            for name in extract.metrics
        ]
    else:
        codes_df = extract.raw.sparkSession.range(0, 1, numPartitions=1)
        measure_names = [extract.metric_name(name) for name in extract.metrics]
    row_specs = list(
        zip(map(layout.measure_suffix, extract.metrics), measure_names, strict=True)
    )
    if not row_specs:
        codes_df = codes_df.limit(0)
        row_specs = [("", "")]
    return melt(
        codes_df, codes_df.columns, ["suffix", "measure_name"], row_specs
    ).select(
        layout.measure_id(F.col("code_slug"), F.col("suffix")).alias("measure_id"),
        "measure_name",
        F.lit(layout.topic).alias("topic"),
        F.lit(layout.year).alias("file_year"),
    )


def _get_first_labels(extract: Extract) -> DataFrame:
    """Return a ``label`` per code slug: the name on its first row, falling back to the raw code."""
    layout = extract.layout
    has_label_col = (
        layout.label_header
        and layout.column(layout.label_header) in extract.raw.columns
    )
    label = F.coalesce(
        *([present(layout.column(layout.label_header))] if has_label_col else []),
        "raw_code",
    )
    # Hash-aggregate first so that only the few distinct code/label pairs are cleaned and sorted.
    labels_df = extract.cells.groupBy("raw_code", label.alias("label")).agg(
        F.min("row_no").alias("row_no")
    )
    return keep_first(
        labels_df.withColumn("code_slug", slug("raw_code")).dropna(),
        ["code_slug"],
        "row_no",
    )
