"""The long-format fact table: one row per metric cell of every extract, regardless of layout."""

import operator
from collections.abc import Callable, Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.cells import PLACEHOLDER_TOKENS, number, strip
from wardbook.operators.columns import nullable_text_columns, union_all
from wardbook.operators.dedupe import keep_first, keep_first_colocated
from wardbook.operators.joins import attach
from wardbook.operators.reshape import melt
from wardbook.registry import job
from wardbook.schema import FACTS
from wardbook.sources.extracts import Extract, Extracts
from wardbook.sources.layouts import (
    OUTCOMES,
    PENALTY_PROGRAM,
    READMISSIONS,
    SCORED_TOPICS,
    Layout,
)

# Grouping and sorting this many source rows and facts combined fits in about 150 MB.
ROWS_AND_FACTS_PER_TASK = 1_000_000


def delivered_facts(
    extract: Extract, measure_ids: Collection[str] | None = None
) -> DataFrame:
    """Return one raw fact per metric cell, including duplicate keys and rows with no id or code.

    ``topic``, ``row_no`` and ``metric`` are lineage columns that identify each fact's source cell.
    """
    parsed_df, metrics = _select_keys_and_metrics(extract, extract.rows, measure_ids)
    return _melt_metrics(extract, parsed_df, metrics, measure_ids)


def build_deduplicated_facts(
    extract: Extract, measure_ids: Collection[str] | None = None
) -> DataFrame:
    """Return one fact per hospital and measure, keeping the first source row for each key.

    Deduplication runs before the unpivot, so the shuffle moves one record per source row rather than per cell.
    """
    parsed_df, metrics = _select_keys_and_metrics(extract, extract.rows, measure_ids)
    # Including row_no prevents predicate pushdown below the aggregation, which would clean every code twice.
    deduped_df = keep_first(parsed_df, extract.key, "row_no").dropna(
        subset=[*extract.key, "row_no"]
    )
    return _melt_metrics(extract, deduped_df, metrics, measure_ids)


def build_colocated_facts(
    extract: Extract, filter_hospitals: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return deduplicated facts that pass ``filter_hospitals``, colocated by hospital in size-bounded partitions."""
    parsed_df, metrics = _select_keys_and_metrics(
        extract, extract.rows.where("facility_id IS NOT NULL"), None
    )
    deduped_df = keep_first_colocated(
        parsed_df, extract.key, "row_no", ROWS_AND_FACTS_PER_TASK // (1 + len(metrics))
    )
    return _melt_metrics(
        extract,
        filter_hospitals(deduped_df.dropna(subset=[*extract.key, "row_no"])),
        metrics,
        None,
    )


def get_reporting_hospitals(extract: Extract) -> DataFrame:
    """Return the ``facility_id`` of each deduplicated row with a non-null metric, without unpivoting."""
    has_value = reduce(
        operator.or_,
        [number(name).isNotNull() for name in extract.metrics],
        F.lit(False),
    )
    deduped_df = keep_first(
        extract.rows.select("row_no", *extract.key, has_value.alias("reports")),
        extract.key,
        "row_no",
    )
    return (
        deduped_df.dropna(subset=[*extract.key, "row_no"])
        .where("reports")
        .select("facility_id")
    )


def categorical_results(extract: Extract) -> DataFrame:
    """Return the categorical score and national comparison from each key's first row, if it has either."""

    def clean_label(col_name: str) -> Column:
        return F.when(~strip(col_name).isin(*PLACEHOLDER_TOKENS), strip(col_name))

    scores_df = extract.keyed_rows.select(
        "row_no",
        *extract.key,
        *nullable_text_columns(extract.raw, "score", "compared_to_national"),
    )
    label_cols = {
        "score_label": F.when(number("score").isNull(), clean_label("score")),
        "compared_to_national": clean_label("compared_to_national"),
    }
    labels_df = (
        keep_first(scores_df, extract.key, "row_no")
        .withColumns(label_cols)
        .dropna(how="all", subset=list(label_cols))
    )
    measure_id = extract.layout.measure_id(F.col("code_slug"), F.lit(""))
    return labels_df.withColumns(
        {"measure_id": measure_id, "file_year": F.lit(extract.layout.year)}
    )


def repeated_facts(extract: Extract) -> DataFrame:
    """The ``delivered_facts`` of just the keys that come more than once; other rows are never melted."""
    duplicate_keys_df = (
        extract.keyed_rows.groupBy(*extract.key)
        .count()
        .where("count > 1")
        .select(extract.key)
    )
    parsed_df, metrics = _select_keys_and_metrics(
        extract,
        attach(extract.keyed_rows, duplicate_keys_df, extract.key, "left_semi"),
        None,
    )
    return _melt_metrics(extract, parsed_df, metrics, None)


def _select_keys_and_metrics(
    extract: Extract, df: DataFrame, measure_ids: Collection[str] | None
) -> tuple[DataFrame, list[str]]:
    """Select keys and parsed metrics, pruning rows and columns that the requested measures do not need."""
    layout, metrics = extract.layout, extract.metrics
    if measure_ids is not None:
        requested = [
            layout.split_measure_id(measure_id)
            for measure_id in measure_ids
            if layout.owns(measure_id)
        ]
        metrics = [
            name
            for name in metrics
            if layout.measure_suffix(name) in {suffix for _, suffix in requested}
        ]
        if layout.is_long:
            df = df.where(
                F.col("code_slug").isin(sorted({code for code, _ in requested}))
            )
    numeric_cols = [number(name).alias(name) for name in metrics]
    return df.select("row_no", *extract.key, *numeric_cols), metrics


def _melt_metrics(
    extract: Extract,
    df: DataFrame,
    metrics: Sequence[str],
    measure_ids: Collection[str] | None,
) -> DataFrame:
    layout = extract.layout
    row_specs = [(name, layout.measure_suffix(name), F.col(name)) for name in metrics]
    if not row_specs:
        df, row_specs = df.limit(0), [("", "", 0.0)]
    unpivoted_df = melt(
        df, ["row_no", *extract.key], ["metric", "suffix", "value"], row_specs
    )
    facts_df = unpivoted_df.select(
        "facility_id",
        layout.measure_id(F.col("code_slug"), F.col("suffix")).alias("measure_id"),
        F.lit(layout.year).alias("file_year"),
        "value",
        F.lit(layout.topic).alias("topic"),
        "row_no",
        "metric",
    )
    # With multiple metrics, the unpivot yields every code/metric combination, so drop those not requested.
    if measure_ids is not None and layout.is_long and len(metrics) > 1:
        return facts_df.where(F.col("measure_id").isin(sorted(measure_ids)))
    return facts_df


def get_raw_flags(extract: Extract) -> DataFrame:
    """Return the raw flag of every penalty program row. The flag is text, so it is not in the fact table."""
    year = F.lit(extract.layout.year).alias("file_year")
    return extract.rows.select(
        "row_no",
        "facility_id",
        year,
        *nullable_text_columns(extract.raw, "payment_reduction"),
    )


def get_deduplicated_flags(extract: Extract) -> DataFrame:
    """Return the flag from each hospital's first penalty program row."""
    flags_df = get_raw_flags(extract).where("facility_id IS NOT NULL")
    return keep_first(flags_df, ["facility_id"], "row_no").drop("row_no")


def _unpivot(
    spark: SparkSession, data_dir: str, layouts: Sequence[Layout], *lineage_cols: str
) -> DataFrame:
    extracts = Extracts.in_folder(spark, data_dir).each(layouts)
    return union_all(map(delivered_facts, extracts)).select(
        *lineage_cols, *FACTS.columns
    )


@job
def unpivot_legacy_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each 2011 outcomes row into six facts. Missing rate columns produce null values."""
    return _unpivot(spark, data_dir, [OUTCOMES], "row_no")


@job
def unpivot_scored_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the scored topics into one fact per row and metric. All non-metadata columns are metrics."""
    return _unpivot(spark, data_dir, SCORED_TOPICS, "topic", "row_no", "metric")


@job
def unpivot_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each readmissions row into five facts, reading the code from the measure name column."""
    return _unpivot(spark, data_dir, [READMISSIONS], "row_no", "metric")


@job
def unpivot_penalty_program(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the penalty program's numeric columns into facts, excluding footnotes, dates and the flag."""
    return _unpivot(spark, data_dir, [PENALTY_PROGRAM], "row_no")
