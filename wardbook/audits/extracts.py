"""Audits that profile the raw extracts and show how cleaning affects their values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.cells import (
    PLACEHOLDER_TOKENS,
    calendar_date,
    number,
    padded_id,
    present,
    slug,
    strip,
)
from wardbook.functions.labels import ownership_label
from wardbook.operators.columns import (
    create_local_df,
    nullable_text_columns,
    union_all,
    with_optional_columns,
)
from wardbook.operators.dedupe import keep_first
from wardbook.operators.joins import attach, lookup_join
from wardbook.operators.reshape import melt
from wardbook.registry import job
from wardbook.sources.extracts import Extract, Extracts, union_extracts
from wardbook.sources.layouts import (
    ALL_SOURCES,
    DIRECTORY,
    LONG_TOPICS,
    MEASURE_SOURCES,
    SCORED_TOPICS,
    TOPICS,
)
from wardbook.storage.scratch import materialize

# A theta sketch retains 2 ** SKETCH_BITS hashes. Distinct counts are exact up to that size, with ~0.8% error above it.
SKETCH_BITS = 14


@job
def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of rows, hospitals, measure codes and metric columns for each extract."""
    extracts = Extracts.in_folder(spark, data_dir).each(ALL_SOURCES)
    sources = create_local_df(
        spark,
        [
            (extract.layout.table, extract.layout.is_long, len(extract.metrics))
            for extract in extracts
        ],
        "source_table string, has_codes boolean, metric_columns int",
    )
    # Two narrow scans are cheaper than one with multiple distinct counts, which would expand every row into three.
    ids = (
        union_extracts(extracts, "raw_id")
        .groupBy("source_table", padded_id("raw_id").alias("id"))
        .count()
    )
    ids = ids.groupBy("source_table").agg(
        F.sum("count").alias("row_count"), F.count("id").alias("facilities")
    )
    codes = union_extracts(
        [extract for extract in extracts if extract.layout.is_long], "raw_code"
    ).distinct()
    codes = codes.groupBy("source_table").agg(
        F.count("raw_code").alias("codes"),
        F.count_distinct(slug("raw_code")).alias("code_slugs"),
    )
    profile = (
        sources.join(ids, "source_table", "left")
        .join(codes, "source_table", "left")
        .fillna(0)
    )
    code_counts = [
        F.when(F.col("has_codes"), F.col(name)).alias(name)
        for name in ("codes", "code_slugs")
    ]
    return profile.select(
        "source_table", "row_count", "facilities", *code_counts, "metric_columns"
    )


@job
def numeric_cell_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count numeric, missing, sentinel and unparsable (loaded as null) values in each metric column."""
    extracts = [
        extract
        for extract in Extracts.in_folder(spark, data_dir).each(MEASURE_SOURCES)
        if extract.metrics
    ]
    column_key = ["source_table", "column_name"]
    cells = union_all(
        melt(
            extract.cells,
            [F.lit(extract.layout.table).alias("source_table")],
            ["column_name", "cell"],
            [(name, F.col(name)) for name in extract.metrics],
        )
        for extract in extracts
    )
    cell = F.col("cell")
    kinds = ("numbers", "missing", "sentinels", "unparsable")
    kind = F.when(present(cell).isNull(), "missing").when(
        number(cell).isNotNull(), "numbers"
    )
    kind = kind.when(strip(cell).isin(*PLACEHOLDER_TOKENS), "sentinels").otherwise(
        "unparsable"
    )
    unparsable_value = F.when(F.col("kind") == "unparsable", cell).alias("junk")
    counts = (
        cells.withColumn("kind", kind)
        .groupBy(*column_key, "kind", unparsable_value)
        .count()
    )
    most_frequent_first = F.when(
        F.col("junk").isNotNull(), F.struct(-F.col("count"), "junk")
    )
    audit = counts.groupBy(*column_key).agg(
        F.sum("count").alias("cells"),
        *[
            F.sum(F.when(F.col("kind") == name, F.col("count"))).alias(name)
            for name in kinds
        ],
        F.min(most_frequent_first)["junk"].alias("top_unparsable"),
    )
    columns = [
        (extract.layout.table, name) for extract in extracts for name in extract.metrics
    ]
    return (
        create_local_df(spark, columns, "source_table string, column_name string")
        .join(audit, column_key, "left")
        .fillna(0)
    )


@job
def facility_id_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw ID that needed trimming or zero-padding to its normalized form."""
    cells = union_extracts(
        Extracts.in_folder(spark, data_dir).each(ALL_SOURCES), "raw_id"
    )
    ids = cells.withColumn("facility_id", padded_id("raw_id"))
    repaired = ids.where(~F.col("raw_id").eqNullSafe(F.col("facility_id")))
    return repaired.groupBy("source_table", "raw_id", "facility_id").agg(
        F.count("*").alias("row_count")
    )


@job
def canonical_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw ownership value in the hospital directory with its canonical label and row count."""
    rows = Extracts.in_folder(spark, data_dir)[DIRECTORY].raw
    counts = rows.groupBy(present("hospital_ownership").alias("raw_ownership")).agg(
        F.count("*").alias("row_count")
    )
    label = ownership_label("raw_ownership").alias("hospital_ownership")
    return counts.select("raw_ownership", label, "row_count")


@job
def measure_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw codes that normalize to the same measure ID and count the hospitals using more than one.

    Every collision involves a variant other than the most frequent, so only keys with such a variant are checked.
    """
    extracts = Extracts.in_folder(spark, data_dir).each(LONG_TOPICS)
    raw_key = ["topic", "raw_code"]
    slug_key = ["topic", "code_slug"]
    counts = (
        union_extracts(extracts, "raw_code")
        .groupBy(raw_key)
        .agg(F.count("*").alias("row_count"))
    )
    variants = materialize(counts.withColumn("code_slug", slug("raw_code")))
    slug_stats = variants.groupBy(slug_key).agg(
        F.max_by("raw_code", "row_count").alias("usual"), F.count("*").alias("ways")
    )
    colliding_codes = materialize(variants.join(slug_stats.where("ways > 1"), slug_key))

    code_rows = lookup_join(
        union_extracts(extracts, "raw_code", "facility_id"), colliding_codes, raw_key
    ).dropna()
    row_key = [*slug_key, "facility_id"]
    candidate_keys = code_rows.where("raw_code != usual").select(row_key).distinct()
    candidate_rows = materialize(
        attach(code_rows, candidate_keys, row_key)
        .select(*row_key, "raw_code")
        .distinct()
    )
    collisions = candidate_rows.join(
        candidate_rows.groupBy(row_key).count().where("count > 1"), row_key
    )
    collision_counts = collisions.groupBy(raw_key).agg(
        F.count("*").alias("clashing_facilities")
    )
    report = colliding_codes.join(collision_counts, raw_key, "left").fillna(0)
    return report.select(*raw_key, "code_slug", "row_count", "clashing_facilities")


@job
def missing_score_footnotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing scores by footnote code, which is dropped during loading. A row can have multiple codes."""
    measure_key = ["topic", "code_slug"]
    rows = union_all(
        with_optional_columns(extract.keyed_rows, ["score", "footnote"]).select(
            F.lit(extract.layout.topic).alias("topic"),
            *extract.key,
            "row_no",
            # Use null for rows with a score to avoid shuffling footnotes that will not be counted.
            F.when(
                number("score").isNull(), F.coalesce(present("footnote"), F.lit(""))
            ).alias("footnote"),
        )
        for extract in Extracts.in_folder(spark, data_dir).each(SCORED_TOPICS)
    )
    missing_scores = keep_first(rows, [*measure_key, "facility_id"], "row_no").where(
        "footnote IS NOT NULL"
    )
    footnotes = materialize(missing_scores.groupBy(*measure_key, "footnote").count())
    codes = F.array_remove(
        F.array_distinct(F.transform(F.split("footnote", ","), strip)), ""
    )
    by_code = footnotes.withColumn("footnote_code", F.explode_outer(codes)).groupBy(
        *measure_key, "footnote_code"
    )
    totals = footnotes.groupBy(*measure_key).agg(F.sum("count").alias("gaps"))
    counts = by_code.agg(F.sum("count").alias("hospitals")).join(totals, measure_key)
    return counts.select(
        *measure_key,
        "footnote_code",
        "hospitals",
        (F.col("hospitals") / F.col("gaps")).alias("share"),
    )


@job
def reporting_period_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the reporting periods for each measure code, with the fraction of its rows in each period.

    Dates are dropped during loading, so hospitals are compared even when their reporting periods differ.
    """
    measure_key = ["topic", "code_slug"]
    period_cols = ["start_date", "end_date"]
    rows = union_all(
        extract.cells.select(
            F.lit(extract.layout.topic).alias("topic"),
            "raw_code",
            *nullable_text_columns(extract.raw, *period_cols),
        )
        for extract in Extracts.in_folder(spark, data_dir).each(LONG_TOPICS)
    )
    raw_counts = rows.groupBy(rows.columns).count()
    cleaned = raw_counts.withColumns(
        {
            "code_slug": slug("raw_code"),
            **{name: calendar_date(name) for name in period_cols},
        }
    )
    periods = materialize(
        cleaned.groupBy(*measure_key, *period_cols).agg(
            F.sum("count").alias("row_count")
        )
    )
    totals = periods.groupBy(*measure_key).agg(F.sum("row_count").alias("all_rows"))
    return periods.join(totals, measure_key).selectExpr(
        *periods.columns, "row_count / all_rows AS share"
    )


@job
def approx_reporting_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct hospitals reporting a numeric value, by state and topic with totals, in one pass.

    The theta sketch retains the smallest hashes, so the estimate depends only on the set of IDs, not on
    row order or duplicates. Totals are computed by merging sketches instead of rescanning the rows.
    """

    def select_reporting_ids(extract: Extract) -> DataFrame:
        metric_values = F.array([number(name) for name in extract.metrics])
        reporting_id = F.when(
            F.array_max(metric_values).isNotNull(), F.col("facility_id")
        ).alias("reporter")
        topic = F.lit(extract.layout.topic).alias("topic")
        return extract.rows.select(
            *nullable_text_columns(extract.raw, "state"), topic, reporting_id
        )

    sketches = (
        union_all(
            map(select_reporting_ids, Extracts.in_folder(spark, data_dir).each(TOPICS))
        )
        .groupBy("state", "topic")
        .agg(
            F.count("reporter").alias("rows"),
            F.theta_sketch_agg("reporter", SKETCH_BITS).alias("ids"),
        )
        .where("rows > 0")
    )
    grain = F.lit(["state_topic", "state", "topic", "all"])[F.grouping_id().cast("int")]
    totals = sketches.cube("state", "topic").agg(
        grain.alias("grain"),
        F.sum("rows").alias("row_count"),
        F.theta_sketch_estimate(F.theta_union_agg("ids", SKETCH_BITS)).alias(
            "approx_hospitals"
        ),
    )
    return totals.select("grain", "state", "topic", "row_count", "approx_hospitals")
