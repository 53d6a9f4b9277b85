"""The hospital dimension: one row per facility, reconciled from the 2011 directory and the 2026 topics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.cells import tidy, yes_no
from wardbook.functions.labels import ownership_label
from wardbook.operators.columns import nullable_text_columns, union_all
from wardbook.operators.dedupe import keep_first, keep_last
from wardbook.operators.reshape import conditional_aggregates
from wardbook.registry import job
from wardbook.schema import CONTACT_COLUMNS
from wardbook.sources.extracts import Extract, Extracts
from wardbook.sources.layouts import CONTACT_HEADERS, DIRECTORY, TOPICS, column_name

# Maps each contact column of the dimension to its source column in the topic extracts.
CONTACT_SOURCES = {
    name: column_name(header) for name, header in CONTACT_HEADERS.items()
}


def build_directory_records(directory: Extract) -> DataFrame:
    """Return each hospital's first directory row, with normalized text and canonical categories."""
    cleaned_cols = {name: tidy(name) for name in (*CONTACT_COLUMNS, "hospital_type")}
    cleaned_cols["county"] = F.upper(cleaned_cols["county"])
    cleaned_cols["hospital_ownership"] = ownership_label("hospital_ownership")
    cleaned_cols["emergency_services"] = yes_no(tidy("emergency_services"))
    raw_cols = nullable_text_columns(directory.raw, *cleaned_cols, address="address_1")
    deduped_df = keep_first(
        directory.keyed_rows.select("facility_id", "row_no", *raw_cols),
        ["facility_id"],
        "row_no",
    )
    return deduped_df.select(
        "facility_id", *[expr.alias(name) for name, expr in cleaned_cols.items()]
    )


def get_contact_rows(topics: Sequence[Extract]) -> DataFrame:
    """Return contact details from every topic row with an id. ``source_no`` is the topic's index in ``topics``."""
    return union_all(
        topic.rows.select(
            "facility_id",
            F.lit(source_no).alias("source_no"),
            "row_no",
            *nullable_text_columns(topic.raw, **CONTACT_SOURCES),
        )
        for source_no, topic in enumerate(topics)
    ).where("facility_id IS NOT NULL")


def _get_contact_candidates(topics: Sequence[Extract]) -> DataFrame:
    """Return each hospital's first row per topic, hash-aggregating first so only distinct records are sorted.

    A contact record shared by several topics collapses to one row holding its first ``row_no`` in each topic.
    """
    topic_conditions = {
        f"_first_in_{i}": F.col("source_no") == i for i in range(len(topics))
    }
    first_row_aggs = conditional_aggregates(F.min, F.col("row_no"), topic_conditions)
    distinct_contacts_df = (
        get_contact_rows(topics)
        .groupBy("facility_id", *CONTACT_SOURCES)
        .agg(*first_row_aggs)
    )
    first_contact_aggs = [
        F.min_by(F.struct(*CONTACT_SOURCES), first_row_col)
        for first_row_col in topic_conditions
    ]
    grouped_df = distinct_contacts_df.groupBy("facility_id").agg(
        F.array(first_contact_aggs).alias("offers")
    )
    candidates_df = grouped_df.select(
        "facility_id", F.posexplode_outer("offers").alias("source_no", "offer")
    )
    return candidates_df.where("offer IS NOT NULL").select(
        "facility_id", "source_no", "offer.*"
    )


def select_best_contact_records(
    topics: Sequence[Extract], *, whole: bool = False
) -> DataFrame:
    """Select each hospital's most complete contact record, never mixing address fields across records.

    Candidates are the hospital's first row in each topic, ranked by completeness of address and ZIP code.
    Ties go to the later topic. ``names_differ`` flags conflicting hospital names among the candidates.

    ``whole=True`` returns the same rows using far less memory, but prevents pruning of unused contact columns.
    """
    dedupe_keys = ["facility_id", "source_no"]
    candidates_df = (
        _get_contact_candidates(topics)
        if whole
        else keep_first(get_contact_rows(topics), dedupe_keys, "row_no")
    )
    completeness = F.col("address").isNotNull().cast("int") + F.col(
        "zip_code"
    ).isNotNull().cast("int")
    return keep_last(
        candidates_df.drop("row_no").withColumn("completeness", completeness),
        ["facility_id"],
        F.col("completeness") * len(topics) + F.col("source_no"),
        F.count("*").cast("int").alias("sources"),
        (F.min("hospital_name") != F.max("hospital_name")).alias("names_differ"),
    )


def merge_eras(directory_df: DataFrame, contacts_df: DataFrame) -> DataFrame:
    """Full outer join the 2011 and 2026 hospitals, preferring 2026 values and filling nulls from 2011.

    No extract includes beds or coordinates; ``backfill_beds_and_location`` populates them from the archive.
    """
    legacy_df = directory_df.withColumn("in_2011_data", F.lit(1)).alias("old")
    current_df = contacts_df.withColumn("in_2026_data", F.lit(1)).alias("new")
    return current_df.join(legacy_df, "facility_id", "full").selectExpr(
        "facility_id",
        *[f"coalesce(new.{name}, old.{name}) AS {name}" for name in CONTACT_COLUMNS],
        "hospital_type",
        "hospital_ownership",
        "emergency_services",
        *[f"CAST(NULL AS DOUBLE) AS {name}" for name in ("beds", "lat", "lon")],
        "coalesce(in_2011_data, 0) AS in_2011_data",
        "coalesce(in_2026_data, 0) AS in_2026_data",
        "IF(names_differ, 1, 0) AS has_name_conflict_2026",
    )


def build_hospital_dimension(extracts: Extracts, *, whole: bool = False) -> DataFrame:
    directory, *topics = extracts.each([DIRECTORY, *TOPICS])
    return merge_eras(
        build_directory_records(directory),
        select_best_contact_records(topics, whole=whole),
    )


def get_known_hospital_ids(extracts: Extracts) -> DataFrame:
    """Return the same ids and era flags as ``build_hospital_dimension``, reading only the id columns."""
    ids_df = union_all(
        extract.rows.selectExpr("facility_id", f"{extract.layout.year} AS year")
        for extract in extracts.each([DIRECTORY, *TOPICS])
    )
    era_flags = [
        F.expr(f"max(int(year = {year})) AS in_{year}_data") for year in (2011, 2026)
    ]
    return (
        ids_df.where("facility_id IS NOT NULL").groupBy("facility_id").agg(*era_flags)
    )


@job
def clean_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the 2011 directory to one conformed row per hospital."""
    return build_directory_records(Extracts.in_folder(spark, data_dir)[DIRECTORY])


@job
def most_complete_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hospital's best 2026 contact record, its source topic and the number of candidate topics."""
    contacts_df = select_best_contact_records(
        Extracts.in_folder(spark, data_dir).each(TOPICS)
    )
    source_topic = F.lit([layout.topic for layout in TOPICS])[F.col("source_no")].alias(
        "source_topic"
    )
    return contacts_df.select(
        "facility_id", source_topic, "sources", "completeness", *CONTACT_COLUMNS
    )
