"""Reader for the 2022 archive: a union of two wide topic files, with hospital name and ID in a single field."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.cells import before_final_parentheses, number, present
from wardbook.functions.labels import ownership_label
from wardbook.operators.columns import with_optional_columns
from wardbook.operators.dedupe import keep_first
from wardbook.operators.reshape import melt
from wardbook.sources.extracts import Extract, Extracts
from wardbook.sources.layouts import ARCHIVE, ARCHIVE_METRICS

RECORD_KEY = ["facility_id", "topic"]
_SITE_COLUMNS = ("beds", "lat", "lon")

_MEASURE_IDS = {
    name: ARCHIVE.measure_prefix + ARCHIVE.measure_suffix(name)
    for name in ARCHIVE.declared_metrics
}

# Maps each archived measure ID to its source topic.
MEASURE_TOPICS = {
    _MEASURE_IDS[name]: topic
    for topic, names in ARCHIVE_METRICS.items()
    for name in names
}


class Archive:
    """Archived hospital data, deduplicated to each hospital's first row in each of the two topics."""

    def __init__(self, extract: Extract):
        self.extract = extract

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> "Archive":
        return cls(Extracts.in_folder(spark, data_dir)[ARCHIVE])

    @cached_property
    def records(self) -> DataFrame:
        """One row per hospital and topic, with the parsed name, ownership label and numeric columns."""
        raw_df = with_optional_columns(
            self.extract.keyed_rows, ["hospital_ownership", *_SITE_COLUMNS]
        )
        parsed_df = raw_df.where(F.col("topic").isin(*ARCHIVE_METRICS)).select(
            *RECORD_KEY,
            "row_no",
            before_final_parentheses("raw_id").alias("hospital_name"),
            ownership_label(present("hospital_ownership")).alias("hospital_ownership"),
            *[
                number(name).alias(name)
                for name in (*_SITE_COLUMNS, *self.extract.metrics)
            ],
        )
        return keep_first(parsed_df, RECORD_KEY, "row_no")

    @property
    def facts(self) -> DataFrame:
        """One fact per record and rate column of its topic. Measure IDs include the year to avoid key collisions."""
        variants = [
            (MEASURE_TOPICS[measure_id], measure_id, F.col(name))
            for name, measure_id in _MEASURE_IDS.items()
        ]
        long_df = melt(
            self.records, RECORD_KEY, ["filled_by", "measure_id", "value"], variants
        )
        year = F.lit(ARCHIVE.year).alias("file_year")
        return long_df.where("topic = filled_by").select(
            "facility_id", "measure_id", year, "value"
        )

    @property
    def attributes(self) -> DataFrame:
        """Each hospital's first positive bed count, first valid coordinate pair and first non-null ownership."""
        has_valid_coordinates = F.col("lat").between(-90, 90) & F.col("lon").between(
            -180, 180
        )
        validity_checks = {
            "beds": F.col("beds") > 0,
            "lat": has_valid_coordinates,
            "lon": has_valid_coordinates,
            "hospital_ownership": F.col("hospital_ownership").isNotNull(),
        }
        return self.records.groupBy("facility_id").agg(
            *[
                F.min_by(name, F.when(is_valid, F.col("row_no"))).alias(name)
                for name, is_valid in validity_checks.items()
            ]
        )
