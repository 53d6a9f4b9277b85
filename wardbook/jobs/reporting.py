"""Saved reports, ad-hoc SQL and result tables."""

import inspect
import warnings
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.jobs.publishing import validate_written_tables, publish_tables, write_star
from wardbook.measures import AMI_MORTALITY_2011, HEADLINE_MEASURES, TOTAL_HAC_SCORE
from wardbook.operators.columns import union_all
from wardbook.operators.reshape import conditional_aggregates
from wardbook.plans.star import (
    PublishedStarSchema,
    StarSource,
    Star,
    measure_conditions,
    open_star,
)
from wardbook.registry import job
from wardbook.reports.restatements import build_score_versions
from wardbook.reports.standard import STANDARD_REPORTS
from wardbook.session import map_concurrently
from wardbook.sources.revisions import read_feed, get_valid_revisions
from wardbook.storage import files
from wardbook.storage.warehouse import Warehouse

MORTALITY_BY_HOSPITAL_TYPE = """
WITH by_type AS (
    SELECT measure_id, hospital_type, count(*) AS listed, count(value) AS reported, avg(value) AS mean_value
    FROM hospital_measures JOIN hospitals USING (facility_id)
    WHERE measure_id LIKE '%MORT%'
    GROUP BY measure_id, hospital_type
)
SELECT measure_id, hospital_type, measure_name, file_year, listed, reported, mean_value
FROM by_type JOIN measures USING (measure_id)
"""

SCORECARD_MEASURES = {
    "ami_mortality_2011": AMI_MORTALITY_2011,
    **HEADLINE_MEASURES,
    "total_hac_score": TOTAL_HAC_SCORE,
}


class UnknownMeasureWarning(UserWarning):
    """A report references a measure missing from the catalog, so its result will be empty or have null columns."""


def _resolve_published_star(
    spark: SparkSession, source: StarSource, out_dir: str | None
) -> PublishedStarSchema:
    """Open ``source`` if it is a warehouse; otherwise rebuild the star schema in ``out_dir`` from it and open that."""
    star = open_star(spark, source)
    if isinstance(star, PublishedStarSchema):
        return star
    warehouse = Warehouse(spark, out_dir)
    write_star(warehouse, star)
    validate_written_tables(warehouse)
    warehouse.publish()
    return PublishedStarSchema(warehouse)


def get_report_measure_ids(report_name: str, parameters: Mapping) -> set[str]:
    """Return the measure ids that a standard report reads when run with the given parameters."""
    defaults = (
        inspect.getfullargspec(STANDARD_REPORTS[report_name]).kwonlydefaults or {}
    )
    measure_ids = set()
    for name, value in {**defaults, **parameters}.items():
        if "measure" in name:
            measure_ids.update(
                value.values() if isinstance(value, Mapping) else [value]
            )
    return measure_ids


def _warn_of_unknown_measures(star: Star, report_params: Mapping[str, Mapping]) -> None:
    ids_by_report = {
        report: get_report_measure_ids(report, parameters)
        for report, parameters in report_params.items()
    }
    requested_ids = sorted(set().union(*ids_by_report.values()))
    known_ids = {
        row.measure_id for row in star.measures(measure_ids=requested_ids).collect()
    }
    for report, measure_ids in ids_by_report.items():
        for measure_id in sorted(measure_ids - known_ids):
            warnings.warn(
                f"{report} names {measure_id}, which the catalog lacks.",
                UnknownMeasureWarning,
                stacklevel=3,
            )


@job
def run_saved_reports(
    spark: SparkSession,
    source: StarSource,
    out_dir: str | None = None,
    *,
    names: Collection[str] = tuple(STANDARD_REPORTS),
    parameters: Mapping[str, Mapping] | None = None,
) -> DataFrame:
    """Run all or the named standard reports against one published snapshot and overwrite ``reports/<name>``.

    ``parameters`` overrides the defaults per report, e.g. ``{"then_vs_now": {"top": 50}}``. Results are written
    to ``out_dir``, which may be the source warehouse. If ``source`` contains raw extracts, the star schema tables
    in ``out_dir`` are rebuilt from them first. Returns the row count of each written report.
    """
    parameters = parameters or {}
    if unknown := sorted({*names, *parameters} - set(STANDARD_REPORTS)):
        raise LookupError(
            f"Unknown reports {unknown}; choose from {list(STANDARD_REPORTS)}."
        )
    report_params = {name: parameters.get(name, {}) for name in names}
    star = _resolve_published_star(spark, source, out_dir)
    _warn_of_unknown_measures(star, report_params)
    warehouse = Warehouse(spark, out_dir)

    def run_report(name: str) -> None:
        warehouse.export(
            f"reports/{name}",
            STANDARD_REPORTS[name](spark, star, **report_params[name]),
        )

    def count_report_rows(name: str) -> DataFrame:
        return warehouse.read(f"reports/{name}").agg(
            F.lit(name).alias("report_name"), F.count("*").alias("row_count")
        )

    map_concurrently(spark, run_report, report_params)
    warehouse.publish()
    return union_all(map(count_report_rows, report_params))


@job
def sql_over_published_tables(
    spark: SparkSession,
    source: StarSource,
    out_dir: str | None = None,
    *,
    sql: str = MORTALITY_BY_HOSPITAL_TYPE,
    sql_file: str | None = None,
) -> DataFrame:
    """Register the published tables as temp views and run a Spark SQL query from a string or file.

    View names are the table names with ``/`` replaced by ``_``, e.g. ``quarantine_source_rows``. If ``source``
    contains raw extracts, the star schema tables in ``out_dir`` are rebuilt from them first.
    """
    warehouse = _resolve_published_star(spark, source, out_dir).warehouse
    for name in warehouse.names:
        warehouse.read(name).createOrReplaceTempView(name.replace("/", "_"))
    return spark.sql(files.read_text(spark, sql_file) if sql_file else sql)


@job
def hospital_scorecard(
    spark: SparkSession,
    source: StarSource,
    out_dir: str | None = None,
    *,
    measures: Mapping[str, str] = SCORECARD_MEASURES,
) -> DataFrame:
    """Write one wide row per hospital with its headline results, penalty flag and measure counts."""
    star = open_star(spark, source)
    count_exprs = {
        "measures_listed": F.count("*"),
        "measures_reported": F.count("value"),
    }
    hospital_metrics = (
        star.facts()
        .groupBy("facility_id")
        .agg(
            *conditional_aggregates(
                F.max, F.col("value"), measure_conditions(measures)
            ),
            *[expr.alias(name) for name, expr in count_exprs.items()],
        )
    )
    scorecard = (
        star.hospitals.select(
            "facility_id", "hospital_name", "state", "hospital_ownership"
        )
        .join(star.payment_reduction.drop("file_year"), "facility_id", "left")
        .join(hospital_metrics, "facility_id", "left")
        .fillna(0, list(count_exprs))
    )
    return publish_tables(spark, out_dir, {"hospital_scorecard": scorecard})[0]


@job
def score_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the history of every revised score, with the validity period of each value."""
    versions = build_score_versions(get_valid_revisions(read_feed(spark, data_dir)))
    return publish_tables(spark, out_dir, {"score_history": versions})[0]
