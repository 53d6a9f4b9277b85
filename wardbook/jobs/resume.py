"""Resumable fact table load that checkpoints its progress after each source."""

from collections.abc import Callable
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.jobs.publishing import (
    list_ledgers,
    validate_replaced_table,
    invalidate_exports,
    write_facts,
)
from wardbook.operators.columns import create_local_df
from wardbook.plans.star import PublishedStarSchema, StarSource, Star, open_star
from wardbook.registry import job
from wardbook.schema import FACTS
from wardbook.sources.layouts import MEASURE_SOURCES, READMISSIONS
from wardbook.storage.warehouse import Warehouse

_STAGING_TABLE = f"unfinished/{FACTS.name}"
_PROGRESS = "fact_load"


class LoadStopped(RuntimeError):
    """Raised when a load is stopped on request. Rerun the load to resume it."""


def _start_or_resume_run(warehouse: Warehouse, input_dir: str | None) -> dict:
    """Record a new run and return its checkpoint, reusing that of an incomplete load from the same input."""
    if (
        _STAGING_TABLE not in warehouse
        or warehouse.notes[_PROGRESS]["input_dir"] != input_dir
    ):
        warehouse.withdraw(_STAGING_TABLE)
        warehouse.notes[_PROGRESS] = {
            "input_dir": input_dir,
            "runs": 0,
            "completed_in_run": {},
        }
    warehouse.notes[_PROGRESS]["runs"] += 1
    return warehouse.notes[_PROGRESS]


@job
def load_facts_by_source(
    spark: SparkSession,
    source: StarSource,
    out_dir: str | None = None,
    *,
    stop_requested: Callable[[str], bool] = lambda topic: False,
) -> DataFrame:
    """Rebuild the fact table one source at a time, skipping sources completed by an interrupted run.

    A source is complete once its files and its checkpoint entry are published in the same release, so partial
    output is never counted. Readers see the previous fact table until all sources are loaded.
    ``stop_requested`` is called after each topic is written, which lets a scheduler stop the run at a
    deadline. Returns each topic's counts and the number of the run that completed it.
    """
    star = open_star(spark, source)
    warehouse = Warehouse(spark, out_dir)
    checkpoint = _start_or_resume_run(
        warehouse, None if isinstance(source, Star) else str(source)
    )
    completed = checkpoint["completed_in_run"]

    for layout in MEASURE_SOURCES:
        if layout.topic in completed:
            continue
        write_facts(
            warehouse, layout.topic, star.facts_to_store(layout), _STAGING_TABLE
        )
        if stop_requested(layout.topic):
            raise LoadStopped(f"Stopped during {layout.topic}.")
        completed[layout.topic] = checkpoint["runs"]
        warehouse.publish()

    warehouse.rename(_STAGING_TABLE, FACTS.name)
    warehouse.withdraw(*list_ledgers(warehouse, FACTS))
    invalidate_exports(warehouse)
    validate_replaced_table(warehouse, star, FACTS)
    warehouse.publish()

    counts = PublishedStarSchema(warehouse).facts().groupBy("topic")
    counts = counts.agg(
        F.count("*").alias("facts"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
    )
    runs = create_local_df(
        spark, completed.items(), "topic string, completed_in_run int"
    )
    return (
        runs.join(counts, "topic", "left")
        .fillna(0)
        .select("topic", "facts", "null_values", "completed_in_run")
    )


@job
def resume_stopped_rebuild(
    spark: SparkSession,
    source: StarSource,
    out_dir: str | None = None,
    *,
    stop_during: str = READMISSIONS.topic,
) -> DataFrame:
    """Test recovery by stopping a fact load during one topic and resuming it from the checkpoint on disk."""
    root = Warehouse(spark, out_dir).root
    with suppress(LoadStopped):
        load_facts_by_source(
            spark, source, root, stop_requested=lambda topic: topic == stop_during
        )
    return load_facts_by_source(spark, source, root)
