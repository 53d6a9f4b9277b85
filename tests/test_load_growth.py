"""A load's shuffle volume and storage size per fact do not grow with the number of tasks."""

from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparing import (
    assert_same_rows,
    collect_sorted_rows,
    count_shuffled_rows,
    get_warehouse_size_bytes,
)
from tests.samples import revision, make_score_row, write_tables
from wardbook.jobs.publishing import ensure_warehouse_loaded, write_facts
from wardbook.jobs.reporting import run_saved_reports
from wardbook.jobs.resume import resume_stopped_rebuild
from wardbook.jobs.revisions import upsert_score_revisions
from wardbook.operators.bitsets import with_dense_index
from wardbook.operators.dedupe import keep_first, keep_first_colocated
from wardbook.plans.star import open_star
from wardbook.schema import FACTS, HOSPITALS
from wardbook.session import setting
from wardbook.sources.layouts import INFECTIONS, SCORED_TOPICS
from wardbook.storage.warehouse import Warehouse

HOSPITAL_COUNT, CODE_COUNT = 200, 50
SOURCE_ROWS = HOSPITAL_COUNT * CODE_COUNT


@pytest.fixture(scope="module")
def extracts_dir(tmp_path_factory) -> str:
    rows = [
        make_score_row(str(n // CODE_COUNT), f"MORT_{n % CODE_COUNT}", n % 7)
        for n in range(SOURCE_ROWS)
    ]
    revisions = [revision(1, "1", 5, 1)]
    return write_tables(
        tmp_path_factory.mktemp("extracts"),
        infections_2026=rows,
        score_revisions=revisions,
    )


@pytest.fixture
def many_tasks(spark):
    """Simulate a large dataset: about as many tasks as measure codes per hospital, and one scan task per file."""
    with (
        setting(spark, "spark.sql.shuffle.partitions", "32"),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        setting(spark, "spark.sql.files.maxPartitionBytes", "4m"),
    ):
        yield


@pytest.mark.usefixtures("many_tasks")
def test_load_colocates_hospital_facts_in_one_file_per_topic(
    spark, extracts_dir, out_dir
):
    upsert_score_revisions(spark, extracts_dir, out_dir)
    stored_df = spark.read.parquet(
        Warehouse(spark, out_dir).folders(FACTS.name)[INFECTIONS.topic]
    )
    assert stored_df.count() == SOURCE_ROWS
    assert (
        stored_df.select("facility_id", F.input_file_name()).distinct().count()
        == HOSPITAL_COUNT
    )


def test_deduplication_colocates_by_leading_key_in_bounded_partitions(spark):
    df = spark.range(200_000).selectExpr("id DIV 20 AS owner", "id % 19 AS code", "id")
    deduped_df = keep_first_colocated(df, ["owner", "code"], "id", 2000)
    assert_same_rows(deduped_df, keep_first(df, ["owner", "code"], "id"))
    partition_assignments = (
        deduped_df.withColumn("task", F.spark_partition_id()).toArrow().to_pandas()
    )
    assert partition_assignments.groupby("owner").task.nunique().max() == 1
    assert partition_assignments.task.value_counts().max() < 3000


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(("owner", "code"), [("0", "id"), ("0", "0"), ("NULL", "id")])
def test_deduplication_spreads_skewed_leading_key_across_partitions(spark, owner, code):
    df = spark.range(40_000).selectExpr(
        f"IF(id < 4000, id DIV 4, {owner}) AS owner",
        f"IF(id < 4000, nullif(id % 3, 0), {code}) AS code",
        "id",
    )
    deduped_df = keep_first_colocated(df, ["owner", "code"], "id", 5000)
    assert_same_rows(deduped_df, keep_first(df, ["owner", "code"], "id"))
    partition_assignments = (
        deduped_df.withColumn("task", F.spark_partition_id()).toArrow().to_pandas()
    )
    assert partition_assignments.task.value_counts().max() < 5000
    assert (
        count_shuffled_rows(spark, deduped_df.select("*").toArrow)
        < len(partition_assignments) + 2000
    )


@pytest.mark.usefixtures("many_tasks")
def test_contact_details_shared_across_topics_are_deduplicated_before_reshuffle(
    spark, tables
):
    rows = [
        make_score_row(
            str(n), "A", facility_name=f"HOSPITAL {n}", address=f"{n} MAIN STREET"
        )
        for n in range(1000)
    ]
    star = open_star(spark, tables(**{layout.table: rows for layout in SCORED_TOPICS}))
    assert count_shuffled_rows(spark, star.table(HOSPITALS).toArrow) <= (
        len(SCORED_TOPICS) + 1
    ) * len(rows)


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.filterwarnings("ignore:.*which the catalog lacks")
def test_saved_reports_shuffle_few_rows_per_hospital(spark, extracts_dir, out_dir):
    ensure_warehouse_loaded(spark, extracts_dir, out_dir)
    assert (
        count_shuffled_rows(spark, lambda: run_saved_reports(spark, out_dir).toArrow())
        < 10 * HOSPITAL_COUNT
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("count", [0, 1, 100])
def test_dense_index_is_contiguous_across_partitions(spark, count):
    df = spark.range(count).selectExpr("id * 3 AS code")
    assert collect_sorted_rows(with_dense_index(df, "code", "number")) == [
        (n * 3, n) for n in range(count)
    ]


@pytest.mark.usefixtures("many_tasks")
def test_resumed_load_shuffle_volume_stays_close_to_source_row_count(
    spark, extracts_dir
):
    assert (
        count_shuffled_rows(
            spark, lambda: resume_stopped_rebuild(spark, extracts_dir).toArrow()
        )
        < 1.5 * SOURCE_ROWS
    )


def make_single_partition_facts(spark, hospital_count: int, measure_count: int):
    return spark.range(hospital_count * measure_count, numPartitions=1).selectExpr(
        f"lpad(string(id DIV {measure_count} * 7919 % 1000000), 6, '0') AS facility_id",
        f"concat('HAIS__', id % {measure_count}) AS measure_id",
        "2026 AS file_year",
        "double(nullif(id % 7, 0)) AS value",
    )


@pytest.mark.parametrize("measures", [6, 20])
def test_storage_per_fact_does_not_grow_with_hospitals_per_file(
    spark, tmp_path, measures
):
    def get_bytes_per_hospital(hospital_count: int) -> float:
        warehouse = Warehouse(spark, tmp_path / str(hospital_count))
        write_facts(
            warehouse,
            INFECTIONS.topic,
            make_single_partition_facts(spark, hospital_count, measures),
        )
        return get_warehouse_size_bytes(warehouse.root) / hospital_count

    assert get_bytes_per_hospital(30_000) < 1.1 * get_bytes_per_hospital(10_000)


def test_file_contains_all_facts_with_at_most_two_contiguous_runs_per_measure(
    spark, out_dir
):
    facts = make_single_partition_facts(spark, HOSPITAL_COUNT, CODE_COUNT)
    assert_same_rows(
        write_facts(Warehouse(spark, out_dir), INFECTIONS.topic, facts), facts
    )
    (path,) = Path(out_dir).rglob("*.parquet")
    assert (
        len(list(groupby(pq.read_table(path)["measure_id"].to_pylist())))
        <= 2 * CODE_COUNT
    )
