"""Check that final streaming results are independent of batch size, arrival order, failures and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import (
    assert_same_rows,
    run_sql_definition,
    collect_sorted_rows,
    get_warehouse_size_bytes,
)
from tests.messy import generate_messy_tables
from tests.samples import day, append_stream_file, revision, make_score_row
from wardbook.operators.dedupe import deduplicate_within_batches
from wardbook.storage.warehouse import Warehouse
from wardbook.streaming import downloads, revisions, runner
from wardbook.streaming.runner import Pace

FACT_DEPENDENT_STREAMS = (
    revisions.stream_state_mortality,
    revisions.stream_worst_quartile_alerts,
)


def fail_at_second_release(monkeypatch, after_publishing: bool) -> None:
    original_publish = Warehouse.publish

    def failing_publish(warehouse: Warehouse) -> None:
        should_fail = warehouse.release == 1
        if after_publishing or not should_fail:
            original_publish(warehouse)
        if should_fail:
            raise ConnectionError("Made-up loss of the cluster.")

    monkeypatch.setattr(Warehouse, "publish", failing_publish)


@pytest.mark.parametrize(
    ("stream", "after_publishing"),
    [
        (downloads.stream_extract_files, True),
        (revisions.stream_clean_revisions, True),
        (revisions.stream_clean_revisions, False),
        (revisions.stream_latest_scores, True),
        (revisions.stream_daily_completeness, False),
        (revisions.stream_state_mortality, True),
        (revisions.stream_worst_quartile_alerts, True),
    ],
)
def test_stream_recovers_from_failure_without_data_loss_or_duplicates(
    spark, messy_dir, tmp_path, out_dir, monkeypatch, stream, after_publishing
):
    table = (
        "extract_files"
        if stream is downloads.stream_extract_files
        else "score_revisions"
    )
    rows = generate_messy_tables(seed=7)[table]
    for batch_no in range(3):
        landing_dir = append_stream_file(tmp_path, table, rows[batch_no::3])
    options = {
        "pace": Pace(files_per_batch=1),
        **({"source": messy_dir} if stream in FACT_DEPENDENT_STREAMS else {}),
    }

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="loss of the cluster"
    ):
        fail_at_second_release(patch, after_publishing)
        stream(spark, landing_dir, out_dir, **options)
    assert_same_rows(
        stream(spark, landing_dir, out_dir, **options),
        run_sql_definition(stream.__name__, messy_dir),
    )

    warehouse = Warehouse(spark, out_dir)
    if stream is downloads.stream_extract_files:
        assert_same_rows(
            warehouse.read(downloads.FILE_FACTS_TABLE),
            run_sql_definition("ingest_extract_files", messy_dir),
        )
    if stream is revisions.stream_clean_revisions:
        written_ids = [
            collect_sorted_rows(warehouse.read(name), "revision_id")
            for name in (
                revisions.CLEAN_REVISIONS_TABLE,
                revisions.REJECTED_REVISIONS_TABLE,
            )
        ]
        assert sorted(written_ids[0] + written_ids[1]) == sorted(
            {(row["revision_id"],) for row in rows}
        )


def test_withdrawn_score_is_excluded_until_newer_revision(spark, tmp_path, out_dir):
    def process_batch(*rows: dict) -> list[tuple]:
        landing_dir = append_stream_file(tmp_path, "score_revisions", list(rows))
        return collect_sorted_rows(
            revisions.stream_latest_scores(spark, landing_dir, out_dir),
            "value",
            "revision_id",
            "revisions",
        )

    assert process_batch(revision(1, "1", 10, 1)) == [(10.0, 1, 1)]
    assert process_batch(revision(3, "1", 10, 3, withdrawn=True)) == []
    assert (
        process_batch(
            revision(2, "1", 11, 2, received_at=day(300)), revision(1, "1", 10, 1)
        )
        == []
    )
    assert process_batch(revision(4, "1", 12, 3)) == [(12.0, 4, 4)]


def test_state_below_min_hospital_count_is_removed_from_ranking(
    spark, tables, tmp_path, out_dir
):
    source_dir = tables(
        complications_2026=[
            make_score_row(str(n), "MORT_30_AMI", 10, state="AA") for n in range(5)
        ]
    )

    def process_batch(row: dict) -> list[tuple]:
        landing_dir = append_stream_file(
            tmp_path, "score_revisions", [row, revision(9, "77", 50, 1)]
        )
        return collect_sorted_rows(
            revisions.stream_state_mortality(
                spark, landing_dir, out_dir, source=source_dir
            )
        )

    assert process_batch(revision(0, "0", "1e300", 0))[0][1] == pytest.approx(2e299)
    assert process_batch(revision(1, "0", 15, 1)) == [("AA", 11.0, 5, 11.0, 0.0, 1)]
    assert process_batch(revision(2, "1", 10, 2, withdrawn=True)) == []


@pytest.mark.parametrize(
    "stream", [revisions.stream_latest_scores, revisions.stream_state_mortality]
)
def test_small_batch_does_not_rewrite_large_table(
    spark, tables, tmp_path, out_dir, stream
):
    hospital_ids, options = range(40_000), {}
    if stream in FACT_DEPENDENT_STREAMS:
        options["source"] = tables(
            complications_2026=[
                make_score_row(str(n), "MORT_30_AMI", n / 7) for n in hospital_ids
            ]
        )
    stream(
        spark,
        append_stream_file(
            tmp_path,
            "score_revisions",
            [revision(n, str(n), n / 3, 1) for n in hospital_ids],
        ),
        out_dir,
        **options,
    )
    size_before = get_warehouse_size_bytes(out_dir)
    small_batch = [revision(-n, str(n), 5, 2) for n in hospital_ids[1::2000]]
    stream(
        spark,
        append_stream_file(tmp_path, "score_revisions", small_batch),
        out_dir,
        **options,
    )
    assert size_before < get_warehouse_size_bytes(out_dir) < 1.05 * size_before


def test_stream_handles_empty_source_and_reprocesses_after_full_refresh(
    spark, tmp_path, out_dir
):
    (tmp_path / "score_revisions.parquet").mkdir()
    assert revisions.stream_clean_revisions(spark, str(tmp_path), out_dir).count() == 0
    landing_dir = append_stream_file(
        tmp_path, "score_revisions", [revision(1, "1", 10, 1)]
    )
    assert revisions.stream_clean_revisions(spark, landing_dir, out_dir).count() == 1
    warehouse = Warehouse(spark, out_dir)
    warehouse.start_over()
    warehouse.publish()
    assert revisions.stream_clean_revisions(spark, landing_dir, out_dir).count() == 1


def test_append_batch_compacts_parts_without_duplicating_replayed_batches(
    spark, out_dir, monkeypatch
):
    monkeypatch.setattr(runner, "PARTS_PER_MERGE", 3)
    warehouse = Warehouse(spark, out_dir)
    for batch_no in [0, 1, 2, 3, 3, 4, 5, 6, 7, 8, 9, 9, 10]:
        runner.append_batch(
            warehouse,
            "numbers",
            spark.range(batch_no, batch_no + 1, numPartitions=1),
            batch_no,
        )
    assert collect_sorted_rows(warehouse.read("numbers")) == [(n,) for n in range(11)]
    assert set(warehouse.folders("numbers")) == {"0", "9", "10"}


def test_hot_keys_are_deduplicated_within_input_partitions(spark):
    events_df = spark.range(0, 6000, numPartitions=3).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key",
        "timestamp_ntz '2026-03-08 02:30:00' AS sent",
    )
    deduplicated_df = deduplicate_within_batches(events_df, "key")
    assert set(deduplicated_df.collect()) == set(events_df.collect())
    assert (
        deduplicated_df.where("key = -1").count()
        == deduplicated_df.where("key IS NULL").count()
        == 3
    )
