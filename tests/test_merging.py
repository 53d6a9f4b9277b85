"""Merges are atomic and produce the same tables regardless of batch order."""

import pytest

from tests.comparing import (
    assert_same_rows,
    run_sql_definition,
    collect_sorted_rows,
    get_warehouse_size_bytes,
)
from tests.messy import generate_messy_tables
from tests.samples import day, download, make_directory_row, revision, make_score_row
from wardbook.jobs import merging
from wardbook.jobs.archive import load_archive_snapshot
from wardbook.jobs.downloads import (
    ingest_extract_files,
    refresh_facts_from_files,
    refresh_hospitals_from_files,
    validate_extract_files,
)
from wardbook.jobs.publishing import validate_written_tables, ensure_warehouse_loaded
from wardbook.jobs.reporting import score_history
from wardbook.jobs.revisions import upsert_score_revisions
from wardbook.schema import FACTS, HOSPITALS, MEASURES
from wardbook.storage.warehouse import Warehouse


@pytest.mark.parametrize(
    ("merge", "feed"),
    [
        (refresh_facts_from_files, "extract_files"),
        (refresh_hospitals_from_files, "extract_files"),
        (upsert_score_revisions, "score_revisions"),
    ],
)
def test_overlapping_out_of_order_batches_match_single_batch(
    spark, tables, out_dir, merge, feed
):
    source_tables = generate_messy_tables(seed=8)
    one_third = len(source_tables[feed]) // 3
    for batch in (
        source_tables[feed][one_third:],
        source_tables[feed][: 2 * one_third],
    ):
        merged_df = merge(spark, tables(**{**source_tables, feed: batch}), out_dir)
    assert_same_rows(
        merged_df,
        run_sql_definition(merge.__name__, tables(**source_tables)).select(
            merged_df.columns
        ),
    )
    validate_written_tables(Warehouse(spark, out_dir))


def test_late_arriving_older_revision_does_not_restore_withdrawn_fact(
    spark, tables, out_dir, monkeypatch
):
    initial_tables = {
        "complications_2026": [make_score_row("1", "MORT_30_AMI", 10)],
        "infections_2026": [make_score_row("1", "A", 1)],
    }
    infections_dir = ensure_warehouse_loaded(
        spark, tables(**initial_tables), out_dir
    ).folders(FACTS.name)["HAIs"]
    first_batch = [
        revision(2, "1", 12, 5, withdrawn=True),
        revision(3, "1", 4, 5, measure_id="new code"),
        revision(4, "77", 1, 5),
    ]
    upsert_score_revisions(spark, tables(score_revisions=first_batch), out_dir)
    late_batch_dir = tables(
        score_revisions=[
            revision(1, "1", 11, 4, received_at=day(30)),
            revision(5, None, 1, 5),
            first_batch[2],
        ]
    )
    merged_df = upsert_score_revisions(spark, late_batch_dir, out_dir)

    expected = [("COMPLICATIONS_AND_DEATHS__NEW_CODE", 4.0, 3), ("HAIS__A", 1.0, None)]
    assert (
        collect_sorted_rows(
            merged_df.where("value IS NOT NULL"), "measure_id", "value", "revision_id"
        )
        == expected
    )
    warehouse = Warehouse(spark, out_dir)
    assert warehouse.folders(FACTS.name)["HAIs"] == infections_dir
    assert ("NEW_CODE",) in collect_sorted_rows(
        warehouse.read(MEASURES.name), "measure_name"
    )
    assert collect_sorted_rows(
        warehouse.read("quarantine/revisions"), "revision_id", "reason"
    ) == [(4, "unknown_facility"), (5, "no_id")]

    def raise_connection_error(*_):
        raise ConnectionError

    monkeypatch.setattr(merging, "check_changed", raise_connection_error)
    with pytest.raises(ConnectionError):
        upsert_score_revisions(
            spark, tables(score_revisions=[revision(9, "1", 99, 9)]), out_dir
        )
    assert_same_rows(
        Warehouse(spark, out_dir).read(FACTS.name), merged_df.drop("revision_id")
    )


@pytest.mark.parametrize(
    "order", ["revisions downloads revisions", "downloads revisions downloads"]
)
def test_value_lineage_is_tracked_regardless_of_feed_order(
    spark, tables, out_dir, order
):
    csv_text = (
        "Facility ID,Measure ID,Score,Facility Name\n"
        + "".join(f"{n},A,2{n},New {n}\n" for n in range(1, 6))
        + ",A,1,"
    )
    infection_measure = {"topic": "HAIs", "measure_id": "A"}
    input_dir = tables(
        directory_2011=[make_directory_row("4")],
        infections_2026=[make_score_row(str(n), "A", 10) for n in (1, 2, 3, 9)],
        extract_files=[download(7, csv_text, received=5)],
        score_revisions=[
            revision(1, "1", 31, 4, **infection_measure),
            revision(2, "2", 32, 4, **infection_measure, withdrawn=True),
            revision(3, "3", 33, 5, **infection_measure),
            revision(4, "4", 34, 6, **infection_measure, withdrawn=True),
            revision(5, "5", 35, 6, **infection_measure),
            revision(6, "6", 36, 6, **infection_measure),
        ],
    )
    for feed in order.split():
        merged_df = {
            "revisions": upsert_score_revisions,
            "downloads": refresh_facts_from_files,
        }[feed](spark, input_dir, out_dir)
    expected_ids = {
        "revisions": [None, None, 3, 5, None],
        "downloads": [7, 7, None, None, None],
    }[feed]
    assert [row[3:] for row in collect_sorted_rows(merged_df)] == list(
        zip([21.0, 22.0, 33.0, 35.0, 10.0], expected_ids, strict=True)
    )

    warehouse = Warehouse(spark, out_dir)
    validate_written_tables(warehouse)
    hospitals = collect_sorted_rows(
        warehouse.read(HOSPITALS.name),
        "facility_id",
        "hospital_name",
        "in_2011_data",
        "in_2026_data",
    )
    assert hospitals[3:5] == [("000004", "New 4", 1, 1), ("000005", "New 5", 0, 1)]
    assert collect_sorted_rows(
        warehouse.read("quarantine/revisions"), "revision_id"
    ) == [(6,)]
    assert collect_sorted_rows(
        warehouse.read("quarantine/records"), "record_no", "reason"
    ) == [(6, "no_id")]


def test_small_merge_into_large_table_has_low_write_amplification(
    spark, tables, out_dir
):
    initial_rows = [
        make_score_row(str(n // 10), f"A{n % 10}", n / 7, facility_name=f"Name {n}")
        for n in range(200_000)
    ]
    ensure_warehouse_loaded(spark, tables(infections_2026=initial_rows), out_dir)
    initial_size_bytes = get_warehouse_size_bytes(out_dir)
    csv_text = "Facility ID,Measure ID,Score,Facility Name\n" + "".join(
        f"{n}00,A1,5,Renamed\n" for n in range(20)
    )
    revisions = [
        revision(n, f"{n}77", 5, 1, topic="HAIs", measure_id="A2") for n in range(20)
    ]
    input_dir = tables(extract_files=[download(1, csv_text)], score_revisions=revisions)
    merged_df = merging.merge_downloads_and_revisions(spark, input_dir, out_dir)
    assert collect_sorted_rows(merged_df.groupBy("origin").count()) == [
        ("download", 20),
        ("load", 199_960),
        ("revision", 20),
    ]
    assert get_warehouse_size_bytes(out_dir) < 1.02 * initial_size_bytes


def test_hospital_refresh_does_not_overwrite_values_with_nulls(spark, tables, out_dir):
    header = "Facility ID,Measure ID,Facility Name,State\n"
    input_dir = tables(
        directory_2011=[
            make_directory_row(
                "1", hospital_name="Old", city="Avon", hospital_type="Acute"
            ),
            make_directory_row("2"),
        ],
        extract_files=[
            download(1, header + "1,A,New,N/A\n1,A,Second,\n3,A,,", received=2),
            download(2, header + "1,A,Stale,AA"),
        ],
    )
    dirs_per_run = []
    for _ in range(2):
        changes = collect_sorted_rows(
            refresh_hospitals_from_files(spark, input_dir, out_dir),
            "facility_id",
            "change_kind",
        )
        assert changes == [
            ("000001", "updated"),
            ("000002", "unchanged"),
            ("000003", "inserted"),
        ]
        dirs_per_run.append(Warehouse(spark, out_dir).folders(HOSPITALS.name))
    assert dirs_per_run[0] == dirs_per_run[1]
    columns = (
        "facility_id",
        "hospital_name",
        "city",
        "state",
        "hospital_type",
        "in_2011_data",
        "in_2026_data",
    )
    assert collect_sorted_rows(
        Warehouse(spark, out_dir).read(HOSPITALS.name), *columns
    ) == [
        ("000001", "New", "Avon", "AA", "Acute", 1, 1),
        ("000002", None, None, None, None, 1, 0),
        ("000003", None, None, None, None, 0, 1),
    ]


def test_bad_files_and_records_are_quarantined_once(spark, tables, out_dir):
    input_dir = tables(
        extract_files=[
            download(1, "Facility ID,Measure ID,Score\n1,A,2\n,A,3\n1,--,4"),
            download(2, '"cut off'),
        ]
    )
    validate_extract_files(spark, input_dir, out_dir)
    for _ in range(2):
        assert collect_sorted_rows(ingest_extract_files(spark, input_dir, out_dir)) == [
            (1, 1, "Score", "000001", "HAIS__A", 2026, 2.0)
        ]
    warehouse = Warehouse(spark, out_dir)
    assert collect_sorted_rows(
        warehouse.read("quarantine/files"), "csv_text", "status"
    ) == [('"cut off', "malformed")]
    assert collect_sorted_rows(warehouse.read("quarantine/records")) == [
        (1, 2, ",A,3", "no_id"),
        (1, 3, "1,--,4", "no_code"),
    ]


def test_archive_load_overwrites_only_archive_year(spark, tables, out_dir):
    ensure_warehouse_loaded(
        spark, tables(infections_2026=[make_score_row("1", "A", 1)]), out_dir
    )
    load_archive_snapshot(
        spark,
        tables(
            archive_2022=[{"topic": "HAIs", "hospital": "Elm (1)", "mrsa_sir": "5"}]
        ),
        out_dir,
    )
    rows = [
        {"topic": "HAIs", "hospital": "Oak (East) (2)", "mrsa_sir": "2"},
        {"topic": "HAIs", "hospital": "Oak (02)", "mrsa_sir": "3"},
        {"topic": "Other", "hospital": "Oak (2)"},
        {"topic": "HAIs", "hospital": "Oak (2"},
    ]
    load_archive_snapshot(spark, tables(archive_2022=rows), out_dir)

    warehouse = Warehouse(spark, out_dir)
    validate_written_tables(warehouse)
    assert collect_sorted_rows(warehouse.read(FACTS.name).dropna()) == [
        ("000001", "HAIS__A", 2026, 1.0),
        ("000002", "ARCHIVE2022_MRSA_SIR", 2022, 2.0),
    ]
    reasons = collect_sorted_rows(
        warehouse.read("quarantine/archive_rows"), "row_no", "reason"
    )
    assert reasons == [(2, "repeated_key"), (3, "unknown_topic"), (4, "no_id")]


def test_merge_into_archive_only_warehouse_raises(spark, empty_dir, out_dir):
    load_archive_snapshot(spark, empty_dir, out_dir)
    with pytest.raises(FileNotFoundError, match="holds only the archive"):
        upsert_score_revisions(spark, empty_dir, out_dir)


@pytest.mark.usefixtures("many_partitions")
def test_score_history_is_complete_across_partitions(spark, tables):
    revisions = [
        revision(n, "1", score, n, withdrawn=score == "out")
        for n, score in enumerate([1] * 20 + ["out", "out", 1, "?", "!"])
    ]
    assert collect_sorted_rows(
        score_history(spark, tables(score_revisions=revisions * 2)),
        "valid_from",
        "valid_to",
        "value",
    ) == [
        (day(0), day(20), 1.0),
        (day(22), day(23), 1.0),
        (day(23), None, None),
    ]
