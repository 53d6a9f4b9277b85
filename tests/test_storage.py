"""Tests for warehouse releases, scratch tables and constraints."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.comparing import collect_sorted_rows
from wardbook.jobs.housekeeping import compact_tables, list_unused_folders
from wardbook.operators.columns import create_local_df
from wardbook.operators.constraints import (
    ConstraintError,
    count_violations,
    validate_constraints,
    find_violating_rows,
)
from wardbook.schema import FACTS
from wardbook.storage.scratch import materialize, get_shared_folder
from wardbook.storage.warehouse import Warehouse


def test_writes_are_invisible_until_published_and_readers_have_snapshot_isolation(
    spark, out_dir
):
    writer = Warehouse(spark, out_dir)
    writer.overwrite("numbers", spark.range(2))
    assert "numbers" not in Warehouse(spark, out_dir)
    writer.publish()
    reader = Warehouse(spark, out_dir)
    writer.overwrite("numbers", spark.range(5))
    writer.publish()
    assert (
        reader.read("numbers").count(),
        Warehouse(spark, out_dir).read("numbers").count(),
    ) == (2, 5)
    with pytest.raises(LookupError, match="no table 'letters'"):
        reader.read("letters")


def test_warehouse_opens_latest_release_and_rejects_stale_writer(spark, out_dir):
    stale_writer = Warehouse(spark, out_dir)
    writer = Warehouse(spark, out_dir)
    for release in range(1, 20):
        writer.publish()
        assert Warehouse(spark, out_dir).release == release
    with pytest.raises(FileExistsError):
        stale_writer.publish()


def test_put_part_replaces_only_specified_parts(spark, out_dir):
    warehouse = Warehouse(spark, out_dir)
    for part in range(3):
        warehouse.put_part("numbers", str(part), spark.range(part, 6, 3))
    original_folder = warehouse.folders("numbers")["0"]
    warehouse.put_part("numbers", "1", spark.range(7, 8), replacing=["2"])
    assert collect_sorted_rows(warehouse.read("numbers")) == [(0,), (3,), (7,)]
    assert warehouse.folders("numbers")["0"] == original_folder


def test_upserts_match_dict_updates_with_bounded_layer_count(spark, out_dir):
    rng, warehouse, expected = (
        random.Random(0),
        Warehouse(spark, out_dir),
        dict.fromkeys(range(100), -1),
    )
    warehouse.overwrite(
        "pairs", create_local_df(spark, expected.items(), "key int, value int")
    )
    for batch_no, size in enumerate([90, 5, 1, 0, 1, 4, 1, 2]):
        changes = [
            (key, batch_no, rng.random() < 0.4)
            for key in rng.sample(range(min(8 * size, 120)), size)
        ]
        warehouse.upsert(
            "pairs",
            create_local_df(spark, changes, "key int, value int, deleted boolean"),
            ["key"],
        )
        warehouse.publish()
        expected |= {key: None if deleted else value for key, value, deleted in changes}
        if batch_no == 4:
            compact_tables(spark, out_dir)
        warehouse = Warehouse(spark, out_dir)
        assert collect_sorted_rows(warehouse.read("pairs")) == sorted(
            pair for pair in expected.items() if pair[1] is not None
        )
        input_folders = {
            path.rpartition("/")[0] for path in warehouse.read("pairs").inputFiles()
        }
        assert len(input_folders) <= (1 if batch_no == 4 else 4)


def test_list_unused_folders_returns_only_unreferenced_folders(spark, out_dir):
    warehouse = Warehouse(spark, out_dir)
    warehouse.overwrite("models/numbers", spark.range(1))
    superseded = list(warehouse.folders("models/numbers").values())
    warehouse.overwrite("models/numbers", spark.range(2))
    warehouse.upsert("models/numbers", spark.range(2, 4), ["id"])
    warehouse.export("reports/numbers", spark.range(1))
    warehouse.publish()
    assert [
        row.folder for row in list_unused_folders(spark, out_dir).collect()
    ] == superseded


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_publish_overwrites_export_at_fixed_path(spark, out_dir, file_format):
    def read_export() -> list[tuple]:
        return collect_sorted_rows(
            spark.read.load(f"{out_dir}/numbers", file_format, "id long", header=True)
        )

    warehouse = Warehouse(spark, out_dir)
    unrelated_file = Path(out_dir, "numbers", "_notes.txt")
    warehouse.export("numbers", spark.range(6, numPartitions=3), file_format)
    warehouse.publish()
    unrelated_file.write_text("not part of the export")
    warehouse.export("numbers", spark.range(7, 8, numPartitions=1), file_format)
    assert len(read_export()) == 6
    warehouse.publish()
    assert read_export() == [(7,)] and unrelated_file.exists()


def test_csv_round_trip_preserves_special_characters_and_precision(spark, out_dir):
    # Synthetic edge-case strings that CSV writers and readers often corrupt.
    texts = [
        "007",
        " x\t",
        "a,b",
        '"',
        '""',
        '\\"',
        "x\\",
        "a\nb",
        "a\r\nb",
        "\r",
        "#c",
        "N/A",
        "é\U0001f3e5",
        '\0"',
        None,
    ]
    df = create_local_df(
        spark,
        [(text, n / 7 * 10.0 ** (n * 9), text) for n, text in enumerate(texts, -7)],
        "a string, x double, b string",
    )
    warehouse = Warehouse(spark, out_dir)
    warehouse.export("texts", df, "csv")
    warehouse.publish()
    assert collect_sorted_rows(warehouse.read("texts")) == collect_sorted_rows(df)


def test_materialize_writes_to_shared_folder(spark):
    [file_uri] = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert Path(file_uri.removeprefix("file://")).is_relative_to(
        get_shared_folder(spark).removeprefix("file:")
    )


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///scratch"}, sparkContext=context
    )
    assert get_shared_folder(configured_session) == "hdfs:///scratch"


def test_local_session_defaults_to_temp_checkpoint_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    folders = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: folders[-1],
        setCheckpointDir=folders.append,
    )
    assert (
        Path(get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))).parent
        == tmp_path
    )


@pytest.mark.parametrize(
    ("extra", "message", "counts"),
    [
        (
            [("h", "m", 2026, 2.0)] * 2,
            "3 rows of hospital_measures fail primary_key",
            (0, 0, 2),
        ),
        (
            [(None, "m", 2026, 2.0)] * 2,
            "2 rows of hospital_measures fail not_null",
            (0, 2, 0),
        ),
        (
            [("x", "m", 2026, 2.0)],
            '1 rows .* fail foreign_key, such as {"facility_id":"x"}',
            (1, 0, 0),
        ),
        (
            [("x", "y", None, 2.0)],
            "2 rows .* fail foreign_key.*; 1 rows .* fail not_null",
            (1, 1, 0),
        ),
    ],
)
def test_detects_each_constraint_violation_type(spark, extra, message, counts):
    table_dfs = {
        "hospitals": create_local_df(spark, [("h",)], "facility_id string"),
        "measures": create_local_df(spark, [("m",)], "measure_id string"),
        FACTS.name: create_local_df(spark, [("h", "m", 2026, None), *extra], FACTS.ddl),
    }
    with pytest.raises(ConstraintError, match=message):
        validate_constraints([FACTS], table_dfs)
    actual = collect_sorted_rows(
        count_violations(FACTS, find_violating_rows(FACTS, table_dfs)),
        "check_name",
        "violations",
    )
    assert actual == list(
        zip(("foreign_key", "not_null", "primary_key"), counts, strict=True)
    )
