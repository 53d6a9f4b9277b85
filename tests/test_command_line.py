"""Tests that the CLI passes correctly typed options to jobs and reports errors clearly."""

from pathlib import Path

import pytest

from tests.comparing import collect_sorted_rows
from wardbook.cli import main
from wardbook.storage.warehouse import Warehouse


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("wardbook.cli.start_spark", lambda: spark)


def test_parses_numeric_and_list_options_and_saves_result(spark, tiny_dir, tmp_path):
    measures = ["HAIS__HAI_1_SIR", "HAIS__HAI_2_SIR"]
    output_path = str(tmp_path / "worst")
    main(
        [
            "worst_in_state",
            tiny_dir,
            "--top",
            "1",
            "--measures",
            ",".join(measures),
            "--save",
            output_path,
        ]
    )
    assert set(
        collect_sorted_rows(spark.read.parquet(output_path), "measure_id", "place")
    ) == {(measure, 1) for measure in measures}


def test_parses_json_mapping_option_and_prints_result(spark, tiny_dir, out_dir, capsys):
    options = [
        "--out-dir",
        out_dir,
        "--names",
        "then_vs_now",
        "--parameters",
        '{"then_vs_now": {"top": 3}}',
    ]
    main(["run_saved_reports", tiny_dir, *options])
    assert Warehouse(spark, out_dir).read("reports/then_vs_now").count() == 3
    main(["list_tables", out_dir])
    assert "reports/then_vs_now" in capsys.readouterr().out


def test_parses_streaming_pace_option_as_json(spark, tiny_dir, out_dir):
    main(
        [
            "stream_latest_scores",
            tiny_dir,
            "--out-dir",
            out_dir,
            "--pace",
            '{"partitions": 3}',
        ]
    )
    assert {
        path.parent.name
        for path in Path(out_dir).glob("_checkpoints/*/state/0/*/*.changelog")
    } == {"0", "1", "2"}


def test_invalid_input_dir_exits_with_one_line_error(tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["clean_directory", str(tmp_path)])
    assert exc_info.value.code == 1 and capsys.readouterr().err.startswith(
        "wardbook clean_directory: Found neither"
    )


@pytest.mark.parametrize(
    "arguments", [[], ["search_measures_by_name"], ["load_facts_by_source"]]
)
def test_help_prints_usage(arguments, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([*arguments, "--help"])
    assert exc_info.value.code == 0 and "usage: wardbook" in capsys.readouterr().out
