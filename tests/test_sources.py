"""Tests for reading extracts and downloads. The malformed files are synthetic."""

import csv
import random
from pathlib import Path

import pytest

from tests.comparing import collect_sorted_rows
from tests.samples import download
from wardbook.operators.columns import LayoutError
from wardbook.plans.catalog import measures_of
from wardbook.plans.facts import (
    unpivot_legacy_outcomes,
    unpivot_penalty_program,
    unpivot_scored_topics,
)
from wardbook.plans.hospitals import clean_directory
from wardbook.session import setting
from wardbook.sources.csv_files import read_csv_text
from wardbook.sources.downloads import (
    Downloads,
    discover_metric_columns,
    read_extract_records,
)
from wardbook.sources.extracts import Extracts
from wardbook.sources.layouts import COMPLICATIONS, SCORED_TOPICS


def write_csv_files(folder: Path, **texts: str) -> str:
    for table, text in texts.items():
        (folder / f"{table}.csv").write_bytes(text.encode())
    return str(folder)


def test_clean_directory_handles_published_headers_without_row_numbers(spark, tmp_path):
    folder = write_csv_files(
        tmp_path,
        directory_2011=(
            "\ufeffProvider Number, Hospital Name ,Address 1,City,State,ZIP Code,County,Phone Number,"
            "Hospital Type,Hospital Ownership,Emergency Services\r\n"
            '10001,"The ""Elm"", Wing\\","1 Mill\nLane", nan ,N/A,01234,Straße,,Acute,Government-Local,Yes\r\n'
            "010001,Later,,,,,,,,,No\r\n"
        ),
    )
    name = 'The "Elm", Wing\\'
    address = "1 Mill\nLane"
    assert collect_sorted_rows(clean_directory(spark, folder)) == [
        (
            "010001",
            name,
            address,
            None,
            None,
            "01234",
            "STRASSE",
            None,
            "Acute",
            "Government - Local",
            1,
        )
    ]


def test_missing_required_column_or_file_raises(spark, tmp_path):
    with pytest.raises(LayoutError, match="directory_2011 lacks.*county"):
        clean_directory(
            spark,
            write_csv_files(tmp_path, directory_2011="Provider Number,State\n1,AA\n"),
        )
    with pytest.raises(FileNotFoundError, match="outcomes_2011.csv"):
        unpivot_legacy_outcomes(spark, str(tmp_path))


def test_missing_declared_rate_columns_yield_null_facts(spark, tmp_path):
    text = "Provider Number,Hospital 30-Day Death (Mortality) Rates from Pneumonia,Other\n7,9.5,1\n"
    facts = dict(
        collect_sorted_rows(
            unpivot_legacy_outcomes(
                spark, write_csv_files(tmp_path, outcomes_2011=text)
            ),
            "measure_id",
            "value",
        )
    )
    assert facts.pop("LEGACY2011_MORTALITY_PNEUMONIA") == 9.5
    assert list(facts.values()) == [None] * 5


def test_measure_discovery_includes_new_columns_and_excludes_metadata(spark, tmp_path):
    scored_csvs = {
        layout.table: "Facility ID,Measure ID\n1,X\n" for layout in SCORED_TOPICS
    }
    scored_csvs[COMPLICATIONS.table] = (
        "Unnamed: 0,Facility ID,Measure ID,Condition, Score ,,Footnote,Target (%),Value,2.5th pct\n"
        "0,1,a-b,c,1,x,y,2,3,4\n"
    )
    wide_csv = "Facility ID,Fiscal Year,Vent SIR,Vent Footnote,HAI End Date,Payment Reduction\n1,2025,-0.5,3,today,Yes\n"
    folder = write_csv_files(tmp_path, hac_program_2026=wide_csv, **scored_csvs)

    assert collect_sorted_rows(
        unpivot_penalty_program(spark, folder), "measure_id", "value"
    ) == [("HAC_REDUCTION_PROGRAM__VENT_SIR", -0.5)]
    facts_df = unpivot_scored_topics(spark, folder)
    catalog_df = measures_of(Extracts.in_folder(spark, folder)[COMPLICATIONS])
    assert collect_sorted_rows(
        facts_df.join(catalog_df, "measure_id", "full"),
        "value",
        "measure_id",
        "measure_name",
    ) == [
        (1.0, "COMPLICATIONS_AND_DEATHS__A_B", "a-b"),
        (2.0, "COMPLICATIONS_AND_DEATHS__A_B__TARGET", "a-b (Target (%))"),
        (3.0, "COMPLICATIONS_AND_DEATHS__A_B__VALUE", "a-b (Value)"),
        (4.0, "COMPLICATIONS_AND_DEATHS__A_B__2_5TH_PCT", "a-b (2.5th pct)"),
    ]


@pytest.fixture
def read_csv(spark):
    """Yield a CSV reader with input splits small enough that records span split boundaries."""
    with setting(spark, "spark.sql.files.maxPartitionBytes", "1500"):
        yield lambda path, **options: read_csv_text(spark, str(path), **options)


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_read_csv_preserves_row_content_and_order(tmp_path, read_csv, ending):
    rng = random.Random(0)
    values = [
        "007",
        " a ",
        "a,b",
        'the "x"',
        "x\\",
        "a\nb",
        '\n\n","\n',
        '"\n',
        "a\rb",
        "#",
        None,
        "long\n" * 30,
    ]
    values += ["x\r\ny", "\r\n", "z\r"]
    rows = [(rng.choice(values), str(n), rng.choice(values)) for n in range(700)] + [
        ("x", "700", "y\n" * 2000)
    ]
    for name, file_rows in {
        "a 1.csv": rows[:9],
        "b%.csv": rows[9:600],
        "c.csv": [],
        "d.csv": rows[600:],
    }.items():
        with open(tmp_path / name, "w", newline="", encoding="utf-8-sig") as file:
            csv.writer(file, lineterminator=ending).writerows(
                [["City/Town", "n", "a.b"], [], *file_rows]
            )
    actual = collect_sorted_rows(
        read_csv(tmp_path), "row_no", "City/Town", "n", "`a.b`"
    )
    assert [row[1:] for row in actual] == rows
    assert len({row[0] for row in actual}) == len(rows)


def test_single_line_mode_matches_default_and_rejects_multiline_records(
    tmp_path, read_csv
):
    lines = "".join(f'{n},"a, ""b"""' + ("\n", "\r\n")[n % 2] for n in range(1, 1000))
    folder = write_csv_files(
        tmp_path, one=f"\ufeffn,text\r\n{lines}", two="n,text\n\n1,"
    )
    expected = collect_sorted_rows(read_csv(folder))
    assert (
        collect_sorted_rows(read_csv(folder, single_line=True)) == expected
        and len(expected) == 1000
    )
    assert all(int(n) == record_no for n, *_, record_no in expected)
    with pytest.raises(LayoutError, match="line by line"):
        read_csv(write_csv_files(tmp_path, three='n,text\n1,"a\nb"'), single_line=True)


@pytest.mark.parametrize("strays", [['5" pipe'], ['5"', '6"']])
def test_unescaped_quotes_do_not_drop_rows(tmp_path, read_csv, strays):
    (tmp_path / "a.csv").write_text(
        "a,b\n" + "".join(f"1,{value}\n2,x\n" for value in strays) + '3,"y\nz"'
    )
    expected = [text for value in strays for text in (value, "x")] + ["y\nz"]
    assert [
        text for _, text in collect_sorted_rows(read_csv(tmp_path), "row_no", "b")
    ] == expected


@pytest.mark.parametrize(
    ("texts", "message"),
    [
        (["a,b\n1,2\n", "b,a\n2,1\n"], "another header"),
        ([",a,b\n0,1,2\n", ",b,a\n0,2,1\n"], "another header"),
        (["a,b\r1,2\r3,4\r"], "lone CR"),
        (["a,b\n1,2,3\n"], "more fields"),
        (["a, a\n1,2\n"], "more than once"),
        ([""], "no header"),
    ],
)
def test_malformed_or_inconsistent_files_raise_layout_error(
    tmp_path, read_csv, texts, message
):
    with pytest.raises(LayoutError, match=message):
        read_csv(
            write_csv_files(
                tmp_path, **{f"file{n}": text for n, text in enumerate(texts)}
            )
        )


def test_header_comparison_ignores_quoting_and_whitespace(tmp_path, read_csv):
    folder = write_csv_files(tmp_path, one="a,b\n1,2\n", two='"a"," b"\r\n3,4\r\n')
    assert collect_sorted_rows(read_csv(folder), "a", "b", "csv_record_no") == [
        ("1", "2", 1),
        ("3", "4", 1),
    ]


def test_missing_row_number_raises(tmp_path, read_csv):
    with pytest.raises(Exception, match="has no row_no"):
        read_csv(write_csv_files(tmp_path, one="row_no,a\n1,x\n,y\n")).collect()


def reference_parse_csv(text: str) -> list[list[str]] | None:
    """Parse CSV text into records, or return None if it is malformed."""
    records = []
    fields = []
    field = ""
    state = "start"
    for pos, char in enumerate(text + "\n"):
        if state == "quoted":
            state, field = ("closed", field) if char == '"' else (state, field + char)
        elif char == '"' and state in ("start", "closed"):
            state, field = "quoted", field + '"' * (state == "closed")
        elif char == ",":
            fields = [*fields, field]
            field = ""
            state = "start"
        elif char == "\n":
            records += [[*fields, field]] if fields or state != "start" else []
            fields, field, state = [], "", "start"
        elif text[pos : pos + 2] != "\r\n":
            if char in '"\r' or state == "closed":
                return None
            state, field = "plain", field + char
    return None if state == "quoted" else records


def test_download_parsing_matches_reference_parser(spark, tables):
    rng = random.Random(0)
    tokens = [
        "a",
        "é",
        " ",
        "\\",
        ",",
        ",",
        "\n",
        "\r\n",
        "\r",
        '"',
        '""',
        ',"x"',
        ',"a,\r\n""b",',
        '\n"\r"\n',
    ]
    texts = [
        "Facility ID,Measure ID,State\n"
        + "".join(rng.choices(tokens, k=rng.randrange(9)))
        for _ in range(4000)
    ]
    downloads = Downloads.in_folder(
        spark, tables(extract_files=[download(*args) for args in enumerate(texts)])
    )

    parsed = {n: reference_parse_csv(text) for n, text in enumerate(texts)}
    valid_files = {
        n: records[1:]
        for n, records in parsed.items()
        if records and max(map(len, records)) <= 3
    }
    assert 1000 < len(valid_files) < 3000
    assert collect_sorted_rows(
        downloads.statuses, "file_id", "status", "record_count"
    ) == [
        (n, "ok", len(valid_files[n])) if n in valid_files else (n, "malformed", None)
        for n in parsed
    ]
    assert collect_sorted_rows(
        downloads.records, "file_id", "record_no", "code", "state"
    ) == [
        (n, record_no, *[field or None for field in (record + ["", ""])[1:3]])
        for n, records in valid_files.items()
        for record_no, record in enumerate(records, 1)
    ]


def test_download_status_precedence(spark, tables):
    cases = [
        ("unknown_topic", None, "hais"),
        ("empty", None, "HAIs"),
        ("empty", "\ufeff\r\n\n", "HAIs"),
        ("malformed", "\r", "HAIs"),
        ("malformed", "State, State", "HAIs"),
        ("missing_column", "facility id,Measure ID", "HAIs"),
        ("missing_column", "Facility ID,Measure ID", "Readmissions_Reduction_Program"),
        ("ok", '\n" Facility ID ",,', "HAC_Reduction_Program"),
    ]
    folder = tables(
        extract_files=[
            download(n, text, topic) for n, (_, text, topic) in enumerate(cases)
        ]
    )
    statuses = collect_sorted_rows(Downloads.in_folder(spark, folder).statuses)
    assert [row[1] for row in statuses] == [status for status, _, _ in cases]
    assert statuses[-1][2:] == (3, 0)
    assert collect_sorted_rows(discover_metric_columns(spark, folder)) == []


def test_large_file_is_read_without_truncation(spark, tables):
    name = 'x"",\n' * 100_000
    text = (
        f'Facility ID,Measure ID,Facility Name\n1,A,"{name}"\n'
        + '2,B,"Elm, East"\r\n' * 100_000
    )
    records_df = read_extract_records(spark, tables(extract_files=[download(1, text)]))
    assert records_df.count() == 100_001
    assert records_df.where("record_no = 1").first().hospital_name == name.replace(
        '""', '"'
    )
