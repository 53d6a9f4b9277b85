"""Tests for cell cleaning rules against hand-computed results. The malformed values are synthetic."""

import math
import re
import sys

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wardbook.functions import cells
from wardbook.functions.arithmetic import percent, stable_round
from wardbook.functions.labels import ownership_label
from wardbook.operators.columns import create_local_df
from wardbook.sources.layouts import column_name, column_to_header

CASES = {
    cells.present: {
        "N/A": None,
        "": None,
        "#N/A N/A": None,
        " N/A": " N/A",
        "Not Available": "Not Available",
    },
    cells.tidy: {
        " Elm  St\xa0": "Elm  St",
        "\t\n": None,
        " nan ": None,
        " NaN ": "NaN",
        "\x1fa": "\x1fa",
    },
    cells.padded_id: {
        "10001": "010001",
        " 42\t": "000042",
        "1014f": "01014f",
        "1234567": "1234567",
        "123456\n": "123456",
        "-5": "0000-5",
        " ": None,
    },
    cells.number: {
        "14.3": 14.3,
        "\xa02 ": 2.0,
        "1e3": 1000.0,
        "-.5": -0.5,
        "+7.": 7.0,
        "1" + "0" * 200: 1e200,
        **dict.fromkeys(
            [
                "Not Available",
                "1,234",
                "12%",
                "1d",
                "2f",
                "0x1p3",
                "NaN",
                "inf",
                "1e999",
                "1_000",
                ".",
            ]
        ),
        "9" * 400: None,
    },
    cells.slug: {
        "a-b (c)": "A_B_C",
        "__x__": "X",
        "OP_18b": "OP_18B",
        "A__B": "A_B",
        "A\n": "A",
        "ß": None,
    },
    cells.in_final_parentheses: {
        "A (EAST) (010001) ": "010001",
        "A (01": "",
        "A ((1))": "",
        "A (1) B": "",
    },
    cells.before_final_parentheses: {" A (EAST) (010001) ": "A (EAST)", "(1)": ""},
    cells.letters_and_digits: {"St. Mary's 2": "STMARYS2", "--": None},
    cells.phone_digits: {
        "(555) 010-0001": "5550100001",
        "0000000000": None,
        "1-555-010-0001": None,
    },
    cells.yes_no: {"Yes": 1, "No": 0, "yes": None, "No ": None},
    ownership_label: {
        "Government-Local": "Government - Local",
        " Government \t Federal": "Government - Federal",
        "Voluntary non-profit-Church": "Voluntary Non-Profit - Church",
        "government-local": "government-local",
        " nan": None,
    },
}


def evaluate(spark, rule, inputs, data_type="string") -> list:
    df = create_local_df(spark, [(value,) for value in inputs], f"cell {data_type}")
    return [row[0] for row in df.select(rule(F.col("cell"))).collect()]


@pytest.mark.parametrize("rule", CASES, ids=lambda rule: rule.__name__)
def test_rule_returns_expected_values(spark, rule):
    cases = {**CASES[rule], None: None}
    assert dict(zip(cases, evaluate(spark, rule, cases), strict=True)) == cases


def test_whitespace_matches_unicode_definition():
    separators = {"\x1c", "\x1d", "\x1e", "\x1f"}
    assert (
        set(cells.WHITE_SPACE)
        == set(filter(str.isspace, map(chr, range(sys.maxunicode)))) - separators
    )


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("0019.e+-_aZ \n\xa0", max_size=8), min_size=40, max_size=200))
def test_fast_paths_for_clean_values_match_reference(spark, texts):
    def parse_number(text: str) -> float | None:
        is_number = re.fullmatch(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text.strip()
        )
        return float(text) if is_number and math.isfinite(float(text)) else None

    assert evaluate(spark, cells.number, texts) == [
        parse_number(text) for text in texts
    ]
    assert evaluate(spark, cells.slug, texts) == [
        cells.slugify_name(text) or None for text in texts
    ]
    assert evaluate(spark, cells.padded_id, texts) == [
        t.strip().rjust(6, "0") if t.strip() else None for t in texts
    ]


def test_rounds_half_away_from_zero_despite_floating_point_error(spark):
    values = [1.005, 1.0049999999999, -2.675, 1.00499, 1e300]
    assert evaluate(spark, lambda value: stable_round(value, 2), values, "double") == [
        1.01,
        1.01,
        -2.68,
        1.0,
        1e300,
    ]


def test_percent_is_null_for_zero_denominator(spark):
    assert evaluate(
        spark, lambda denominator: percent(F.lit(1), denominator), [3, 16, 0], "bigint"
    ) == [33.3, 6.3, None]


@pytest.mark.parametrize(
    "header",
    ["PSI 90 W Z Score", "Number of Discharges", "Total HAC Score", "MRSA SIR"],
)
def test_header_round_trips_through_column_name(header):
    assert column_to_header(column_name(header)) == header
