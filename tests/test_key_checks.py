"""Fact key validation runs in a single scan without shuffling every key."""

import random
from collections import Counter

import pytest

from tests.comparing import collect_sorted_rows, count_scanned_rows, count_shuffled_rows
from wardbook.operators.columns import create_local_df
from wardbook.operators.constraints import (
    ConstraintError,
    find_violating_keys,
    find_duplicate_keys,
    validate_constraints,
)
from wardbook.schema import FACTS, HOSPITALS, MEASURES
from wardbook.session import setting
from wardbook.storage.scratch import materialize


def test_validating_valid_facts_shuffles_few_rows(spark):
    facts = spark.range(100_000).selectExpr(
        "string(id DIV 100) AS facility_id",
        "string(id % 100) AS measure_id",
        "2026 AS file_year",
    )
    assert (
        count_shuffled_rows(
            spark, lambda: validate_constraints([FACTS], {FACTS.name: facts})
        )
        < 10_000
    )


def test_finds_all_duplicate_keys_with_counts(spark):
    rng = random.Random(0)
    key_counts = {
        (f"h{hospital}", f"m{measure}"): rng.choice(counts)
        for hospital, counts in enumerate(
            [[1], [2], [3], [0, 1, 2], [1, 3], [0, 1, 2, 3, 4], [1] * 60 + [2, 5]]
        )
        for measure in range(150)
    }
    rows = [key for key, count in key_counts.items() for _ in range(count)] + [
        ("h0", None),
        (None, "m0"),
    ] * 2
    keys_df = create_local_df(
        spark, rows, "facility_id string, measure_id string"
    ).repartition(3)
    assert collect_sorted_rows(find_duplicate_keys(FACTS, keys_df)) == sorted(
        (*key, count) for key, count in key_counts.items() if count > 1
    )


def test_stored_facts_are_scanned_once_for_all_constraints(spark):
    facts = spark.range(100_000).selectExpr(
        "string(id DIV 100) AS facility_id",
        "string(id % 100) AS measure_id",
        "2026 AS file_year",
    )
    table_dfs = {
        FACTS.name: materialize(facts),
        HOSPITALS.name: spark.range(1000).selectExpr("string(id) AS facility_id"),
        MEASURES.name: spark.range(100).selectExpr("string(id) AS measure_id"),
    }
    assert (
        100_000
        <= count_scanned_rows(spark, lambda: validate_constraints([FACTS], table_dfs))
        < 110_000
    )


@pytest.mark.parametrize(
    ("listed", "broadcast_limit"), [(70, "10m"), (70, "-1"), (0, "10m")]
)
def test_counts_all_not_null_primary_key_and_foreign_key_violations(
    spark, listed, broadcast_limit
):
    rng = random.Random(1)
    hospitals = ["h0", "h0", "h1", None]
    measures = [f"m{n}" for n in range(listed)] * 2 + [None]
    keys = [
        (hospital, measure)
        for hospital, counts in {
            "h0": [1, 2],
            "h1": [0, 1, 2, 3],
            "unknown": [1, 4],
            None: [2, 3],
        }.items()
        for measure in [*(f"m{n}" for n in range(80)), "", None]
        for _ in range(rng.choice(counts))
    ]
    rows = [(*key, rng.choice([2026] * 9 + [None]), None) for key in keys]
    table_dfs = {
        FACTS.name: create_local_df(spark, rows, FACTS.ddl).repartition(3),
        HOSPITALS.name: create_local_df(spark, zip(hospitals), "facility_id string"),
        MEASURES.name: create_local_df(spark, zip(measures), "measure_id string"),
    }
    expected = Counter(("not_null", *row[:2]) for row in rows if None in row[:3])
    expected.update(
        ("primary_key", *key) for key in keys if None not in key and keys.count(key) > 1
    )
    expected.update(
        ("foreign_key", hospital, None)
        for hospital, _ in keys
        if hospital not in hospitals
    )
    expected.update(
        ("foreign_key", None, measure) for _, measure in keys if measure not in measures
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", broadcast_limit):
        violations = collect_sorted_rows(
            find_violating_keys(FACTS, table_dfs), "check_name", *FACTS.key, "row_count"
        )
    assert Counter(violations) == Counter(
        (*key, count) for key, count in expected.items()
    )


@pytest.mark.parametrize("hospital", ["h0", None])
def test_single_fact_with_unknown_measure_fails_foreign_key_check(spark, hospital):
    table_dfs = {
        FACTS.name: create_local_df(
            spark, [("h0", "m0", 2026, None), (hospital, "m1", 2026, None)], FACTS.ddl
        ),
        MEASURES.name: create_local_df(spark, [("m0",)], "measure_id string"),
    }
    with pytest.raises(
        ConstraintError,
        match='1 rows of hospital_measures fail foreign_key, such as .*"m1"',
    ):
        validate_constraints([FACTS], table_dfs)
