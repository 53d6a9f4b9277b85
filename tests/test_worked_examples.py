"""Tests for audits and reports, using small inputs with hand-calculated expected results."""

from datetime import date

import pytest

from tests.comparing import collect_sorted_rows
from tests.samples import day, download, make_directory_row, revision, make_score_row
from wardbook.measures import AMI_MORTALITY, HF_MORTALITY, MRSA_RATIO
from wardbook.registry import get_all_jobs

DEATHS = "Complications_and_Deaths"


@pytest.fixture
def result(spark, tables):
    """Return a function that runs a job on the given input rows and collects its sorted output."""
    return lambda job_name, **rows: collect_sorted_rows(
        get_all_jobs()[job_name](spark, tables(**rows))
    )


def make_ami_mortality_rows(scores, start_id: int = 1, **fields) -> list[dict]:
    """Build heart attack (AMI) mortality rows with sequential facility IDs starting at ``start_id``."""
    return [
        make_score_row(str(n), "MORT_30_AMI", score, **fields)
        for n, score in enumerate(scores, start_id)
    ]


def make_archive_row(facility_id: str, topic: str = DEATHS, **fields) -> dict:
    return {
        "topic": topic,
        "hospital": f" Elm (East) ({facility_id})",
        **{name: str(value) for name, value in fields.items()},
    }


def infection(
    facility_id: str, observed, predicted, ratio=None, **fields
) -> list[dict]:
    return [
        make_score_row(facility_id, f"HAI_5_{suffix}", score, **fields)
        for suffix, score in {"SEEN": observed, "DUE": predicted, "SIR": ratio}.items()
    ]


def make_payment_reduction_rows(flags: list[str | None]) -> list[dict]:
    return [
        {"facility_id": str(n), "payment_reduction": flag, "total_hac_score": str(n)}
        for n, flag in enumerate(flags, 1)
    ]


def test_month_end_score_means(result):
    revisions = [
        revision(1, "1", 16, 3, received_at=day(90)),
        revision(2, "2", 1, 31, withdrawn=True),
        revision(3, "3", 4, 40),
        revision(3, "3", 4, 40),
        revision(4, "77", 99, 100),
    ]
    assert result(
        "month_end_score_means",
        complications_2026=make_ami_mortality_rows([10, 20, None]),
        score_revisions=revisions,
    ) == [
        (date(2026, 3, 1), AMI_MORTALITY, 2, 1, 18.0),
        (date(2026, 4, 1), AMI_MORTALITY, 2, 2, 10.0),
        (date(2026, 6, 1), AMI_MORTALITY, 2, 2, 10.0),
    ]


def test_late_revision_audit(result):
    revisions = [
        revision(5, "1", 1, 2),
        revision(4, "1", 1, 2, received_at=day(3)),
        revision(6, "1", 1, 1, received_at=day(3)),
        revision(7, "2", 1, 4, received_at=day(3)),
        revision(8, "2", 1, 3, received_at=day(3)),
    ]
    assert result("late_revision_audit", score_revisions=revisions * 2) == [
        (DEATHS, date(2026, 3, 3), 1, 0, 0, 0, 0.0),
        (DEATHS, date(2026, 3, 4), 4, 1, 1, 2, 172_800.0),
    ]


def test_measure_outliers(result):
    zero_mad_rows = [
        make_score_row(str(n), "FLAT", score) for n, score in enumerate([5, 5, 5, 90])
    ]
    assert result(
        "measure_outliers",
        complications_2026=make_ami_mortality_rows([10, 11, 12, 13, 14, 120, None])
        + zero_mad_rows,
    ) == [
        ("000006", AMI_MORTALITY, 120.0, 12.5, 1.5, pytest.approx(0.6745 * 107.5 / 1.5))
    ]


def test_peer_percentiles(result):
    directory = [
        make_directory_row(str(n), hospital_type="Acute") for n in (1, 2, 3, 4)
    ]
    assert [
        row[2:]
        for row in result(
            "peer_percentiles",
            directory_2011=directory,
            complications_2026=make_ami_mortality_rows([9, 9, 12, None, 7]),
        )
    ] == [
        ("Acute", 9.0, 3, 10.0, 0.0),
        ("Acute", 9.0, 3, 10.0, 0.0),
        ("Acute", 12.0, 3, 10.0, 1.0),
        (None, 7.0, 1, 7.0, 0.0),
    ]


def test_nearest_open_hospital(result):
    coords = {"1": (0.5, 180), "2": (-0.5, 180), "8": (0, -180), "9": (1.5, 180)}
    archive = [
        make_archive_row(facility_id, lat=lat, lon=lon)
        for facility_id, (lat, lon) in coords.items()
    ]
    closed_hospitals = [make_directory_row(facility_id) for facility_id in "789"]
    assert result(
        "nearest_open_hospital",
        directory_2011=closed_hospitals,
        complications_2026=make_ami_mortality_rows([1, 1]),
        archive_2022=archive,
    ) == [
        ("000008", "000001", 55.597),
        ("000009", None, None),
    ]


def test_measure_key_collisions(result):
    rows = [
        make_score_row("1", "A-1"),
        make_score_row("01", "a_1"),
        make_score_row("2", "A-1"),
        make_score_row(None, "A 1"),
        make_score_row("1", "B"),
    ]
    assert result(
        "measure_key_collisions",
        infections_2026=rows,
        spending_2026=[make_score_row("1", "b")],
    ) == [
        ("HAIs", "A 1", "A_1", 1, 0),
        ("HAIs", "A-1", "A_1", 2, 1),
        ("HAIs", "a_1", "A_1", 1, 1),
    ]


def test_extract_header_drift(result):
    headers = [
        "Facility ID,Measure ID",
        "Measure ID, Score ,Facility ID,",
        "Facility ID,Measure ID",
        "Score",
    ]
    assert result(
        "extract_header_drift",
        extract_files=[
            download(n, header, received=n) for n, header in enumerate(headers)
        ],
    ) == [
        ("HAIs", "Facility ID", False, 3, 0, day(0), day(2), 0, 0),
        ("HAIs", "Measure ID", False, 3, 0, day(0), day(2), 0, 0),
        ("HAIs", "Score", True, 1, 2, day(1), day(1), 1, 1),
    ]


def test_canonical_ownership(result):
    raw_values = [
        "N/A",
        None,
        " nan ",
        "Government\t Federal",
        "government-local",
        "Voluntary non-profit-Church",
    ]
    assert result(
        "canonical_ownership",
        directory_2011=[
            make_directory_row(None, hospital_ownership=value) for value in raw_values
        ],
    ) == [
        (None, None, 2),
        (" nan ", None, 1),
        ("Government\t Federal", "Government - Federal", 1),
        ("Voluntary non-profit-Church", "Voluntary Non-Profit - Church", 1),
        ("government-local", "government-local", 1),
    ]


def test_unpivot_readmissions(result):
    input_row = {
        "facility_id": "7",
        "measure_name": "back-30",
        "number_of_discharges": " 12",
        "number_of_readmissions": "few",
    }
    rows = result("unpivot_readmissions", readmissions_2026=[input_row, {}])
    assert [row for row in rows if row[-1] is not None] == [
        (
            1,
            "number_of_discharges",
            "000007",
            "READMISSIONS_REDUCTION_PROGRAM__BACK_30__NUMBER_OF_DISCHARGES",
            2026,
            12.0,
        )
    ]
    assert len(rows) == 10 and rows[5] == (
        2,
        "excess_readmission_ratio",
        None,
        None,
        2026,
        None,
    )


def test_most_complete_record(result):
    assert result(
        "most_complete_record",
        complications_2026=[
            make_score_row("1", None, address=" ", state="AA"),
            make_score_row("1", "A", address="Late", zip_code="1"),
        ],
        infections_2026=[
            make_score_row("01", "A", zip_code="007", facility_name=" Elm")
        ],
        hac_program_2026=[{"facility_id": "1", "facility_name": "Oak"}],
    ) == [("000001", "HAIs", 3, 1, " Elm", None, None, None, "007", None, None)]


def test_facility_id_repairs(result):
    rows = [
        make_score_row(raw_id, "A")
        for raw_id in ("12f", "12f", "012345", "1234567\t", " ", "N/A")
    ]
    assert [row[1:] for row in result("facility_id_repairs", spending_2026=rows)] == [
        (" ", None, 1),
        ("1234567\t", "1234567", 1),
        ("12f", "00012f", 2),
    ]


def test_duplicate_fact_keys(result):
    rows = [
        make_score_row("1", "A", "1.0"),
        make_score_row("01", "a", "1"),
        make_score_row("1", "A", "?"),
        make_score_row("2", "A"),
        *[make_score_row(None, "A")] * 2,
    ]
    assert result("duplicate_fact_keys", infections_2026=rows) == [
        ("000001", "HAIS__A", 3, 2, 1.0, None)
    ]


def test_attribute_conflicts(result):
    assert result(
        "attribute_conflicts",
        infections_2026=[
            make_score_row("1", "A", facility_name=name, state="BB", address="N/A")
            for name in ("elm", "Elm")
        ],
        spending_2026=[make_score_row("1", "A", state="AA", address="1 Mill Lane")],
    ) == [
        ("000001", "facility_name", 2, "Elm", 1, True),
        ("000001", "state", 2, "BB", 2, False),
    ]


def test_missing_score_footnotes(result):
    cases = [
        ("1", None, "3, 5,3,"),
        ("1", None, "9"),
        ("2", "high", "5"),
        ("3", None, " "),
        ("4", None, None),
        ("5", 1, "3"),
    ]
    rows = [
        make_score_row(facility_id, "a", score, footnote=footnote)
        for facility_id, score, footnote in cases
    ]
    assert [
        row[2:] for row in result("missing_score_footnotes", infections_2026=rows)
    ] == [(None, 2, 0.5), ("3", 1, 0.25), ("5", 2, 0.5)]


def test_infection_ratio_audit(result):
    rows = (
        infection("1", 1, 2, 0.501)
        + infection("2", 1, 2, 0.502)
        + infection("3", 1, 0, 0)
        + infection("4", 1, 0)
    )
    assert result("infection_ratio_audit", infections_2026=rows) == [
        ("000002", "HAI_5", 1.0, 2.0, 0.502, 0.5),
        ("000003", "HAI_5", 1.0, 0.0, 0.0, None),
    ]


def test_pooled_infection_ratios(result):
    rows = (
        infection("1", 1, 0.5, state="AA")
        + infection("2", 2, 1.5, state="AA")
        + infection("3", 1, 6)
        + infection("4", 9, 0)
    )
    assert result("pooled_infection_ratios", infections_2026=rows) == [
        (None, "HAI_5", 1, 1.0, 6.0, 1 / 6, 0.5),
        ("AA", "HAI_5", 2, 3.0, 2.0, 1.5, 0.5),
    ]


def test_state_rankings_all_measures(result):
    rows = (
        make_ami_mortality_rows([1.005] * 5, state="AA")
        + make_ami_mortality_rows([1.01] * 5, 11)
        + make_ami_mortality_rows([1] * 5, 21, state="BB")
        + make_ami_mortality_rows([16.925], 31, state="CC")
    )
    assert [
        row[1:]
        for row in result("state_rankings_all_measures", complications_2026=rows)
    ] == [
        (None, 1.01, 5, 2.0, -0.99, 1),
        ("AA", 1.01, 5, 2.0, -0.99, 1),
        ("BB", 1.0, 5, 2.0, -1.0, 3),
    ]


def test_hospital_scorecard(result):
    assert result(
        "hospital_scorecard",
        directory_2011=[
            make_directory_row(
                "2", hospital_name="Oak", hospital_ownership="Government-Local"
            )
        ],
        outcomes_2011=[
            make_directory_row("1", mortality_heart_attack="15"),
            make_directory_row("9", mortality_heart_attack="1"),
        ],
        complications_2026=make_ami_mortality_rows([12], state="AA", zip_code="007"),
        hac_program_2026=make_payment_reduction_rows(["Yes"]),
    ) == [
        (
            "000001",
            None,
            "AA",
            None,
            "Yes",
            15.0,
            12.0,
            *[None] * 6,
            1.0,
            6 + 4 + 13,
            3,
        ),
        ("000002", "Oak", None, "Government - Local", *[None] * 10, 0, 0),
    ]


def test_measure_correlations(result):
    decreasing_rows = [
        make_score_row(str(n), "HAI_5_SIR", 50 - 2 * n) for n in range(1, 22)
    ]
    sparse_rows = [make_score_row(str(n), "RARE", n) for n in range(1, 20)]
    constant_rows = [make_score_row(str(n), "MORT_30_HF", 0.1) for n in range(1, 30)]
    assert result(
        "measure_correlations",
        complications_2026=make_ami_mortality_rows(range(20)) + constant_rows,
        infections_2026=decreasing_rows + sparse_rows,
    ) == [
        (AMI_MORTALITY, MRSA_RATIO, 20, pytest.approx(-1)),
        (HF_MORTALITY, MRSA_RATIO, 21, None),
    ]


def test_penalty_gap_by_measure(result):
    penalty_rows = make_payment_reduction_rows(["Yes", "Yes", "No", "No", "No", "yes"])
    mortality_row, _ = result(
        "penalty_gap_by_measure",
        complications_2026=make_ami_mortality_rows([10, 16, 1, 9, None, 99]),
        hac_program_2026=penalty_rows,
    )
    assert mortality_row == (
        AMI_MORTALITY,
        2,
        2,
        13.0,
        5.0,
        pytest.approx(8 / (18 / 2 + 32 / 2) ** 0.5),
    )


def test_era_change_by_state(result):
    rows_2011 = [
        make_directory_row(str(n), mortality_heart_attack="10") for n in range(1, 8)
    ]
    rows_2026 = make_ami_mortality_rows(
        [9, 10, 11, 12, 13, None], state="AA"
    ) + make_ami_mortality_rows([5], 7, state="BB")
    assert result(
        "era_change_by_state", outcomes_2011=rows_2011, complications_2026=rows_2026
    ) == [("AA", "heart_attack", 5, 10.0, 11.0, 3, 1, 1)]


def test_quartile_transitions(result):
    rows_2011 = [
        make_directory_row(str(n), mortality_heart_attack=str(10 - n))
        for n in range(1, 6)
    ]
    assert [
        row[1:]
        for row in result(
            "quartile_transitions",
            outcomes_2011=rows_2011,
            complications_2026=make_ami_mortality_rows([4, 1, 3, None, 2]),
        )
    ] == [
        (1, 1, 1, 0.5),
        (1, 4, 1, 0.5),
        (2, 2, 1, 1.0),
        (4, 3, 1, 1.0),
    ]


def test_hospital_attribute_changes(result):
    row_2011 = make_directory_row(
        "1",
        hospital_name="St. Elm",
        city=" Avon ",
        phone_number="5550100001",
        state="AA",
    )
    row_2026 = make_score_row(
        "1",
        "A",
        facility_name="ST ELM",
        city_town="Bath ",
        telephone_number="(555) 010-0001",
        state="--",
    )
    assert result(
        "hospital_attribute_changes",
        directory_2011=[row_2011],
        infections_2026=[row_2026],
    ) == [("000001", "city", "Avon", "Bath ")]


def test_archive_ownership_conflicts(result):
    ownership_pairs = {
        "1": ("Government-Local", "Government -  Local"),
        "2": ("Proprietary", "proprietary"),
        "3": ("Tribal", "N/A"),
    }
    rows = [
        make_archive_row(n, topic, hospital_ownership=pair[topic == "HAIs"])
        for n, pair in ownership_pairs.items()
        for topic in (DEATHS, "HAIs")
    ]
    assert result(
        "archive_ownership_conflicts",
        archive_2022=[*rows, make_archive_row("1", hospital_ownership="Later")],
    ) == [("000002", "Elm (East)", "Proprietary", "proprietary")]


def test_mortality_trend_three_eras(result):
    assert result(
        "mortality_trend_three_eras",
        outcomes_2011=[make_directory_row("1", mortality_heart_attack="16")],
        archive_2022=[
            make_archive_row("1", mort_30_ami=13.8),
            make_archive_row("2", mort_30_ami=9),
        ],
        complications_2026=make_ami_mortality_rows([13, 10, 5]),
    ) == [
        ("000001", "heart_attack", 16.0, 13.8, 13.0, -0.2),
        ("000002", "heart_attack", None, 9.0, 10.0, 0.25),
    ]


def test_reweight_survivors(result):
    directory = [
        make_directory_row(str(n), state=state, hospital_type="Acute")
        for n, state in enumerate("AABAAAB", 1)
    ]
    rows_2011 = [
        make_directory_row(str(n), mortality_heart_attack="10") for n in range(1, 5)
    ]
    rows = result(
        "reweight_survivors",
        directory_2011=directory,
        outcomes_2011=rows_2011,
        complications_2026=make_ami_mortality_rows([1, 2, 3]),
    )
    assert [(row[1], row[-1]) for row in rows] == [("A", pytest.approx(2.5))] * 2 + [
        ("B", pytest.approx(2))
    ]


def test_estimate_bounds_audit(result):
    rows = result(
        "estimate_bounds_audit",
        complications_2026=make_ami_mortality_rows(
            [11, 123, 50, None], lower_estimate="11", higher_estimate="14"
        ),
    )
    assert rows == [
        ("000002", AMI_MORTALITY, 123.0, 11.0, 14.0, 12.3),
        ("000003", AMI_MORTALITY, 50.0, 11.0, 14.0, None),
    ]


def test_penalty_flag_audit(result):
    penalty_rows = make_payment_reduction_rows(
        ["Yes", "No", "yes", None, "No", "No", "No", "No"]
    )
    assert result("penalty_flag_audit", hac_program_2026=penalty_rows) == [
        ("000001", "Yes", 1.0, 7.0),
        ("000008", "No", 8.0, 7.0),
    ]


def test_reporting_period_audit(result):
    rows = [
        make_score_row("1", "a", start_date=start, end_date="02/30/2026")
        for start in ("07/01/2025", "2025-07-01", " 07/01/2025", "soon")
    ]
    assert result("reporting_period_audit", infections_2026=rows) == [
        ("HAIs", "A", None, None, 1, 0.25),
        ("HAIs", "A", date(2025, 7, 1), None, 3, 0.75),
    ]


def test_preview_download_changes(result):
    existing_rows = [
        make_score_row(str(n), "A", score) for n, score in enumerate([1, 2, None, 4], 1)
    ]
    new_file = download(
        1, "Facility ID,Measure ID,Score\n1,A,1\n2,A,5\n2,A,9\n3,A,3\n4,A,\n5,A,5"
    )
    assert result(
        "preview_download_changes",
        infections_2026=existing_rows,
        extract_files=[new_file],
    ) == [("HAIS__A", 1, 1, 1, 1, 1, 1.5)]
