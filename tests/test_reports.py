"""Check the standard reports and the reconciled dimension against hand-computed results, including row order."""

from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.samples import make_directory_row, make_score_row
from wardbook.reports import standard
from wardbook.reports.catalog import ownership_outcomes_by_name, search_measures_by_name


def collect_rows(df) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def test_national_average_includes_small_states_and_rounded_ties_share_rank(
    spark, tables
):
    rates = [("C", 8)] * 5 + [("B", 10.004)] * 5 + [("A", 10.001)] * 5 + [("D", 30)]
    input_dir = tables(
        complications_2026=[
            make_score_row(str(n), "MORT_30_AMI", rate, state=state)
            for n, (state, rate) in enumerate(rates)
        ]
    )
    assert collect_rows(standard.state_mortality_ranking(spark, input_dir)) == [
        ("A", 10.0, 5, 10.63, -0.63, 1),
        ("B", 10.0, 5, 10.63, -0.63, 1),
        ("C", 8.0, 5, 10.63, -2.63, 3),
    ]
    assert (
        standard.state_mortality_ranking(spark, input_dir, min_hospitals=1)
        .first()
        .state
        == "D"
    )
    assert (
        collect_rows(
            standard.state_mortality_ranking(
                spark, input_dir, measure="NO_SUCH_MEASURE"
            )
        )
        == []
    )


def test_rate_changes_are_sorted_by_signed_value_and_require_both_years(spark, tables):
    rate_pairs = {"1": ("20", 11), "2": ("10", 12.5), "3": (None, 9)}
    input_dir = tables(
        outcomes_2011=[
            make_directory_row(n, mortality_heart_attack=rate_2011)
            for n, (rate_2011, _) in rate_pairs.items()
        ],
        complications_2026=[
            make_score_row(n, "MORT_30_AMI", rate_2026)
            for n, (_, rate_2026) in rate_pairs.items()
        ],
    )
    assert [
        row.change_in_rate for row in standard.then_vs_now(spark, input_dir).collect()
    ] == [2.5, -9.0]


def test_quartiles_are_computed_over_hospitals_reporting_each_measure(spark, tables):
    input_dir = tables(
        infections_2026=[
            make_score_row(n, "HAI_5_SIR", ratio)
            for n, ratio in zip("abcde", [9, 8, 8, 2, 1], strict=True)
        ],
        complications_2026=[
            make_score_row(n, "MORT_30_AMI", rate)
            for n, rate in zip("abcde", [1, 9, 8, 2, None], strict=True)
        ],
    )
    assert collect_rows(standard.joint_worst_quartile(spark, input_dir)) == [
        ("00000b", None, None, 8.0, 9.0)
    ]


def test_ownership_count_includes_hospitals_with_only_null_scores(spark, tables):
    ownership_types = ["Tribal"] * 20 + ["Physician"] * 19 + [None] * 20
    input_dir = tables(
        directory_2011=[
            make_directory_row(str(n), hospital_ownership=ownership)
            for n, ownership in enumerate(ownership_types)
        ],
        complications_2026=[
            make_score_row(str(n), "SAFE_21") for n in range(len(ownership_types))
        ],
    )
    assert collect_rows(standard.ownership_outcomes(spark, input_dir)) == [
        ("Tribal", 20, None, None, None, None)
    ]


def test_selecting_measures_by_name_matches_selecting_by_id(spark, data_dir):
    assert_same_rows(
        ownership_outcomes_by_name(spark, data_dir),
        standard.ownership_outcomes(spark, data_dir),
    )


def test_measure_search_treats_only_percent_as_wildcard_and_has_no_match_limit(
    spark, tables
):
    names = ["a_b (c)", "axb (c)", *[f"other {n}" for n in range(600)]]
    input_dir = tables(
        infections_2026=[
            make_score_row("1", f"C{n}", n, measure_name=name)
            for n, name in enumerate(names)
        ]
    )
    assert collect_sorted_rows(
        search_measures_by_name(spark, input_dir, patterns=["A_B (%"]), "measure_name"
    ) == [("a_b (c)",)]
    assert search_measures_by_name(spark, input_dir, patterns=["%"]).where(
        "reported = 1"
    ).count() == len(names)


def test_zero_is_reported_and_null_is_missing(spark, tables):
    input_dir = tables(
        infections_2026=[
            make_score_row("1", "A", 1),
            make_score_row("1", "B", 0),
            make_score_row("1", "C"),
            make_score_row("1", "c", 5),
        ]
    )
    assert collect_rows(standard.completeness_by_topic(spark, input_dir)) == [
        ("HAIs", 2026, 3, 2, 1, 33.3)
    ]


def test_penalty_cohort_includes_hospitals_without_infection_data(spark, tables):
    flags = {"1": "Yes", "2": "Yes", "3": None}
    input_dir = tables(
        hac_program_2026=[
            {"facility_id": n, "payment_reduction": flag, "mrsa_sir": "9"}
            for n, flag in flags.items()
        ],
        infections_2026=[
            make_score_row("1", "HAI_5_SIR", 1.5),
            make_score_row("3", "HAI_5_SIR", 4),
        ],
    )
    assert collect_rows(standard.penalty_vs_infections(spark, input_dir)) == [
        ("Yes", 2, None, None, 1.5)
    ]


def test_topic_coverage_excludes_hospitals_without_reported_values(spark, tables):
    input_dir = tables(
        infections_2026=[
            make_score_row(str(n), "A", 1 if n < 10 else None, state="AA")
            for n in range(13)
        ],
        timely_care_2026=[
            make_score_row(str(n), "B", sample="30", state="AA") for n in range(5)
        ],
    )
    assert collect_rows(standard.topic_coverage_by_state(spark, input_dir)) == [
        ("AA", 1.5, 10)
    ]
