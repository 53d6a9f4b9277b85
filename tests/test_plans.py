"""Properties of the physical plans that the jobs need in order to scale."""

import re

import pytest

from tests.comparing import assert_same_rows
from wardbook.jobs.publishing import ensure_warehouse_loaded
from wardbook.measures import MRSA_RATIO
from wardbook.plans.facts import unpivot_scored_topics
from wardbook.plans.star import PublishedStarSchema, open_star
from wardbook.reports.distributions import measure_quartiles
from wardbook.reports.regions import worst_in_state
from wardbook.reports.standard import STANDARD_REPORTS, state_mortality_ranking
from wardbook.schema import HOSPITALS
from wardbook.sources.downloads import Downloads


@pytest.fixture
def plan(capsys):
    def get_physical_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("name", STANDARD_REPORTS)
def test_standard_reports_avoid_python_udfs_and_unbounded_broadcasts(
    spark, tiny_dir, plan, name
):
    physical_plan = plan(STANDARD_REPORTS[name](spark, tiny_dir))
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", physical_plan)
    # Only the list of hot buckets may be broadcast; it has fewer entries than there are partitions.
    assert all(
        "_salts" in columns
        for columns in re.findall(r"\) BroadcastExchange\n(.*)", physical_plan)
    )


def test_report_prunes_unused_columns(spark, tiny_dir, plan):
    read_schemas = " ".join(
        re.findall("ReadSchema: (.*)", plan(state_mortality_ranking(spark, tiny_dir)))
    )
    assert read_schemas.count("score") == 1
    assert not re.search("name|denominator|footnote|phone", read_schemas)


def test_reading_one_published_measure_prunes_partitions_and_pushes_down_filter(
    spark, tiny_dir, plan
):
    facts = PublishedStarSchema(ensure_warehouse_loaded(spark, tiny_dir, None)).facts(
        measure_ids=[MRSA_RATIO]
    )
    assert f"EqualTo(measure_id,{MRSA_RATIO})" in plan(facts)
    assert len({path.rpartition("/")[0] for path in facts.inputFiles()}) == 1


def test_unpivot_and_download_parsing_avoid_shuffles_and_python_udfs(
    spark, tiny_dir, plan
):
    for df in (
        unpivot_scored_topics(spark, tiny_dir),
        Downloads.in_folder(spark, tiny_dir).facts,
    ):
        assert not re.search("Exchange|Python", plan(df))


def test_download_is_validated_once(spark, tiny_dir, plan):
    assert plan(Downloads.in_folder(spark, tiny_dir).facts).count("format_string") == 1


def test_deduplication_uses_partial_aggregation_before_shuffle(spark, tiny_dir, plan):
    star = open_star(spark, tiny_dir)
    for df in (star.hospitals, star.facts()):
        assert "partial_min_by" in plan(df) and "Window" not in plan(df)


def test_full_hospital_table_uses_hash_aggregation_on_topic_rows(
    spark, messy_dir, plan
):
    star = open_star(spark, messy_dir)
    assert re.search(r"HashAggregate \(\d+\)\n.*Union", plan(star.table(HOSPITALS)))
    assert_same_rows(star.table(HOSPITALS), star.hospitals)


def test_worst_in_state_applies_window_group_limit_before_shuffle(
    spark, tiny_dir, plan
):
    assert re.search(
        r"row_number\(\), 5, Partial", plan(worst_in_state(spark, tiny_dir))
    )


def test_quartiles_avoid_window_over_facts_and_second_shuffle(spark, tiny_dir, plan):
    assert not re.search(r"Window|\bExchange", plan(measure_quartiles(spark, tiny_dir)))
