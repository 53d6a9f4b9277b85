"""Tests that every job with a SQL definition returns exactly the same rows as that definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_same_rows, run_sql_definition
from wardbook.definitions import list_definition_names
from wardbook.registry import get_all_jobs

JOBS = {
    name: job for name, job in get_all_jobs().items() if name in list_definition_names()
}


@pytest.fixture(scope="module", params=["data_dir", "messy_dir"])
def results(spark, request):
    """Yield an (actual, expected) future per selected job. Small jobs are latency-bound, so they run concurrently."""
    input_dir = request.getfixturevalue(request.param)
    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]

    def run_job_and_definition(name: str) -> tuple:
        return JOBS[name](spark, input_dir).toArrow(), run_sql_definition(
            name, input_dir
        )

    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_job_and_definition, name)
        for name in dict.fromkeys(selected_jobs)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_definition(results, name):
    actual, expected = results[name].result()
    assert expected.num_rows, "An empty result would prove nothing."
    assert_same_rows(actual, expected)
