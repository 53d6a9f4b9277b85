"""Tests for empty input handling in jobs that take a first row, fit a model or emit a fixed set of rows."""

import pytest
from wardbook.registry import get_all_jobs

EMPTY_RESULT_JOBS = [
    name
    for name, job in get_all_jobs().items()
    if job.__module__.split(".")[1] in ("models", "linkage", "streaming")
    and name != "score_payment_penalty"
]


@pytest.mark.parametrize("name", EMPTY_RESULT_JOBS)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert get_all_jobs()[name](spark, empty_dir).collect() == []
