"""Tests that every job handles empty input tables."""

import pytest

from feedlens.cli import discover_jobs
from tests.samples import write_tables

JOBS = discover_jobs()
EXPECTED_ROWS_FOR_EMPTY_INPUT = {"sync_summary": [(True, 0, 0, 0), (False, 0, 0, 0)]}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_input(spark, empty_dir, configure, name):
    # Adaptive query execution prunes empty relations from the plan at runtime; jobs must handle it.
    configure("spark.sql.adaptive.enabled", True)
    assert JOBS[name](spark, empty_dir).collect() == EXPECTED_ROWS_FOR_EMPTY_INPUT.get(
        name, []
    )
