"""Test that every job runs on empty input tables and returns no rows, or only zero row counts."""

from types import SimpleNamespace

import pytest

from scorefold.catalog import discover_jobs
from tests.support.files import write_inputs

EXPECTED_SUMMARY_ROW_COUNTS = {
    "load_supporting_tables": 11,
    "publish_performance_report": 6,
    "publish_quality_report": 2,
}


@pytest.fixture(scope="module")
def dataset(tmp_path_factory):
    return SimpleNamespace(path=write_inputs(tmp_path_factory.mktemp("empty")))


@pytest.mark.parametrize("job", discover_jobs().values(), ids=discover_jobs())
def test_job_on_empty_tables(outcomes, job):
    rows = outcomes[job].result().to_pylist()
    assert [row["row_count"] for row in rows] == [0] * EXPECTED_SUMMARY_ROW_COUNTS.get(
        job.__name__, 0
    )
