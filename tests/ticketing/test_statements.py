"""Check that every job with an exact result matches the output of its expected SQL."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from starloom.ticketing.expected import expected_sql_path
from starloom.ticketing.jobs import discover_jobs
from tests.compare import assert_matches_statement

JOBS = discover_jobs()
JOBS_WITH_EXPECTED_SQL = [
    name for name, job in JOBS.items() if expected_sql_path(job).exists()
]


@pytest.fixture(scope="module")
def comparisons(request, spark, snapshots) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons in a thread pool, as one small job leaves most cores idle."""
    tests = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    cases = [
        (test.callspec.params["job"], test.callspec.params["snapshot"])
        for test in tests
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (job, name): pool.submit(
            assert_matches_statement, spark, JOBS[job], snapshots[name]
        )
        for job, name in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("snapshot", ["sample", "odd", "empty"])
@pytest.mark.parametrize("job", JOBS_WITH_EXPECTED_SQL)
def test_job_output_matches_expected_sql(comparisons, job, snapshot):
    comparisons[job, snapshot].result()


def test_only_approx_and_model_jobs_lack_expected_sql():
    for name in JOBS.keys() - JOBS_WITH_EXPECTED_SQL:
        assert name.startswith("approx_") or name.endswith("_model")
