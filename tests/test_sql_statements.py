"""Tests that every job with a reference SQL statement matches DuckDB's result on the edge-case dataset."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tenderlake.jobs import JOBS
from tenderlake.sql_statements import load_statements
from tests.comparing import assert_matches_sql

STATEMENTS = load_statements()


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_data) -> Iterator[dict[str, Future]]:
    """Run the selected comparisons in a thread pool, because a single small job leaves most cores idle."""

    def compare(job: str) -> None:
        assert_matches_sql(
            JOBS[job](spark, awkward_data).drop("peso_mb"),
            STATEMENTS[job],
            awkward_data,
        )

    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {job: pool.submit(compare, job) for job in selected_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_reference_sql(comparisons, job):
    comparisons[job].result()
