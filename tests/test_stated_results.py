"""Check job results against their reference SQL on sample, edge-case and empty tables."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame

from lendlake.jobs import JOBS, Job, get_reference_sql
from tests.support import (
    as_if_large,
    assert_matches_reference_sql,
    assert_scalable_plan,
    query_duckdb_rows,
)

parametrize_reference_sql_jobs = pytest.mark.parametrize(
    "job",
    [job for job in JOBS.values() if get_reference_sql(job)],
    ids=lambda job: job.__name__,
)


def run_selected_jobs(
    request, run_job: Callable[[Job], DataFrame]
) -> dict[Job, Future]:
    """Run the jobs of all selected tests that use the calling fixture, concurrently for speed."""
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        jobs = [test.callspec.params["job"] for test in tests]
        return {
            job: pool.submit(lambda job: run_job(job).toArrow(), job) for job in jobs
        }


@pytest.fixture(scope="module")
def sample_results(request, spark, sample):
    return run_selected_jobs(request, lambda job: job(spark, sample))


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward):
    with as_if_large(spark):
        return run_selected_jobs(
            request, lambda job: assert_scalable_plan(job(spark, awkward))
        )


@pytest.fixture(scope="module")
def empty_results(request, spark, empty):
    return run_selected_jobs(request, lambda job: job(spark, empty))


@parametrize_reference_sql_jobs
def test_matches_reference_sql_on_sample_tables(job, sample, sample_results):
    result = sample_results[job].result()
    assert result.num_rows > 0
    assert_matches_reference_sql(result, job, sample)


@parametrize_reference_sql_jobs
def test_matches_reference_sql_on_edge_cases_with_large_table_plans(
    job, awkward, awkward_results
):
    assert query_duckdb_rows(awkward, get_reference_sql(job))
    assert_matches_reference_sql(awkward_results[job].result(), job, awkward)


@pytest.mark.parametrize("job", JOBS.values(), ids=JOBS)
def test_handles_empty_tables(job, empty, empty_results):
    result = empty_results[job].result()
    if get_reference_sql(job):
        assert_matches_reference_sql(result, job, empty)
    elif "table_name" not in result.column_names:
        assert result.num_rows == 0
