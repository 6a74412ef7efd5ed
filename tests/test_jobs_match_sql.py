"""Verify that every job with a reference SQL query returns exactly the same rows as DuckDB.

Tests run on the `odd` dataset, a copy of the tables with nulls, duplicate rows and duplicate keys,
and fall back to the standard tables if that dataset does not exist.
"""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from chromaloom.cli import get_jobs
from tests.support import assert_same_rows, duckdb_tables, get_reference_sql

REFERENCE_QUERIES = {
    name: statement
    for name, job in get_jobs().items()
    if (statement := get_reference_sql(job))
}


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected jobs and their reference queries concurrently, since query planning dominates small jobs."""
    edge_case_dir = Path(data_dir).with_name("odd")
    input_dir = str(edge_case_dir) if edge_case_dir.is_dir() else data_dir

    def run_job_and_reference(name):
        result_df = get_jobs()[name](spark, input_dir)
        expected = (
            duckdb_tables(input_dir).sql(REFERENCE_QUERIES[name]).to_arrow_table()
        )
        return (
            result_df.toArrow(),
            expected,
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_job_and_reference, name) for name in selected_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_job_matches_reference_sql(results, name):
    actual, expected, plan = results[name].result()
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
