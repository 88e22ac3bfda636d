"""Compare each job that has a reference SQL query with that query's result in DuckDB."""

import pytest

from tests.support import query_duckdb, assert_same_rows
from tillhouse.plans import duckdb_sql
from tillhouse.plans.catalog import get_jobs

STATEMENTS = duckdb_sql.load_statements()


@pytest.fixture(scope="module")
def results(request, start_job):
    """Start the job for each selected test case and return futures keyed by (job, dataset)."""
    selected_tests = (
        test for test in request.session.items if test.module is request.module
    )
    cases = [
        (test.callspec.params["name"], test.callspec.params["folder"])
        for test in selected_tests
    ]
    return {
        (job, dataset): start_job(job, request.getfixturevalue(dataset))
        for job, dataset in cases
    }


@pytest.mark.parametrize(
    "folder", ["small_dir", "awkward_dir", "one_sale_dir", "empty_dir"]
)
@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(request, results, name, folder):
    result = results[name, folder].result()
    expected = query_duckdb(request.getfixturevalue(folder), STATEMENTS[name])
    assert result.column_names == expected.column_names
    assert_same_rows(result, expected)
