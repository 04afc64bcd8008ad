"""Test that every job with a SQL definition returns the same result as that query."""

import pytest

from hubscape.catalog import discover_jobs
from hubscape.definitions import list_sql_names
from tests.support import assert_same_rows, query_sql_table, started_ahead

JOBS = discover_jobs()


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    with started_ahead(
        request, lambda name: JOBS[name](spark, data_dir).toArrow()
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", [name for name in list_sql_names() if name in JOBS])
def test_job_matches_sql_definition(results, data_dir, name):
    expected = query_sql_table(data_dir, name)
    actual = results[name].result()
    assert actual.column_names == expected.column_names and len(expected)
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
