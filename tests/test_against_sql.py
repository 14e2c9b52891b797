"""Check each query that has a SQL equivalent against DuckDB's result for that statement."""

import pytest

from clipworks.cli import discover_queries
from clipworks.queries.sql import load_statements
from tests.support import assert_same_rows, run_sql


@pytest.mark.parametrize("collection", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", load_statements())
def test_query_matches_duckdb(spark, request, name, collection):
    data_dir = request.getfixturevalue(collection)
    actual = discover_queries()[name](spark, data_dir)
    expected = run_sql(load_statements()[name], data_dir)
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)
