"""Test each query that has a reference SQL statement against DuckDB's result for that SQL."""

import inspect

import pytest

from loadstone.queries import find_queries
from tests.support.rows import assert_same_rows, run_sql

QUERIES_WITH_SQL = [
    pytest.param(query, statement, id=name)
    for name, query in find_queries().items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
]


@pytest.mark.parametrize(("found", "statement"), QUERIES_WITH_SQL, indirect=["found"])
def test_query_matches_reference_sql(found, data_dir, statement):
    assert_same_rows(found, run_sql(data_dir, statement))
