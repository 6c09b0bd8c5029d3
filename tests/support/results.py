"""Fixtures that run the queries under test concurrently.

On small tables, single-threaded query planning dominates, so this makes the tests much faster.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import Row

MAX_CONCURRENT_QUERIES = 4


def parametrize_query_results(*queries: Callable) -> pytest.MarkDecorator:
    """Parametrize a test's `found` argument with the collected rows of each query."""
    return pytest.mark.parametrize("found", queries, indirect=True)


@pytest.fixture(scope="session")
def running_queries(request, spark, data_dir):
    test_params = (
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    )
    queries = dict.fromkeys(
        params["found"] for params in test_params if "found" in params
    )
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    yield {
        query: pool.submit(lambda query_fn: query_fn(spark, data_dir).collect(), query)
        for query in queries
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def found(request, running_queries) -> list[Row]:
    return running_queries[request.param].result()
