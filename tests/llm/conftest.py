"""Fixtures for the corpus operator tests."""

from __future__ import annotations

import pytest

from tests.support.rows import get_sample_dir


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    return get_sample_dir("sf0.01")


@pytest.fixture
def small_batches(spark):
    """Split the input of Python tasks into many Arrow batches to simulate a large input."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 23)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
