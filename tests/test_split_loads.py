"""Tests that loading out-of-order, overlapping batches gives the same result as a sequential load."""

import pytest
from pyspark.sql import functions as F

from loadstone.plans.polls.feeds import PEOPLE_FEED
from loadstone.plans.polls.load import load_polls, read_with_baseline_id
from loadstone.sources.landing import read_table
from loadstone.sources.warehouse import Warehouse
from loadstone.tables import PERSON_POLLS, QUAKE_RESPONSES
from tests.support.awkward_tables import write_edge_case_tables
from tests.support.sequential import (
    assert_same_rows_ignoring_new_ids,
    build_expected_people_tables,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    """Return a warehouse whose baseline tables contain edge case data."""
    write_edge_case_tables(tmp_path, seed=5)
    return Warehouse(spark, str(tmp_path / "warehouse"), standing=str(tmp_path))


def parts(warehouse, table, key):
    responses = read_table(warehouse.spark, warehouse.standing, table)
    return responses.filter(F.hash(key) > 0), responses


def test_split_people_load_matches_sequential_load(warehouse):
    for batch in parts(warehouse, PERSON_POLLS, "poll_id"):
        load_polls(batch, warehouse, PEOPLE_FEED)

    snapshot = warehouse.snapshot(PEOPLE_FEED.name)
    for table, expected in build_expected_people_tables(warehouse.standing).items():
        assert_same_rows_ignoring_new_ids(
            read_with_baseline_id(snapshot, table), expected
        )
