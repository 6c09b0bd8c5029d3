"""Tests for incremental earthquake loads: reruns, late responses, rejected rows and restarts."""

from datetime import date
from pathlib import Path

import pytest
from loadstone.plans.quakes.events import (
    QUARANTINE,
    EVENT_REJECTS,
    merge_stage,
    merge_with_quarantine,
)
from loadstone.plans.quakes.history import HISTORY_REJECTS, append_stage
from loadstone.tables import EVENT_TABLES, QUAKE_EVENTS, QUAKE_RESPONSES, QUAKE_STAGE
from tests.support.feeds import hour
from tests.support.rows import make_df, to_sorted_tuples


@pytest.fixture
def answers(spark):
    return lambda *responses: make_df(spark, QUAKE_RESPONSES, responses)


def list_warehouse_paths(warehouse):
    return set(Path(warehouse.root).rglob("*"))


@pytest.mark.parametrize(
    ("job", "kept_in", "expected"),
    [
        (
            merge_stage,
            EVENT_REJECTS,
            [(1, 1, "unfit"), (1, 2, "unfit"), (2, 1, "bad_key")],
        ),
        (append_stage, HISTORY_REJECTS, [(1, 1, "unfit"), (1, 2, "unfit")]),
        (merge_with_quarantine, QUARANTINE, [(1, 2, "unfit"), (2, 1, "null_key")]),
    ],
)
def test_rejected_staging_rows_are_stored_with_reason(
    spark, warehouse, job, kept_in, expected
):
    load_metadata = {"logical_date": date(2024, 1, 10), "loaded_at": hour(0)}
    rows = [
        {**load_metadata, "batch_id": 1, "line_no": 1, "id": "a"},
        {**load_metadata, "batch_id": 1, "line_no": 2, "id": "b", "time": "soon"},
        {**load_metadata, "batch_id": 2, "line_no": 1},
        {**load_metadata, "batch_id": 3, "line_no": 1, "id": "c"},
    ]
    job(make_df(spark, QUAKE_STAGE, rows), warehouse)
    rejected_df = warehouse.read(kept_in)
    assert to_sorted_tuples(rejected_df, "batch_id", "line_no", "reason") == expected
    assert set(rejected_df.columns) == {*QUAKE_STAGE.columns, "reason"}
