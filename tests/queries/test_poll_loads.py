"""Test the people and joke loads against a reference that applies polls sequentially."""

import pytest

from loadstone.queries import poll_loads
from loadstone.tables import PEOPLE, PERSON_LOCATIONS, PERSON_LOGINS
from tests.support.results import parametrize_query_results
from tests.support.rows import assert_same_rows
from tests.support.sequential import (
    SerialTable,
    assert_same_rows_ignoring_new_ids,
    flatten_people,
    validate_polls,
    build_expected_jokes,
    build_expected_people_tables,
    select_fields,
)


@pytest.mark.parametrize(
    ("found", "table"),
    [
        (poll_loads.people_load, PEOPLE),
        (poll_loads.person_locations_load, PERSON_LOCATIONS),
        (poll_loads.person_logins_load, PERSON_LOGINS),
    ],
    indirect=["found"],
)
def test_people_loads(found, data_dir, table):
    assert_same_rows_ignoring_new_ids(
        found, build_expected_people_tables(data_dir)[table]
    )


@parametrize_query_results(poll_loads.joke_load)
def test_joke_load(found, data_dir):
    assert_same_rows_ignoring_new_ids(found, build_expected_jokes(data_dir))


@parametrize_query_results(poll_loads.joke_surrogate_keys)
def test_joke_surrogate_keys(found, data_dir):
    jokes = build_expected_jokes(data_dir)
    max_existing_id = max(
        (row["id"] for row in jokes if row["standing_id"] is not None), default=0
    )
    new_rows = (row for row in jokes if row["standing_id"] is None)
    expected = (
        select_fields(row, "poll_id joke_id created_at") | {"id": new_id}
        for new_id, row in enumerate(new_rows, start=max_existing_id + 1)
    )
    assert_same_rows(found, expected)


@parametrize_query_results(poll_loads.people_flatten)
def test_people_flatten(found, data_dir):
    expected = (
        select_fields(record, record.keys() - {"fetched_at", "reason"} | {"user_id"})
        for record in flatten_people(data_dir)
    )
    assert_same_rows(found, expected)


@parametrize_query_results(poll_loads.joke_stage_replace)
def test_joke_stage_replace(found, data_dir):
    expected = (
        select_fields(poll, "poll_id")
        | select_fields(record, "id type setup punchline")
        for poll in validate_polls(data_dir, "jokes")
        for record in poll["records"]
    )
    assert_same_rows(found, expected)


@parametrize_query_results(poll_loads.person_key_lookup)
def test_person_key_lookup(found, data_dir):
    existing_by_key = SerialTable(data_dir, PEOPLE).by_key
    expected = []
    for record in flatten_people(data_dir):
        key = record["id_value"]
        outcome = (
            "no_key" if key is None else "known" if key in existing_by_key else "new"
        )
        lookup_result = {
            "user_id": existing_by_key.get(key, {}).get("id"),
            "outcome": outcome,
        }
        expected.append(
            select_fields(record, "poll_id position id_value") | lookup_result
        )
    assert_same_rows(found, expected)
