"""Tests for incremental poll loads: stable ids, null keys, late-arriving polls and failures."""

import json

import pytest

from loadstone.plans.polls.feeds import JOKES_FEED, PEOPLE_FEED
from loadstone.plans.polls.load import load_polls, read_rejected_polls, replace_stage
from loadstone.reports.feeds import detect_schema_drift
from loadstone.sources.warehouse import Load
from loadstone.tables import (
    JOKE_POLLS,
    JOKES,
    PEOPLE,
    PERSON_LOCATIONS,
    PERSON_LOGINS,
    PERSON_POLLS,
)
from tests.support.feeds import hour, joke, make_person, make_person_poll, poll
from tests.support.rows import make_df, to_sorted_tuples


@pytest.fixture
def load_jokes(spark, warehouse):
    return lambda *polls: load_polls(
        make_df(spark, JOKE_POLLS, polls), warehouse, JOKES_FEED
    )


@pytest.fixture
def load_people(spark, warehouse):
    return lambda *polls: load_polls(
        make_df(spark, PERSON_POLLS, polls), warehouse, PEOPLE_FEED
    )


def test_late_poll_corrects_created_at_without_overwriting_values(
    warehouse, load_jokes
):
    load_jokes(poll(5, joke(7, punchline="newer")))
    load_jokes(poll(2, joke(7, punchline="older")), poll(6, joke(9, punchline=None)))
    stored = to_sorted_tuples(
        warehouse.read(JOKES), "id", "joke_id", "punchline", "created_at"
    )
    assert [row[1:] for row in stored] == [(7, "newer", hour(2)), (9, None, hour(6))]
    assert stored[0][0] == 1


def test_poll_load_is_idempotent(warehouse, load_jokes):
    null_key_poll = poll(1, joke(None))
    invalid_poll = poll(2, {"setup": "No punchline"})
    assert load_jokes(null_key_poll, null_key_poll, invalid_poll).outcomes == {
        "loaded": 1,
        "bad_shape": 1,
    }
    assert not load_jokes(null_key_poll, invalid_poll).outcomes
    assert warehouse.read(JOKES).count() == 1
    assert to_sorted_tuples(
        read_rejected_polls(warehouse, JOKES_FEED), "outcome", "body"
    ) == [("bad_shape", invalid_poll["body"])]


def test_child_rows_link_to_parent_unless_key_is_null(warehouse, load_people):
    load_people(
        make_person_poll(
            1,
            make_person("", location_city="Old"),
            make_person(None, location_city="Lone"),
        )
    )
    load_people(
        make_person_poll(
            2,
            make_person("", location_city="New"),
            make_person(None, location_city="Lone"),
        )
    )

    assert to_sorted_tuples(warehouse.read(PEOPLE), "id_value", "created_at") == [
        (None, hour(1)),
        (None, hour(2)),
        ("", hour(1)),
    ]
    locations = to_sorted_tuples(
        warehouse.read(PERSON_LOCATIONS), "id", "user_id", "city"
    )
    assert [row[1:] for row in locations] == [
        (1, "New"),
        (None, "Lone"),
        (None, "Lone"),
    ]
    assert to_sorted_tuples(warehouse.read(PERSON_LOGINS), "user_id") == [
        (None,),
        (None,),
        (1,),
    ]


def test_new_person_does_not_reuse_user_id_of_orphaned_login(
    spark, warehouse, load_people
):
    warehouse.publish(
        PERSON_LOGINS,
        make_df(spark, PERSON_LOGINS, [{"id": 1, "user_id": 1, "uuid": "orphan"}]),
    )
    load_people(make_person_poll(1, make_person("A-1", login_uuid="own")))
    assert to_sorted_tuples(warehouse.read(PERSON_LOGINS), "user_id", "uuid") == [
        (1, "orphan"),
        (2, "own"),
    ]


def test_every_load_records_orphaned_rows_without_deleting_them(
    spark, warehouse, load_people
):
    def insert_orphan(child_table, user_id):
        with warehouse.load(PEOPLE.group) as load:
            load.append(
                child_table,
                make_df(spark, child_table, [{"id": user_id, "user_id": user_id}]),
            )

    def read_orphans():
        child_tables = PEOPLE_FEED.children
        return [
            to_sorted_tuples(warehouse.read(PEOPLE_FEED.orphans(table)), "user_id")
            for table in child_tables
        ]

    insert_orphan(PERSON_LOCATIONS, 70)
    for poll_id in (1, 2):
        load_people(make_person_poll(poll_id, make_person("A-1"), make_person(None)))
        assert read_orphans() == [[(70,)], []]
    insert_orphan(PERSON_LOGINS, 90)
    load_people(make_person_poll(3, make_person("A-2")))
    assert read_orphans() == [[(70,)], [(90,)]]
    assert (70,) in to_sorted_tuples(warehouse.read(PERSON_LOCATIONS), "user_id")


def test_record_with_unexpected_fields_loads_and_reports_schema_drift(
    spark, warehouse, load_people
):
    # Synthetic extra fields: a dotted name that collides with the key's path, a deeply nested object and a very long number.
    nested_json = '{"a": ' * 1_200 + "9" * 5_000 + "}" * 1_200
    record = json.dumps(make_person("REAL") | {"id.value": "EXTRA", "x": None}).replace(
        "null", nested_json
    )
    polls = [
        make_person_poll(poll_id, body='{"results": [%s]}' % record, http_status=status)
        for poll_id, status in enumerate((200, 500))
    ]
    assert load_people(*polls).outcomes == {"loaded": 1, "failed": 1}
    assert to_sorted_tuples(warehouse.read(PEOPLE), "id_value") == [("REAL",)]

    drift = detect_schema_drift({PEOPLE_FEED: make_df(spark, PERSON_POLLS, polls)})
    expected = {("id.value", "string", 2), ("x" + ".a" * 1_200, "number", 1)}
    assert expected < set(to_sorted_tuples(drift, "path", "json_type", "occurrences"))


def test_failed_child_merge_does_not_commit_parent_and_can_be_retried(
    warehouse, load_people, monkeypatch
):
    original_merge = Load.merge

    def fail_on_logins(load, table, changes):
        if table is PERSON_LOGINS:
            raise RuntimeError("disk full")
        original_merge(load, table, changes)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="disk full"):
        patch.setattr(Load, "merge", fail_on_logins)
        load_people(make_person_poll(1, make_person("A-1")))
    assert warehouse.read(PEOPLE).isEmpty()
    assert load_people(make_person_poll(1, make_person("A-1"))).merged_rows == 1


def test_empty_batch_does_not_overwrite_staging_table(spark, warehouse):
    assert replace_stage(spark.range(2), warehouse, JOKES_FEED)
    assert not replace_stage(spark.range(0).toDF("other"), warehouse, JOKES_FEED)
    assert to_sorted_tuples(warehouse.read(JOKES_FEED.stage), "id") == [(0,), (1,)]
