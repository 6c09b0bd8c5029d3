"""Test the raw poll reports against plain Python loops over the decoded records."""

import re
from collections import defaultdict

from loadstone.queries import feeds, people
from loadstone.tables import JOKES, PEOPLE, PERSON_LOGINS
from tests.support.results import parametrize_query_results
from tests.support.rows import assert_same_rows, read_rows
from tests.support.sequential import (
    find_connected_components,
    flatten_people,
    validate_polls,
    select_fields,
)

FEEDS = ("people", "jokes")
JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    list: "array",
}


@parametrize_query_results(feeds.poll_rejects)
def test_poll_rejects(found, data_dir):
    expected = (
        {"feed": feed, **select_fields(poll, "poll_id fetched_at reason")}
        for feed in FEEDS
        for poll in validate_polls(data_dir, feed)
        if poll["reason"]
    )
    assert_same_rows(found, expected)


@parametrize_query_results(feeds.json_schema_drift)
def test_json_schema_drift(found, data_dir):
    def to_column_name(path):
        return re.sub("[ .-]", "_", re.sub(r"[!-,/:-@\[\]^{|}]", "", path))

    fetch_times_by_field = defaultdict(list)
    for feed in FEEDS:
        for poll in validate_polls(data_dir, feed):
            for record in poll["records"]:
                for path, value in record.leaves:
                    fetch_times_by_field[
                        feed, path, JSON_TYPES.get(type(value), "null")
                    ].append(poll["fetched_at"])
    paths_by_column = defaultdict(set)
    for feed, path, _ in fetch_times_by_field:
        paths_by_column[feed, to_column_name(path).lower()].add(path)

    expected = (
        {
            "feed": feed,
            "path": path,
            "json_type": json_type,
            "occurrences": len(fetch_times),
            "first_seen": min(fetch_times),
            "column_name": to_column_name(path),
            "collides": len(paths_by_column[feed, to_column_name(path).lower()]) > 1,
        }
        for (feed, path, json_type), fetch_times in fetch_times_by_field.items()
    )
    assert_same_rows(found, expected)


@parametrize_query_results(feeds.joke_discovery)
def test_joke_discovery(found, data_dir):
    ids_by_day = defaultdict(list)
    for poll in validate_polls(data_dir, "jokes"):
        for record in poll["records"]:
            if record["id"] is not None:
                ids_by_day[poll["fetched_at"].date()].append(record["id"])

    known_ids = {row["joke_id"] for row in read_rows(data_dir, JOKES)} - {None}
    expected = []
    for day, ids in ids_by_day.items():
        new_ids = set(ids) - known_ids
        known_ids |= new_ids
        expected.append(
            {
                "poll_date": day,
                "polls": len(ids),
                "distinct_jokes": len(set(ids)),
                "new_jokes": len(new_ids),
                "known_total": len(known_ids),
            }
        )
    assert_same_rows(found, expected)


@parametrize_query_results(people.identity_overwrites)
def test_identity_overwrites(found, data_dir):
    natural_keys_by_id = {
        row["id"]: row["id_value"] for row in read_rows(data_dir, PEOPLE)
    }
    key_uuid_pairs = [
        (record["id_value"], record["login_uuid"])
        for record in flatten_people(data_dir)
    ]
    key_uuid_pairs += [
        (natural_keys_by_id.get(row["user_id"]), row["uuid"])
        for row in read_rows(data_dir, PERSON_LOGINS)
    ]
    uuids_by_key = defaultdict(list)
    for key, uuid in key_uuid_pairs:
        if key is not None and uuid is not None:
            uuids_by_key[key].append(uuid)

    existing_keys = set(natural_keys_by_id.values())
    expected = (
        {
            "id_value": key,
            "sightings": len(uuids),
            "uuids": len(set(uuids)),
            "is_standing": key in existing_keys,
        }
        for key, uuids in uuids_by_key.items()
        if len(set(uuids)) > 1
    )
    assert_same_rows(found, expected)


@parametrize_query_results(people.person_identity_groups)
def test_person_identity_groups(found, data_dir):
    members = {f"people:{row['id']}": row for row in read_rows(data_dir, PEOPLE)}
    members |= {
        f"poll:{row['poll_id']}:{row['position']}": row
        for row in flatten_people(data_dir)
    }
    members_by_identifier = defaultdict(list)
    for member, row in members.items():
        members_by_identifier["key", row["id_value"]].append(member)
        members_by_identifier["email", (row["email"] or "").strip(" ").lower()].append(
            member
        )
        members_by_identifier["uuid", row.get("login_uuid")].append(member)
    for login in read_rows(data_dir, PERSON_LOGINS):
        if (member := f"people:{login['user_id']}") in members:
            members_by_identifier["uuid", login["uuid"]].append(member)

    edges = (
        (member_ids[0], member_id)
        for (_, value), member_ids in members_by_identifier.items()
        if value
        for member_id in member_ids
    )
    expected = []
    for group in find_connected_components(members, edges):
        group_fields = {"group_id": min(group), "group_size": len(group)}
        expected += [{"member": member, **group_fields} for member in group]
    assert_same_rows(found, expected)
