"""Reference implementations of the loads that process batches sequentially, row by row, in memory."""

from __future__ import annotations

import csv
import io
import json
import math
import struct
from collections.abc import Iterable, Iterator
from datetime import date, datetime, timezone
from operator import itemgetter

from loadstone import tables
from loadstone.tables import QUAKE_FIELDS, QUAKE_HEADER, Table
from tests.support.feeds import PERSON_LEAVES
from tests.support.rows import Rows, assert_same_rows, collect, read_rows


def failed(response: dict) -> bool:
    return response["http_status"] is None or 400 <= response["http_status"] <= 599


def select_fields(row: dict, names: str | Iterable[str]) -> dict:
    return {
        name: row.get(name)
        for name in (names.split() if isinstance(names, str) else names)
    }


def csv_rows(body: str | None) -> list[dict] | None:
    """Parse a CSV body into rows of strings keyed by header name, or return None if malformed."""
    reader = csv.DictReader(io.StringIO(body or "", newline=""), strict=True)
    try:
        rows = list(reader)
    except csv.Error:
        return None
    if not set(QUAKE_HEADER) <= set(reader.fieldnames or ()) or any(
        None in row for row in rows
    ):
        return None
    return [
        {
            name: None if row[name] in ("", "NA", "NaN", "null") else row[name]
            for name in QUAKE_HEADER
        }
        for row in rows
    ]


def number(text: str | None) -> float | None:
    try:
        value = float(text)
    except (TypeError, ValueError):
        return None
    return None if math.isnan(value) else value


def _cast_csv_value(text: str | None, stored_type: str) -> object:
    """Cast a CSV value to its column's storage type. Raise if it is invalid or does not fit."""
    if text is None:
        return None
    if stored_type == "timestamp" and "T" in text:
        return (
            datetime.fromisoformat(text).astimezone(timezone.utc).replace(tzinfo=None)
        )
    if stored_type == "float":
        (float32_value,) = struct.unpack("f", struct.pack("f", float(text)))
        if math.isfinite(float32_value) and (float32_value != 0 or float(text) == 0):
            return float32_value
    if stored_type == "string" and len(text.rstrip(" ")) <= 255:
        return text[:255]
    raise ValueError(text)


def validate_response(response: dict) -> tuple[str, list[dict]]:
    """Return a daily response's outcome, and its typed rows if they qualify for the history table."""
    raw_rows = csv_rows(response["body"])
    if failed(response):
        return "failed", []
    if not raw_rows:
        return "malformed" if raw_rows is None else "empty", []
    try:
        rows = [
            {
                field.stored: _cast_csv_value(row[field.header], field.stored_type)
                for field in QUAKE_FIELDS
            }
            for row in raw_rows
        ]
    except (ValueError, OverflowError):
        return "unfit", []
    if response["logical_date"] < date(2000, 1, 1):
        return "before_cutoff", rows
    return (
        "loaded"
        if len({row["id"] for row in rows} - {None}) == len(rows)
        else "bad_key"
    ), rows


def read_daily_responses(data_dir: str) -> list[dict]:
    responses = sorted(
        read_rows(data_dir, tables.QUAKE_RESPONSES),
        key=itemgetter("fetched_at", "request_id"),
    )
    return [response for response in responses if response["logical_date"]]


class ReferenceQuakeTables:
    """Expected state after a load: history, and the four event tables as one wide row per id."""

    def __init__(self, responses: Iterable[dict], standing: str | None = None) -> None:
        self.history: list[dict] = []
        self.events: dict[str, dict] = {}
        if standing:
            self.events = {
                row["id"]: row for row in read_rows(standing, tables.QUAKE_EVENTS)
            }
            for detail_table in tables.QUAKE_DETAILS:
                for row in read_rows(standing, detail_table):
                    if row["event_id"] in self.events:
                        self.events[row["event_id"]] = (
                            row | self.events[row["event_id"]]
                        )
        for response in responses:
            outcome, rows = validate_response(response)
            for row in rows:
                row |= {
                    "updated_at": response["fetched_at"],
                    **select_fields(response, "logical_date request_id"),
                }
                year = row["time"].year if row["time"] else 0
                row["partition_name"] = (
                    "default" if year < 1661 else "old" if year < 2000 else str(year)
                )
                self.history.append(row)
                if outcome == "loaded":
                    self.events[row["id"]] = row


def _leaves(node: dict, *path: str) -> Iterator[tuple[tuple[str, ...], object]]:
    for name, value in node.items():
        if isinstance(value, dict):
            yield from _leaves(value, *path, name)
        else:
            yield (*path, name), value


class _Record(dict):
    """A flattened record of loadable values by path. `leaves` also includes keys containing dots."""

    def __init__(self, nested_record: dict) -> None:
        self.leaves = [
            (".".join(path), value) for path, value in _leaves(nested_record)
        ]
        super().__init__(
            (".".join(path), value)
            for path, value in _leaves(nested_record)
            if "." not in "".join(path)
        )


def _parse_person_records(document: object) -> list[dict] | None:
    results = document.get("results") if isinstance(document, dict) else None
    if not isinstance(results, list) or not all(
        isinstance(record, dict) for record in results
    ):
        return None
    records = list(map(_Record, results))
    return records if set(PERSON_LEAVES) <= set().union(*records) else None


def _parse_joke_records(document: object) -> list[dict] | None:
    text_fields = ("type", "setup", "punchline")
    if not isinstance(document, dict) or not {"id", *text_fields} <= document.keys():
        return None
    joke_id = document["id"]
    if joke_id is not None and (
        type(joke_id) is not int or joke_id not in range(-(2**63), 2**63)
    ):
        return None
    has_valid_types = all(
        isinstance(document[name], str | None) for name in text_fields
    )
    return [_Record(document)] if has_valid_types else None


# Per feed: landing table, body marker, parser, length-limited fields, max length and key field.
_FEEDS = {
    "people": (
        tables.PERSON_POLLS,
        "results",
        _parse_person_records,
        PERSON_LEAVES,
        255,
        "id.value",
    ),
    "jokes": (tables.JOKE_POLLS, "setup", _parse_joke_records, ["type"], 50, "id"),
}


def validate_polls(data_dir: str, feed: str) -> list[dict]:
    """Return a feed's deduplicated polls in order, with rejection `reason` and parsed `records`."""
    table, marker, parse_records, length_limited_paths, max_length, key_path = _FEEDS[
        feed
    ]

    def validate_poll(poll: dict) -> tuple[str | None, list[dict]]:
        if failed(poll):
            return "failed", []
        if marker not in (poll["body"] or ""):
            return "no_marker", []
        try:
            records = parse_records(json.loads(poll["body"]))
        except ValueError:
            return "bad_json", []
        if records is None:
            return "bad_shape", []
        if any(
            len(str(record.get(path)).rstrip(" ")) > max_length
            for record in records
            for path in length_limited_paths
        ):
            return "too_long", records
        keys = [
            str(record[key_path])
            for record in records
            if record.get(key_path) is not None
        ]
        return None if len(set(keys)) == len(keys) else "repeated_key", records

    polls = {poll["poll_id"]: poll for poll in read_rows(data_dir, table)}.values()
    return [
        poll | dict(zip(("reason", "records"), validate_poll(poll)))
        for poll in sorted(polls, key=itemgetter("fetched_at", "poll_id"))
    ]


def flatten_people(data_dir: str) -> list[dict]:
    """Flatten each parsed person record into string staging columns, with its poll's `reason`."""
    return [
        {
            **select_fields(poll, "poll_id fetched_at reason"),
            "position": position,
            **{
                path.replace(".", "_"): (
                    None if record.get(path) is None else str(record[path])
                )
                for path in PERSON_LEAVES
            },
        }
        for poll in validate_polls(data_dir, "people")
        for position, record in enumerate(poll["records"], start=1)
    ]


class SerialTable:
    """An in-memory copy of an existing table, with auto-increment ids and upserts by natural key."""

    def __init__(self, data_dir: str, table: Table) -> None:
        self._table = table
        self.rows = [
            row | {"standing_id": row["id"]} for row in read_rows(data_dir, table)
        ]
        rows_by_id_desc = sorted(self.rows, key=itemgetter("id"), reverse=True)
        self.by_key = {row[table.natural_key]: row for row in rows_by_id_desc}
        self.by_key.pop(None, None)

    def upsert(self, values: dict, poll: dict) -> dict:
        """Insert or update a row, keeping the `poll_id` of the first poll that wrote it."""
        key = values[self._table.natural_key]
        row = self.by_key.get(key)
        if row is None:
            row = {
                "id": 2**62 + len(self.rows),
                "standing_id": None,
                "created_at": poll["fetched_at"],
            }
            self.rows.append(row)
            if key is not None:
                self.by_key[key] = row
        row |= select_fields(values, set(self._table.columns) - {"id", "created_at"})
        row.setdefault("poll_id", poll["poll_id"])
        return row


def build_expected_people_tables(data_dir: str) -> dict[Table, list[dict]]:
    """Build all three tables, adding `city` and `uuid` to people and `id_value` to child rows."""
    people = SerialTable(data_dir, tables.PEOPLE)
    locations = SerialTable(data_dir, tables.PERSON_LOCATIONS)
    logins = SerialTable(data_dir, tables.PERSON_LOGINS)
    for record in flatten_people(data_dir):
        if record["reason"] is None:
            values = {
                name.removeprefix("location_").removeprefix("login_"): (
                    value[:255] if isinstance(value, str) else value
                )
                for name, value in record.items()
            }
            person_row = people.upsert(values, record)
            values["user_id"] = None if values["id_value"] is None else person_row["id"]
            locations.upsert(values, record)
            logins.upsert(values, record)

    for row in people.rows:
        row["city"] = locations.by_key.get(row["id"], {}).get("city")
        row["uuid"] = logins.by_key.get(row["id"], {}).get("uuid")
    natural_key_by_id = {row["id"]: row["id_value"] for row in people.rows}
    for row in locations.rows + logins.rows:
        row["id_value"] = natural_key_by_id.get(row["user_id"])
    return {
        tables.PEOPLE: people.rows,
        tables.PERSON_LOCATIONS: locations.rows,
        tables.PERSON_LOGINS: logins.rows,
    }


def build_expected_jokes(data_dir: str) -> list[dict]:
    """Build the expected jokes table, with new rows in arrival order."""
    jokes = SerialTable(data_dir, tables.JOKES)
    for poll in validate_polls(data_dir, "jokes"):
        if poll["reason"] is None:
            (record,) = poll["records"]
            values = record | {
                "joke_id": record["id"],
                "joke_type": record["type"] and record["type"][:50],
            }
            jokes.upsert(values, poll)
    return jokes.rows


def assert_same_rows_ignoring_new_ids(actual: Rows, expected: list[dict]) -> None:
    """Compare rows on the columns of `actual`. New ids need only be unique and above existing ids."""
    rows = collect(actual)
    existing_ids = [row["id"] for row in rows if row["standing_id"] is not None]
    new_ids = [row["id"] for row in rows if row["standing_id"] is None]
    assert len(set(existing_ids + new_ids)) == len(rows), "Ids repeat"
    assert (
        not existing_ids or not new_ids or min(new_ids) > max(existing_ids)
    ), "A new id is not above the standing"

    def mask_ids(row: dict) -> dict:
        row = select_fields(row, rows[0])
        return row | {
            "id": row["id"] == row["standing_id"],
            "user_id": row.get("user_id") is None,
        }

    assert_same_rows(map(mask_ids, rows), map(mask_ids, expected))


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> list[set]:
    """Return the connected components of a graph."""
    components = {node: {node} for node in nodes}
    for edge in edges:
        smaller, larger = sorted((components[node] for node in edge), key=len)
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return list(
        {id(component): component for component in components.values()}.values()
    )
