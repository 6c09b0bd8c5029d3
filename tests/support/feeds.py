"""Builders for feed responses. All places, people, passwords and jokes are synthetic."""

from __future__ import annotations

import csv
import io
import json
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from loadstone.plans.polls.feeds import PEOPLE_FEED
from loadstone.tables import QUAKE_HEADER

PERSON_LEAVES = [leaf.path for leaf in PEOPLE_FEED.format.leaves]
ABSENT = object()


def hour(offset: float) -> datetime:
    """Return the timestamp `offset` hours after the start of 2024."""
    return datetime(2024, 1, 1) + timedelta(hours=offset)


def event(event_id: str | None, **overrides: object) -> dict:
    """Build one CSV row, keyed by header name."""
    defaults = {
        "time": "2024-01-08T03:15:20.120Z",
        "latitude": 35.5,
        "longitude": -117.25,
        "depth": 8.5,
        "mag": 2.25,
        "magType": "ml",
        "net": "aa",
        "updated": "2024-01-08T04:00:00.000Z",
        "place": "5 km N of Alpha, XA",
        "type": "earthquake",
        "status": "automatic",
    }
    return {**defaults, "id": event_id, **overrides}


def make_csv_body(events: Sequence[dict], header: Sequence[str] = QUAKE_HEADER) -> str:
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, header, extrasaction="ignore")
    writer.writeheader()
    writer.writerows(events)
    return buffer.getvalue()


def make_response(request_id: int, *events: dict, **columns: object) -> dict:
    """Build a daily response row. By default, `fetched_at` increases with `request_id`."""
    defaults = {
        "request_id": request_id,
        "fetched_at": hour(request_id),
        "logical_date": date(2024, 1, 10),
        "http_status": 200,
        "body": make_csv_body(events),
    }
    return defaults | columns


def make_person(key: object, **overrides: object) -> dict:
    """Build a nested person record. Override fields by underscored path; `ABSENT` omits a field."""
    record: dict = {}
    for path in PERSON_LEAVES:
        *parents, name = path.split(".")
        value = {"id_value": key, **overrides}.get(
            path.replace(".", "_"), f"some {path}"
        )
        if value is not ABSENT:
            node = record
            for parent in parents:
                node = node.setdefault(parent, {})
            node[name] = value
    return record


def poll(poll_id: int, document: object, **columns: object) -> dict:
    """Build a JSON response row. By default, `fetched_at` increases with `poll_id`."""
    defaults = {"poll_id": poll_id, "fetched_at": hour(poll_id), "http_status": 200}
    return {**defaults, "body": json.dumps(document), **columns}


def make_person_poll(poll_id: int, *records: dict, **columns: object) -> dict:
    return poll(poll_id, {"results": records, "info": {"page": 1}}, **columns)


def joke(joke_id: object, **overrides: object) -> dict:
    defaults = {
        "type": "general",
        "setup": "Why was the row late?",
        "punchline": "It missed its window.",
    }
    return {"id": joke_id, **defaults, **overrides}
