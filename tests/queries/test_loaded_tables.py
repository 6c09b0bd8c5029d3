"""Test queries over the loaded tables against a reference that loads batches sequentially."""

from collections import defaultdict
from datetime import datetime, timedelta

from loadstone.queries import serving, warehouse
from loadstone.tables import QUAKE_DETAILS, QUAKE_LOCATIONS, QUAKE_SOURCES
from tests.support.results import parametrize_query_results
from tests.support.rows import assert_same_rows, read_rows
from tests.support.sequential import (
    ReferenceQuakeTables,
    read_daily_responses,
    select_fields,
)


def load_detail_by_event_id(data_dir: str, table, responses) -> dict[str, dict]:
    """Return a detail table's post-load rows by event ID, including orphans with no fact row."""
    return {
        row["event_id"]: row for row in read_rows(data_dir, table)
    } | ReferenceQuakeTables(responses).events


def is_in_range(value, low, high) -> bool:
    return value is not None and low <= value <= high


@parametrize_query_results(serving.lookup_refresh)
def test_lookup_refresh(found, data_dir):
    responses = read_daily_responses(data_dir)
    early_responses = [
        response
        for response in responses
        if response["fetched_at"] < datetime(2024, 4, 1)
    ]
    recent_range = datetime(2023, 7, 1), datetime(2024, 5, 1) - timedelta(
        microseconds=1
    )
    expected = []
    for load_no, loaded_responses in enumerate(([], early_responses, responses)):
        facts = ReferenceQuakeTables(loaded_responses, standing=data_dir).events
        locations = load_detail_by_event_id(data_dir, QUAKE_LOCATIONS, loaded_responses)
        for event_id in facts.keys() | locations.keys():
            row = select_fields(facts.get(event_id, {}), "time mag mag_type")
            row |= select_fields(locations.get(event_id, {}), "latitude longitude") | {
                "id": event_id,
                "load_no": load_no,
            }
            near_antimeridian = is_in_range(abs(row["longitude"] or 0), 176, 180)
            matches = {
                "recent": is_in_range(row["time"], *recent_range),
                "moderate": is_in_range(row["mag"], 4.5, 6) and row["mag_type"] == "mb",
                "dateline": is_in_range(row["latitude"], -25, -17)
                and near_antimeridian,
            }
            expected += [
                row | {"lookup_name": name} for name in matches if matches[name]
            ]
    assert_same_rows(found, expected)


@parametrize_query_results(warehouse.warehouse_reconcile)
def test_warehouse_reconcile(found, data_dir):
    responses = read_daily_responses(data_dir)
    reference = ReferenceQuakeTables(responses, standing=data_dir)
    details = {
        table: load_detail_by_event_id(data_dir, table, responses)
        for table in QUAKE_DETAILS
    }
    revisions = defaultdict(list)
    for row in reference.history:
        revisions[row["id"]].append(row["updated"])

    def reconcile_event(event_id: str) -> dict:
        detail_row_count = sum(event_id in rows for rows in details.values())
        latest_updated = max(filter(None, revisions[event_id]), default=None)
        stored_updated = details[QUAKE_SOURCES].get(event_id, {}).get("updated")
        states = {
            "orphan": event_id not in reference.events and detail_row_count,
            "history_only": event_id not in reference.events,
            "incomplete": detail_row_count < 3,
            "warehouse_only": not revisions[event_id],
            "behind": latest_updated
            and (stored_updated is None or stored_updated < latest_updated),
            "current": True,
        }
        return {
            "id": event_id,
            "state": next(filter(states.get, states)),
            "history_rows": len(revisions[event_id]),
            "detail_rows": detail_row_count,
            "newest_updated": latest_updated,
            "stored_updated": stored_updated,
        }

    event_ids = set().union(reference.events, revisions, *details.values()) - {None}
    assert_same_rows(found, map(reconcile_event, event_ids))


@parametrize_query_results(warehouse.stream_load_freshness)
def test_stream_load_freshness(found, data_dir):
    event_times_by_group = defaultdict(list)
    for row in ReferenceQuakeTables(read_daily_responses(data_dir)).history:
        net = "unknown" if row["net"] is None else row["net"]
        event_times_by_group[net, row["updated_at"].date()].append(row["time"])

    expected = []
    for (net, load_date), event_times in event_times_by_group.items():
        non_null_times = sorted(filter(None, event_times))
        expected.append(
            {
                "net": net,
                "load_date": load_date,
                "deliveries": len(event_times),
                "fresh_deliveries": sum(
                    time.date() >= load_date - timedelta(2) for time in non_null_times
                ),
                "newest_time": (
                    f"{non_null_times[-1].isoformat('T', 'milliseconds')}Z"
                    if non_null_times
                    else None
                ),
            }
        )
    assert_same_rows(found, expected)
