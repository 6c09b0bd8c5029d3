"""Tests that each stream replays an uncommitted micro-batch after a crash, then handles late data."""

from datetime import date
from functools import partial
from pathlib import Path

import pytest
from loadstone.plans.polls.feeds import JOKES_FEED, PEOPLE_FEED
from loadstone.reports.feeds import build_request_log
from loadstone.sources.landing import land, read_stream
from loadstone.streaming import monitors
from loadstone.streaming.loads import stream_polls, stream_quakes
from loadstone.tables import (
    JOKE_POLLS,
    JOKES,
    PEOPLE,
    PERSON_LOCATIONS,
    PERSON_POLLS,
    QUAKE_EVENTS,
    QUAKE_HISTORY,
    QUAKE_RESPONSES,
    QUAKE_STAGE,
)
from tests.support.feeds import (
    event,
    hour,
    joke,
    make_person,
    make_person_poll,
    poll,
    make_response,
)
from tests.support.rows import make_df, to_sorted_tuples


@pytest.fixture
def run_with_replay(spark, warehouse, tmp_path):
    def run(start_query, batches_by_table):
        landing_dir = str(tmp_path / "landing")
        for attempt in range(2):
            for table, batches in batches_by_table.items():
                land(make_df(spark, table, batches[attempt]), landing_dir, table)
            query = start_query(
                *(read_stream(spark, landing_dir, table) for table in batches_by_table),
                warehouse=warehouse
            )
            query.awaitTermination()
            if attempt == 0:
                (commit_file,) = Path(warehouse.root).glob("_streams/*/commits/0")
                commit_file.unlink()
                commit_file.with_name(".0.crc").unlink()
        assert [progress.batchId for progress in query.recentProgress] == [0, 1]

    return run


def staged(batch_id, event_id, **overrides):
    load_metadata = {
        "batch_id": batch_id,
        "line_no": 1,
        "logical_date": date(2024, 1, 10),
        "loaded_at": hour(batch_id),
    }
    return {
        **load_metadata,
        "id": event_id,
        "time": "1661-02-11T12:00:00Z",
        **overrides,
    }


def test_quake_stream_handles_replay_and_late_data(warehouse, run_with_replay):
    late_response = make_response(1, event("a", mag=1), event("b", mag=1))
    batches = [make_response(2, event("a", mag=2))], [late_response]
    run_with_replay(stream_quakes, {QUAKE_RESPONSES: batches})
    assert to_sorted_tuples(warehouse.read(QUAKE_EVENTS), "id", "mag") == [
        ("a", 2),
        ("b", 1),
    ]
    assert warehouse.read(QUAKE_HISTORY).count() == 3


def test_joke_stream_handles_replay_and_late_data(warehouse, run_with_replay):
    null_key_poll = poll(3, joke(None, punchline="once"))
    batches = [poll(2, joke(7, punchline="newer")), null_key_poll], [
        poll(1, joke(7)),
        null_key_poll,
    ]
    run_with_replay(partial(stream_polls, feed=JOKES_FEED), {JOKE_POLLS: batches})
    stored = to_sorted_tuples(warehouse.read(JOKES), "id", "punchline", "created_at")
    assert stored == [(1, "newer", hour(1)), (2, "once", hour(3))]


def test_people_stream_handles_replay_and_late_data(warehouse, run_with_replay):
    newer_poll = make_person_poll(2, make_person("A-1", nat="new", location_city="New"))
    late_poll = make_person_poll(
        1,
        make_person("A-1", nat="old", location_city="Old"),
        make_person("B-2", nat="b"),
    )
    run_with_replay(
        partial(stream_polls, feed=PEOPLE_FEED),
        {PERSON_POLLS: ([newer_poll], [late_poll])},
    )
    people = to_sorted_tuples(warehouse.read(PEOPLE), "id_value", "nat", "created_at")
    assert people == [("A-1", "new", hour(1)), ("B-2", "b", hour(1))]
    locations = to_sorted_tuples(
        warehouse.read(PERSON_LOCATIONS), "user_id", "city", "created_at"
    )
    assert len(locations) == 2 and locations[0] == (1, "New", hour(1))


def test_daily_counts_handle_replay_and_late_data(warehouse, run_with_replay):
    late_batch = [
        staged(1, "a", mag=float("nan")),
        staged(3, "b"),
        staged(4, None),
        staged(5, "c", time="soon"),
    ]
    run_with_replay(
        monitors.count_by_day,
        {QUAKE_STAGE: ([staged(2, "a", mag=2.0)] * 2, late_batch)},
    )
    assert to_sorted_tuples(warehouse.read(monitors.DAILY_COUNTS)) == [
        (date(1661, 2, 11), 4, 2, 2.0)
    ]


def test_event_states_handle_replay_and_late_data(warehouse, run_with_replay):
    first_batch = [staged(2, "a", mag=2.0, updated="soon", status="automatic")]
    late_batch = [
        staged(1, "a", mag=None, updated="2024-01-01T00:00:00Z", status="reviewed")
    ]
    run_with_replay(monitors.track_events, {QUAKE_STAGE: (first_batch, late_batch)})
    expected_state = ("a", 2, hour(1), hour(2), 2.0, 2.0, hour(0), "reviewed", None)
    assert to_sorted_tuples(warehouse.read(monitors.EVENT_STATES)) == [expected_state]
    checkpoint = Path(warehouse.root, "_streams/event_states/offsets/1")
    assert "RocksDBStateStoreProvider" in checkpoint.read_text()


def test_feed_health_handles_replay_and_late_data(warehouse, run_with_replay):
    def start_query(*feeds, warehouse):
        return monitors.start_feed_health_monitor(build_request_log(*feeds), warehouse)

    timed_out_poll = poll(24, None, http_status=None)
    joke_batches = [timed_out_poll], [timed_out_poll, poll(23, None)]
    run_with_replay(
        start_query,
        {QUAKE_RESPONSES: ([], []), PERSON_POLLS: ([], []), JOKE_POLLS: joke_batches},
    )
    windows = warehouse.read(monitors.FEED_HEALTH)
    assert to_sorted_tuples(windows, "window_start", "requests", "failure_rate") == [
        (hour(0), 1, 0.0),
        *((hour(start), 2, 0.5) for start in (6, 12, 18)),
        (hour(24), 1, 1.0),
    ]


def test_strong_event_alerts_handle_replay_and_late_data(
    spark, warehouse, run_with_replay
):
    baseline_events = make_df(
        spark, QUAKE_EVENTS, [{"id": "weak", "mag": 4.0}, {"id": "strong", "mag": 5.0}]
    )
    first_batch = [staged(3, "weak", mag=5.0), staged(4, "strong", mag=7.0)]
    late_batch = [
        staged(1, "weak", mag=6.0),
        staged(2, "fresh", mag=6.0),
        staged(5, "endless", mag=float("inf")),
    ]
    run_with_replay(
        partial(monitors.start_strong_event_alerts, standing_events=baseline_events),
        {QUAKE_STAGE: (first_batch, late_batch)},
    )
    expected_alerts = [
        ("fresh", "new", None, 2, 6.0),
        ("weak", "upgraded", 4.0, 3, 5.0),
    ]
    assert to_sorted_tuples(warehouse.read(monitors.STRONG_ALERTS)) == expected_alerts
