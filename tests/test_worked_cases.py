"""Test reports against small synthetic datasets with hand-calculated expected results."""

from datetime import date

import pytest

from loadstone.plans.quakes.history import as_of, versions
from loadstone.reports.feeds import find_outages, build_request_log
from loadstone.reports.stage import (
    find_gaps_and_islands,
    summarize_revision_lag,
    find_stale_rows,
)
from loadstone.tables import (
    JOKE_POLLS,
    PERSON_POLLS,
    QUAKE_RESPONSES,
    QUAKE_SOURCES,
    QUAKE_STAGE,
)
from tests.support.feeds import hour, poll
from tests.support.rows import make_df, to_sorted_tuples

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

# (load day, event ID, magnitude, revision day); all days are in January 2024.
DELIVERIES = [
    (1, "a", 2.0, 1),
    (2, "a", 2.0, 1),
    (2, "a", 2.0, 1),
    (5, "a", 3.0, 4),
    (6, "a", 2.0, 1),
    (6, "b", 1.0, 2),
]


def day(day_of_month: int):
    return hour(24 * (day_of_month - 1))


@pytest.fixture
def stage(spark):
    rows = (
        {
            "batch_id": load_day,
            "line_no": ord(event_id),
            "logical_date": day(load_day).date(),
            "loaded_at": day(load_day),
            "id": event_id,
            "mag": mag,
            "time": "2024-01-01T00:00:00Z",
            "updated": f"{day(revision_day).isoformat()}Z",
        }
        for load_day, event_id, mag, revision_day in DELIVERIES
    )
    return make_df(spark, QUAKE_STAGE, rows)


def test_reverting_to_previous_value_creates_new_version(stage):
    assert to_sorted_tuples(versions(stage, ["mag"])) == [
        ("a", 1, 2.0, day(1), day(5), 3),
        ("a", 2, 3.0, day(5), day(6), 1),
        ("a", 3, 2.0, day(6), None, 1),
        ("b", 1, 1.0, day(6), None, 1),
    ]


def test_as_of_excludes_rows_loaded_at_midnight_on_snapshot_date(stage):
    assert to_sorted_tuples(
        as_of(stage, [date(2024, 1, 5), date(2024, 1, 6)], ["mag"])
    ) == [
        (date(2024, 1, 5), "a", 2.0, day(2), 3),
        (date(2024, 1, 6), "a", 3.0, day(5), 4),
    ]


def test_detects_stale_rows_against_earlier_loads_and_stored_sources(spark, stage):
    sources_df = make_df(spark, QUAKE_SOURCES, [{"event_id": "b", "updated": day(3)}])
    stale_rows = to_sorted_tuples(
        find_stale_rows(stage, sources_df), "id", "batch_id", "updated", "newest_known"
    )
    assert stale_rows == [("a", 6, day(1), day(4)), ("b", 6, day(2), day(3))]


def test_summarizes_revision_lags_of_exactly_one_and_three_days(stage):
    assert to_sorted_tuples(summarize_revision_lag(stage)) == [
        ("unknown", 2, 0.5, 0.5, 1.0, 1.0)
    ]


def test_groups_dates_into_alternating_gaps_and_islands(stage):
    assert to_sorted_tuples(find_gaps_and_islands(stage, first=date(2023, 12, 31))) == [
        (date(2023, 12, 31), date(2023, 12, 31), False, 1, 0),
        (date(2024, 1, 1), date(2024, 1, 2), True, 2, 3),
        (date(2024, 1, 3), date(2024, 1, 4), False, 2, 0),
        (date(2024, 1, 5), date(2024, 1, 6), True, 2, 3),
    ]


def test_detects_resolved_and_ongoing_outages(spark):
    statuses = enumerate([200, 500, None, 200, 200, 404])
    polls = [poll(poll_id, None, http_status=status) for poll_id, status in statuses]
    empty_dfs = (make_df(spark, table, []) for table in (QUAKE_RESPONSES, PERSON_POLLS))
    assert to_sorted_tuples(
        find_outages(
            build_request_log(*empty_dfs, make_df(spark, JOKE_POLLS, polls * 2))
        )
    ) == [
        ("jokes", 1, hour(1), hour(2), 2, 1, hour(3)),
        ("jokes", 5, hour(5), hour(5), 1, 0, None),
    ]
