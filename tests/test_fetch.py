"""Tests for HTTP fetching, using stub services and local URLs."""

import io
import urllib.error
import urllib.request
from datetime import date
from email.message import Message
from uuid import uuid4

import pytest

from loadstone.plans.polls import requests as poll_requests
from loadstone.plans.polls.feeds import JOKES_FEED
from loadstone.plans.polls.requests import fetch_polls, plan_next_polls
from loadstone.plans.quakes.catch_up import catch_up
from loadstone.plans.quakes.requests import (
    fetch_days,
    fetch_years,
    plan_pending_requests,
    start_year,
)
from loadstone.sources.http import Fetcher, http_get
from loadstone.sources.landing import land, read_landed
from loadstone.tables import JOKE_POLLS, QUAKE_EVENTS, QUAKE_RESPONSES
from tests.support.feeds import make_csv_body, event, hour, make_response
from tests.support.rows import make_df, to_sorted_tuples

ENDPOINT = "https://quakes.example/query"


def test_http_get_decodes_with_declared_charset():
    assert http_get({"url": "data:text/plain;charset=latin-1,caf%E9"}, timeout=1) == (
        200,
        "café",
    )


@pytest.mark.parametrize("charset", ["utf8mb4", "base64", "idna"])
def test_http_get_falls_back_to_utf8_for_unsupported_charset(charset):
    assert http_get({"url": f"data:text/plain;charset={charset},caf%C3%A9"}, 1) == (
        200,
        "café",
    )


def test_each_service_error_lands_as_one_failed_row(spark, tmp_path):
    def faulty_service(request, timeout):
        return [(200, "fine"), (200, "half \ud800"), ("no status", ""), None][
            request["poll_id"]
        ]

    polls = spark.range(5).toDF("poll_id")
    fetch_polls(polls, JOKES_FEED, ENDPOINT, str(tmp_path), Fetcher(faulty_service))
    landed = to_sorted_tuples(
        read_landed(spark, str(tmp_path), JOKE_POLLS), "poll_id", "http_status", "body"
    )
    assert landed == [
        (0, 200, "fine"),
        (1, 200, "half ?"),
        *((poll_id, None, None) for poll_id in (2, 3, 4)),
    ]


def test_interrupted_fetch_resumes_without_refetching_landed_batches(
    spark, tmp_path, monkeypatch
):
    def fetch(body):
        fetcher = Fetcher(
            lambda request, timeout: (200, body), tasks=2, requests_per_task=2
        )
        fetch_polls(
            spark.range(10).toDF("poll_id"),
            JOKES_FEED,
            ENDPOINT,
            str(tmp_path),
            fetcher,
        )

    allowed_writes = iter([land, land])
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(poll_requests, "land", lambda *args: next(allowed_writes)(*args))
        fetch("first run")
    fetch("second run")
    landed = to_sorted_tuples(
        read_landed(spark, str(tmp_path), JOKE_POLLS), "poll_id", "body"
    )
    assert landed == list(enumerate(["first run"] * 8 + ["second run"] * 2))


def test_catch_up_backfills_missing_and_rejected_days(spark, tmp_path, warehouse):
    days = [date(2024, 1, day) for day in range(1, 5)]
    landed = [
        make_response(1, event("good"), logical_date=days[0]),
        make_response(2, event("once good"), logical_date=days[1]),
        make_response(3, logical_date=days[1], body="<html>"),
    ]
    land(make_df(spark, QUAKE_RESPONSES, landed), str(tmp_path), QUAKE_RESPONSES)
    bodies = {
        day: make_csv_body([event(f"day {day}"), event("stuck", mag=day)])
        for day in (1, 2, 3)
    }
    fetcher = Fetcher(
        lambda request, timeout: (200, bodies[request["logical_date"].day])
    )

    result = catch_up(
        warehouse, str(tmp_path), ENDPOINT, days[0], days[-1], fetcher, hour(99)
    )
    assert result.outcomes == {"loaded": 2, "failed": 1}
    assert to_sorted_tuples(
        warehouse.read(QUAKE_EVENTS), "id", "mag", "updated_at"
    ) == [
        ("day 2", 2.25, hour(99)),
        ("day 3", 2.25, hour(99)),
        ("good", 2.25, hour(1)),
        ("once good", 2.25, hour(2)),
        ("stuck", 3, hour(99)),
    ]


def test_http_get_returns_error_status_and_body(monkeypatch):
    def raise_unavailable(url, timeout):
        raise urllib.error.HTTPError(
            url, 503, "", Message(), io.BytesIO(b"after %d s" % timeout)
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_unavailable)
    assert http_get({"url": ENDPOINT}, timeout=10) == (503, "after 10 s")


def test_lands_all_responses_and_retries_only_failed_days(spark, tmp_path):
    def flaky_service(request, timeout):
        if request["logical_date"].day == 2:
            raise TimeoutError
        return (
            500 if request["logical_date"].day == 3 else 200
        ), f"{request['url']} {timeout}"

    def fetch_pending(service):
        landed = read_landed(spark, str(tmp_path), QUAKE_RESPONSES)
        pending = plan_pending_requests(
            landed, ENDPOINT, date(2024, 3, 1), date(2024, 3, 3)
        )
        fetch_days(pending, ENDPOINT, str(tmp_path), Fetcher(service))

    fetch_pending(flaky_service)
    fetch_pending(lambda request, timeout: (200, "fine"))
    landed = read_landed(spark, str(tmp_path), QUAKE_RESPONSES)
    responses = to_sorted_tuples(
        landed, "request_id", "logical_date", "http_status", "body"
    )
    assert len({request_id for request_id, *_ in responses}) == 5
    assert [(day.day, status, body) for _, day, status, body in responses] == [
        (1, 200, f"{ENDPOINT}?format=csv&starttime=2024-02-28&endtime=2024-02-29 10.0"),
        (2, None, None),
        (3, 500, f"{ENDPOINT}?format=csv&starttime=2024-03-01&endtime=2024-03-02 10.0"),
        (2, 200, "fine"),
        (3, 200, "fine"),
    ]


def test_landed_polls_are_never_refetched(spark, tmp_path):
    landing_dir = str(tmp_path / "landing")
    calls_dir = tmp_path / "calls"
    calls_dir.mkdir()

    def record_call(request, timeout):
        (calls_dir / f"{request['poll_id']}.{uuid4().hex}").touch()
        return 500, None

    for count in (3, 5):
        fetch_polls(
            spark.range(count).toDF("poll_id"),
            JOKES_FEED,
            ENDPOINT,
            landing_dir,
            Fetcher(record_call),
        )
    assert sorted(call.stem for call in calls_dir.iterdir()) == list("01234")
    assert read_landed(spark, landing_dir, JOKE_POLLS).count() == 5
    assert to_sorted_tuples(plan_next_polls(spark, JOKES_FEED, landing_dir, 2)) == [
        (5,),
        (6,),
    ]


def test_start_year_ignores_modern_events_returned_for_historical_years(
    spark, tmp_path
):
    modern_event = event("stray", time="2019-05-17T11:27:14Z")
    historical_event = event("old", time="1661-02-11T12:00:00Z")
    bodies = {
        1659: make_csv_body([]),
        1660: make_csv_body([modern_event]),
        1661: make_csv_body([modern_event, historical_event]),
    }
    fetcher = Fetcher(lambda request, timeout: (200, bodies[request["probe_year"]]))
    fetch_years(spark, ENDPOINT, str(tmp_path), range(1659, 1662), fetcher)

    landed = read_landed(spark, str(tmp_path), QUAKE_RESPONSES)
    assert to_sorted_tuples(start_year(landed)) == [(1661, "1661-02-11T12:00:00Z", 1)]
    assert to_sorted_tuples(start_year(landed, range(1659, 1661))) == [(None, None, 0)]
