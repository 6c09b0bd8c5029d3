"""Backfill the seismic feed's missing and rejected dates in one run."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstone.plans.ledger import LoadResult
from loadstone.plans.quakes.load import EVENTS, load_quakes
from loadstone.plans.quakes.requests import fetch_days
from loadstone.plans.quakes.responses import REJECTED_OUTCOMES
from loadstone.sources.http import Fetcher
from loadstone.sources.landing import read_landed
from loadstone.sources.warehouse import Warehouse
from loadstone.tables import QUAKE_RESPONSES


def catch_up(
    warehouse: Warehouse,
    landing: str,
    endpoint: str,
    start_date: date,
    end_date: date,
    fetcher: Fetcher = Fetcher(),
    run_time: datetime | None = None,
) -> LoadResult:
    """Request each date from `find_pending_dates` once, then land and load the responses.

    Previously landed responses are loaded first. The ledger then has every date's outcome, so no
    old body is decoded again, and an interrupted run resumes where it left off. The result covers
    only the newly fetched responses.
    """

    def load_landed() -> LoadResult:
        return load_quakes(
            read_landed(warehouse.spark, landing, QUAKE_RESPONSES), warehouse
        )

    load_landed()
    fetch_days(
        find_pending_dates(warehouse, start_date, end_date),
        endpoint,
        landing,
        fetcher,
        run_time,
    )
    return load_landed()


def find_pending_dates(
    warehouse: Warehouse, start_date: date, end_date: date
) -> DataFrame:
    """Return each `logical_date` in the range whose latest response is missing or rejected."""
    latest_outcome = F.max_by("outcome", F.struct("fetched_at", "request_id")).alias(
        "outcome"
    )
    daily_outcomes = (
        warehouse.read(EVENTS.ledger).groupBy("logical_date").agg(latest_outcome)
    )
    calendar = warehouse.spark.range((end_date - start_date).days + 1).select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("logical_date")
    )
    return calendar.join(
        daily_outcomes.filter(~F.col("outcome").isin(*REJECTED_OUTCOMES)),
        "logical_date",
        "left_anti",
    )
