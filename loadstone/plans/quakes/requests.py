"""Plan requests to the seismic service and write the responses to the landing zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstone.functions.times import to_utc
from loadstone.functions.values import request_failed
from loadstone.operators.upsert import get_max_id
from loadstone.plans.quakes.responses import (
    FIRST_DATE,
    QUAKE_CSV,
    REJECTED_OUTCOMES,
    filter_daily_responses,
    validate_responses,
)
from loadstone.plans.quakes.stage import is_in_warehouse_range
from loadstone.sources.http import Fetcher
from loadstone.sources.landing import land, read_landed
from loadstone.tables import QUAKE_RESPONSES

# Each run requests the day two days before its logical date to allow for late-arriving events.
LAG_DAYS = 2
PROBED_YEARS = range(1000, 2023)
# Yearly requests take much longer than daily ones.
PROBE_TIMEOUT_SECONDS = 100.0


def daily_window() -> tuple[Column, Column]:
    """Return the start and end dates of the midnight-to-midnight window for a `logical_date`."""
    return F.date_sub("logical_date", LAG_DAYS), F.date_sub(
        "logical_date", LAG_DAYS - 1
    )


def with_daily_request(dates: DataFrame, endpoint: str) -> DataFrame:
    """Add the `starttime`, `endtime` and `url` for each `logical_date`."""
    start, end = daily_window()
    return dates.withColumns(
        {"starttime": start, "endtime": end, "url": _build_url(endpoint, start, end)}
    )


def plan_yearly_requests(
    spark: SparkSession, endpoint: str, years: range = PROBED_YEARS
) -> DataFrame:
    """Return each `probe_year` with its request `url`."""
    year = F.col("id").cast("int")
    start = F.make_date(year, F.lit(1), F.lit(1))
    end = F.make_date(year, F.lit(12), F.lit(31))
    return spark.range(years.start, years.stop).select(
        year.alias("probe_year"), _build_url(endpoint, start, end).alias("url")
    )


def plan_pending_requests(
    responses: DataFrame,
    endpoint: str,
    start_date: date = FIRST_DATE,
    end_date: date | None = None,
) -> DataFrame:
    """Plan a request for each logical date that has no successful response yet.

    Covers `start_date` through `end_date`, which defaults to the latest date requested so far.
    """
    attempts = (
        filter_daily_responses(responses)
        .groupBy("logical_date")
        .agg(F.count("*").alias("attempts"), F.bool_or(~request_failed()).alias("done"))
    )
    bounds = responses.agg(
        F.coalesce(F.lit(end_date), F.max("logical_date")).alias("last")
    )
    calendar = bounds.filter(F.col("last") >= start_date).select(
        F.explode(F.sequence(F.lit(start_date), "last")).alias("logical_date")
    )
    pending_dates = calendar.join(attempts, "logical_date", "left").filter(
        "done IS NOT TRUE"
    )
    return with_daily_request(pending_dates, endpoint).select(
        "logical_date",
        "starttime",
        "endtime",
        "url",
        F.zeroifnull("attempts").alias("failed_attempts"),
        is_in_warehouse_range().alias("loads_warehouse"),
    )


def plan_retry_requests(responses: DataFrame, endpoint: str) -> DataFrame:
    """Plan a retry for each logical date whose latest response fails validation.

    `plan_pending_requests` only checks the status, so it treats a date with an invalid body as done.
    """
    is_rejected = F.col("outcome").isin(*REJECTED_OUTCOMES)
    retry_dates = (
        validate_responses(filter_daily_responses(responses))
        .groupBy("logical_date")
        .agg(
            F.max_by("outcome", F.struct("fetched_at", "request_id")).alias(
                "last_outcome"
            ),
            F.max("fetched_at").alias("last_fetched_at"),
            F.count_if(is_rejected).alias("refused_responses"),
            F.count_if(~is_rejected).alias("accepted_responses"),
        )
        .filter(F.col("last_outcome").isin(*REJECTED_OUTCOMES))
    )
    return with_daily_request(retry_dates, endpoint).drop("starttime", "endtime")


def fetch_days(
    dates: DataFrame,
    endpoint: str,
    landing_dir: str,
    fetcher: Fetcher = Fetcher(),
    run_time: datetime | None = None,
) -> None:
    """Fetch the window for each `logical_date` and land all responses. Dates must be unique.

    If given, `run_time` is used as `fetched_at` for all responses, which are then ordered by date.
    """
    requests = with_daily_request(dates, endpoint).withColumn(
        "probe_year", F.lit(None).cast("int")
    )
    ordinal = F.datediff("logical_date", F.lit("0001-01-01"))
    _fetch_and_land(requests, ordinal, landing_dir, fetcher, run_time)


def fetch_years(
    spark: SparkSession,
    endpoint: str,
    landing_dir: str,
    years: range = PROBED_YEARS,
    fetcher: Fetcher = Fetcher(timeout=PROBE_TIMEOUT_SECONDS),
) -> None:
    """Send a probe request for each year and land all responses."""
    requests = plan_yearly_requests(spark, endpoint, years)
    probes = requests.withColumn("logical_date", F.lit(None).cast("date"))
    _fetch_and_land(probes, F.col("probe_year"), landing_dir, fetcher)


def report_year_coverage(
    responses: DataFrame, endpoint: str, years: range = PROBED_YEARS
) -> DataFrame:
    """Report whether each year's responses contain rows from that year. Includes unprobed years."""
    count_columns = ["responses", "csv_rows", "matching_rows"]
    return (
        plan_yearly_requests(responses.sparkSession, endpoint, years)
        .join(_count_probed_rows(responses, years), "probe_year", "left")
        .fillna(0, count_columns)
        .select(
            "probe_year",
            "url",
            *count_columns,
            (F.col("matching_rows") > 0).alias("has_data"),
        )
    )


def start_year(responses: DataFrame, years: range = PROBED_YEARS) -> DataFrame:
    """Return the earliest year with data, its first event time and row count (nulls and 0 if none)."""
    years_with_data = _count_probed_rows(responses, years).filter(
        F.col("matching_rows") > 0
    )
    return years_with_data.agg(
        F.min("probe_year").alias("start_year"),
        F.min_by("first_time", "probe_year").alias("first_time"),
        F.zeroifnull(F.min_by("matching_rows", "probe_year")).alias("matching_rows"),
    )


def _count_probed_rows(responses: DataFrame, years: range) -> DataFrame:
    """Count rows per probed year. The service can return recent events for historical years."""
    probes = responses.filter(F.col("probe_year").between(years.start, years.stop - 1))
    year = F.col("probe_year").cast("string")
    times_in_year = F.filter(
        "rows.time", lambda time: F.substring_index(time, "-", 1) == year
    )
    return (
        QUAKE_CSV.with_rows(probes)
        .withColumn("in_year", times_in_year)
        .groupBy("probe_year")
        .agg(
            F.count("*").alias("responses"),
            F.sum(F.array_size("rows")).alias("csv_rows"),
            F.sum(F.array_size("in_year")).alias("matching_rows"),
            F.min(F.array_min("in_year")).alias("first_time"),
        )
    )


def _build_url(endpoint: str, start: Column, end: Column) -> Column:
    return F.concat(
        F.lit(f"{endpoint}?format=csv&starttime="), start, F.lit("&endtime="), end
    )


def _fetch_and_land(
    requests: DataFrame,
    ordinal: Column,
    landing_dir: str,
    fetcher: Fetcher,
    run_time: datetime | None = None,
) -> None:
    """Fetch and land responses with ids above the current max. `ordinal` must be unique in the run."""
    existing_responses = read_landed(
        requests.sparkSession, landing_dir, QUAKE_RESPONSES
    )
    max_id = get_max_id(existing_responses, "request_id")
    requests_with_id = requests.withColumn(
        "request_id", ordinal.cast("long") + max_id + 1
    )
    fetched_at = F.lit(to_utc(run_time)) if run_time else F.col("fetched_at")
    for responses in fetcher.fetch_in_slices(
        requests_with_id, ["request_id", "logical_date", "probe_year"]
    ):
        land(
            responses.withColumn("fetched_at", fetched_at), landing_dir, QUAKE_RESPONSES
        )
