"""Feed monitoring queries: schema drift, rejected polls, outages and new-record rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadstone.plans.polls.feeds import (
    JOKES_FEED,
    PEOPLE_FEED,
    PollFeed,
    decode_valid_records,
)
from loadstone.queries.common import create_scratch_warehouse
from loadstone.queries.common_sql import REQUESTS_SQL
from loadstone.reports import feeds
from loadstone.sources.landing import read_table
from loadstone.tables import (
    JOKE_POLLS,
    JOKES,
    PERSON_POLLS,
    QUAKE_HEADER,
    QUAKE_RESPONSES,
)


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each distinct CSV header from the seismic service with the expected header."""
    return feeds.detect_header_drift(read_table(spark, data_dir, QUAKE_RESPONSES))


CSV_HEADER_DRIFT_SQL = rf"""
WITH headers AS (
    SELECT regexp_replace(split_part(body, chr(10), 1), '\r$', '') AS header, count(*) AS responses,
        timezone('UTC', min(fetched_at)) AS first_seen,
        timezone('UTC', max(fetched_at)) AS last_seen
    FROM quake_responses WHERE http_status NOT BETWEEN 400 AND 599 AND body != '' GROUP BY header
),
named AS (
    SELECT *, string_split(header, ',') AS sent, {list(QUAKE_HEADER)} AS declared FROM headers
)
SELECT header, responses, first_seen, last_seen,
    coalesce(array_to_string([n FOR n IN declared IF n NOT IN sent], ','), '') AS missing,
    coalesce(array_to_string([n FOR n IN sent IF n NOT IN declared], ','), '') AS extra,
    [n FOR n, i IN sent IF n IN declared AND list_position(sent, n) = i]
        != [n FOR n IN declared IF n IN sent] AS reordered
FROM named
"""


def json_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schemas of both JSON feeds and report normalized column names and collisions."""
    return feeds.detect_schema_drift(_read_polls(spark, data_dir))


def poll_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine polls that fail load validation and return the rejection reasons."""
    rejects_df = feeds.quarantine_polls(
        _read_polls(spark, data_dir), create_scratch_warehouse(spark)
    )
    return rejects_df.select("feed", "poll_id", "fetched_at", "reason")


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each feed's outages (consecutive failed requests) and their recovery times."""
    tables = (QUAKE_RESPONSES, PERSON_POLLS, JOKE_POLLS)
    return feeds.find_outages(
        feeds.build_request_log(
            *(read_table(spark, data_dir, table) for table in tables)
        )
    )


FEED_OUTAGES_SQL = f"""
WITH {REQUESTS_SQL},
runs AS (
    SELECT *, lead(fetched_at) OVER in_feed AS next_at, row_number() OVER in_feed
        - row_number() OVER (PARTITION BY feed, failed ORDER BY fetched_at, id) AS run
    FROM requests WINDOW in_feed AS (PARTITION BY feed ORDER BY fetched_at, id)
)
SELECT feed, first(id ORDER BY fetched_at, id) AS first_id, min(fetched_at) AS started_at,
    max(fetched_at) AS ended_at, count(*) AS failures, count(*) - count(http_status) AS timeouts,
    last(next_at ORDER BY fetched_at, id) AS recovered_at
FROM runs WHERE failed GROUP BY feed, run
"""


def joke_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new jokes found by polling each day."""
    records_df = decode_valid_records(
        read_table(spark, data_dir, JOKE_POLLS), JOKES_FEED
    )
    return feeds.count_new_jokes_by_day(records_df, read_table(spark, data_dir, JOKES))


def _read_polls(spark: SparkSession, data_dir: str) -> dict[PollFeed, DataFrame]:
    return {
        PEOPLE_FEED: read_table(spark, data_dir, PERSON_POLLS),
        JOKES_FEED: read_table(spark, data_dir, JOKE_POLLS),
    }
