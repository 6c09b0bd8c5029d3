"""SQL expressions and CTEs shared by the queries."""

from __future__ import annotations

from loadstone.tables import QUAKE_FIELDS, MAX_TEXT_LENGTH


def instant(text: str) -> str:
    """Return SQL that parses an ISO 8601 string to a UTC timestamp, or null if invalid."""
    offset_pattern = r"(Z|[+-]\d\d(:?\d\d)?)"
    datetime_pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?"
    return f"""timezone('UTC', TRY_CAST(CASE
        WHEN regexp_full_match({text}, '{datetime_pattern}{offset_pattern}') THEN {text}
        WHEN regexp_full_match({text}, '{datetime_pattern}') THEN {text} || 'Z' END AS TIMESTAMPTZ))"""


def format_timestamp(timestamp: str) -> str:
    """Return SQL that formats a UTC timestamp as ISO 8601 with millisecond precision."""
    return f"strftime({timestamp}, '%Y-%m-%dT%H:%M:%S.%gZ')"


def finite_or_null(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def partition_name(timestamp: str) -> str:
    """Return SQL that maps a UTC timestamp to its history partition name."""
    return f"""CASE WHEN year({timestamp}) >= 2000 THEN CAST(year({timestamp}) AS VARCHAR)
        WHEN year({timestamp}) >= 1661 THEN 'old' ELSE 'default' END"""


_CAST_BY_TYPE = {
    "timestamp": instant,
    "float": "TRY_CAST({} AS FLOAT)".format,
    "string": f"left({{}}, {MAX_TEXT_LENGTH})".format,
}
_VALIDITY_CHECK_BY_TYPE = {
    "timestamp": lambda expr: f"{instant(expr)} IS NOT NULL",
    "float": "isfinite(TRY_CAST({0} AS FLOAT)) AND ({0} = 0 OR TRY_CAST({0} AS FLOAT) != 0)".format,
    "string": f"length(rtrim({{}}, ' ')) <= {MAX_TEXT_LENGTH}".format,
}


def unfit(stored_type: str, expr: str) -> str:
    """Return a SQL predicate matching non-null values that are invalid for the target type."""
    return f"({expr} IS NOT NULL AND ({_VALIDITY_CHECK_BY_TYPE[stored_type](expr)}) IS NOT TRUE)"


_STORED_FIELDS = ", ".join(
    f"{_CAST_BY_TYPE[field.stored_type]('s.' + field.staged)} AS {field.stored}"
    for field in QUAKE_FIELDS
)
_ANY_INVALID = " OR ".join(
    unfit(field.stored_type, f"s.{field.staged}") for field in QUAKE_FIELDS
)

# `staged` casts the staging table to the target schema. `history` and `accepted` hold the rows
# eligible for the history and event tables, and `winners` holds each event's latest accepted row.
STAGE_SQL = f"""
staged AS (
    SELECT batch_id, line_no, logical_date, timezone('UTC', s.loaded_at) AS loaded_at,
        {_STORED_FIELDS}, {_ANY_INVALID} AS unfit, s AS raw
    FROM quake_stage s
),
batches AS (
    SELECT batch_id, bool_or(unfit) AS unfit,
        bool_or(unfit) OR count(DISTINCT raw.id) < count(*) AS refused
    FROM staged GROUP BY batch_id
),
history AS (SELECT staged.* FROM staged JOIN batches USING (batch_id) WHERE NOT batches.unfit),
accepted AS (
    SELECT staged.* FROM staged JOIN batches USING (batch_id)
    WHERE NOT refused AND logical_date >= DATE '2000-01-01'
),
winners AS (
    SELECT * FROM accepted
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC, batch_id DESC) = 1
)"""

# `catalog` joins the fact table to its detail tables. `placed` filters it to events with a
# timestamp and valid coordinates.
CATALOG_SQL = """
catalog AS (
    SELECT e.id, e.type, e.status, timezone('UTC', e.time) AS time, e.mag, e.mag_type,
        l.* EXCLUDE (event_id, updated_at), o.* EXCLUDE (event_id, updated_at),
        s.net, timezone('UTC', s.updated) AS updated, s.location_source, s.mag_source
    FROM quake_events e
    LEFT JOIN quake_locations l ON l.event_id = e.id
    LEFT JOIN quake_observations o ON o.event_id = e.id
    LEFT JOIN quake_sources s ON s.event_id = e.id
),
placed AS (
    SELECT *, radians(latitude::DOUBLE) AS phi, radians(longitude::DOUBLE) AS theta FROM catalog
    WHERE time IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
)"""

# `requests` is the deduplicated union of requests from all three feeds.
REQUESTS_SQL = """
requests AS (
    SELECT feed, id, timezone('UTC', fetched_at) AS fetched_at, http_status,
        http_status IS NULL OR http_status BETWEEN 400 AND 599 AS failed
    FROM (
        SELECT 'quakes' AS feed, request_id AS id, fetched_at, http_status FROM quake_responses
        UNION SELECT 'people', poll_id, fetched_at, http_status FROM person_polls
        UNION SELECT 'jokes', poll_id, fetched_at, http_status FROM joke_polls
    )
)"""
