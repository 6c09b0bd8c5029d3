"""Data quality audits for staged seismic data and key constraints on the existing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadstone.operators.statistics import profile_columns
from loadstone.queries import common_sql as sql
from loadstone.queries.common import create_scratch_warehouse
from loadstone.reports import stage
from loadstone.reports.constraints import (
    DECLARED_KEYS,
    DECLARED_FOREIGN_KEYS,
    KeyConstraint,
    ForeignKey,
    audit_keys,
    audit_foreign_keys,
)
from loadstone.sources.landing import read_table
from loadstone.tables import (
    KEYED_TARGETS,
    PEOPLE,
    PERSON_LOGINS,
    QUAKE_EVENTS,
    QUAKE_FIELDS,
    QUAKE_SOURCES,
    QUAKE_STAGE,
)

_FEED_FIELDS = [field.staged for field in QUAKE_FIELDS]
_KEYS = (
    *DECLARED_KEYS,
    KeyConstraint(PEOPLE, "email", "candidate"),
    KeyConstraint(PERSON_LOGINS, "uuid", "candidate"),
)
_FOREIGN_KEYS = (*DECLARED_FOREIGN_KEYS, ForeignKey(QUAKE_STAGE, "id", QUAKE_EVENTS))


def batch_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the null and duplicate ids that would prevent a staged batch from being merged."""
    return stage.find_key_violations(read_table(spark, data_dir, QUAKE_STAGE))


BATCH_KEY_CHECK_SQL = f"""
SELECT batch_id, id, if(id IS NULL, 'null_key', 'repeated_key') AS problem, count(*) AS row_count,
    count(DISTINCT ({", ".join(_FEED_FIELDS)})) AS variants
FROM quake_stage GROUP BY batch_id, id HAVING id IS NULL OR row_count > 1
"""


def value_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every staged value that is invalid for its target column."""
    return stage.find_invalid_values(read_table(spark, data_dir, QUAKE_STAGE))


VALUE_CHECK_SQL = "\nUNION\n".join(
    f"""SELECT batch_id, line_no, '{field.staged}' AS column_name,
        '{stage.VIOLATION_BY_TYPE[field.stored_type]}' AS fault
    FROM quake_stage WHERE {sql.unfit(field.stored_type, field.staged)}"""
    for field in QUAKE_FIELDS
)


def window_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split staged rows by their run's request window and count those inside and outside it."""
    windowed = stage.split_by_window(
        read_table(spark, data_dir, QUAKE_STAGE), create_scratch_warehouse(spark)
    )
    return stage.count_by_window_position(windowed)


WINDOW_CHECK_SQL = f"""
WITH {sql.STAGE_SQL}
SELECT logical_date, count(*) FILTER (time::DATE = logical_date - 2) AS inside,
    count(*) FILTER (time < logical_date - 2) AS before_start,
    count(*) FILTER (time = logical_date - 1) AS at_end,
    count(*) FILTER (time > logical_date - 1) AS after_end,
    count(*) FILTER (time IS NULL) AS no_time,
    count(DISTINCT raw.id) FILTER (time::DATE = logical_date - 2) AS events_inside
FROM staged GROUP BY logical_date
"""


def stale_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged rows that arrived after a newer revision of the same event."""
    sources = read_table(spark, data_dir, QUAKE_SOURCES)
    return stage.find_stale_rows(read_table(spark, data_dir, QUAKE_STAGE), sources)


STALE_DELIVERIES_SQL = f"""
WITH {sql.STAGE_SQL},
used AS (
    SELECT DISTINCT batch_id, line_no, raw.id, loaded_at, updated FROM staged
    WHERE raw.id IS NOT NULL AND updated IS NOT NULL
)
SELECT used.*, greatest(timezone('UTC', s.updated), max(used.updated) OVER (
    PARTITION BY id ORDER BY loaded_at, batch_id, line_no
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS newest_known
FROM used LEFT JOIN quake_sources s ON s.event_id = id
QUALIFY used.updated < newest_known
"""


def revision_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each network's share of events last revised within 1, 2, 7 and 30 days of occurring."""
    return stage.summarize_revision_lag(read_table(spark, data_dir, QUAKE_STAGE))


REVISION_LAG_SQL = f"""
WITH {sql.STAGE_SQL},
newest AS (
    SELECT DISTINCT ON (raw.id) coalesce(raw.net, 'unknown') AS network, updated - time AS lag
    FROM staged WHERE id IS NOT NULL AND lag IS NOT NULL
    ORDER BY updated DESC, time DESC, network DESC
)
SELECT network AS net, count(*) AS events,
    avg((lag <= INTERVAL 1 DAY)::INT) AS settled_in_1d,
    avg((lag <= INTERVAL 2 DAY)::INT) AS settled_in_2d,
    avg((lag <= INTERVAL 7 DAY)::INT) AS settled_in_7d,
    avg((lag <= INTERVAL 30 DAY)::INT) AS settled_in_30d
FROM newest GROUP BY network
"""


def stage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every feed field in the staging table."""
    return profile_columns(read_table(spark, data_dir, QUAKE_STAGE), _FEED_FIELDS)


STAGE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS column_name, count(*) - count({name}) AS null_rows,
        count({name}) AS filled_rows, count(DISTINCT {name}) AS distinct_values,
        min({sql.finite_or_null(name) if numeric else "NULL"})::DOUBLE AS min_value,
        max({sql.finite_or_null(name) if numeric else "NULL"})::DOUBLE AS max_value,
        max({"NULL" if numeric else f"length({name})"})::INT AS max_length
    FROM quake_stage"""
    for name, numeric in (
        (field.staged, field.staged_type == "double") for field in QUAKE_FIELDS
    )
)


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous date ranges since 1661 with and without staged rows (gaps and islands)."""
    return stage.find_gaps_and_islands(read_table(spark, data_dir, QUAKE_STAGE))


COVERAGE_GAPS_SQL = """
WITH calendar AS (
    SELECT unnest(generate_series(DATE '1661-02-11', max(logical_date), INTERVAL 1 DAY))::DATE
        AS day
    FROM quake_stage
),
days AS (
    SELECT day, count(batch_id) AS n, n > 0 AS covered
    FROM calendar LEFT JOIN quake_stage ON logical_date = day GROUP BY day
),
stretches AS (
    SELECT *, day - row_number() OVER (PARTITION BY covered ORDER BY day)::INT AS stretch FROM days
)
SELECT min(day) AS first_date, max(day) AS last_date, covered, count(*)::INT AS days,
    sum(n)::BIGINT AS staged_rows
FROM stretches GROUP BY covered, stretch
"""


def unique_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the existing tables' primary and unique keys, plus email and uuid as candidate keys."""
    return audit_keys(
        {table: read_table(spark, data_dir, table) for table in KEYED_TARGETS}, _KEYS
    )


UNIQUE_KEY_CHECK_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table.name}' AS table_name, '{column}' AS column_name, '{kind}' AS kind,
        count(*) AS table_rows, count(*) - count(value) AS null_rows,
        count(DISTINCT value) FILTER (n > 1) AS repeated_keys,
        count(value) FILTER (n > 1) AS repeated_rows,
        repeated_keys = 0 AND (kind != 'primary' OR null_rows = 0) AS holds
    FROM (SELECT {column} AS value, count(*) OVER (PARTITION BY {column}) AS n FROM {table.name})"""
    for table, column, kind in _KEYS
)


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit referential integrity among the existing tables and from staging to the fact table."""
    tables = {
        table: read_table(spark, data_dir, table)
        for table in (*KEYED_TARGETS, QUAKE_STAGE)
    }
    return audit_foreign_keys(tables, create_scratch_warehouse(spark), _FOREIGN_KEYS)


FOREIGN_KEY_CHECK_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{child.name}' AS child_table, count(*) AS child_rows,
        count(*) - count(c.{column}) AS null_keys,
        count(c.{column}) FILTER (p.id IS NULL) AS orphan_rows,
        count(DISTINCT c.{column}) FILTER (p.id IS NULL) AS orphan_keys,
        (SELECT count(*) FROM {parent.name} p ANTI JOIN {child.name} c ON c.{column} = p.id)
            AS childless_parents
    FROM {child.name} c LEFT JOIN {parent.name} p ON c.{column} = p.id"""
    for child, column, parent in _FOREIGN_KEYS
)
