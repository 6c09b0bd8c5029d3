"""Seismic history built from staged rows: partitioning, deduplication and point-in-time queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstone.functions.times import format_utc_timestamp, parse_iso_timestamp
from loadstone.plans.quakes import history
from loadstone.plans.quakes.stage import find_history_rejects
from loadstone.queries import common_sql as sql
from loadstone.queries.common import create_scratch_warehouse
from loadstone.session import checkpoint_reliably
from loadstone.sources.landing import read_table
from loadstone.tables import QUAKE_FIELDS, QUAKE_HISTORY, QUAKE_STAGE


def history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load logical dates before 2015, append the rest and compare row counts per partition."""
    stage_df = read_table(spark, data_dir, QUAKE_STAGE)
    rejects_df = checkpoint_reliably(find_history_rejects(stage_df))
    is_before_cutoff = F.col("logical_date") < date(2015, 1, 1)
    warehouse = create_scratch_warehouse(spark)
    history.append_stage(stage_df.filter(is_before_cutoff), warehouse, rejects_df)
    before_df = warehouse.read(QUAKE_HISTORY)
    history.append_stage(stage_df.filter(~is_before_cutoff), warehouse, rejects_df)
    return history.compare_partition_counts(before_df, warehouse.read(QUAKE_HISTORY))


HISTORY_APPEND_SQL = f"""
WITH {sql.STAGE_SQL}
SELECT {sql.partition_name("time")} AS partition_name,
    count(*) FILTER (logical_date < DATE '2015-01-01') AS rows_before,
    count(*) FILTER (logical_date >= DATE '2015-01-01') AS rows_added,
    count(*) AS rows_after, rows_before = 0 AS is_new, max(loaded_at) AS last_load
FROM history GROUP BY partition_name
"""


def history_partition_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare full-year partitions with bounds that route 31 December to the default partition."""
    routes_df = history.compare_partition_schemes(
        read_table(spark, data_dir, QUAKE_STAGE)
    )
    return routes_df.withColumns(
        {name: format_utc_timestamp(name) for name in ("first_time", "last_time")}
    )


HISTORY_PARTITION_ROUTES_SQL = f"""
WITH {sql.STAGE_SQL}
SELECT {sql.partition_name("time")} AS partition_name,
    if(year(time) >= 1999 AND month(time) = 12 AND day(time) = 31, 'default',
        {sql.partition_name("time")}) AS original_partition,
    count(*) AS row_count, {sql.format_timestamp("min(time)")} AS first_time,
    {sql.format_timestamp("max(time)")} AS last_time
FROM staged GROUP BY 1, 2
"""


def history_range_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history table and read 1990 through 2001 using partition pruning."""
    warehouse = create_scratch_warehouse(spark)
    history.append_stage(read_table(spark, data_dir, QUAKE_STAGE), warehouse)
    history_df = history.read_range(warehouse, date(1990, 1, 1), date(2002, 1, 1))
    return history_df.select(
        "id", "time", "mag", "place", "updated_at", "partition_name"
    )


HISTORY_RANGE_READ_SQL = f"""
WITH {sql.STAGE_SQL}
SELECT id, time, mag, place, loaded_at AS updated_at, {sql.partition_name("time")} AS partition_name
FROM history WHERE year(time) BETWEEN 1990 AND 2001
"""


def history_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate history rows left by reruns, then write and return the result."""
    history_df = history.to_history_rows(_read_valid_stage(spark, data_dir))
    deduplicated_df = history.deduplicate_history(
        history_df, create_scratch_warehouse(spark)
    )
    return deduplicated_df.withColumn("time", format_utc_timestamp("time")).drop(
        "partition_name"
    )


HISTORY_COMPACT_SQL = f"""
WITH {sql.STAGE_SQL},
revisions AS (
    SELECT {", ".join(field.stored for field in QUAKE_FIELDS)},
        count(*) AS copies, min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
    FROM history GROUP BY ALL
)
SELECT * REPLACE ({sql.format_timestamp("time")} AS time) FROM revisions
"""


def events_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's state as of the start of February, April and June 2024."""
    as_of_dates = [date(2024, month, 1) for month in (2, 4, 6)]
    snapshots_df = history.as_of(
        _read_valid_stage(spark, data_dir), as_of_dates, ["time", "status", "mag"]
    )
    return snapshots_df.withColumns(
        {
            "time": format_utc_timestamp(parse_iso_timestamp(F.col("time"))),
            "mag": F.col("mag").cast("float"),
        }
    )


EVENTS_AS_OF_SQL = f"""
WITH {sql.STAGE_SQL},
moments AS (SELECT make_date(2024, unnest([2, 4, 6]), 1) AS as_of)
SELECT as_of, raw.id, {sql.format_timestamp("time")} AS time, raw.status, mag, loaded_at,
    count(*) OVER (PARTITION BY as_of, raw.id) AS deliveries
FROM history JOIN moments ON loaded_at < as_of
WHERE raw.id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY as_of, raw.id ORDER BY loaded_at DESC, batch_id DESC, line_no DESC) = 1
"""


def event_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each event's type, status and magnitude."""
    stage_df = _read_valid_stage(spark, data_dir).withColumns(
        {"mag": F.col("mag").cast("float"), "mag_type": F.col("magtype")}
    )
    return history.versions(stage_df, ["type", "status", "mag", "mag_type"])


EVENT_VERSIONS_SQL = f"""
WITH {sql.STAGE_SQL},
flagged AS (
    SELECT raw.id, raw.type, raw.status, mag, raw.magtype AS mag_type, loaded_at, batch_id, line_no,
        (raw.type, raw.status, mag, raw.magtype) IS DISTINCT FROM
            lag((raw.type, raw.status, mag, raw.magtype))
                OVER (PARTITION BY raw.id ORDER BY loaded_at, batch_id, line_no) AS opens
    FROM history WHERE raw.id IS NOT NULL
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY id ORDER BY loaded_at, batch_id, line_no)::INT
        AS version
    FROM flagged
)
SELECT id, version, type, status, mag, mag_type, min(loaded_at) AS valid_from,
    lead(min(loaded_at)) OVER (PARTITION BY id ORDER BY version) AS valid_to, count(*) AS deliveries
FROM numbered GROUP BY id, version, type, status, mag, mag_type
"""


def _read_valid_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.filter_valid_for_history(read_table(spark, data_dir, QUAKE_STAGE))
