"""Queries that run or preview upserts of staged seismic batches into the existing event tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadstone.plans.quakes import events
from loadstone.queries.common import create_scratch_warehouse, standing_events
from loadstone.queries.common_sql import CATALOG_SQL, STAGE_SQL
from loadstone.sources.landing import read_table
from loadstone.tables import (
    QUAKE_DETAILS,
    QUAKE_EVENTS,
    QUAKE_FIELDS,
    QUAKE_LOCATIONS,
    QUAKE_OBSERVATIONS,
    QUAKE_SOURCES,
    QUAKE_STAGE,
    Table,
)


def upsert_event_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staged rows into the fact table and return the updated table."""
    return _merge_and_read(spark, data_dir, QUAKE_EVENTS)


def upsert_event_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staged rows into the locations table and return the updated table."""
    return _merge_and_read(spark, data_dir, QUAKE_LOCATIONS)


def upsert_event_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staged measurements and their errors into the observations table and return it."""
    return _merge_and_read(spark, data_dir, QUAKE_OBSERVATIONS)


def upsert_event_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staged rows into the event sources table and return the updated table."""
    return _merge_and_read(spark, data_dir, QUAKE_SOURCES)


def _merge_and_read(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    warehouse = create_scratch_warehouse(spark, standing=data_dir)
    events.merge_stage(read_table(spark, data_dir, QUAKE_STAGE), warehouse, [table])
    return warehouse.read(table)


def _build_merge_sql(table: Table) -> str:
    key_col, *value_cols, _ = table.columns
    target_exprs = (
        f"timezone('UTC', {name})" if data_type == "timestamp" else name
        for name, data_type in table.columns.items()
    )
    return f"""
WITH {STAGE_SQL}
SELECT id AS {key_col}, {", ".join(value_cols)}, loaded_at AS updated_at FROM winners
UNION ALL
SELECT {", ".join(target_exprs)} FROM {table.name} WHERE {key_col} NOT IN (SELECT id FROM winners)
"""


UPSERT_EVENT_FACTS_SQL = _build_merge_sql(QUAKE_EVENTS)
UPSERT_EVENT_LOCATIONS_SQL = _build_merge_sql(QUAKE_LOCATIONS)
UPSERT_EVENT_OBSERVATIONS_SQL = _build_merge_sql(QUAKE_OBSERVATIONS)
UPSERT_EVENT_SOURCES_SQL = _build_merge_sql(QUAKE_SOURCES)


def upsert_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert valid staged rows into the fact table and quarantine invalid rows.

    Return the updated table with each event's merge action and quarantined row count.
    """
    warehouse = create_scratch_warehouse(spark, standing=data_dir)
    stage_df = read_table(spark, data_dir, QUAKE_STAGE)
    audit_df = events.merge_with_quarantine(stage_df, warehouse, [QUAKE_EVENTS])
    merged_df = warehouse.read(QUAKE_EVENTS).join(audit_df, "id", "left")
    return merged_df.fillna({"action": "kept", "quarantined": 0})


UPSERT_WITH_QUARANTINE_SQL = f"""
WITH {STAGE_SQL},
used AS (SELECT DISTINCT * EXCLUDE (raw) FROM staged WHERE logical_date >= DATE '2000-01-01'),
good AS (
    SELECT * FROM used WHERE id IS NOT NULL AND NOT unfit
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY loaded_at DESC, batch_id DESC, line_no DESC) = 1
),
merged AS (
    SELECT id, type, status, time, mag, mag_type, loaded_at AS updated_at,
        if(id IN (SELECT id FROM quake_events), 'updated', 'inserted') AS action
    FROM good
    UNION ALL
    SELECT id, type, status, timezone('UTC', time), mag, mag_type, timezone('UTC', updated_at),
        'kept'
    FROM quake_events WHERE id NOT IN (SELECT id FROM good)
)
SELECT *, (SELECT count(*) FROM used WHERE used.id = merged.id AND unfit) AS quarantined FROM merged
"""


def upsert_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the upsert, returning the change type and changed columns for each event."""
    catalog_df = standing_events(spark, data_dir, *QUAKE_DETAILS)
    return events.build_change_feed(
        read_table(spark, data_dir, QUAKE_STAGE), catalog_df
    )


_CHANGED_COLUMNS_SQL = ", ".join(
    f"if(w.{field.stored} IS DISTINCT FROM c.{field.stored}, '{field.stored}', NULL)"
    for field in QUAKE_FIELDS
)
UPSERT_CHANGE_FEED_SQL = f"""
WITH {STAGE_SQL}, {CATALOG_SQL},
compared AS (
    SELECT w.id, c.id IS NULL AS is_new, concat_ws(',', {_CHANGED_COLUMNS_SQL}) AS differing, batch_id
    FROM winners w LEFT JOIN catalog c ON c.id = w.id
)
SELECT id, if(is_new, 'insert', if(differing = '', 'unchanged', 'update')) AS change,
    if(is_new, '', differing) AS changed_columns, batch_id
FROM compared
"""


def batch_merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events that each staged batch inserts and updates when merged in order."""
    stage_df = read_table(spark, data_dir, QUAKE_STAGE)
    return events.count_merge_actions(
        stage_df, read_table(spark, data_dir, QUAKE_EVENTS)
    )


BATCH_MERGE_COUNTS_SQL = f"""
WITH {STAGE_SQL},
actions AS (
    SELECT batch_id, line_no, id NOT IN (SELECT id FROM quake_events)
        AND row_number() OVER (PARTITION BY id ORDER BY loaded_at, batch_id) = 1 AS inserts
    FROM accepted
)
SELECT batch_id, refused, count(*) AS staged_rows, count(*) FILTER (inserts) AS inserted,
    count(*) FILTER (NOT inserts) AS updated, count(*) FILTER (inserts IS NULL) AS not_merged
FROM quake_stage JOIN batches USING (batch_id) LEFT JOIN actions USING (batch_id, line_no)
GROUP BY batch_id, refused
"""
