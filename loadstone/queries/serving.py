"""Serving-layer queries over the existing tables: range lookups and exports."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstone.plans.quakes import lookups
from loadstone.plans.quakes.files import export_catalog, read_exported_catalog
from loadstone.plans.quakes.load import load_quakes
from loadstone.queries import common_sql as sql
from loadstone.queries.common import (
    split_into_two_loads,
    create_scratch_warehouse,
    standing_events,
)
from loadstone.session import run_concurrently, scratch_folder
from loadstone.sources.jdbc import DatabaseTable
from loadstone.sources.landing import read_table
from loadstone.tables import QUAKE_DETAILS, QUAKE_EVENTS, QUAKE_FIELDS, QUAKE_RESPONSES

# Spark config keys for the export target. If no JDBC URL is set, the export uses an embedded
# database in the Spark process, which tasks can only reach in local mode.
URL_SETTING = "spark.loadstone.export.url"
TABLE_SETTING = "spark.loadstone.export.table"
_EMBEDDED_DATABASE = "jdbc:derby:memory:loadstone;create=true"


def time_range_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time lookup table from the fact table and query a day, a month and a year."""
    lookup_df = _build_lookup_table(spark, data_dir, lookups.BY_TIME)
    ranges = {
        "day": lookups.time_range(date(2000, 12, 31), date(2001, 1, 1)),
        "month": lookups.time_range(date(2021, 3, 1), date(2021, 4, 1)),
        "year": lookups.time_range(date(2021, 1, 1), date(2022, 1, 1)),
    }
    return lookups.run_lookups(lookup_df, ranges, "range_name").drop("updated_at")


TIME_RANGE_LOOKUP_SQL = f"""
WITH {sql.CATALOG_SQL},
ranges (range_name, first_day, last_day) AS (VALUES
    ('day', DATE '2000-12-31', DATE '2000-12-31'),
    ('month', DATE '2021-03-01', DATE '2021-03-31'),
    ('year', DATE '2021-01-01', DATE '2021-12-31'))
SELECT range_name, id, type, status, time, mag, mag_type
FROM catalog JOIN ranges ON time::DATE BETWEEN first_day AND last_day
"""


def magnitude_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the magnitude and scale lookup table from the fact table and query three ranges."""
    lookup_df = _build_lookup_table(spark, data_dir, lookups.BY_MAGNITUDE)
    ranges = {
        "local": lookups.magnitude_range(2.5, 3.5, "ml"),
        "moderate": lookups.magnitude_range(4.5, 6, "mb"),
        "strong": lookups.magnitude_range(5.5, 10),
    }
    return lookups.run_lookups(lookup_df, ranges, "range_name").drop("updated_at")


MAGNITUDE_LOOKUP_SQL = f"""
WITH {sql.CATALOG_SQL},
ranges (range_name, low, high, scale) AS (VALUES
    ('local', 2.5, 3.5, 'ml'), ('moderate', 4.5, 6, 'mb'), ('strong', 5.5, 10, NULL))
SELECT range_name, id, type, status, time, mag, mag_type
FROM catalog JOIN ranges ON mag BETWEEN low AND high AND (scale IS NULL OR mag_type = scale)
"""


def bounding_box_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the position lookup table and query three bounding boxes, one across the antimeridian."""
    lookup_df = _build_lookup_table(spark, data_dir, lookups.BY_POSITION)
    boxes = {
        "inland": lookups.bounding_box(south=34, north=38, west=-120, east=-116),
        "dateline": lookups.bounding_box(south=-25, north=-17, west=176, east=-176),
        "polar": lookups.bounding_box(south=80, north=90),
    }
    events_df = read_table(spark, data_dir, QUAKE_EVENTS).withColumnRenamed(
        "id", "event_id"
    )
    matched_df = lookups.run_lookups(lookup_df, boxes, "box_name").join(
        events_df, "event_id", "left"
    )
    return matched_df.select(
        "box_name", "event_id", "latitude", "longitude", "place", "time", "mag"
    )


BOUNDING_BOX_LOOKUP_SQL = """
WITH boxes (box_name, south, north, west, east) AS (VALUES
    ('inland', 34, 38, -120, -116), ('polar', 80, 90, -180, 180),
    ('dateline', -25, -17, 176, 180), ('dateline', -25, -17, -180, -176))
SELECT box_name, event_id, latitude, longitude, place, timezone('UTC', time) AS time, mag
FROM quake_locations
JOIN boxes ON latitude BETWEEN south AND north AND longitude BETWEEN west AND east
LEFT JOIN quake_events ON id = event_id
"""


def lookup_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three lookups against the existing tables, then rerun them after each of two loads."""
    warehouse = create_scratch_warehouse(spark, standing=data_dir)
    lookup_specs = {
        "recent": (
            lookups.BY_TIME,
            lookups.time_range(date(2023, 7, 1), date(2024, 5, 1)),
        ),
        "moderate": (lookups.BY_MAGNITUDE, lookups.magnitude_range(4.5, 6, "mb")),
        "dateline": (
            lookups.BY_POSITION,
            lookups.bounding_box(-25, -17, west=176, east=-176),
        ),
    }

    def run_lookup(load_no: int, name: str) -> DataFrame:
        matched_df = lookups.find_events(warehouse, *lookup_specs[name])
        label_cols = F.lit(load_no).alias("load_no"), F.lit(name).alias("lookup_name")
        return matched_df.select(
            *label_cols, "id", "time", "mag", "mag_type", "latitude", "longitude"
        )

    def run_all_lookups(load_no: int) -> list[DataFrame]:
        return run_concurrently(
            spark, *(partial(run_lookup, load_no, name) for name in lookup_specs)
        )

    lookups.create_lookups(warehouse)
    result_dfs = run_all_lookups(0)
    loads = split_into_two_loads(read_table(spark, data_dir, QUAKE_RESPONSES))
    for load_no, responses_df in enumerate(loads, start=1):
        load_quakes(responses_df, warehouse)
        result_dfs += run_all_lookups(load_no)
    return reduce(DataFrame.union, result_dfs)


def event_wide_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full catalog as CSV partitioned by year and read it back."""
    catalog_df = standing_events(spark, data_dir, *QUAKE_DETAILS).drop("updated_at")
    export_dir = scratch_folder(spark, "catalog")
    export_catalog(catalog_df, export_dir)
    exported_df = read_exported_catalog(spark, export_dir).withColumnRenamed(
        "year", "folder"
    )
    return exported_df.select(*catalog_df.columns, "folder")


_EMPTY_AS_NULL = ", ".join(
    f"nullif({field.stored}, '') AS {field.stored}"
    for field in QUAKE_FIELDS
    if field.stored_type == "string"
)
EVENT_WIDE_EXPORT_SQL = f"""
WITH {sql.CATALOG_SQL}
SELECT * REPLACE ({_EMPTY_AS_NULL}), coalesce(year(time)::VARCHAR, 'unknown') AS folder FROM catalog
"""


def database_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the fact table over JDBC twice, overwriting the target each time, and read it back."""
    url = spark.conf.get(URL_SETTING, _EMBEDDED_DATABASE)
    table = DatabaseTable(url, spark.conf.get(TABLE_SETTING, "quake_events_export"))
    events_df = read_table(spark, data_dir, QUAKE_EVENTS)
    for _ in range(2):
        table.replace(events_df)
    return table.read(spark, split_by="time")


DATABASE_EXPORT_SQL = f"""
SELECT id, type, status, timezone('UTC', time) AS time, {sql.finite_or_null("mag")} AS mag, mag_type,
    timezone('UTC', updated_at) AS updated_at
FROM quake_events
"""


def _build_lookup_table(
    spark: SparkSession, data_dir: str, lookup: lookups.Lookup
) -> DataFrame:
    warehouse = create_scratch_warehouse(spark, standing=data_dir)
    lookups.create_lookups(warehouse, [lookup])
    return warehouse.read(lookup.table)
