"""Approximate aggregations over the staging table and predictions from fitted models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstone.models import anomalies, event_types, forecast, location_error, zones
from loadstone.operators.statistics import frequent_values
from loadstone.queries.common import create_scratch_warehouse, standing_events
from loadstone.reports import sketches
from loadstone.sources.landing import read_table
from loadstone.tables import QUAKE_LOCATIONS, QUAKE_OBSERVATIONS, QUAKE_STAGE

# Supervised models train on events before this date and score events on or after it.
_HOLDOUT_START = date(2018, 1, 1)


def approx_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct events per network and load month, with totals from the same sketches."""
    stage_df = read_table(spark, data_dir, QUAKE_STAGE)
    return sketches.estimate_distinct_events(
        sketches.store_event_sketches(stage_df, create_scratch_warehouse(spark))
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each network's quantiles of magnitude, depth and timing residual."""
    stage_df = read_table(spark, data_dir, QUAKE_STAGE)
    return sketches.estimate_quantiles(stage_df, ["mag", "depth", "rms"])


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids, networks, places and magnitude types that occur in at least 1.5% of staged rows."""
    stage_df = read_table(spark, data_dir, QUAKE_STAGE)
    return frequent_values(stage_df, ["id", "net", "place", "magtype"], share=0.015)


def event_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an earthquake/non-earthquake classifier on pre-2018 events and score the holdout set."""
    events_df = standing_events(spark, data_dir, QUAKE_LOCATIONS, QUAKE_OBSERVATIONS)
    warehouse = create_scratch_warehouse(spark)
    event_types.fit_event_types(
        events_df.filter(F.col("time") < _HOLDOUT_START), warehouse
    )
    scored_df = event_types.score_event_types(
        events_df.filter(F.col("time") >= _HOLDOUT_START), warehouse
    )
    return scored_df.select("id", event_types.is_other().alias("is_other"), "score")


def location_error_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a horizontal location error model on pre-2018 events and score the holdout set."""
    events_df = standing_events(spark, data_dir, QUAKE_OBSERVATIONS, how="inner")
    warehouse = create_scratch_warehouse(spark)
    location_error.fit_location_error(
        events_df.filter(F.col("time") < _HOLDOUT_START), warehouse
    )
    holdout_df = events_df.filter(F.col("time") >= _HOLDOUT_START)
    return location_error.predict_location_error(holdout_df, warehouse).select(
        "id", location_error.known_error().alias("horizontal_error"), "predicted_error"
    )


def seismic_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster locations into 20 geographic zones and assign each located event to a zone."""
    locations_df = read_table(spark, data_dir, QUAKE_LOCATIONS)
    warehouse = create_scratch_warehouse(spark)
    zones.fit_zones(locations_df, warehouse)
    return zones.assign_zones(locations_df, warehouse)


def aftershock_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an aftershock triggering model and forecast the next week for each grid cell."""
    events_df = standing_events(spark, data_dir, QUAKE_LOCATIONS)
    warehouse = create_scratch_warehouse(spark)
    forecast.fit_triggering(events_df, warehouse)
    return forecast.forecast_week(events_df, warehouse)


def measurement_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit normal measurement ranges per network and flag outliers in the staging table."""
    stage_df = read_table(spark, data_dir, QUAKE_STAGE)
    warehouse = create_scratch_warehouse(spark)
    anomalies.fit_normal_ranges(stage_df, warehouse)
    return anomalies.flag_anomalies(stage_df, warehouse)
