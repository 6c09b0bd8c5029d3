"""Warehouse-level queries: bootstrapping, loading all feeds, reconciliation and monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadstone.functions.times import format_utc_timestamp
from loadstone.plans.bootstrap import (
    seed_empty_tables,
    create_missing_tables,
    describe_targets,
)
from loadstone.plans.quakes.load import HISTORY, load_quakes
from loadstone.plans.run import run_feeds
from loadstone.queries.common import split_into_two_loads, create_scratch_warehouse
from loadstone.reports.reconciliation import reconcile
from loadstone.sources.landing import read_table
from loadstone.sources.warehouse import Warehouse
from loadstone.streaming.monitors import LOAD_FRESHNESS, start_freshness_monitor
from loadstone.tables import EVENT_TABLES, QUAKE_RESPONSES


def layer_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and seed the target tables, rerun table creation and describe every column."""
    warehouse = create_scratch_warehouse(spark)
    create_missing_tables(warehouse)
    seed_empty_tables(warehouse, data_dir)
    create_missing_tables(warehouse)
    return describe_targets(warehouse)


def all_feeds_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all three feeds and report the changes to each target table."""
    return run_feeds(data_dir, create_scratch_warehouse(spark, standing=data_dir))


def warehouse_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the seismic feed and check whether each event is complete and up to date with history."""
    warehouse = create_scratch_warehouse(spark, standing=data_dir)
    load_quakes(read_table(spark, data_dir, QUAKE_RESPONSES), warehouse)
    create_missing_tables(warehouse, EVENT_TABLES)
    return reconcile(Warehouse(spark, warehouse.root))


def stream_load_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two history loads, each followed by the freshness monitor, and return its metrics."""
    warehouse = create_scratch_warehouse(spark)
    for responses_df in split_into_two_loads(
        read_table(spark, data_dir, QUAKE_RESPONSES)
    ):
        load_quakes(responses_df, warehouse, destinations=[HISTORY])
        start_freshness_monitor(warehouse).awaitTermination()
    return warehouse.read(LOAD_FRESHNESS).withColumn(
        "newest_time", format_utc_timestamp("newest_time")
    )
