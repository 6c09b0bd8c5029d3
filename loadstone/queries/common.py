"""Shared query helpers for scratch warehouses, input data and summaries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstone.plans.quakes.events import join_details
from loadstone.session import scratch_folder
from loadstone.sources.landing import read_table
from loadstone.sources.warehouse import Warehouse
from loadstone.tables import QUAKE_EVENTS, QUAKE_HISTORY, Table

# Placeholder endpoint for the URLs in request plans. No query sends requests to it.
EXAMPLE_ENDPOINT = "https://quakes.example/query"


def create_scratch_warehouse(
    spark: SparkSession, standing: str | None = None
) -> Warehouse:
    """Create a warehouse in a new scratch folder, optionally seeded from the tables in `standing`."""
    return Warehouse(spark, scratch_folder(spark, "warehouse"), standing)


def standing_events(
    spark: SparkSession, data_dir: str, *detail_tables: Table, how: str = "left"
) -> DataFrame:
    """Read the existing event fact table and join it to the given detail tables."""
    dfs = (
        read_table(spark, data_dir, table) for table in (QUAKE_EVENTS, *detail_tables)
    )
    return join_details(*dfs, how=how)


def split_into_two_loads(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split responses into those fetched before April 2024 and the rest."""
    is_first_load = F.coalesce(F.col("fetched_at") < date(2024, 4, 1), F.lit(False))
    return responses.filter(is_first_load), responses.filter(~is_first_load)


def with_history_row_count(
    events: DataFrame, warehouse: Warehouse, how: str = "left"
) -> DataFrame:
    """Add `history_rows`, the number of history rows for each event `id`."""
    history = warehouse.read(QUAKE_HISTORY).filter(F.isnotnull("id"))
    counts = history.groupBy("id").agg(F.count("*").alias("history_rows"))
    return events.join(counts, "id", how).fillna({"history_rows": 0})
