"""Reconciliation of the seismic event tables against history, for completeness and freshness."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstone.sources.warehouse import Warehouse
from loadstone.tables import (
    EVENT_TABLES,
    QUAKE_DETAILS,
    QUAKE_EVENTS,
    QUAKE_HISTORY,
    QUAKE_SOURCES,
    Table,
)

RECONCILIATION = Table("quake_reconciliation", "monitor", "quake_reconciliation")


def reconcile(warehouse: Warehouse) -> DataFrame:
    """Publish and return `RECONCILIATION`, with the first `state` that applies to each event id.

    An `orphan` has a detail row but no fact, and `history_only` has neither. An `incomplete` event
    lacks a detail row, and `warehouse_only` has no history. An event is `behind` if history has a
    newer revision than the stored one, and otherwise `current`.

    The five tables are unioned and aggregated once, which takes one shuffle and no joins. Partial
    aggregation collapses hot ids in history before the shuffle.
    """
    tables = warehouse.read_together([QUAKE_HISTORY, *EVENT_TABLES])
    revision_aliases = {
        QUAKE_HISTORY: "newest_updated",
        QUAKE_SOURCES: "stored_updated",
    }

    def tag_with_source(table: Table) -> DataFrame:
        df = tables[table].withColumnRenamed("event_id", "id")
        revision = (
            [F.col("updated").alias(revision_aliases[table])]
            if table in revision_aliases
            else []
        )
        return df.select("id", F.lit(1).alias(table.name), *revision)

    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    has_fact = F.col("has_fact")
    detail_count = F.col("detail_rows")
    is_stale = F.coalesce(
        F.col("stored_updated") < F.col("newest_updated"), F.lit(True)
    )
    state = (
        F.when(~has_fact & (detail_count > 0), "orphan")
        .when(~has_fact, "history_only")
        .when(detail_count < len(QUAKE_DETAILS), "incomplete")
        .when(F.col("history_rows") == 0, "warehouse_only")
        .when(F.isnotnull("newest_updated") & is_stale, "behind")
        .otherwise("current")
    )
    events = (
        reduce(union_by_name, map(tag_with_source, tables))
        .filter(F.isnotnull("id"))
        .groupBy("id")
        .agg(
            (F.count(QUAKE_EVENTS.name) > 0).alias("has_fact"),
            F.count(QUAKE_HISTORY.name).alias("history_rows"),
            sum(F.zeroifnull(F.max(table.name)) for table in QUAKE_DETAILS).alias(
                "detail_rows"
            ),
            *(F.max(name).alias(name) for name in revision_aliases.values()),
        )
        .select(
            "id",
            state.alias("state"),
            "history_rows",
            "detail_rows",
            *revision_aliases.values(),
        )
    )
    return warehouse.publish(RECONCILIATION, events)
