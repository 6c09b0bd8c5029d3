"""Warehouse compaction and cleanup. Run these only while no load is running."""

from __future__ import annotations

from collections.abc import Sequence

from loadstone.plans.polls.feeds import POLL_FEEDS
from loadstone.plans.quakes.history import HISTORY_WITH_BATCH_ID
from loadstone.plans.quakes.load import EVENTS, HISTORY
from loadstone.sources import filesystem
from loadstone.sources.warehouse import Warehouse
from loadstone.tables import Table

APPENDED_TABLES = (
    HISTORY_WITH_BATCH_ID,
    HISTORY.ledger,
    EVENTS.ledger,
    *(feed.ledger for feed in POLL_FEEDS.values()),
)


def compact_tables(
    warehouse: Warehouse,
    tables: Sequence[Table] = APPENDED_TABLES,
    max_folders: int = 100,
) -> None:
    """Compact each table that spans more than `max_folders` folders into full-sized files."""
    for table in tables:
        with warehouse.load(table.group) as load:
            if len(load.record.paths.get(table.name, ())) > max_folders:
                load.replace(
                    table, load.read(table).hint("rebalance", *table.partition_by)
                )


def list_obsolete_folders(warehouse: Warehouse) -> list[str]:
    """List the folders of replaced tables and aborted loads, for a retention job to remove.

    A reader that started before the last load may still be using them.
    """
    spark, root = warehouse.spark, warehouse.root
    groups = (
        path.rpartition("/")[2]
        for path in filesystem.glob_paths(spark, f"{root}/_loads/*")
    )
    in_use = {
        path.partition("/")[0]
        for group in groups
        for paths in warehouse.snapshot(group).record.paths.values()
        for path in paths
    }
    folders = filesystem.glob_paths(spark, f"{root}/*/*/load=*")
    return [folder for folder in folders if folder.rpartition("/")[2] not in in_use]
