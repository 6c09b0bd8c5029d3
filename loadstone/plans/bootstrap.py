"""Warehouse setup. Every step preserves existing data and is safe to rerun."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstone.session import run_concurrently
from loadstone.sources import filesystem
from loadstone.sources.landing import read_table
from loadstone.sources.warehouse import Load, Warehouse
from loadstone.tables import KEYED_TARGETS, LAYERS, TARGETS, Table


def create_missing_tables(
    warehouse: Warehouse, tables: Sequence[Table] = TARGETS
) -> None:
    """Create any missing layers and typed tables, including their baseline rows if any."""

    def create_if_missing(load: Load, table: Table) -> None:
        if not load.has(table):
            load.replace(table, load.read(table))

    for layer in LAYERS:
        filesystem.make_folder(warehouse.spark, f"{warehouse.root}/{layer}")
    _run_per_table(warehouse, tables, create_if_missing)


def seed_empty_tables(warehouse: Warehouse, seed_folder: str) -> None:
    """Seed the empty target tables from the baseline tables in `seed_folder`."""

    def seed_if_empty(load: Load, table: Table) -> None:
        if load.read(table).isEmpty():
            load.replace(table, read_table(load.spark, seed_folder, table))

    _run_per_table(warehouse, KEYED_TARGETS, seed_if_empty)


def describe_targets(warehouse: Warehouse) -> DataFrame:
    """List each target's stored columns with their position, type, row count and null count."""

    def describe_table(table: Table) -> DataFrame:
        df = warehouse.read(table).drop(*table.partition_by)
        column_structs = ", ".join(
            f"('{name}', {position}, '{dtype}', count(*), count(*) - count(`{name}`))"
            for position, (name, dtype) in enumerate(df.dtypes, start=1)
        )
        column_stats = df.selectExpr(f"array({column_structs}) AS columns")
        return column_stats.select(F.lit(table.name), F.inline("columns"))

    return reduce(DataFrame.union, map(describe_table, TARGETS)).toDF(
        "table_name", "column_name", "position", "data_type", "table_rows", "null_rows"
    )


def _run_per_table(
    warehouse: Warehouse, tables: Sequence[Table], step: Callable[[Load, Table], None]
) -> None:
    def run_group(group: str) -> None:
        with warehouse.load(group) as load:
            steps = [
                partial(step, load, table) for table in tables if table.group == group
            ]
            run_concurrently(load.spark, *steps)

    groups = {table.group for table in tables}
    run_concurrently(warehouse.spark, *(partial(run_group, group) for group in groups))
