"""A directory of Parquet tables with atomic multi-table loads.

Spark cannot overwrite files that it is reading, and a load writes several tables. So every write
goes to a new directory, `LAYER/TABLE/load=ID`, and a load commits by writing one small manifest,
`_loads/GROUP/NUMBER.json`, that lists the current files of each table in its group. A load that
stops before committing is invisible to readers. Nothing is overwritten or deleted.

Each table group supports one writer at a time. Different groups can load concurrently.
"""

from __future__ import annotations

import json
import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, closing, contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass, field
from itertools import count
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadstone.operators.upsert import hint_shuffle_if_large, upsert
from loadstone.session import configure_session
from loadstone.sources import filesystem
from loadstone.sources.landing import create_empty_df, read_table
from loadstone.tables import KEYED_TARGETS, Table

# Target file size for a merge: this many rows or this fraction of the table, whichever is smaller.
ROWS_PER_FILE = 2_000_000
SHARE_PER_FILE = 1 / 8
# A merge also compacts files below this fraction of the target, so small files do not accumulate.
_SMALL_FILE_RATIO = 1 / 4


@dataclass
class LoadRecord:
    """The manifest of a table group's state after a load. All mappings are keyed by table name.

    Attributes:
        number: The number of loads committed to the group.
        schemas: The most recently written schemas.
        paths: The current directories and files, relative to the table's directory.
        versions: The number of the load that last wrote a table.
        appended: The directories appended by this load only.
        standing_ids: A table's maximum surrogate ID before its feed first loaded it.
        followed: The last processed load of an upstream table in another group.
        batch_order: The columns last used to order batches across loads.
    """

    number: int = 0
    schemas: dict[str, dict] = field(default_factory=dict)
    paths: dict[str, list[str]] = field(default_factory=dict)
    versions: dict[str, int] = field(default_factory=dict)
    appended: dict[str, list[str]] = field(default_factory=dict, compare=False)
    standing_ids: dict[str, int] = field(default_factory=dict)
    followed: dict[str, int] = field(default_factory=dict)
    batch_order: list[str] = field(default_factory=list)


class Warehouse:
    """The tables stored under `root`.

    `standing` is a directory of pre-existing target tables that provide the initial data. A target
    is read from there until a load writes it under `root`. That directory is never modified.
    """

    def __init__(
        self, spark: SparkSession, root: str, standing: str | None = None
    ) -> None:
        self.spark = configure_session(spark)
        self.root = root.rstrip("/")
        self.standing = standing

    def folder(self, table: Table) -> str:
        """Return the directory that contains all of a table's files, current or not."""
        return f"{self.root}/{table.layer}/{table.name}"

    def records_folder(self, group: str) -> str:
        """Return the group's manifest directory, which has one file per committed load."""
        return f"{self.root}/_loads/{group}"

    def record_file(self, group: str, load_number: int) -> str:
        """Return the path of a load's manifest. Loads are numbered from 1, without gaps."""
        return f"{self.records_folder(group)}/{load_number:010d}.json"

    def read_record(self, group: str, load_number: int) -> LoadRecord:
        """Read a load's manifest. Load 0 represents the empty initial state."""
        text = (
            filesystem.read_text(self.spark, self.record_file(group, load_number))
            if load_number
            else "{}"
        )
        return LoadRecord(**json.loads(text))

    def snapshot(self, group: str) -> Snapshot:
        """Return the group's latest committed snapshot, isolated from later loads."""

        def is_uncommitted(load_number: int) -> bool:
            return not filesystem.exists(
                self.spark, self.record_file(group, load_number)
            )

        # Binary search for the latest manifest to avoid listing those of all earlier loads.
        upper_bound = next(filter(is_uncommitted, (2**power for power in count())))
        latest_number = bisect_left(range(1, upper_bound), True, key=is_uncommitted)
        return Snapshot(self, group, self.read_record(group, latest_number))

    def read(self, table: Table) -> DataFrame:
        """Read the latest committed version of a table."""
        return self.snapshot(table.group).read(table)

    def read_together(self, tables: Sequence[Table]) -> dict[Table, DataFrame]:
        """Read the latest committed version of each table, using one snapshot per group."""
        snapshots = {
            group: self.snapshot(group) for group in {table.group for table in tables}
        }
        return {table: snapshots[table.group].read(table) for table in tables}

    def read_standing(self, table: Table) -> DataFrame:
        """Read a table's initial rows, from before any load. Requires a declared schema."""
        if self.standing and table in KEYED_TARGETS:
            return read_table(self.spark, self.standing, table)
        return create_empty_df(self.spark, table)

    def create_views(self, tables: Sequence[Table]) -> None:
        """Register the latest committed version of each table as a temporary view."""
        for table, df in self.read_together(tables).items():
            df.createOrReplaceTempView(table.name)

    def load(self, group: str) -> AbstractContextManager[Load]:
        """Start a load transaction from the group's latest snapshot."""
        return self.snapshot(group).load()

    def publish(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite one table in its own transaction, and return the stored rows."""
        with self.load(table.group) as load:
            return load.replace(table, df)


class Snapshot:
    """A consistent view of one table group."""

    def __init__(self, warehouse: Warehouse, group: str, record: LoadRecord) -> None:
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.group = group
        self.record = record

    @contextmanager
    def load(self) -> Iterator[Load]:
        """Start a load transaction that commits its changes if the block exits without an error.

        Raises `FileExistsError` if another load has committed since this snapshot.
        """
        record = deepcopy(self.record)
        record.appended.clear()
        with closing(filesystem.TemporaryTables(self.spark)) as temp_tables:
            yield Load(self.warehouse, self.group, record, temp_tables)
        if record != self.record:
            record.number += 1
            manifest_path = self.warehouse.record_file(self.group, record.number)
            filesystem.create_file_atomically(
                self.spark, manifest_path, json.dumps(asdict(record))
            )

    def has(self, table: Table) -> bool:
        """Return whether the table has been written to this warehouse."""
        return table.name in self.record.paths

    def read(self, table: Table) -> DataFrame:
        """Read the stored rows, falling back to the initial rows, then to an empty DataFrame."""
        if self.has(table):
            return self._read_paths(table, self.record.paths[table.name])
        if not table.columns:
            raise LookupError(
                f"{table.name} has not been written in {self.warehouse.root}"
            )
        return self.warehouse.read_standing(table)

    def read_if_written(self, table: Table) -> DataFrame | None:
        """Return the stored rows, or None before the table's first write."""
        return self.read(table) if self.has(table) else None

    def read_appended_since(self, table: Table, load_number: int) -> DataFrame:
        """Read the rows appended by loads after `load_number`, from their original files."""
        later_loads = range(load_number + 1, self.record.number + 1)
        records = (
            self.warehouse.read_record(self.group, number) for number in later_loads
        )
        paths = [
            path for record in records for path in record.appended.get(table.name, ())
        ]
        return (
            self._read_paths(table, paths)
            if paths
            else create_empty_df(self.spark, table)
        )

    def is_current(self, derived: Table, *sources: Table) -> bool:
        """Return whether `derived` has been written and is at least as recent as its sources."""
        versions = self.record.versions
        return all(
            versions.get(derived.name, -1) >= versions.get(src.name, 0)
            for src in sources
        )

    def _read_paths(self, table: Table, paths: Sequence[str]) -> DataFrame:
        folder = self.warehouse.folder(table)
        schema = table.ddl or StructType.fromJson(self.record.schemas[table.name])
        reader = self.spark.read.schema(schema).option("basePath", folder)
        return reader.parquet(*(f"{folder}/{path}" for path in paths)).drop("load")


class Load(Snapshot):
    """An open load transaction. It reads its own writes; others see them once it commits."""

    def __init__(
        self,
        warehouse: Warehouse,
        group: str,
        record: LoadRecord,
        temp_tables: filesystem.TemporaryTables,
    ) -> None:
        super().__init__(warehouse, group, record)
        self._scratch = temp_tables

    def hold(self, df: DataFrame) -> DataFrame:
        """Materialize `df` in a temporary table that is deleted when the load ends."""
        return self._scratch.hold(df)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df`, and return the stored rows."""
        return self._write(table, df, keep=[])

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append `df` without modifying existing files, and return the newly stored rows."""
        appended_df = self._write(table, df, keep=self.record.paths.get(table.name, []))
        self.record.appended.setdefault(table.name, []).append(
            self.record.paths[table.name][-1]
        )
        return appended_df

    def merge(self, table: Table, changes: DataFrame) -> None:
        """Upsert `changes`, one row per primary key, rewriting only affected and small files.

        `changes` is read more than once, so materialize it with `hold`. If its keys fit in a
        broadcast, the table is not shuffled. Otherwise no keys are collected to the driver.
        """
        target = table.with_layout
        if self.has(table):
            existing_df = self.read(target)
        elif table.columns:
            existing_df = self._standing_with_layout(table)
        else:
            existing_df = changes.limit(0)

        keys = hint_shuffle_if_large(changes.select(*table.key))
        row_counts, matched = self._count_by_file(table, keys)
        rows_per_file = min(
            ROWS_PER_FILE, math.ceil(sum(row_counts.values()) * SHARE_PER_FILE) or 1
        )
        files = row_counts.keys() - {None}
        untouched = {
            file
            for file in files - matched
            if row_counts[file] >= _SMALL_FILE_RATIO * rows_per_file
        }
        if untouched:
            affected = sorted(files - untouched)
            existing_df = (
                self._read_paths(target, affected) if affected else existing_df.limit(0)
            )
        rows_to_write = sum(
            n for file, n in row_counts.items() if file not in untouched
        )
        sort_cols = (*table.partition_by, *table.layout, *table.key)
        merged_df = upsert(existing_df, changes, table.key, keys)
        clustered_df = merged_df.repartitionByRange(
            round(rows_to_write / rows_per_file) or 1, *sort_cols
        )
        self._write(
            target,
            clustered_df.sortWithinPartitions(*sort_cols),
            keep=sorted(untouched),
        )

    def _count_by_file(
        self, table: Table, keys: DataFrame
    ) -> tuple[dict[str | None, int], set[str]]:
        """Return row counts by file (None for unwritten rows) and the files with matching keys.

        Keys are looked up in all files, since an update may change a row's layout columns.
        """
        null_file = F.lit(None).cast("string").alias("file")
        df = keys.select(null_file, F.lit(False).alias("matched"))
        if self.has(table):
            file = F.concat(
                F.lit("load="), F.substring_index("_metadata.file_path", "/load=", -1)
            )
            stored_keys = self.read(table).select(*table.key, file.alias("file"))
            flagged_keys = keys.withColumn("matched", F.lit(True))
            df = df.union(
                stored_keys.join(flagged_keys, list(table.key), "left").drop(*table.key)
            )
        elif table.columns:
            df = df.union(self.read(table).select(null_file, F.lit(False)))
        file_stats = (
            df.groupBy("file").agg(F.count("*"), F.bool_or("matched")).collect()
        )
        row_counts = {file and unquote(file): n for file, n, _ in file_stats}
        return row_counts, {unquote(file) for file, _, matched in file_stats if matched}

    def _standing_with_layout(self, table: Table) -> DataFrame:
        df = self.read(table)
        if parent_cols := [name for name in table.layout if name not in table.columns]:
            ((foreign_key, parent),) = table.foreign_keys.items()
            parent_df = self.warehouse.read_standing(parent)
            lookup_df = parent_df.select(
                F.col(*parent.key).alias(foreign_key), *parent_cols
            )
            df = df.join(hint_shuffle_if_large(lookup_df), foreign_key, "left")
        return df

    def _write(self, table: Table, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        if table.group != self.group:
            raise ValueError(f"A load of {self.group} cannot write {table.name}")
        if table.columns:
            df = df.selectExpr(
                *(
                    f"CAST(`{name}` AS {dtype}) AS `{name}`"
                    for name, dtype in table.columns.items()
                )
            )
        path = f"load={self.record.number + 1:06d}-{uuid4().hex[:12]}"
        folder = f"{self.warehouse.folder(table)}/{path}"
        df.write.partitionBy(*table.partition_by).parquet(folder)
        self.record.schemas[table.name] = df.schema.jsonValue()
        self.record.paths[table.name] = [*keep, path]
        self.record.versions[table.name] = self.record.number + 1
        return self._read_paths(table, [path])
