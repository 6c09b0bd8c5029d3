"""Helpers for starting streaming queries that checkpoint to their target warehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loadstone.sources import filesystem
from loadstone.sources.warehouse import Load, Warehouse
from loadstone.tables import Table

# State is kept for every key, so store it off-heap in RocksDB and checkpoint only the changes.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    handle_batch: Callable[[DataFrame], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows to `handle_batch`.

    If `every` is a trigger interval such as `5 minutes`, the query runs until stopped. Otherwise it
    stops after processing the available data. The query resumes from its checkpoint, and Spark
    replays the last batch after a crash, so `handle_batch` must be idempotent.
    """
    conf = stream_df.sparkSession.conf
    for key, default in _STATE_STORE_CONFIG.items():
        conf.set(key, conf.get(key, default))
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
        .trigger(**trigger)
        .foreachBatch(lambda batch_df, _: handle_batch(batch_df))
        .start()
    )


def upsert_streaming_aggregate(
    aggregate_df: DataFrame,
    warehouse: Warehouse,
    table: Table,
    every: str | None = None,
) -> StreamingQuery:
    """Keep a keyed table in sync with a streaming aggregate by upserting the updated rows."""

    def upsert_batch(updates_df: DataFrame) -> None:
        with warehouse.load(table.group) as load:
            load.merge(table, load.hold(updates_df))

    return start_stream(aggregate_df, warehouse, table.name, upsert_batch, every)


def stream_appended_rows(
    warehouse: Warehouse,
    source: Table,
    target: Table,
    process_rows: Callable[[Load, DataFrame], None],
    every: str | None = None,
) -> StreamingQuery:
    """Process each row appended to `source` exactly once, within a load of `target`'s group.

    The stream watches the source's commit records and reads the committed rows in place. Streaming
    the table directory would also pick up aborted loads, and reread every row after table
    maintenance. The target records the last load it processed, so replaying a batch is idempotent.
    """

    def process_new_loads(_: DataFrame) -> None:
        snapshot = warehouse.snapshot(source.group)
        with warehouse.load(target.group) as load:
            last_processed = load.record.followed.get(source.name, 0)
            if last_processed < snapshot.record.number:
                process_rows(load, snapshot.read_appended_since(source, last_processed))
                load.record.followed[source.name] = snapshot.record.number

    commits_dir = warehouse.records_folder(source.group)
    filesystem.make_folder(warehouse.spark, commits_dir)
    commits_df = warehouse.spark.readStream.text(commits_dir, pathGlobFilter="*.json")
    return start_stream(commits_df, warehouse, target.name, process_new_loads, every)
