"""Session settings, shared scratch space and concurrent actions."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"

REQUIRED_SETTINGS = {
    # Days, months and years are UTC throughout.
    "spark.sql.session.timeZone": "UTC",
    # Timestamps go back to 1661, which other Parquet readers misread in the INT96 encoding.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Otherwise a small, cached batch is written as one file per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

# Recommended for a new session. These do not affect results, and Spark reads them only at startup.
STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Every load runs the same plans, so cache their generated code under a single class loader.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Otherwise each column expression makes several JVM calls to record its call site.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Approximate size of a key and a few values in a broadcast hash table.
_BROADCAST_ROW_BYTES = 100


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the settings that the stored tables depend on. Tuning is left to the caller."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(rows: DataFrame) -> bool:
    """Check the estimated size of `rows` against the broadcast threshold, without running a job."""
    threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def can_broadcast_keys(rows: DataFrame) -> bool:
    """Count `rows` and check whether that many keys fit within the broadcast threshold.

    Spark estimates a column's size as a fraction of its table's compressed files, so it could
    broadcast millions of keys through the driver. Pass materialized rows, which are cheap to count.
    """
    threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    return rows.count() * _BROADCAST_ROW_BYTES <= threshold


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory path that every executor can access."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid4().hex}"


def checkpoint_reliably(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, so they survive executor loss."""
    _get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], ddl: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it starts no Python worker."""
    schema = StructType.fromDDL(ddl)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema).coalesce(1)


@contextmanager
def override_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session setting for the duration of a `with` block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a `with` block, so several actions can reuse them."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, waiting for all before raising any failure."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it if needed. Only local mode gets a temp default."""
    context = spark.sparkContext
    current_dir = context.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or current_dir
    if checkpoint_dir is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="loadstone-")
    if current_dir is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir
