"""Seismic history: an append-only table of accepted rows, with no key, partitioned by event year."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstone.functions.times import (
    in_time_range,
    parse_iso_timestamp,
    partition_name,
    partitions_between,
    to_utc,
)
from loadstone.operators.ordered import partition_into_slices, with_preceding_aggregates
from loadstone.plans.quakes.stage import (
    ROW_ORDER,
    to_target_schema,
    find_history_rejects,
    get_rejected_rows,
    exclude_rejected_batches,
)
from loadstone.session import checkpoint_reliably, run_concurrently
from loadstone.sources.warehouse import Load, Warehouse
from loadstone.tables import QUAKE_FIELDS, QUAKE_HISTORY, Table

# The history table as written by loads, including each row's source batch id.
HISTORY_WITH_BATCH_ID = replace(
    QUAKE_HISTORY, columns={**QUAKE_HISTORY.columns, "batch_id": "bigint"}
)
HISTORY_REJECTS = Table("quake_history_refused", "stage", QUAKE_HISTORY.group)
COMPACT_HISTORY = Table(
    "quake_history_compact",
    layer=QUAKE_HISTORY.layer,
    group="quake_history_compact",
    partition_by=QUAKE_HISTORY.partition_by,
)


def filter_valid_for_history(stage: DataFrame) -> DataFrame:
    """Return the staged rows, excluding any batch that contains an invalid value."""
    return exclude_rejected_batches(stage, find_history_rejects(stage))


def to_history_rows(valid_df: DataFrame) -> DataFrame:
    """Convert staged rows to the history schema, deriving each row's partition from its event time."""
    return (
        to_target_schema(valid_df, ["loaded_at", "batch_id"])
        .withColumnRenamed("loaded_at", "updated_at")
        .withColumn("partition_name", partition_name(F.col("time")))
    )


def append_accepted(load: Load, valid_df: DataFrame) -> None:
    """Append validated staged rows to history, creating partitions as needed."""
    load.append(
        HISTORY_WITH_BATCH_ID, _repartition_for_write(to_history_rows(valid_df))
    )


def append_stage(
    stage: DataFrame, warehouse: Warehouse, refused: DataFrame | None = None
) -> None:
    """Append staged batches to history, quarantining entire invalid batches in `HISTORY_REJECTS`.

    To load a stage in chunks, validate it once and pass its rejected batches as `refused` each time.
    """
    with warehouse.load(QUAKE_HISTORY.group) as load:
        if refused is None:
            refused = load.hold(find_history_rejects(stage))
        run_concurrently(
            load.spark,
            lambda: append_accepted(load, exclude_rejected_batches(stage, refused)),
            lambda: load.append(HISTORY_REJECTS, get_rejected_rows(stage, refused)),
        )


def read_range(
    warehouse: Warehouse, start: date | datetime, end: date | datetime
) -> DataFrame:
    """Read history from `start` (inclusive) to `end` (exclusive), with partition pruning by year."""
    partition_filter = F.col("partition_name").isin(partitions_between(start, end))
    return warehouse.read(QUAKE_HISTORY).filter(
        partition_filter & in_time_range("time", start, end)
    )


def compare_partition_counts(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare per-partition row counts between two history snapshots."""
    counts_before = before_df.groupBy("partition_name").count()
    counts_after = after_df.groupBy("partition_name").agg(
        F.count("*").alias("rows_after"), F.max("updated_at").alias("last_load")
    )
    rows_before = F.zeroifnull("count")
    return counts_after.join(counts_before, "partition_name", "left").select(
        "partition_name",
        rows_before.alias("rows_before"),
        (F.col("rows_after") - rows_before).alias("rows_added"),
        "rows_after",
        (rows_before == 0).alias("is_new"),
        "last_load",
    )


def compare_partition_schemes(stage: DataFrame) -> DataFrame:
    """Count staged rows by full-year partition and by original partition (bounded at 31 December)."""
    time = F.col("time")
    return (
        stage.select(parse_iso_timestamp(time).alias("time"))
        .groupBy(
            partition_name(time).alias("partition_name"),
            partition_name(time, dec31_to_default=True).alias("original_partition"),
        )
        .agg(
            F.count("*").alias("row_count"),
            F.min(time).alias("first_time"),
            F.max(time).alias("last_time"),
        )
    )


def deduplicate_history(history: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Publish `COMPACT_HISTORY` with one row per distinct revision, leaving history unchanged."""
    revisions = history.groupBy(
        *(field.stored for field in QUAKE_FIELDS), "partition_name"
    ).agg(
        F.count("*").alias("copies"),
        F.min("updated_at").alias("first_loaded"),
        F.max("updated_at").alias("last_loaded"),
    )
    return warehouse.publish(COMPACT_HISTORY, _repartition_for_write(revisions))


def as_of(
    deliveries: DataFrame, as_of_dates: Sequence[date], columns: Sequence[str]
) -> DataFrame:
    """Return `columns` from each event's latest row loaded before the start of each as-of date."""
    last_row = F.max(F.struct(*ROW_ORDER, *columns)).alias("last_row")
    return (
        deliveries.filter(F.isnotnull("id"))
        .filter(F.col("loaded_at") < to_utc(max(as_of_dates)))
        .withColumn("as_of", F.explode(F.lit(sorted(set(as_of_dates)))))
        .filter(F.col("loaded_at") < F.col("as_of"))
        .groupBy("as_of", "id")
        .agg(last_row, F.count("*").alias("deliveries"))
        .select(
            "as_of",
            "id",
            *(f"last_row.{name}" for name in (*columns, "loaded_at")),
            "deliveries",
        )
    )


def versions(deliveries: DataFrame, tracked_columns: Sequence[str]) -> DataFrame:
    """Build SCD Type 2 validity intervals for each event from changes in `tracked_columns`.

    Reverting to an earlier state creates a new version. `valid_to` is null for the current version.
    """
    deduplicated_df = (
        deliveries.filter(F.isnotnull("id"))
        .groupBy("id", *ROW_ORDER, F.struct(*tracked_columns).alias("state"))
        .agg(F.count("*").alias("copies"))
    )
    sliced_df = partition_into_slices(deduplicated_df, "id", ROW_ORDER)
    row = F.struct(*ROW_ORDER, "state")
    lagged_df = with_preceding_aggregates(
        sliced_df, "id", ROW_ORDER, maxima={"previous": row}
    )
    is_change = ~F.col("state").eqNullSafe(F.col("previous.state"))
    starts_version = F.col("opens")
    flagged_df = checkpoint_reliably(
        lagged_df.withColumn("opens", is_change).drop("previous")
    )
    numbered_df = with_preceding_aggregates(
        flagged_df, "id", ROW_ORDER, sums={"opened_before": starts_version.cast("int")}
    )

    # A row that starts a version also ends the previous one, so include it in both groups.
    row_version = F.col("opened_before") + starts_version.cast("int")
    in_version = F.col("version") == row_version
    return (
        numbered_df.withColumn(
            "version", F.explode(F.sequence("opened_before", row_version))
        )
        .filter(F.col("version") > 0)
        .groupBy("id", "version")
        .agg(
            F.any_value(F.when(in_version, F.col("state")), True).alias("state"),
            F.min("loaded_at").alias("valid_from"),
            F.min(F.when(~in_version, F.col("loaded_at"))).alias("valid_to"),
            F.sum(F.when(in_version, F.col("copies"))).alias("deliveries"),
        )
        .select(
            "id",
            F.col("version").cast("int"),
            "state.*",
            "valid_from",
            "valid_to",
            "deliveries",
        )
    )


def _repartition_for_write(df: DataFrame) -> DataFrame:
    """Rebalance by partition so tasks do not each write to every year. Skewed years are split."""
    return df.hint("rebalance", "partition_name")
