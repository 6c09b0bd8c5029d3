"""Audits of the seismic staging table: keys, values, load windows, revisions and date coverage."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadstone.functions.times import to_micros, parse_iso_timestamp
from loadstone.functions.values import coalesce_unknown
from loadstone.operators.ordered import partition_into_slices, with_preceding_aggregates
from loadstone.plans.quakes.requests import daily_window
from loadstone.plans.quakes.responses import FIRST_DATE
from loadstone.plans.quakes.stage import ROW_ORDER, is_invalid
from loadstone.sources.warehouse import Warehouse
from loadstone.tables import QUAKE_FIELDS, Table

WINDOWED_STAGE = Table(
    "quake_stage_windowed", "stage", "quake_windows", partition_by=("in_window",)
)

VIOLATION_BY_TYPE = {
    "timestamp": "bad_time",
    "float": "out_of_range",
    "string": "too_long",
}
_WINDOW_POSITIONS = ("inside", "before_start", "at_end", "after_end", "no_time")


def find_key_violations(stage: DataFrame) -> DataFrame:
    """List each batch's null and duplicate ids. `variants` is 1 if all their values are identical."""
    violation = F.when(F.isnull("id"), "null_key").when(
        F.col("row_count") > 1, "repeated_key"
    )
    # Shuffle a 128-bit fingerprint instead of the values. xxhash64 skips nulls, so add null flags.
    hash_inputs = ", ".join(
        f"{field.staged} IS NULL, {field.staged}" for field in QUAKE_FIELDS
    )
    fingerprint = (
        F.expr(f"xxhash64({seed}, {hash_inputs})").alias(f"half_{seed}")
        for seed in (1, 2)
    )
    return (
        stage.groupBy("batch_id", "id", *fingerprint)
        .count()
        .groupBy("batch_id", "id")
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("variants"))
        .select("batch_id", "id", violation.alias("problem"), "row_count", "variants")
        .filter(F.isnotnull("problem"))
    )


def find_invalid_values(stage: DataFrame) -> DataFrame:
    """List every staged value that its target column cannot store. Duplicate rows count once."""
    checks = (
        F.when(
            is_invalid(field),
            F.expr(f"('{field.staged}', '{VIOLATION_BY_TYPE[field.stored_type]}')"),
        )
        for field in QUAKE_FIELDS
    )
    violations = F.inline(F.array(*checks)).alias("column_name", "fault")
    return (
        stage.select("batch_id", "line_no", violations)
        .filter(F.isnotnull("fault"))
        .distinct()
    )


def split_by_window(stage: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Publish and return `WINDOWED_STAGE`, partitioned by whether a row is in its run's window."""
    start, end = daily_window()
    event_time = F.col("instant")
    window_position = (
        F.when(event_time.isNull(), "no_time")
        .when(event_time < start, "before_start")
        .when(event_time < end, "inside")
        .when(event_time == end, "at_end")
        .otherwise("after_end")
    )
    classified = (
        stage.withColumn("instant", parse_iso_timestamp(F.col("time")))
        .withColumn("placement", window_position)
        .withColumn("in_window", F.col("placement") == "inside")
    )
    return warehouse.publish(WINDOWED_STAGE, classified.drop("instant"))


def count_by_window_position(windowed: DataFrame) -> DataFrame:
    """Count the rows of `WINDOWED_STAGE` by logical date and `placement`."""
    inside_id = F.when(F.col("in_window"), F.col("id")).alias("inside_id")
    counts = (
        F.count_if(F.col("placement") == name).alias(name) for name in _WINDOW_POSITIONS
    )
    return (
        windowed.groupBy("logical_date", inside_id)
        .agg(*counts)
        .groupBy("logical_date")
        .agg(
            *(F.sum(name).alias(name) for name in _WINDOW_POSITIONS),
            F.count("inside_id").alias("events_inside"),
        )
    )


def find_stale_rows(stage: DataFrame, sources: DataFrame) -> DataFrame:
    """Find staged rows whose `updated` predates an earlier or stored revision of the same id."""
    # Add the stored revision as an extra row. Its ordering columns are null, so it sorts first.
    revisions = (
        stage.select(
            "id", *ROW_ORDER, parse_iso_timestamp(F.col("updated")).alias("updated")
        )
        .filter(F.isnotnull("id"))
        .distinct()
        .unionByName(sources.select(F.col("event_id").alias("id"), "updated"), True)
    )
    sliced = partition_into_slices(revisions, "id", ROW_ORDER)
    return (
        with_preceding_aggregates(
            sliced, "id", ROW_ORDER, maxima={"newest_known": F.col("updated")}
        )
        .filter(F.col("updated") < F.col("newest_known"))
        .select("batch_id", "line_no", "id", "loaded_at", "updated", "newest_known")
    )


def summarize_revision_lag(
    stage: DataFrame, lag_days: Sequence[int] = (1, 2, 7, 30)
) -> DataFrame:
    """Compute, per network, the share of events last revised within each of `lag_days`.

    A daily run fetches an event once, at a fixed lag. This shows what a longer lag would gain.
    """
    timestamps = (
        parse_iso_timestamp(F.col(name)).alias(name) for name in ("updated", "time")
    )
    revision_lag = F.unix_micros("newest.updated") - F.unix_micros("newest.time")
    shares = (
        F.avg((revision_lag <= to_micros(timedelta(days))).cast("int")).alias(
            f"settled_in_{days}d"
        )
        for days in lag_days
    )
    return (
        stage.select("id", *timestamps, coalesce_unknown("net").alias("net"))
        .dropna()
        .groupBy("id")
        .agg(F.max(F.struct("updated", "time", "net")).alias("newest"))
        .groupBy("newest.net")
        .agg(F.count("*").alias("events"), *shares)
    )


def find_gaps_and_islands(stage: DataFrame, first: date = FIRST_DATE) -> DataFrame:
    """Split the dates from `first` into contiguous ranges with rows (islands) and without (gaps)."""
    # Unpartitioned windows are safe here: there is at most one row per calendar day.
    row_number = F.row_number().over(Window.orderBy("logical_date"))
    gap_start = F.coalesce(
        F.lag("last_date").over(Window.orderBy("first_date")) + 1, F.lit(first)
    )
    gap = F.struct(
        F.col("gap_start").alias("first_date"),
        (F.col("first_date") - 1).alias("last_date"),
        F.lit(0).cast("long").alias("staged_rows"),
    )
    days = F.datediff("last_date", "first_date") + 1
    return (
        stage.filter(F.col("logical_date") >= first)
        .groupBy("logical_date")
        .count()
        .withColumn("stretch", F.col("logical_date") - row_number)
        .groupBy("stretch")
        .agg(
            F.min("logical_date").alias("first_date"),
            F.max("logical_date").alias("last_date"),
            F.sum("count").alias("staged_rows"),
        )
        .withColumn("gap_start", gap_start)
        .select(
            F.inline(F.array(gap, F.struct("first_date", "last_date", "staged_rows")))
        )
        .filter(days > 0)
        .select(
            "first_date",
            "last_date",
            (F.col("staged_rows") > 0).alias("covered"),
            days.alias("days"),
            "staged_rows",
        )
    )
