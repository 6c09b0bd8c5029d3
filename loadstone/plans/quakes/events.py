"""Upserts into the event fact table and its three detail tables, all keyed by event id."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstone.operators.reshape import with_pushdown_barrier
from loadstone.operators.upsert import get_latest_per_key
from loadstone.plans.quakes.lookups import LOOKUPS
from loadstone.plans.quakes.responses import INVALID_VALUE
from loadstone.plans.quakes.stage import (
    BATCH_ORDER,
    ROW_ORDER,
    to_target_schema,
    has_invalid_value,
    validate_batches,
    is_in_warehouse_range,
    find_warehouse_rejects,
    get_rejected_rows,
    exclude_rejected_batches,
)
from loadstone.session import checkpoint_reliably, run_concurrently
from loadstone.sources.warehouse import Load, Warehouse
from loadstone.tables import EVENT_TABLES, QUAKE_EVENTS, QUAKE_FIELDS, Table

EVENT_REJECTS = Table("quake_events_refused", "stage", QUAKE_EVENTS.group)
QUARANTINE = Table("quake_quarantine", "stage", QUAKE_EVENTS.group)


def join_details(
    events: DataFrame, *details: DataFrame, how: str = "left"
) -> DataFrame:
    """Join fact rows to their detail rows, keeping the fact table's `updated_at`."""
    for detail in details:
        detail_values = detail.withColumnRenamed("event_id", "id").drop("updated_at")
        events = events.join(detail_values, "id", how)
    return events


def read_catalog(warehouse: Warehouse) -> DataFrame:
    """Read all events joined with their details from one consistent snapshot."""
    return join_details(*map(warehouse.snapshot(QUAKE_EVENTS.group).read, EVENT_TABLES))


def get_latest_events(
    accepted_rows: DataFrame, order_by: Sequence[str] = BATCH_ORDER
) -> DataFrame:
    """Return each event's latest staged row in the target schema, with its batch metadata.

    Merging these once is equivalent to merging the batches one by one, sorted by `order_by`.
    """
    return get_latest_per_key(
        to_target_schema(accepted_rows, ["logical_date", *ROW_ORDER]), "id", order_by
    )


def upsert_events(
    load: Load, latest_events: DataFrame, tables: Sequence[Table]
) -> DataFrame:
    """Upsert events into each table and its lookups, setting `updated_at` to their load time.

    Returns the merged ids, which can be read until the load ends.
    """
    timestamped = latest_events.withColumn("updated_at", F.col("loaded_at"))
    required_columns = {"id"}.union(*(table.with_layout.columns for table in tables))
    materialised = load.hold(
        timestamped.select(
            *(name for name in timestamped.columns if name in required_columns)
        )
    )
    changes = materialised.withColumn("event_id", F.col("id"))
    lookups = [
        lookup
        for lookup in LOOKUPS
        if lookup.source in tables and load.has(lookup.table)
    ]
    stale_lookups = [lookup for lookup in lookups if not lookup.is_current(load)]
    run_concurrently(
        load.spark,
        *(partial(load.merge, table, changes) for table in tables),
        *(
            partial(lookup.update, load, changes)
            for lookup in lookups
            if lookup not in stale_lookups
        ),
    )
    run_concurrently(
        load.spark, *(partial(lookup.build, load) for lookup in stale_lookups)
    )
    return materialised.select("id")


def merge_stage(
    stage: DataFrame, warehouse: Warehouse, tables: Sequence[Table] = EVENT_TABLES
) -> None:
    """Merge staged batches into the event tables; the last load wins, even over a newer revision.

    A batch with an invalid value, or a null or duplicate id, is written in full to `EVENT_REJECTS`.
    """
    with warehouse.load(QUAKE_EVENTS.group) as load:
        rejected_batches = load.hold(find_warehouse_rejects(stage))
        run_concurrently(
            load.spark,
            lambda: upsert_events(
                load,
                get_latest_events(_filter_accepted(stage, rejected_batches)),
                tables,
            ),
            lambda: load.append(
                EVENT_REJECTS, get_rejected_rows(stage, rejected_batches)
            ),
        )


def merge_with_quarantine(
    stage: DataFrame, warehouse: Warehouse, tables: Sequence[Table] = EVENT_TABLES
) -> DataFrame:
    """Merge valid staged rows and append invalid ones to `QUARANTINE` with their rejection reason.

    Returns a summary with one row per staged id: its `quarantined` row count, and the `action`
    taken on the fact table, which is `inserted`, `updated`, or null if the id had no valid row.
    """
    reason = F.when(F.isnull("id"), "null_key").when(has_invalid_value(), INVALID_VALUE)
    validated = with_pushdown_barrier(
        stage.filter(is_in_warehouse_range()), "reason", reason
    )
    valid_rows = validated.filter(F.isnull("reason"))
    invalid_rows = validated.filter(F.col("reason").isNotNull()).dropDuplicates(
        ["batch_id", "line_no"]
    )

    with warehouse.load(QUAKE_EVENTS.group) as load:
        existing_ids = load.read(QUAKE_EVENTS).select(
            "id", F.lit("updated").alias("action")
        )
        merged_ids, invalid_rows = run_concurrently(
            load.spark,
            lambda: checkpoint_reliably(
                upsert_events(load, get_latest_events(valid_rows, ROW_ORDER), tables)
            ),
            partial(load.append, QUARANTINE, invalid_rows),
        )

    actions = merged_ids.join(existing_ids, "id", "left").fillna({"action": "inserted"})
    quarantine_counts = (
        invalid_rows.filter(F.isnotnull("id"))
        .groupBy("id")
        .agg(F.count("*").alias("quarantined"))
    )
    return actions.join(quarantine_counts, "id", "full").fillna({"quarantined": 0})


def build_change_feed(stage: DataFrame, catalog: DataFrame) -> DataFrame:
    """Classify each event that a merge of `stage` would apply as an insert, update or unchanged.

    `catalog` is the fact table joined with its details. `changed_columns` lists the updated fields.
    """
    value_columns = [field.stored for field in QUAKE_FIELDS if field.stored != "id"]
    latest_events = get_latest_events(
        _filter_accepted(stage, find_warehouse_rejects(stage))
    )
    joined = latest_events.join(
        catalog.select("id", F.struct(*value_columns).alias("old")), "id", "left"
    )
    changed_names = (
        F.expr(f"IF(`{name}` <=> old.`{name}`, NULL, '{name}')")
        for name in value_columns
    )
    is_new = F.isnull("old")
    change_type = (
        F.when(is_new, "insert")
        .when(F.col("changed_columns") != "", "update")
        .otherwise("unchanged")
    )
    return joined.withColumn(
        "changed_columns",
        F.when(is_new, "").otherwise(F.concat_ws(",", *changed_names)),
    ).select("id", change_type.alias("change"), "changed_columns", "batch_id")


def count_merge_actions(stage: DataFrame, events: DataFrame) -> DataFrame:
    """Count the events that each staged batch would insert and update if merged in order.

    A new id is inserted by the first batch that contains it; every other merged row is an update.
    """
    batches = checkpoint_reliably(validate_batches(stage))
    is_rejected = F.col("reason").isNotNull()
    inserts_per_batch = (
        to_target_schema(
            _filter_accepted(stage, batches.filter(is_rejected)), BATCH_ORDER
        )
        .groupBy("id")
        .agg(F.min(F.struct(*BATCH_ORDER))["batch_id"].alias("batch_id"))
        .join(events, "id", "left_anti")
        .groupBy("batch_id")
        .count()
    )
    merged_count = F.when(is_rejected, 0).otherwise(F.col("rows_after_cutoff"))
    inserted_count = F.zeroifnull("count")
    return batches.join(inserts_per_batch, "batch_id", "left").select(
        "batch_id",
        is_rejected.alias("refused"),
        "staged_rows",
        inserted_count.alias("inserted"),
        (merged_count - inserted_count).alias("updated"),
        (F.col("staged_rows") - merged_count).alias("not_merged"),
    )


def _filter_accepted(stage: DataFrame, rejected_batches: DataFrame) -> DataFrame:
    return exclude_rejected_batches(
        stage.filter(is_in_warehouse_range()), rejected_batches
    )
