"""Streaming aggregations and alerts over staged rows and request logs.

Rows can arrive years late and must still count, so there are no watermarks and state is kept for
every key, in RocksDB unless the session configures another state store.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadstone.functions.times import parse_iso_timestamp
from loadstone.functions.values import finite_or_null, coalesce_unknown, request_failed
from loadstone.plans.polls.feeds import POLL_FEEDS
from loadstone.plans.quakes.requests import LAG_DAYS
from loadstone.plans.quakes.stage import ROW_ORDER, is_in_warehouse_range
from loadstone.sources.warehouse import Load, Warehouse
from loadstone.streaming.runner import (
    stream_appended_rows,
    upsert_streaming_aggregate,
    start_stream,
)
from loadstone.tables import QUAKE_HISTORY, QUAKE_STAGE, Table

DAILY_COUNTS = Table("daily_counts", "monitor", "daily_counts", key=("event_date",))
EVENT_STATES = Table(
    "event_states", "monitor", "event_states", key=("id",), layout=("first_loaded",)
)
FEED_HEALTH = Table(
    "feed_health", "monitor", "feed_health", key=("feed", "window_start")
)
STRONG_ALERTS = Table(
    "strong_alerts",
    layer="monitor",
    group="strong_alerts",
    columns={
        "id": "string",
        "kind": "string",
        "standing_mag": "float",
        "batch_id": "bigint",
        "mag": "double",
    },
)
LOAD_FRESHNESS = Table(
    "load_freshness",
    layer="monitor",
    group="load_freshness",
    columns={
        "net": "string",
        "load_date": "date",
        "deliveries": "bigint",
        "fresh_deliveries": "bigint",
        "newest_time": "timestamp",
    },
    key=("load_date", "net"),
)


def read_stage_stream(warehouse: Warehouse) -> DataFrame:
    """Stream the rows staged by history loads. Rerunning a load stages duplicate rows."""
    path_glob = f"{warehouse.folder(QUAKE_STAGE)}/load=*"
    return warehouse.spark.readStream.schema(QUAKE_STAGE.ddl).parquet(path_glob)


def count_by_day(
    stage: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain `DAILY_COUNTS`: deliveries, distinct events and maximum magnitude per event date."""
    event_date = F.to_date(parse_iso_timestamp(F.col("time"))).alias("event_date")
    parsed_df = stage.select(event_date, "id", finite_or_null("mag").alias("mag"))
    deliveries_df = parsed_df.dropna(subset=["event_date", "id"])
    events_df = _deduplicate_stream(deliveries_df.drop("mag")).withColumn(
        "is_event", F.lit(True)
    )
    daily_counts_df = (
        deliveries_df.unionByName(events_df, allowMissingColumns=True)
        .groupBy("event_date")
        .agg(
            F.count_if(F.isnull("is_event")).alias("deliveries"),
            F.count("is_event").alias("events"),
            F.max("mag").alias("max_mag"),
        )
    )
    return upsert_streaming_aggregate(daily_counts_df, warehouse, DAILY_COUNTS, every)


def track_events(
    stage: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain `EVENT_STATES`: delivery count, magnitude range and latest revision per event."""
    revision = F.struct(
        parse_iso_timestamp(F.col("updated")).alias("updated"),
        *ROW_ORDER,
        "status",
        "mag",
    )
    states_df = (
        stage.filter(F.isnotnull("id"))
        .groupBy("id")
        .agg(
            F.count("*").alias("deliveries"),
            F.min("loaded_at").alias("first_loaded"),
            F.max("loaded_at").alias("last_loaded"),
            F.min(finite_or_null("mag")).alias("min_mag"),
            F.max(finite_or_null("mag")).alias("max_mag"),
            F.max(revision).alias("newest"),
        )
        .withColumns(
            {
                f"newest_{name}": F.col(f"newest.{name}")
                for name in ("updated", "status", "mag")
            }
        )
    )
    return upsert_streaming_aggregate(
        states_df.drop("newest"), warehouse, EVENT_STATES, every
    )


def start_feed_health_monitor(
    requests: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain `FEED_HEALTH` from the output of `build_request_log`.

    Failure rates are computed per feed over 24-hour windows that slide every six hours.
    """
    needs_dedup = F.col("feed").isin(
        [feed.name for feed in POLL_FEEDS.values() if feed.lands_twice]
    )
    health_df = (
        requests.filter(~needs_dedup)
        .union(_deduplicate_stream(requests.filter(needs_dedup)))
        .groupBy("feed", F.window("fetched_at", "24 hours", "6 hours"))
        .agg(
            F.count("*").alias("requests"),
            F.count_if(request_failed()).alias("failures"),
        )
        .select(
            "feed", F.col("window.start").alias("window_start"), "requests", "failures"
        )
        .withColumn("failure_rate", F.col("failures") / F.col("requests"))
    )
    return upsert_streaming_aggregate(health_df, warehouse, FEED_HEALTH, every)


def start_freshness_monitor(
    warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain `LOAD_FRESHNESS` from history: row counts per network and load date.

    A row is fresh if its event is no older than the lookback window of a run on its load date.
    """
    key_columns = list(LOAD_FRESHNESS.key)
    load_date = F.to_date("updated_at")

    def upsert_freshness(load: Load, appended_df: DataFrame) -> None:
        increments_df = load.hold(
            appended_df.groupBy(
                coalesce_unknown("net").alias("net"), load_date.alias("load_date")
            ).agg(
                F.count("*").alias("deliveries"),
                F.count_if(F.col("time") >= load_date - LAG_DAYS).alias(
                    "fresh_deliveries"
                ),
                F.max("time").alias("newest_time"),
            )
        )
        existing_df = load.read(LOAD_FRESHNESS).join(
            increments_df, key_columns, "left_semi"
        )
        sums = (F.sum(name).alias(name) for name in ("deliveries", "fresh_deliveries"))
        latest_time = F.max("newest_time").alias("newest_time")
        totals_df = (
            increments_df.unionByName(existing_df)
            .groupBy(*key_columns)
            .agg(*sums, latest_time)
        )
        load.merge(LOAD_FRESHNESS, load.hold(totals_df))

    return stream_appended_rows(
        warehouse, QUAKE_HISTORY, LOAD_FRESHNESS, upsert_freshness, every
    )


def start_strong_event_alerts(
    stage: DataFrame,
    standing_events: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    strong_mag: float = 5.0,
) -> StreamingQuery:
    """Append one row to `STRONG_ALERTS` for each event whose magnitude newly reaches `strong_mag`.

    Existing alerts are the only state, so replaying a batch is idempotent.
    """
    baseline_df = standing_events.select(
        "id", F.lit("upgraded").alias("kind"), F.col("mag").alias("standing_mag")
    )
    already_strong = F.coalesce(
        finite_or_null("standing_mag") >= strong_mag, F.lit(False)
    )

    def append_alerts(batch_df: DataFrame) -> None:
        with warehouse.load(STRONG_ALERTS.group) as load:
            first_delivery = F.min(F.struct(*ROW_ORDER, "mag")).alias("first")
            candidates_df = load.hold(
                batch_df.groupBy("id").agg(first_delivery).select("id", "first.*")
            )
            # The semi joins avoid shuffling the large tables when the batch can be broadcast.
            alerted_df = load.read(STRONG_ALERTS).join(candidates_df, "id", "left_semi")
            matched_df = baseline_df.join(candidates_df, "id", "left_semi")
            alerts_df = candidates_df.join(alerted_df, "id", "left_anti").join(
                matched_df, "id", "left"
            )
            load.append(
                STRONG_ALERTS, alerts_df.filter(~already_strong).fillna({"kind": "new"})
            )

    strong_df = stage.filter(
        F.isnotnull("id")
        & is_in_warehouse_range()
        & (finite_or_null("mag") >= strong_mag)
    )
    return start_stream(strong_df, warehouse, STRONG_ALERTS.name, append_alerts, every)


def _deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Drop duplicate rows from a stream, however far apart they arrive.

    Streaming deduplication has no partial aggregation before its shuffle, so each Arrow batch is
    deduplicated first to reduce skew from heavily repeated rows.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return stream_df.mapInArrow(
        deduplicate_batches, stream_df.schema.toNullable()
    ).dropDuplicates()
