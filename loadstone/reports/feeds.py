"""Feed monitoring: schema drift, rejected polls, outages and new records per day."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadstone.functions.names import clean_name_expr
from loadstone.functions.values import request_failed
from loadstone.operators.ordered import partition_into_slices, with_preceding_aggregates
from loadstone.plans.ledger import LOADED
from loadstone.plans.polls.feeds import PollFeed, deduplicate_polls, validate_polls
from loadstone.sources.warehouse import Warehouse
from loadstone.tables import QUAKE_HEADER, Table

POLL_REJECTS = Table("poll_rejects", "stage", "poll_rejects")


def detect_header_drift(responses: DataFrame) -> DataFrame:
    """Compare each distinct CSV header from the seismic service with the expected header."""
    first_line = F.regexp_replace(F.substring_index("body", "\n", 1), r"\r\z", "")
    headers = (
        responses.filter(~request_failed() & (F.col("body") != ""))
        .groupBy(first_line.alias("header"))
        .agg(
            F.count("*").alias("responses"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    actual = F.split("header", ",")
    expected = F.lit(list(QUAKE_HEADER))
    actual_order = F.array_distinct(
        F.filter(actual, lambda name: F.array_contains(expected, name))
    )
    expected_order = F.filter(expected, lambda name: F.array_contains(actual, name))
    missing = F.filter(expected, lambda name: ~F.array_contains(actual, name))
    extra = F.filter(actual, lambda name: ~F.array_contains(expected, name))
    return headers.withColumns(
        {
            "missing": F.array_join(missing, ","),
            "extra": F.array_join(extra, ","),
            "reordered": actual_order != expected_order,
        }
    )


def detect_schema_drift(polls: Mapping[PollFeed, DataFrame]) -> DataFrame:
    """List every leaf field seen in successful polls, declared or not, by path and JSON type.

    `collides` is true if two paths in a feed map to the same column name. There are few distinct
    record schemas, so records are counted by schema before the schemas are exploded into fields.
    """
    record_schemas = (
        deduplicate_polls(df.filter(~request_failed()), feed).select(
            F.lit(feed.name).alias("feed"),
            "fetched_at",
            F.explode_outer(feed.format.shapes(F.col("body"))).alias("shape"),
        )
        for feed, df in polls.items()
    )
    leaf_fields = F.explode(F.from_json("shape", "array<array<string>>")).alias("leaf")
    by_column = Window.partitionBy("feed", F.lower("column_name"))
    return (
        reduce(DataFrame.union, record_schemas)
        .groupBy("feed", "shape")
        .agg(F.count("*").alias("records"), F.min("fetched_at").alias("fetched_at"))
        .select("feed", "records", "fetched_at", leaf_fields)
        .groupBy(
            "feed", F.col("leaf")[0].alias("path"), F.col("leaf")[1].alias("json_type")
        )
        .agg(
            F.sum("records").alias("occurrences"),
            F.min("fetched_at").alias("first_seen"),
        )
        .withColumn("column_name", clean_name_expr("path"))
        .withColumn(
            "collides", F.min("path").over(by_column) != F.max("path").over(by_column)
        )
    )


def quarantine_polls(
    polls: Mapping[PollFeed, DataFrame], warehouse: Warehouse
) -> DataFrame:
    """Publish and return `POLL_REJECTS`: each poll that fails validation, with the `reason`."""
    rejects = (
        validate_polls(deduplicate_polls(df, feed), feed)
        .filter(F.col("outcome") != LOADED)
        .select(
            F.lit(feed.name).alias("feed"),
            *df.columns,
            F.col("outcome").alias("reason"),
        )
        for feed, df in polls.items()
    )
    return warehouse.publish(POLL_REJECTS, reduce(DataFrame.union, rejects))


def build_request_log(
    responses: DataFrame, person_polls: DataFrame, joke_polls: DataFrame
) -> DataFrame:
    """Union the requests of all three feeds, without response bodies. Also supports streaming."""
    feeds = {
        "quakes": responses,
        "people": person_polls.withColumnRenamed("poll_id", "request_id"),
        "jokes": joke_polls.withColumnRenamed("poll_id", "request_id"),
    }
    logs = (
        df.select(F.lit(name).alias("feed"), "request_id", "fetched_at", "http_status")
        for name, df in feeds.items()
    )
    return reduce(DataFrame.union, logs)


def find_outages(requests: DataFrame) -> DataFrame:
    """Find each feed's runs of consecutive failed requests in the output of `build_request_log`.

    Grouping by the count of earlier successes puts a run's failures with the success that ends it.
    """
    failed = F.col("failed")
    order_by = ["fetched_at", "request_id"]
    sliced = partition_into_slices(
        requests.distinct().withColumn("failed", request_failed()), "feed", order_by
    )
    success = (~failed).cast("int")
    with_counts = with_preceding_aggregates(
        sliced, "feed", order_by, sums={"earlier_successes": success}
    )
    return (
        with_counts.groupBy("feed", "earlier_successes")
        .agg(
            F.min(F.struct(*order_by))["request_id"].alias("first_id"),
            F.min("fetched_at").alias("started_at"),
            F.max(F.when(failed, F.col("fetched_at"))).alias("ended_at"),
            F.count_if(failed).alias("failures"),
            F.count_if(F.isnull("http_status")).alias("timeouts"),
            F.max(F.when(~failed, F.col("fetched_at"))).alias("recovered_at"),
        )
        .filter(F.col("failures") > 0)
        .drop("earlier_successes")
    )


def count_new_jokes_by_day(records: DataFrame, jokes: DataFrame) -> DataFrame:
    """Count the new jokes polled each day, with a running total of all known jokes."""
    known_ids = jokes.select(F.col("joke_id").alias("id")).dropna().distinct()
    # In both windows, a partition has at most one row per calendar day.
    is_first_day = F.col("poll_date") == F.min("poll_date").over(
        Window.partitionBy("id")
    )
    running_total = F.sum("new_jokes").over(Window.orderBy("poll_date"))
    return (
        records.filter(F.isnotnull("id"))
        .groupBy("id", F.to_date("fetched_at").alias("poll_date"))
        .count()
        .join(known_ids.withColumn("known", F.lit(True)), "id", "left")
        .withColumn("is_new", F.isnull("known") & is_first_day)
        .groupBy("poll_date")
        .agg(
            F.sum("count").alias("polls"),
            F.count("*").alias("distinct_jokes"),
            F.count_if("is_new").alias("new_jokes"),
        )
        .withColumn("known_total", running_total + known_ids.agg(F.count("*")).scalar())
    )
