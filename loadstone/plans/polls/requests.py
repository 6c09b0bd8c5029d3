"""Poll the JSON endpoints, whose responses cannot be fetched again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstone.operators.upsert import get_max_id
from loadstone.plans.polls.feeds import PollFeed
from loadstone.sources.http import Fetcher
from loadstone.sources.landing import land, read_landed


def plan_next_polls(
    spark: SparkSession, feed: PollFeed, landing: str, count: int
) -> DataFrame:
    """Return the next `count` values of `poll_id` after the highest one in the landing table."""
    next_id = get_max_id(read_landed(spark, landing, feed.landing), "poll_id") + 1
    return spark.range(next_id, next_id + count).toDF("poll_id")


def fetch_polls(
    polls: DataFrame,
    feed: PollFeed,
    endpoint: str,
    landing: str,
    fetcher: Fetcher = Fetcher(),
) -> None:
    """Fetch and land each poll, skipping those already landed, even as failures.

    `polls` must be unique by `poll_id`.
    """
    landed_polls = read_landed(polls.sparkSession, landing, feed.landing)
    pending_polls = polls.join(landed_polls, "poll_id", "left_anti").withColumn(
        "url", F.lit(endpoint)
    )
    for responses in fetcher.fetch_in_slices(pending_polls, ["poll_id"]):
        land(responses, landing, feed.landing)
