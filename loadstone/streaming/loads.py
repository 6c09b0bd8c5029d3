"""Streaming versions of the feed loads.

Each micro-batch uses the same load logic as a batch run. The load skips input already recorded in
its ledger and compares late-arriving responses with those already applied. Replays, duplicates and
arrival order therefore do not affect the result, and no watermark is needed to drop late data.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loadstone.plans.polls.feeds import PollFeed
from loadstone.plans.polls.load import load_polls
from loadstone.plans.quakes.load import EVENTS, HISTORY, Destination, load_quakes
from loadstone.sources.warehouse import Warehouse
from loadstone.streaming.runner import start_stream


def stream_quakes(
    responses: DataFrame,
    warehouse: Warehouse,
    destinations: Sequence[Destination] = (HISTORY, EVENTS),
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that loads raw responses into history, the event tables or both."""
    query_name = "_".join(
        ["quakes", *(destination.name for destination in destinations)]
    )
    load_batch = partial(load_quakes, warehouse=warehouse, destinations=destinations)
    return start_stream(responses, warehouse, query_name, load_batch, every)


def stream_polls(
    polls: DataFrame, warehouse: Warehouse, feed: PollFeed, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that loads raw polls into a polled feed's tables."""
    load_batch = partial(load_polls, warehouse=warehouse, feed=feed)
    return start_stream(polls, warehouse, feed.name, load_batch, every)
