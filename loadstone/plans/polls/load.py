"""Load a polled feed from raw polls, through staging, into its parent and child tables.

All of a feed's tables are committed together with a ledger of processed polls, so a load can be
rerun, restarted or driven by a stream. Apart from the values of new ids, the final tables do not
depend on how the polls are split into loads or on the order in which those loads run.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstone.plans.ledger import LOADED, LoadResult, count_outcomes, get_new_responses
from loadstone.plans.polls.feeds import (
    PollFeed,
    get_accepted_records,
    deduplicate_polls,
    validate_polls,
)
from loadstone.plans.polls.merge import RecordMerge
from loadstone.session import cached, run_concurrently
from loadstone.sources.warehouse import Snapshot, Warehouse
from loadstone.tables import Table


def load_polls(polls: DataFrame, warehouse: Warehouse, feed: PollFeed) -> LoadResult:
    """Load unprocessed polls. Rejected polls are kept in the ledger with their raw body.

    A record with an existing key overwrites that row, nulls included, and the row keeps its id. A
    record with a null key is always inserted, and its child rows get a null foreign key. Child
    rows whose parent is missing are retained and listed in the feed's `orphans`.
    """
    with warehouse.load(feed.name) as load:
        ledgers = {"is_new": load.read_if_written(feed.ledger)}
        new_polls = get_new_responses(
            deduplicate_polls(polls, feed), "poll_id", ledgers, load.hold
        ).drop(*ledgers)
        rejected_body = F.when(F.col("outcome") != LOADED, F.col("body"))
        with cached(
            validate_polls(new_polls, feed).withColumn("body", rejected_body)
        ) as validated_polls:
            outcomes = count_outcomes(validated_polls)
            if not outcomes:
                return LoadResult(outcomes)

            def stage_and_merge() -> int:
                if not outcomes[LOADED]:
                    return 0
                stage = load.replace(feed.stage, get_accepted_records(validated_polls))
                return RecordMerge(load, feed).run(stage)

            append_to_ledger = partial(
                load.append, feed.ledger, validated_polls.drop("records")
            )
            merged_rows, _ = run_concurrently(
                load.spark, stage_and_merge, append_to_ledger
            )
    return LoadResult(outcomes, merged_rows)


def read_rejected_polls(warehouse: Warehouse, feed: PollFeed) -> DataFrame:
    """Read the rejected polls from the ledger, with their `outcome` and raw `body`."""
    return warehouse.read(feed.ledger).filter(F.col("outcome") != LOADED)


def read_with_baseline_id(snapshot: Snapshot, table: Table) -> DataFrame:
    """Read a table with `standing_id`: the `id` if the row predates the feed's loads, else null."""
    max_baseline_id = snapshot.record.standing_ids.get(table.name)
    baseline_id = (
        F.col("id")
        if max_baseline_id is None
        else F.when(F.col("id") <= max_baseline_id, F.col("id"))
    )
    value_columns = (name for name in table.columns if name != "id")
    return snapshot.read(table).select(
        "id", baseline_id.alias("standing_id"), *value_columns
    )


def replace_stage(batch: DataFrame, warehouse: Warehouse, feed: PollFeed) -> bool:
    """Overwrite the staging table's data and schema with a non-empty batch, else return False."""
    with cached(batch):
        has_rows = not batch.isEmpty()
        if has_rows:
            warehouse.publish(feed.stage, batch)
    return has_rows
