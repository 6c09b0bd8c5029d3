"""Surrogate id lookup and assignment for polled records, without modifying any table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstone.operators.ordered import with_row_number
from loadstone.operators.skew import salted_join
from loadstone.operators.upsert import get_max_id, get_lowest_id_per_key
from loadstone.plans.polls.feeds import RECORD_ORDER
from loadstone.session import checkpoint_reliably


def look_up_ids(records: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Look up each record's surrogate `id` in `target` by its natural `key`; null if unmatched.

    `outcome` is `known`, `new` or `no_key`. No record is added or dropped.
    """
    keys = checkpoint_reliably(records.select("poll_id", "position", key))
    joined = salted_join(
        keys, get_lowest_id_per_key(target, key), key, "left", spread="poll_id"
    )
    outcome = (
        F.when(F.isnull(key), "no_key").when(F.isnull("id"), "new").otherwise("known")
    )
    return joined.select(*keys.columns, "id", outcome.alias("outcome"))


def assign_surrogate_keys(records: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Return the records to insert, with consecutive ids following the highest id in `target`.

    A record is inserted if its `key` is null, or if it is the first with a key not in `target`.
    """
    arrivals = checkpoint_reliably(records.select(key, *RECORD_ORDER))
    min_arrival = F.min(F.struct(*RECORD_ORDER)).alias("first")
    first_arrivals = arrivals.filter(F.isnotnull(key)).groupBy(key).agg(min_arrival)
    new_key_rows = first_arrivals.join(
        target.select(key).distinct(), key, "left_anti"
    ).select(key, "first.*")
    null_key_rows = arrivals.filter(F.isnull(key))
    numbered = with_row_number(
        new_key_rows.unionByName(null_key_rows), RECORD_ORDER, "id"
    )
    return numbered.withColumn("id", F.col("id") + get_max_id(target))
