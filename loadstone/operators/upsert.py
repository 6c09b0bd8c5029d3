"""Upsert operators: deduplication by key, merging, and lookup of stable surrogate ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadstone.session import can_broadcast_keys


def get_latest_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the latest row for each key, as ordered by the `order_by` columns.

    Spark applies the limit of one row per key both before and after the shuffle, so a hot key
    shuffles only one row per task.
    """
    latest_first = Window.partitionBy(key).orderBy(*(F.desc(name) for name in order_by))
    ranked = df.withColumn("_rank", F.row_number().over(latest_first))
    return ranked.filter(F.col("_rank") == 1).drop("_rank")


def hint_shuffle_if_large(keys: DataFrame) -> DataFrame:
    """Hint a sort-merge join if `keys`, a projection of stored rows, is too large to broadcast."""
    return keys if can_broadcast_keys(keys) else keys.hint("merge")


def prefilter_by_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Prepare `df` for a join that needs only the rows whose `key` is in the materialised `keys`.

    If `keys` can be broadcast, a semi join filters `df` without a shuffle. Otherwise `df` is left
    unfiltered, with a hint to use a sort-merge join.
    """
    return (
        df.join(keys, key, "left_semi")
        if can_broadcast_keys(keys)
        else df.hint("merge")
    )


def upsert(
    target: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    change_keys: DataFrame | None = None,
) -> DataFrame:
    """Upsert `changes` into `target`: insert new keys and overwrite matching rows, nulls included.

    `changes` must be unique by key and contain all of the target's columns. A null key never
    matches, so its row is always inserted. Unlike a full outer join, the anti join moves only the
    keys of `changes`, and avoids shuffling the target when those can be broadcast.
    Pass `change_keys` to supply them with a join hint, e.g. from `hint_shuffle_if_large`.
    """
    unchanged = target.join(
        changes.select(*key) if change_keys is None else change_keys,
        list(key),
        "left_anti",
    )
    return unchanged.select(*target.columns).union(changes.select(*target.columns))


def get_lowest_id_per_key(
    df: DataFrame, key: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Return each non-null `key` with the `id` and `columns` of its lowest-id row.

    Files do not enforce unique keys, so duplicates resolve to the oldest row.
    """
    keyed_rows = df.filter(F.col(key).isNotNull())
    aggregates = (F.min_by(name, "id").alias(name) for name in columns)
    return keyed_rows.groupBy(key).agg(F.min("id").alias("id"), *aggregates)


def get_max_id(df: DataFrame, column: str = "id") -> int:
    """Return the highest id in use, or 0 for an empty table."""
    return df.agg(F.zeroifnull(F.max(column))).first()[0]


def lookup_existing_rows(target: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the natural `keys` found in `target`, each with its row as the `stored` struct."""
    (key,) = keys.columns
    matched = target.join(keys, key, "left_semi").withColumn("stored", F.struct("*"))
    return get_lowest_id_per_key(matched, key, ["stored"]).drop("id")
