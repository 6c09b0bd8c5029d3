"""Merge staged records into a parent table with surrogate ids, and into its child tables.

A load's records are first deduplicated to one change per key, so each table is merged once. A
change holds the key's latest values, its `first_arrival`, and `arrival`, its row number in that
order. Each record with a null key is a separate change. A change is flagged `is_late` if an
earlier load applied a newer record, in which case the stored values are preserved.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstone.functions.names import clean_name
from loadstone.operators.constraints import orphan_keys
from loadstone.operators.ordered import with_row_number
from loadstone.operators.upsert import get_max_id, lookup_existing_rows
from loadstone.plans.polls.feeds import RECORD_ORDER, PollFeed
from loadstone.session import run_concurrently
from loadstone.sources.warehouse import Load
from loadstone.tables import Table


@dataclass(frozen=True)
class RecordMerge:
    """Merges one feed's staged records within a single load."""

    load: Load
    feed: PollFeed

    def run(self, stage: DataFrame) -> int:
        """Merge the parent, then the children, recording orphans. Return rows merged per table."""
        load, feed = self.load, self.feed
        changes, max_id = run_concurrently(
            load.spark, partial(self._changes, stage), self._last_parent_id
        )
        orphan_candidates = list(map(self._unchecked, feed.children))
        parent_rows = self._identified(feed.parent, changes, max_id)
        keyed_changes = changes.filter(F.isnotnull(feed.key))
        arrivals = keyed_changes.select(feed.key, "first_arrival", "last_arrival")

        _, _, merged_rows, *child_rows = run_concurrently(
            load.spark,
            partial(load.merge, feed.parent, parent_rows),
            partial(load.merge, feed.arrivals, arrivals),
            changes.count,
            *(partial(self._child_rows, child, parent_rows) for child in feed.children),
        )
        steps = []
        for child, rows, candidates in zip(
            feed.children, child_rows, orphan_candidates
        ):
            steps.append(
                partial(self._record_orphans, child, candidates.unionByName(rows, True))
            )
            steps.append(partial(load.merge, child, rows))
        run_concurrently(load.spark, *steps)
        return merged_rows

    def _changes(self, stage: DataFrame) -> DataFrame:
        """Compute the changes, each with its existing parent row, if any, as `stored`."""
        load = self.load
        feed = self.feed
        key = self.feed.key
        records = self._as_stored(stage)
        arrival = F.struct(*RECORD_ORDER)
        keyed_rows = records.filter(F.isnotnull(key))
        null_key_rows = records.filter(F.isnull(key))
        keys = keyed_rows.select(key).distinct()

        record_struct = F.struct(*records.drop(key).columns).alias("record")
        arrival_bounds = arrival.alias("first_arrival"), arrival.alias("last_arrival")
        key_arrivals = keyed_rows.select(
            key, record_struct, arrival.alias("now"), *arrival_bounds
        )
        if load.has(feed.arrivals):
            previous_arrivals = load.read(feed.arrivals).join(keys, key, "left_semi")
            key_arrivals = key_arrivals.unionByName(
                previous_arrivals, allowMissingColumns=True
            )
        changes = (
            key_arrivals.groupBy(key)
            .agg(
                F.max_by("record", "now").alias("new"),
                F.min("first_arrival").alias("first_arrival"),
                F.max("last_arrival").alias("last_arrival"),
            )
            .select(key, "new.*", "first_arrival", "last_arrival")
            .withColumn("is_late", arrival < F.col("last_arrival"))
            .join(lookup_existing_rows(load.read(feed.parent), keys), key, "left")
            .unionByName(
                null_key_rows.withColumn("first_arrival", arrival),
                allowMissingColumns=True,
            )
        )
        return with_row_number(
            changes, ["first_arrival"], "arrival", materialise=load.hold
        )

    def _as_stored(self, stage: DataFrame) -> DataFrame:
        """Truncate trailing spaces beyond the length limit and apply the target column names."""
        feed = self.feed
        truncate_exprs = {
            name: f"left({name}, {feed.limit})"
            for name in map(clean_name, feed.limited)
        }
        return stage.selectExpr(
            *(
                f"{truncate_exprs.get(name, name)} AS {feed.renames.get(name, name)}"
                for name in stage.columns
            )
        )

    def _last_parent_id(self) -> int:
        """Return the highest parent id or child foreign key, so no new id matches an orphan."""
        ids = self.load.read(self.feed.parent).select("id")
        for child in self.feed.children:
            ids = ids.union(self.load.read(child).select(child.natural_key))
        return get_max_id(ids)

    def _unchecked(self, child: Table) -> DataFrame:
        """Return orphan candidates: known orphans if the last check is current, else all rows."""
        orphans = self.feed.orphans(child)
        is_current = self.load.is_current(orphans, self.feed.parent, child)
        return self.load.read(orphans if is_current else child)

    def _record_orphans(self, child: Table, candidates: DataFrame) -> None:
        foreign_key = child.natural_key
        missing_keys = orphan_keys(
            candidates, foreign_key, self.load.read(self.feed.parent), "id"
        )
        self.load.replace(
            self.feed.orphans(child), candidates.join(missing_keys, foreign_key)
        )

    def _child_rows(self, child: Table, parent_rows: DataFrame) -> DataFrame:
        """Compute a child table's changes. The foreign key is null if the parent's key is null."""
        foreign_key = child.natural_key
        target = self.load.read(child)
        parent_id = F.when(F.isnotnull(self.feed.key), F.col("id"))
        rows = parent_rows.withColumn(foreign_key, parent_id).drop("stored")
        keyed_rows = rows.filter(F.isnotnull(foreign_key))
        null_key_rows = rows.filter(F.isnull(foreign_key))

        joined = keyed_rows.join(
            lookup_existing_rows(target, keyed_rows.select(foreign_key)),
            foreign_key,
            "left",
        )
        changes = joined.unionByName(null_key_rows, allowMissingColumns=True)
        changes_with_ids = self._identified(child, changes, get_max_id(target))
        return self.load.hold(changes_with_ids.select(*child.columns))

    def _identified(self, table: Table, changes: DataFrame, max_id: int) -> DataFrame:
        """Assign each change the `id` and `created_at` of its `stored` row, or else new values.

        As with a database sequence, every change consumes a number, so new ids increase in arrival
        order and have gaps where a change was an update. For rows inserted by the feed itself,
        `created_at` is reset to the key's first arrival each time, so a late poll can correct it.
        """
        max_baseline_id = self.load.record.standing_ids.setdefault(table.name, max_id)
        baseline_created_at = F.when(
            F.col("stored.id") <= max_baseline_id, F.col("stored.created_at")
        )
        is_stale = F.col("is_late") & F.isnotnull("stored")
        value_columns = table.columns.keys() - {"id", "created_at", table.natural_key}
        return changes.withColumn("is_stale", is_stale).withColumns(
            {
                **{
                    name: F.expr(f"IF(is_stale, stored.{name}, {name})")
                    for name in value_columns
                },
                "id": F.coalesce("stored.id", F.col("arrival") + max_id),
                "created_at": baseline_created_at.otherwise(
                    F.col("first_arrival.fetched_at")
                ),
            }
        )
