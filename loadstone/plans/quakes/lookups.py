"""Copies of the event tables optimized for range lookups, as a substitute for database indexes.

Each lookup table is partitioned by a coarse band of its leading column and sorted within each
partition. Queries prune non-overlapping partitions and skip row groups using min/max statistics.

Once a lookup table exists, every load upserts into it and publishes it together with its source.
Reads fall back to the source if the lookup table is missing, or stale after an out-of-band write.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.functions.times import in_time_range, to_utc
from loadstone.functions.values import any_of
from loadstone.operators.upsert import prefilter_by_keys
from loadstone.session import run_concurrently
from loadstone.sources.filesystem import held
from loadstone.sources.warehouse import Load, Snapshot, Warehouse
from loadstone.tables import QUAKE_EVENTS, QUAKE_LOCATIONS, Table

LATITUDE_BAND_DEGREES = 15
# Clamp outliers to the outermost bands to keep the number of partitions bounded.
_MAX_BAND = 10


@dataclass(frozen=True, eq=False)
class Lookup:
    """A copy of `source` named `name`, partitioned by `band` and sorted by `order`."""

    name: str
    source: Table
    band: Callable[[], Column]
    order: tuple[str, ...]

    @property
    def table(self) -> Table:
        """The lookup table definition, in the same table group as its source."""
        columns = {**self.source.columns, "band": "int"}
        return replace(
            self.source,
            name=self.name,
            columns=columns,
            partition_by=("band",),
            layout=self.order,
        )

    def is_current(self, snapshot: Snapshot) -> bool:
        """Return whether the lookup table exists and is up to date with its source."""
        return snapshot.is_current(self.table, self.source)

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Read the lookup table if it is up to date, otherwise the source with `band` added."""
        if self.is_current(snapshot):
            return snapshot.read(self.table)
        return snapshot.read(self.source).withColumn("band", self.band())

    def build(self, load: Load) -> None:
        """Rebuild the lookup table. Sorting by the key last lets a skewed value span many tasks."""
        sort_columns = ("band", *self.order, *self.source.key)
        banded_df = load.read(self.source).withColumn("band", self.band())
        load.replace(
            self.table,
            banded_df.repartitionByRange(*sort_columns).sortWithinPartitions(
                *sort_columns
            ),
        )

    def update(self, load: Load, changes: DataFrame) -> None:
        """Upsert this load's source table changes into the lookup table."""
        load.merge(self.table, changes.withColumn("band", self.band()))


BY_TIME = Lookup(
    "quake_events_by_time", QUAKE_EVENTS, lambda: F.year("time"), ("time",)
)
BY_MAGNITUDE = Lookup(
    "quake_events_by_mag",
    QUAKE_EVENTS,
    lambda: _band(F.col("mag")),
    ("mag", "mag_type"),
)
BY_POSITION = Lookup(
    "quake_locations_by_position",
    QUAKE_LOCATIONS,
    lambda: _band(F.col("latitude") / LATITUDE_BAND_DEGREES),
    ("longitude", "latitude"),
)
LOOKUPS = (BY_TIME, BY_MAGNITUDE, BY_POSITION)


def create_lookups(warehouse: Warehouse, lookups: Sequence[Lookup] = LOOKUPS) -> None:
    """Build any missing or stale lookup tables. Subsequent loads keep them up to date."""
    with warehouse.load(QUAKE_EVENTS.group) as load:
        build_tasks = [
            partial(lookup.build, load)
            for lookup in lookups
            if not lookup.is_current(load)
        ]
        run_concurrently(load.spark, *build_tasks)


def find_events(warehouse: Warehouse, lookup: Lookup, predicate: Column) -> DataFrame:
    """Return events matching `predicate`, e.g. a `time_range`, with fact and location columns."""
    snapshot = warehouse.snapshot(QUAKE_EVENTS.group)
    other_table = QUAKE_LOCATIONS if lookup.source is QUAKE_EVENTS else QUAKE_EVENTS
    matched_df, other_df = (
        df.withColumnRenamed("event_id", "id").drop("band", "updated_at")
        for df in (lookup.read(snapshot).filter(predicate), snapshot.read(other_table))
    )
    # Materialize the matches so they can be counted. A small result avoids shuffling the other table.
    matched_df = held(matched_df)
    return matched_df.join(prefilter_by_keys(other_df, matched_df, "id"), "id", "left")


def time_range(start: date | datetime, end: date | datetime) -> Column:
    """Build a predicate for event times from `start` (inclusive) to `end` (exclusive)."""
    return F.col("band").between(to_utc(start).year, to_utc(end).year) & in_time_range(
        "time", start, end
    )


def magnitude_range(low: float, high: float, scale: str | None = None) -> Column:
    """Build a predicate for magnitudes from `low` to `high` inclusive, optionally on one `scale`."""
    low, high = _as_float(low), _as_float(high)
    predicate = F.col("band").between(_band(low), _band(high)) & F.col("mag").between(
        low, high
    )
    return predicate if scale is None else predicate & (F.col("mag_type") == scale)


def bounding_box(
    south: float, north: float, west: float = -180, east: float = 180
) -> Column:
    """Build an inclusive bounding box predicate, crossing the antimeridian if `west` > `east`."""
    if (
        max(math.fabs(south), math.fabs(north)) > 90
        or max(math.fabs(west), math.fabs(east)) > 180
    ):
        raise ValueError(
            "A box must lie within ±90 degrees of latitude and ±180 of longitude"
        )
    longitude_ranges = [(west, east)] if west <= east else [(west, 180), (-180, east)]
    south, north = _as_float(south), _as_float(north)
    bands = (_band(latitude / LATITUDE_BAND_DEGREES) for latitude in (south, north))
    return (
        F.col("band").between(*bands)
        & F.col("latitude").between(south, north)
        & any_of(
            F.col("longitude").between(*map(_as_float, bounds))
            for bounds in longitude_ranges
        )
    )


def run_lookups(
    lookup_df: DataFrame, predicates: Mapping[str, Column], name_column: str
) -> DataFrame:
    """Evaluate named predicates in a single scan, returning each row once per matching predicate."""
    names = F.array(
        *(F.when(predicate, name) for name, predicate in predicates.items())
    )
    matched_df = lookup_df.filter(any_of(predicates.values()))
    labeled_df = matched_df.select(F.explode(names).alias(name_column), "*")
    return labeled_df.filter(F.isnotnull(name_column)).drop("band")


def _band(value: Column) -> Column:
    clamped = F.greatest(F.least(value, F.lit(_MAX_BAND)), F.lit(-_MAX_BAND))
    return F.floor(clamped).cast("int")


def _as_float(bound: float) -> Column:
    """Cast a bound to the column's float type. A double 4.1 would exclude a stored float 4.1."""
    return F.lit(bound).cast("float")
