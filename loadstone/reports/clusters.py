"""Spatiotemporal clustering of events: aftershocks, duplicates, main shock chains and swarms.

Each function takes the fact table joined with its locations, and uses only events that have a time
and valid coordinates. Distances are great-circle distances.
"""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.functions.geo import (
    AXES,
    EARTH_RADIUS_KM,
    cartesian_columns,
    chord_km,
    great_circle_km,
    squared_length,
    is_valid_position,
)
from loadstone.functions.times import to_micros
from loadstone.functions.values import finite_or_null
from loadstone.operators.graphs import resolve_roots, with_component_aggregates
from loadstone.operators.proximity import Neighbourhood, ProximitySearch
from loadstone.reports.seismicity import is_plausible_magnitude
from loadstone.session import checkpoint_reliably

AFTERSHOCK_THRESHOLD = Neighbourhood(100, timedelta(days=7))
DUPLICATE_THRESHOLD = Neighbourhood(100, timedelta(seconds=16))
PARENT_THRESHOLD = Neighbourhood(50, timedelta(hours=72))
SEQUENCE_THRESHOLD = Neighbourhood(10, timedelta(hours=24))


def count_aftershocks(
    events: DataFrame,
    threshold: Neighbourhood = AFTERSHOCK_THRESHOLD,
    strong_mag: float = 5.5,
) -> DataFrame:
    """Count later events within `threshold` of each strong event, in total and in the first day."""
    points = _to_search_points(events, "time", "mag")
    t = F.col("t")
    strong_events = points.filter(finite_or_null("mag") >= strong_mag)
    first_day_end = t + to_micros(timedelta(days=1))
    on_first_day = F.col("last") <= first_day_end
    search = ProximitySearch(
        threshold,
        summaries={
            "events": (F.sum, F.lit(1).cast("long")),
            "strongest": (F.max, finite_or_null("mag")),
            "first": (F.min, t),
            "last": (F.max, t),
        },
        settled=threshold.covers_box()
        & (on_first_day | (F.col("first") > first_day_end)),
    )
    queries = strong_events.withColumns(
        {"t_from": t + 1, "t_to": t + to_micros(threshold.span)}
    )
    aggregates = (
        F.sum("events").alias("followers"),
        F.sum(F.when(on_first_day, F.col("events"))).alias("first_day"),
        F.max("strongest").alias("max_follower_mag"),
    )
    totals = search.run(
        queries.drop("time", "mag"),
        points,
        lambda matches: matches.groupBy("id").agg(*aggregates),
    )
    counts = strong_events.select("id", "time", "mag").join(totals, "id", "left")
    return counts.fillna(0, ["followers", "first_day"])


def find_duplicate_pairs(
    events: DataFrame, threshold: Neighbourhood = DUPLICATE_THRESHOLD
) -> DataFrame:
    """Return the unique pairs of events within `threshold` of each other whose `net` differs.

    Each event is matched only against networks that sort after its own, so a burst of events from
    a single network is pruned from the search.
    """
    points = _to_search_points(events.filter(F.isnotnull("net")), "net")
    t, span = F.col("t"), to_micros(threshold.span)
    search = ProximitySearch(
        threshold,
        summaries={"other": (F.max, F.struct("net", "id", *AXES, "t"))},
        relevant=F.col("other.net") > F.col("net"),
        settled=F.col("points") == 1,
        cell_size=8,
    )
    queries = points.withColumns({"t_from": t - span, "t_to": t + span})
    pairs = search.run(queries, points, lambda matches: matches.drop("t_from", "t_to"))
    sides = F.struct("id", "net"), F.struct("other.id", "other.net")
    squared_chord = squared_length(
        *(F.col(axis) - F.col(f"other.{axis}") for axis in AXES)
    )
    return pairs.withColumns({"a": F.least(*sides), "b": F.greatest(*sides)}).select(
        *(
            F.col(f"{side}.{name}").alias(f"{name}_{side}")
            for name in ("id", "net")
            for side in "ab"
        ),
        (F.abs(t - F.col("other.t")) / to_micros(timedelta(seconds=1))).alias(
            "seconds_apart"
        ),
        great_circle_km(squared_chord).alias("distance_km"),
    )


def trace_main_shocks(
    events: DataFrame, threshold: Neighbourhood = PARENT_THRESHOLD
) -> DataFrame:
    """Find each event's parent (the latest earlier, stronger event within `threshold`) and root."""
    points = _to_search_points(events.filter(is_plausible_magnitude()), "mag")
    t, mag = F.col("t"), F.col("mag")
    search = ProximitySearch(
        threshold,
        summaries={
            "strongest": (F.max, mag),
            "latest": (F.min, F.struct(-t, "id", *AXES, "t", "mag")),
        },
        relevant=F.col("strongest") > mag,
        settled=(F.col("latest.mag") > mag) & threshold.holds("latest"),
        least=(F.col("id"), "latest"),
        time_first=True,
    )
    queries = points.withColumns(
        {"t_from": t - to_micros(threshold.span), "t_to": t - 1}
    )
    parent_id = F.min(F.struct(-F.col("latest.t"), "latest.id"))["id"].alias(
        "parent_id"
    )
    parents = search.run(
        queries, points, lambda matches: matches.groupBy("id").agg(parent_id)
    )
    return points.join(resolve_roots(parents), "id", "left").select(
        "id",
        "parent_id",
        F.coalesce("root_id", "id").alias("root_id"),
        F.zeroifnull("generation").alias("generation"),
    )


def group_sequences(
    events: DataFrame, threshold: Neighbourhood = SEQUENCE_THRESHOLD
) -> DataFrame:
    """Group events into connected components, with an edge between any two within `threshold`.

    Events are first bucketed into cliques: grid cells small enough that all their events are
    adjacent. The search then needs only one edge per pair of cliques, however dense a swarm is.
    """
    t, span = F.col("t"), to_micros(threshold.span)
    bucket_start = t - F.pmod(t, span)
    points = _to_search_points(events, "time").withColumn(
        "clique", _clique_id(bucket_start / span, threshold)
    )
    search = ProximitySearch(
        threshold,
        summaries={
            "other": (F.min, F.col("clique")),
            "last": (F.max, F.struct("t", *AXES)),
        },
        keep_apart=["other"],
        relevant=F.col("other") < F.col("clique"),
        settled=threshold.holds("last"),
        least=(F.struct("clique", "other"), "other"),
    )
    queries = points.drop("time").withColumns(
        {"t_from": t - span, "t_to": bucket_start + span - 1}
    )
    return with_component_aggregates(
        points.select("id", "time", "clique"),
        "clique",
        search.run(
            queries,
            points,
            lambda matches: matches.select("clique", "other").distinct(),
        ),
        totals=[
            F.min("id").alias("sequence_id"),
            F.count("*").alias("sequence_size"),
            F.min("time").alias("sequence_start"),
        ],
        spread="id",
    ).drop("time", "clique")


def _to_search_points(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert events with a time and valid coordinates to checkpointed `ProximitySearch` points."""
    valid_events = events.filter(F.isnotnull("time") & is_valid_position())
    points = valid_events.withColumns(
        {**cartesian_columns(), "t": F.unix_micros("time")}
    )
    return checkpoint_reliably(points.select("id", *AXES, "t", *extra_columns))


def _clique_id(time_bucket: Column, threshold: Neighbourhood) -> Column:
    """Encode the time bucket and grid cube (whose diagonal is the radius) as a time-ordered id."""
    side_km = chord_km(threshold.radius_km) / math.sqrt(len(AXES))
    cubes_per_axis = math.ceil(2 * EARTH_RADIUS_KM / side_km) + 1
    cell_id = time_bucket.cast("long")
    for axis in AXES:
        cell_id = cell_id * cubes_per_axis + F.floor(
            (F.col(axis) + EARTH_RADIUS_KM) / side_km
        )
    return cell_id
