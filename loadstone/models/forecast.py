"""A self-exciting model of the daily number of events in each one-degree grid cell.

A cell's expected daily count is a background rate, based on how often the cell has been active,
plus a contribution from each of its recent events that depends on that event's magnitude and age.
The triggering kernel is nonparametric: each combination of magnitude class and age bucket has its
own weight, fitted by expectation-maximisation (Marsan and Lengliné, "Extending earthquakes' reach
through cascading", 2008).

An event's triggering contribution is split bilinearly between its own cell and the nearest
neighbouring cells. Isolated dates are treated as outliers when computing the catalog's date range,
so that a mistyped year neither shifts the forecast week nor dilutes the background rate.

Events are first aggregated by cell and day, which avoids a self-join of events and limits even the
busiest cell to one row per day. Both public functions take the fact table joined to its locations.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping
from datetime import date, timedelta
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadstone.functions.geo import grid_cell_columns, is_valid_position
from loadstone.models import linear
from loadstone.session import checkpoint_reliably
from loadstone.sources.warehouse import Warehouse
from loadstone.tables import Table

TRIGGERING_MODEL = linear.model_table("triggering_model")
# Events excluded from the last fit because they fall outside the catalog's date range.
OUTSIDE_SPAN = Table("events_outside_span", "model", "events_outside_span")

FORECAST_DAYS = 7
_NUM_GRID_CELLS = 180 * 360
_CELL_KEY = ("cell_lat", "cell_lon")
# A cell's activity rate is smoothed by assuming this many inactive days before the catalog starts.
_QUIET_LEAD_DAYS = 365
# A date is an outlier unless this many other active days lie within this many mean gaps of it.
_COMPANION_DAYS, _GAPS_APART = 3, 30
_EPOCH = date(1970, 1, 1)
_MAX_ITERATIONS = 30
# Fitting stops once an iteration improves the log-likelihood per event by less than this.
_TOLERANCE = 1e-3

_MAGNITUDE_CLASSES = {
    "weak": "(mag BETWEEN 4.5 AND 10) IS NOT TRUE",
    "moderate": "mag >= 4.5 AND mag < 5.5",
    "strong": "mag >= 5.5 AND mag < 6.5",
    "major": "mag BETWEEN 6.5 AND 10",
}
_AGE_BUCKETS_DAYS = ((1, 1), (2, 3), (4, 9), (10, 30))
_TRIGGERS = {
    f"{magnitude}_{min_age}_{max_age}": (magnitude, min_age, max_age)
    for magnitude, (min_age, max_age) in product(_MAGNITUDE_CLASSES, _AGE_BUCKETS_DAYS)
}


def fit_triggering(
    events: DataFrame, warehouse: Warehouse, as_of: date | None = None
) -> None:
    """Fit the triggering weights by Poisson maximum likelihood and publish them.

    `as_of` is the catalog's last day and defaults to the last non-outlier date. It is stored with
    the weights. Events outside the catalog's date range are published to `OUTSIDE_SPAN`.
    """
    cell_days = checkpoint_reliably(_aggregate_by_cell_and_day(events))
    first_day, last_day = _get_catalog_span(cell_days, as_of)
    warehouse.publish(
        OUTSIDE_SPAN, events.filter(~_epoch_day().between(first_day, last_day))
    )
    cell_window = Window.partitionBy(*_CELL_KEY).orderBy("day")
    lagged_counts = {
        name: F.zeroifnull(
            F.sum(magnitude).over(cell_window.rangeBetween(-max_age, -min_age))
        )
        for name, (magnitude, min_age, max_age) in _TRIGGERS.items()
    }
    preceding_days = cell_window.rowsBetween(Window.unboundedPreceding, -1)
    active_days = checkpoint_reliably(
        cell_days.filter(F.col("day").between(first_day, last_day))
        .withColumns(
            {
                **lagged_counts,
                "active_before": _count_active_days().over(preceding_days),
            }
        )
        .filter("events > 0")
    )
    weights = (
        {}
        if active_days.isEmpty()
        else _maximise_likelihood(active_days, first_day, last_day)
    )
    span = {"first_day": float(first_day), "last_day": float(last_day)}
    linear.store_weights(warehouse, TRIGGERING_MODEL, weights | span)


def forecast_week(
    events: DataFrame, warehouse: Warehouse, start: date | None = None
) -> DataFrame:
    """Forecast the week beginning at `start` for each cell with earlier events in or next to it.

    `start` defaults to the day after the fit's `as_of`. `expected_events` is the sum of
    `background_events` and `triggered_events`, each including its cascade within that week.
    """
    weights = linear.read_weights(warehouse, TRIGGERING_MODEL)
    start = start or _EPOCH + timedelta(weights["last_day"] + 1)
    first_day = int(weights["first_day"])
    start_day = (start - _EPOCH).days
    history = checkpoint_reliably(
        _aggregate_by_cell_and_day(
            events.filter(_epoch_day().between(first_day, start_day - 1))
        )
    )
    class_fractions = (
        F.zeroifnull(F.sum(name) / F.sum("events")).alias(name)
        for name in _MAGNITUDE_CLASSES
    )
    cascade_sizes = _expected_cascade_sizes(
        weights, history.agg(*class_fractions).first().asDict()
    )

    def expected_triggered_events(magnitude: str) -> Column:
        """Return the forecast-week count triggered by a past day's events of a magnitude class."""
        triggered_by_age = [
            sum(
                _triggering_rate(weights, magnitude, age + day) * size
                for day, size in enumerate(cascade_sizes)
            )
            for age in range(_AGE_BUCKETS_DAYS[-1][-1] + 1)
        ]
        return F.col(magnitude) * F.zeroifnull(
            F.get(F.lit(triggered_by_age), start_day - F.col("day"))
        )

    activity_rate = _count_active_days() / (start_day - first_day + _QUIET_LEAD_DAYS)
    background_rate = (
        weights.get("anywhere", 0.0) + weights.get("activity", 0.0) * activity_rate
    )
    return (
        history.groupBy(*_CELL_KEY)
        .agg(
            F.lit(start).alias("week_start"),
            (background_rate * sum(cascade_sizes)).alias("background_events"),
            F.sum(sum(map(expected_triggered_events, _MAGNITUDE_CLASSES))).alias(
                "triggered_events"
            ),
        )
        .withColumn(
            "expected_events", F.col("background_events") + F.col("triggered_events")
        )
    )


def _epoch_day() -> Column:
    return F.unix_date(F.to_date("time"))


def _count_active_days() -> Column:
    return F.count_if(F.col("events") > 0)


def _get_catalog_span(cell_days: DataFrame, as_of: date | None) -> tuple[int, int]:
    """Return the first and last epoch day, ignoring outliers. Collects at most one row per date."""
    days = np.sort(cell_days.select("day").distinct().toArrow()["day"].to_numpy())
    if as_of is not None:
        days = days[days <= (as_of - _EPOCH).days]
    if len(days) > _COMPANION_DAYS:
        # Use the mean gap: events come in bursts, so the median misses the gaps between bursts.
        interquartile_days = days[len(days) // 4 : -(len(days) // 4)]
        max_span = _GAPS_APART * np.diff(interquartile_days).mean()
        dense_starts = np.flatnonzero(
            days[_COMPANION_DAYS:] - days[:-_COMPANION_DAYS] <= max_span
        )
        days = (
            days[dense_starts[0] : dense_starts[-1] + _COMPANION_DAYS + 1]
            if len(dense_starts)
            else days
        )
    last_day = (as_of - _EPOCH).days if as_of else int(days[-1]) if len(days) else 0
    return int(days.min(initial=last_day)), last_day


def _aggregate_by_cell_and_day(events: DataFrame) -> DataFrame:
    """Count `events` by cell and day, and sum the bilinear weights of each magnitude class."""

    def explode_axis_weights(coordinate_col: str, cell_col: str) -> Column:
        """Emit an offset and weight for the event's cell and its nearest neighbour on one axis."""
        centre_offset = (
            F.least(F.pmod(F.col(coordinate_col) - F.col(cell_col), 360), F.lit(1))
            - 0.5
        )
        own_cell = F.struct(
            F.lit(0).alias("step"), (1 - F.abs(centre_offset)).alias("share")
        )
        step = F.signum(centre_offset).cast("int").alias("step")
        return F.explode(
            F.array(own_cell, F.struct(step, F.abs(centre_offset).alias("share")))
        )

    cell_weight = F.col("north.share") * F.col("east.share")
    class_sums = (
        F.sum(F.when(F.expr(predicate), cell_weight).otherwise(0)).alias(name)
        for name, predicate in _MAGNITUDE_CLASSES.items()
    )
    target_cell = {
        "cell_lat": F.expr("least(greatest(cell_lat + north.step, -90), 89)"),
        "cell_lon": F.expr("pmod(cell_lon + east.step + 180, 360) - 180"),
    }
    return (
        events.filter(F.isnotnull("time") & is_valid_position())
        .withColumns({**grid_cell_columns(), "day": _epoch_day()})
        .withColumn("north", explode_axis_weights("latitude", "cell_lat"))
        .withColumn("east", explode_axis_weights("longitude", "cell_lon"))
        .filter(cell_weight > 0)
        .withColumns(target_cell)
        .groupBy(*_CELL_KEY, "day")
        .agg(
            F.expr("count_if(north.step = 0 AND east.step = 0) AS events"), *class_sums
        )
    )


def _maximise_likelihood(
    active_days: DataFrame, first_day: int, last_day: int
) -> dict[str, float]:
    """Fit weights by expectation-maximisation: attribute events to features, update, and repeat.

    Days without events only contribute to each feature's exposure, its sum over all cells and days.
    """
    origin = first_day - _QUIET_LEAD_DAYS
    features = {"anywhere": "1", "activity": f"active_before / (day - {origin})"}
    features |= {name: name for name in _TRIGGERS}
    exposure_exprs = {
        "anywhere": f"{_NUM_GRID_CELLS * (last_day - first_day + 1)}L",
        "activity": f"sum(ln(({last_day} - {origin} + 0.5D) / (day - {origin} + 0.5D)))",
        **{
            name: f"sum({magnitude} * greatest(least({max_age}, {last_day} - day) - {min_age} + 1, 0))"
            for name, (magnitude, min_age, max_age) in _TRIGGERS.items()
        },
    }
    total_events, *exposure_totals = active_days.selectExpr(
        "sum(events)", *exposure_exprs.values()
    ).first()
    exposures = {
        name: value for name, value in zip(exposure_exprs, exposure_totals) if value > 0
    }

    design_df = active_days.selectExpr(
        "events",
        f"CAST(array({', '.join(map(features.get, exposures))}) AS array<double>) AS causes",
    )
    numerator_exprs = [
        f"sum(events * causes[{i}] / rate)" for i in range(len(exposures))
    ]
    exposure_values = np.array(list(exposures.values()), float)
    weights = total_events / len(exposure_values) / exposure_values
    prev_log_likelihood = float("-inf")
    for _ in range(_MAX_ITERATIONS):
        rate_terms = F.zip_with("causes", F.lit(weights), operator.mul)
        rates_df = design_df.withColumn(
            "rate", F.aggregate(rate_terms, F.lit(0.0), operator.add)
        )
        log_likelihood, *numerators = rates_df.selectExpr(
            "sum(events * ln(rate))", *numerator_exprs
        ).first()
        weights = weights * numerators / exposure_values
        if log_likelihood - prev_log_likelihood < _TOLERANCE * total_events:
            break
        prev_log_likelihood = log_likelihood
    return dict(zip(exposures, weights.tolist()))


def _triggering_rate(weights: Mapping[str, float], magnitude: str, age: int) -> float:
    """Return the daily rate triggered by one event of a magnitude class, `age` days after it."""
    return sum(
        (
            weights.get(name, 0.0)
            for name, (trigger_magnitude, min_age, max_age) in _TRIGGERS.items()
            if trigger_magnitude == magnitude and min_age <= age <= max_age
        ),
        0.0,
    )


def _expected_cascade_sizes(
    weights: Mapping[str, float], class_fractions: Mapping[str, float]
) -> list[float]:
    """Return the expected end-of-week cascade size of one event on each day, including itself."""
    cascade_sizes = [1.0] * FORECAST_DAYS
    for day in reversed(range(FORECAST_DAYS)):
        for later_day in range(day + 1, FORECAST_DAYS):
            offspring = sum(
                class_fractions[name] * _triggering_rate(weights, name, later_day - day)
                for name in _MAGNITUDE_CLASSES
            )
            cascade_sizes[day] += offspring * cascade_sizes[later_day]
    return cascade_sizes
