"""Tests for the models, using synthetic events with known ground truth and held-out evaluation."""

import math
from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadstone.models import anomalies, event_types, forecast, location_error, zones
from loadstone.session import create_literal_df
from loadstone.tables import QUAKE_LOCATIONS, QUAKE_STAGE
from tests.support.feeds import hour
from tests.support.rows import assert_same_rows, make_df, to_sorted_tuples

EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -1e30]


def test_classifier_distinguishes_blasts_from_earthquakes(spark, warehouse):
    rng = np.random.default_rng(1)
    rows = [("earthquake", rng.uniform(0, 24), rng.uniform(2, 40)) for _ in range(300)]
    rows += [("quarry blast", rng.normal(13, 2), rng.uniform(-1, 3)) for _ in range(60)]
    rows += [
        ("earthquake", 0.0, value) for value in EDGE_CASE_NUMBERS for _ in range(2)
    ]
    events = create_literal_df(
        spark,
        [
            (i % 2 == 0, event_type, "reviewed", hour(hour_of_day), 0.0, depth, None)
            for i, (event_type, hour_of_day, depth) in enumerate(rows)
        ],
        "held_out boolean, type string, status string, time timestamp, "
        "longitude double, depth double, mag double",
    )
    event_types.fit_event_types(events.filter("NOT held_out"), warehouse)
    scored = to_sorted_tuples(
        event_types.score_event_types(events.filter("held_out"), warehouse),
        "type",
        "score",
    )
    assert all(0 <= score <= 1 for _, score in scored)
    assert (
        np.mean(
            [
                (score > 0.5) == (event_type != "earthquake")
                for event_type, score in scored
            ]
        )
        > 0.95
    )


def test_location_error_model_recovers_power_law(spark, warehouse):
    distances = np.random.default_rng(2).uniform(0.05, 5, 200).tolist()
    rows = [(i % 2 == 0, dmin, 3 * math.sqrt(dmin)) for i, dmin in enumerate(distances)]
    rows += [
        (held_out, value, value)
        for value in EDGE_CASE_NUMBERS
        for held_out in (False, True)
    ]
    null_features = dict.fromkeys(
        ["nst", "gap", "rms", "depth", "mag"], F.lit(None).cast("float")
    )
    events = create_literal_df(
        spark, rows, "held_out boolean, dmin double, horizontal_error double"
    ).withColumns(null_features)

    location_error.fit_location_error(events.filter("NOT held_out"), warehouse)
    predictions = location_error.predict_location_error(
        events.filter("held_out"), warehouse
    )
    for label, prediction in predictions.select(
        location_error.known_error(), "predicted_error"
    ).collect():
        assert 0 < prediction < math.inf
        assert label is None or prediction == pytest.approx(label, rel=0.05)


def test_scoring_with_unfitted_model_raises(spark, warehouse):
    with pytest.raises(LookupError, match="not been fitted"):
        event_types.score_event_types(spark.range(1), warehouse)


def test_zone_spans_antimeridian(spark, warehouse):
    positions = {
        "east": (0, 179),
        "west": (0, -179),
        "far": (50, 0),
        "impossible": (99, 0),
        "nowhere": (None, 0),
    }
    rows = (
        {"event_id": event_id, "latitude": latitude, "longitude": longitude}
        for event_id, (latitude, longitude) in positions.items()
    )
    locations = make_df(spark, QUAKE_LOCATIONS, rows)
    zones.fit_zones(locations, warehouse, zones=2)
    distances = dict(
        to_sorted_tuples(
            zones.assign_zones(locations, warehouse), "event_id", "distance_km"
        )
    )
    assert distances == pytest.approx(
        {"east": 111.19, "west": 111.19, "far": 0}, abs=0.01
    )


FIRST_DAY = datetime(2020, 1, 1)
CATALOG_DAYS = 1_000
CELLS = range(8)


def generate_clustered_events() -> list[tuple[int, float, float]]:
    """Generate (cell, day, magnitude) tuples for background events, mainshocks and aftershocks."""
    rng = np.random.default_rng(3)
    days = CATALOG_DAYS
    events = [
        (cell, day, 2.0) for cell in CELLS for day in rng.uniform(0, days + 7, 100)
    ]
    mainshocks = [
        (int(rng.choice(CELLS)), day) for day in rng.uniform(0, days - 60, 25)
    ]
    for cell, day in [*mainshocks, (0, days - 0.5)]:
        delays = 0.3 * (100 ** rng.random(80) - 1)
        events += [(cell, day, 7.0), *((cell, day + delay, 2.0) for delay in delays)]
    return events


def make_catalog_df(spark, events, *extra_rows):
    rows = [
        (FIRST_DAY + timedelta(day), cell + 0.5, 0.5, mag) for cell, day, mag in events
    ]
    schema = "time timestamp, latitude double, longitude double, mag double"
    return create_literal_df(spark, [*rows, *extra_rows], schema)


def test_outlier_dates_do_not_affect_forecast_week_or_rates(spark, warehouse):
    def fit_and_forecast(*extra_rows):
        catalog = make_catalog_df(spark, generate_clustered_events(), *extra_rows)
        forecast.fit_triggering(catalog, warehouse)
        return forecast.forecast_week(catalog, warehouse).collect()

    outliers = [(datetime(year, 1, 1), 0.5, 0.5, 2.0) for year in (1820, 2204)]
    assert_same_rows(fit_and_forecast(), fit_and_forecast(*outliers))
    assert to_sorted_tuples(warehouse.read(forecast.OUTSIDE_SPAN)) == outliers


def test_short_bursts_at_ends_of_sparse_catalog_are_not_outliers(spark, warehouse):
    bursts = [(0, start + day, 2.0) for start in range(0, 2_001, 200) for day in (0, 1)]
    outlier = (datetime(2204, 1, 1), 0.5, 0.5, 2.0)
    catalog = make_catalog_df(spark, bursts, outlier)
    forecast.fit_triggering(catalog, warehouse)
    assert to_sorted_tuples(warehouse.read(forecast.OUTSIDE_SPAN)) == [outlier]
    forecast_df = forecast.forecast_week(catalog, warehouse)
    assert to_sorted_tuples(forecast_df, "week_start") == [
        (FIRST_DAY.date() + timedelta(2_002),)
    ]


def test_mainshock_at_cell_edge_increases_adjacent_cell_rate(spark, warehouse):
    def forecast_with_mainshock_at(latitude):
        catalog = make_catalog_df(
            spark, generate_clustered_events(), (mainshock_time, latitude, 0.5, 7.0)
        )
        forecast_df = forecast.forecast_week(catalog, warehouse)
        return dict(to_sorted_tuples(forecast_df, "cell_lat", "expected_events"))

    mainshock_time = FIRST_DAY + timedelta(CATALOG_DAYS - 10)
    forecast.fit_triggering(
        make_catalog_df(spark, generate_clustered_events()),
        warehouse,
        as_of=mainshock_time.date(),
    )
    central_rates = forecast_with_mainshock_at(4.5)
    edge_rates = forecast_with_mainshock_at(4.99)
    assert edge_rates[5] > central_rates[5] + 10 and edge_rates[3] == pytest.approx(
        central_rates[3]
    )


def test_forecast_outperforms_historical_average_baseline(spark, warehouse):
    events = generate_clustered_events()
    first_day = FIRST_DAY
    days = CATALOG_DAYS
    cells = CELLS
    invalid_rows = (
        (None, 0.5, 0.5, 7.0),
        (first_day, 99.0, 0.5, 7.0),
        (first_day, 0.5, 0.5, math.nan),
    )
    catalog = make_catalog_df(spark, events, *invalid_rows)
    week_start = first_day.date() + timedelta(days)
    forecast.fit_triggering(catalog.filter(F.col("time") < week_start), warehouse)
    forecast_rates = dict(
        to_sorted_tuples(
            forecast.forecast_week(catalog, warehouse, week_start),
            "cell_lat",
            "expected_events",
        )
    )

    observed_counts = Counter(cell for cell, day, _ in events if days <= day < days + 7)
    historical_counts = Counter(cell for cell, day, _ in events if day < days)

    def log_likelihood(rates):
        return sum(
            observed_counts[cell] * math.log(rates[cell]) - rates[cell]
            for cell in cells
        )

    # Expected number of aftershocks between 0.5 and 7.5 days after the last mainshock.
    true_rate = 80 * math.log((1 + 7.5 / 0.3) / (1 + 0.5 / 0.3), 100)
    assert forecast_rates[0] == pytest.approx(true_rate, rel=0.2)
    baseline_rates = {cell: historical_counts[cell] * 7 / days for cell in cells}
    assert log_likelihood(forecast_rates) > log_likelihood(baseline_rates) + 20


def test_anomaly_detection_uses_per_network_ranges(spark, warehouse):
    rng = np.random.default_rng(4)
    normal_rows = [
        {"net": "near", "dmin": value} for value in rng.uniform(0.01, 0.2, 200)
    ]
    normal_rows += [{"net": "far", "dmin": value} for value in rng.uniform(1, 8, 200)]
    injected_rows = [
        *[{"id": "stuck", "net": "near", "dmin": 5.0}] * 300,
        {"id": "fine", "net": "far", "dmin": 5.0},
        {"id": "new network", "net": None, "dmin": 5e5},
        {"id": "off the globe", "net": "far", "latitude": 99.0},
        {"id": "unfit", "net": "far", "dmin": 1e300},
    ]
    defaults = {"line_no": 1, "logical_date": date(2024, 1, 1), "loaded_at": hour(0)}
    staging_df = make_df(
        spark,
        QUAKE_STAGE,
        (
            {"id": str(i), "batch_id": i, **defaults, **row}
            for i, row in enumerate(normal_rows + injected_rows)
        ),
    )

    anomalies.fit_normal_ranges(staging_df, warehouse)
    assert set(
        to_sorted_tuples(
            anomalies.flag_anomalies(staging_df, warehouse), "id", "measure", "reason"
        )
    ) == {
        ("stuck", "dmin", "unusual"),
        ("new network", "dmin", "unusual"),
        ("off the globe", "latitude", "impossible"),
    }


@pytest.mark.parametrize("size", [10, 49, 50])
def test_extreme_magnitude_is_flagged_in_small_sample(spark, warehouse, size):
    defaults = {"line_no": 1, "net": "aa", "loaded_at": hour(0)}
    mags = [900.0, *np.linspace(1, 4, size - 1)]
    rows = (
        {"id": str(i), "batch_id": i, "mag": mag, **defaults}
        for i, mag in enumerate(mags)
    )
    staging_df = make_df(spark, QUAKE_STAGE, rows)
    anomalies.fit_normal_ranges(staging_df, warehouse)
    flagged_df = anomalies.flag_anomalies(staging_df, warehouse)
    assert to_sorted_tuples(flagged_df, "measure", "value", "network_values") == [
        ("mag", 900, size)
    ]
