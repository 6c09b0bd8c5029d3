"""Test sketch error bounds and model accuracy on held-out events."""

import math
import statistics
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import product

import numpy as np
import pytest

from loadstone.queries import estimates
from loadstone.tables import QUAKE_LOCATIONS, QUAKE_STAGE
from tests.support.geometry import distance_km, is_valid, to_unit_vectors
from tests.support.results import parametrize_query_results
from tests.support.rows import read_rows
from tests.support.sequential import ReferenceQuakeTables

HOLDOUT_START = datetime(2018, 1, 1)


def get_network(row: dict) -> str:
    return "unknown" if row["net"] is None else row["net"]


def read_train_test_split(data_dir: str) -> tuple[list[dict], list[dict]]:
    events = [
        row
        for row in ReferenceQuakeTables([], standing=data_dir).events.values()
        if row["time"]
    ]
    return (
        [row for row in events if row["time"] < HOLDOUT_START],
        [row for row in events if row["time"] >= HOLDOUT_START],
    )


@parametrize_query_results(estimates.approx_distinct_events)
def test_approx_distinct_events(found, data_dir):
    ids_by_group = defaultdict(list)
    for row in read_rows(data_dir, QUAKE_STAGE):
        if row["id"] is not None:
            net = get_network(row)
            month = f"{row['loaded_at']:%Y-%m}"
            for group in ((2, net, month), (1, net, "all"), (0, "all", "all")):
                ids_by_group[group].append(row["id"])

    assert sorted(row[:3] for row in found) == sorted(ids_by_group)
    for row in found:
        assert row.row_count == len(ids_by_group[row[:3]])
        assert row.approx_events == pytest.approx(
            len(set(ids_by_group[row[:3]])), rel=0.05, abs=2
        )


@parametrize_query_results(estimates.approx_measure_quantiles)
def test_approx_measure_quantiles(found, data_dir):
    values_by_group = defaultdict(list)
    for row in read_rows(data_dir, QUAKE_STAGE):
        for measure in ("mag", "depth", "rms"):
            if row[measure] is not None and math.isfinite(row[measure]):
                values_by_group[get_network(row), measure].append(row[measure])

    assert sorted(row[:2] for row in found) == sorted(values_by_group)
    for row in found:
        sorted_values = sorted(values_by_group[row[:2]])
        assert row.value_count == len(sorted_values)
        assert row.p50 <= row.p90 <= row.p99
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = max(math.floor((quantile - 0.01) * len(sorted_values)), 1)
            max_rank = min(
                math.ceil((quantile + 0.01) * len(sorted_values)) + 1,
                len(sorted_values),
            )
            assert (
                sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]
            )


@parametrize_query_results(estimates.approx_frequent_keys)
def test_approx_frequent_keys(found, data_dir):
    rows = read_rows(data_dir, QUAKE_STAGE)
    columns = ("id", "net", "place", "magtype")
    exact_counts = Counter(
        (name, row[name]) for row in rows for name in columns if row[name] is not None
    )

    approx_counts = {row[:2]: row.approx_rows for row in found}
    assert {
        key for key, count in exact_counts.items() if count >= 0.02 * len(rows)
    } <= approx_counts.keys()
    for key, estimate in approx_counts.items():
        assert exact_counts[key] >= 0.01 * len(rows)
        assert abs(estimate - exact_counts[key]) <= 0.005 * len(rows)


@parametrize_query_results(estimates.event_type_classifier)
def test_event_type_classifier(found, data_dir):
    train_rows, test_rows = read_train_test_split(data_dir)
    labels = {
        row["id"]: row["type"] and row["type"] != "earthquake" for row in test_rows
    }
    assert {row.id: row.is_other for row in found} == labels
    assert all(0 <= row.score <= 1 for row in found)

    other_scores = np.array([row.score for row in found if row.is_other])
    earthquake_scores = np.sort([row.score for row in found if row.is_other is False])
    if (
        min(
            len(other_scores),
            sum(row["type"] not in (None, "earthquake") for row in train_rows),
        )
        >= 30
    ):
        roc_auc = np.searchsorted(earthquake_scores, other_scores).mean() / len(
            earthquake_scores
        )
        assert roc_auc >= 0.9


@parametrize_query_results(estimates.location_error_model)
def test_location_error_model(found, data_dir):
    def get_valid_label(row):
        horizontal_error = row.get("horizontal_error")
        return (
            horizontal_error
            if horizontal_error is not None and 0 < horizontal_error < math.inf
            else None
        )

    train_rows, test_rows = read_train_test_split(data_dir)
    test_labels = {
        row["id"]: get_valid_label(row)
        for row in test_rows
        if "horizontal_error" in row
    }
    assert {row.id: row.horizontal_error for row in found} == test_labels
    assert all(0 < row.predicted_error < math.inf for row in found)

    train_labels = list(filter(None, map(get_valid_label, train_rows)))
    labelled_rows = [row for row in found if row.horizontal_error]
    if min(len(train_labels), len(labelled_rows)) >= 200:
        median_baseline = statistics.median(train_labels)
        model_loss = sum(
            abs(math.log(row.predicted_error / row.horizontal_error))
            for row in labelled_rows
        )
        assert model_loss <= 0.5 * sum(
            abs(math.log(median_baseline / row.horizontal_error))
            for row in labelled_rows
        )


@parametrize_query_results(estimates.seismic_zones)
def test_seismic_zones(found, data_dir):
    positions = {
        row["event_id"]: (row["latitude"], row["longitude"])
        for row in read_rows(data_dir, QUAKE_LOCATIONS)
        if is_valid(row)
    }
    assert sorted(row.event_id for row in found) == sorted(positions)
    centroids = {(row.zone, row.centre_latitude, row.centre_longitude) for row in found}
    assert len(centroids) == len({zone for zone, *_ in centroids} & set(range(20)))

    points = to_unit_vectors([positions[row.event_id] for row in found])
    centroid_distances = distance_km(
        points, to_unit_vectors([position for _, *position in centroids])
    )
    distances = np.array([row.distance_km for row in found])
    assert distances == pytest.approx(centroid_distances.min(axis=1), abs=1e-3)

    vector_sum = points.sum(axis=0, keepdims=True)
    global_centroid_distances = distance_km(
        points, vector_sum / np.linalg.norm(vector_sum)
    )
    assert np.mean(distances**2) <= 0.04 * np.mean(global_centroid_distances**2)


@parametrize_query_results(estimates.aftershock_forecast)
def test_aftershock_forecast(found, data_dir):
    train_rows, test_rows = read_train_test_split(data_dir)
    geolocated_events = [row for row in train_rows + test_rows if is_valid(row)]
    event_cells = {
        (
            min(math.floor(row["latitude"]), 89),
            (math.floor(row["longitude"]) + 180) % 360 - 180,
        )
        for row in geolocated_events
    }
    neighbourhood_cells = {
        (latitude + lat_offset, (longitude + lon_offset + 180) % 360 - 180)
        for (latitude, longitude), lat_offset, lon_offset in product(
            event_cells, (-1, 0, 1), (-1, 0, 1)
        )
    }
    forecast_cells = {(row.cell_lat, row.cell_lon) for row in found}
    assert event_cells <= forecast_cells <= neighbourhood_cells and len(
        forecast_cells
    ) == len(found)
    assert {row.week_start for row in found} == {
        max(row["time"] for row in geolocated_events).date() + timedelta(1)
    }
    for row in found:
        assert row.background_events > 0 and row.triggered_events >= 0
        assert row.expected_events == pytest.approx(
            row.background_events + row.triggered_events
        )


@parametrize_query_results(estimates.measurement_anomalies)
def test_measurement_anomalies(found, data_dir):
    staged_rows = {
        (row["batch_id"], row["line_no"]): row
        for row in read_rows(data_dir, QUAKE_STAGE)
    }
    anomaly_keys = {(row["batch_id"], row["line_no"], row["measure"]) for row in found}
    assert len(anomaly_keys) == len(found) > 0
    for row in found:
        assert (
            staged_rows[row["batch_id"], row["line_no"]][row["measure"]] == row["value"]
        )
        assert not row["usual_low"] <= row["value"] <= row["usual_high"]
