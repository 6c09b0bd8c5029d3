"""Pairwise great-circle distances between positions."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def is_valid(row: dict) -> bool:
    latitude = row.get("latitude")
    longitude = row.get("longitude")
    return (
        None not in (latitude, longitude)
        and abs(latitude) <= 90
        and abs(longitude) <= 180
    )


def to_unit_vectors(positions: Sequence[Sequence[float]]) -> np.ndarray:
    latitude, longitude = np.radians(positions).T
    return np.column_stack(
        [
            np.cos(latitude) * np.cos(longitude),
            np.cos(latitude) * np.sin(longitude),
            np.sin(latitude),
        ]
    )


def distance_km(left_vectors: np.ndarray, right_vectors: np.ndarray) -> np.ndarray:
    return 6371 * np.arccos(np.clip(left_vectors @ right_vectors.T, -1, 1))
