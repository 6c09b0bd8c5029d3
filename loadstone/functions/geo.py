"""Geospatial helpers for a spherical Earth model.

Calculations use Earth-centred Cartesian coordinates in kilometres, so the poles and the
antimeridian need no special handling. Chord length increases monotonically with great-circle
distance, so either can be used to compare distances.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def is_valid_position() -> Column:
    """Return true if `latitude` is in [-90, 90] and `longitude` is in [-180, 180]."""
    return F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)


def cartesian_columns() -> dict[str, Column]:
    """Convert `latitude` and `longitude` to Cartesian `x`, `y` and `z` columns."""
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    axis_distance = F.cos(latitude) * EARTH_RADIUS_KM
    return {
        "x": axis_distance * F.cos(longitude),
        "y": axis_distance * F.sin(longitude),
        "z": F.sin(latitude) * EARTH_RADIUS_KM,
    }


def grid_cell_columns() -> dict[str, Column]:
    """Return `cell_lat` and `cell_lon`, the south-west corner of the one-degree grid cell."""
    west = F.floor("longitude").cast("int")
    return {
        "cell_lat": F.least(F.floor("latitude").cast("int"), F.lit(89)),
        "cell_lon": F.when(west == 180, -180).otherwise(west),
    }


def squared_length(*components: Column) -> Column:
    """Return the squared Euclidean norm of the vector with the given components."""
    squares = [component * component for component in components]
    return sum(squares[1:], squares[0])


def chord_km(distance_km: float) -> float:
    """Convert a great-circle distance to a chord length."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2)
    )


def great_circle_km(squared_chord: Column) -> Column:
    """Convert a squared chord length to a great-circle distance."""
    diameter = 2 * EARTH_RADIUS_KM
    return F.asin(F.least(F.sqrt(squared_chord) / diameter, F.lit(1.0))) * diameter
