"""Geographic zones, learned by k-means from the valid positions of event locations."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from loadstone.functions.geo import (
    AXES,
    cartesian_columns,
    grid_cell_columns,
    great_circle_km,
    is_valid_position,
)
from loadstone.session import checkpoint_reliably, create_literal_df
from loadstone.sources.warehouse import Warehouse
from loadstone.tables import Table

ZONE_CENTRES = Table(
    "zone_centres",
    layer="model",
    group="zone_centres",
    columns={"zone": "int", "latitude": "double", "longitude": "double"},
)

_CANDIDATE_SCHEMA = (
    "squared_chord double, zone int, centre_latitude double, centre_longitude double"
)


def fit_zones(locations: DataFrame, warehouse: Warehouse, zones: int = 20) -> None:
    """Fit at most `zones` cluster centres and publish them.

    One pass aggregates the locations into weighted centroids of one-degree cells. K-means then
    iterates over at most 64,800 rows, regardless of the number of events.
    """
    cells = checkpoint_reliably(
        locations.filter(is_valid_position())
        .withColumns({**grid_cell_columns(), **cartesian_columns()})
        .groupBy("cell_lat", "cell_lon")
        .agg(
            array_to_vector(F.array(*map(F.avg, AXES))).alias("features"),
            F.count("*").alias("events"),
        )
    )
    kmeans = KMeans(k=zones, weightCol="events", maxIter=10, seed=0)
    centres = [] if cells.isEmpty() else kmeans.fit(cells).clusterCenters()
    centre_rows = [
        (
            zone,
            math.degrees(math.atan2(z, math.hypot(x, y))),
            math.degrees(math.atan2(y, x)),
        )
        for zone, (x, y, z) in enumerate(centres)
    ]
    warehouse.publish(
        ZONE_CENTRES, create_literal_df(warehouse.spark, centre_rows, ZONE_CENTRES.ddl)
    )


def assign_zones(locations: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the nearest published centre and its distance for each valid location."""
    centres = warehouse.read(ZONE_CENTRES).withColumns(cartesian_columns()).collect()

    def build_candidate(centre: Row) -> Column:
        offsets = (f"({axis} - {centre[axis]}D)" for axis in AXES)
        squared_chord = " + ".join(f"{offset} * {offset}" for offset in offsets)
        return F.expr(
            f"({squared_chord}, {centre.zone}, {centre.latitude}D, {centre.longitude}D)"
        )

    # One expression per centre supports codegen; a higher-order function over an array would not.
    candidates = F.array(*map(build_candidate, centres)).cast(
        f"array<struct<{_CANDIDATE_SCHEMA}>>"
    )
    return (
        locations.filter(is_valid_position())
        .withColumns(cartesian_columns())
        .select("event_id", F.array_min(candidates).alias("nearest"))
        .select("event_id", "nearest.*")
        .withColumn("distance_km", great_circle_km(F.col("squared_chord")))
        .drop("squared_chord")
    )
