"""Tests for cleanup of the shared scratch folder after a spatiotemporal proximity search."""

from datetime import timedelta
from uuid import uuid4

from pyspark.sql import functions as F

from loadstone.operators import proximity
from loadstone.sources import filesystem


def test_dense_cell_search_removes_intermediate_files(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(
        filesystem, "scratch_folder", lambda *_: str(tmp_path / uuid4().hex)
    )
    monkeypatch.setattr(proximity, "SMALL_CELL", 8)
    monkeypatch.setattr(proximity, "SMALL_BOX", 8)
    points = spark.range(40).selectExpr(
        "id", "id / 100 AS x", "0D AS y", "0D AS z", "id AS t"
    )
    query_points = points.selectExpr("*", "t + 1 AS t_from", "t + 5 AS t_to")
    neighbourhood = proximity.Neighbourhood(10, timedelta(seconds=1))
    search = proximity.ProximitySearch(
        neighbourhood, {"n": (F.sum, F.lit(1).cast("long"))}, neighbourhood.covers_box()
    )

    totals = search.run(
        query_points, points, lambda matches: matches.groupBy("id").sum("n")
    )

    assert len(list(tmp_path.iterdir())) == 1
    assert dict(totals.collect()) == {
        query_id: min(5, 39 - query_id) for query_id in range(39)
    }
