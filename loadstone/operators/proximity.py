"""Exact spatiotemporal proximity search that avoids all-pairs joins in dense areas.

Points are indexed on a space-time grid, and each query point is joined to the few cells that its
search range overlaps. Sparse cells are scanned by comparing each of their points with the query.

A dense cell is represented by a bounding box with aggregates. Boxes out of range are pruned, and a
box whose aggregates answer the query for all of its points is resolved without a scan. Any other
box is split by space or time, as its queries require, until the child boxes are small enough to
scan. This bounds the number of rows joined per query and box, however many points share a cell.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.functions.geo import AXES, chord_km
from loadstone.functions.times import to_micros
from loadstone.operators.skew import salted_join, compute_salt_counts
from loadstone.sources.filesystem import TemporaryTables, held

# Maximum number of points in a cell or box for a pairwise scan. The cell threshold is higher
# because splitting even one cell takes several more passes.
SMALL_CELL = 2048
SMALL_BOX = 512
_PARTS_BY_TIME = 16
_PARTS_BY_AXIS = 4
_PARTS_BY_ID = 16
_DIMENSIONS = (*AXES, "t")
# Use a sort-merge join: comparisons cost far more than the shuffle, and a broadcast join could
# concentrate them in too few tasks.
_PAIRING = "merge"


@dataclass(frozen=True)
class Neighbourhood:
    """A query point's search range: within `radius_km`, from `t_from` to `t_to` inclusive.

    Both time bounds are at most `span` from the query's own timestamp. The methods build
    predicates on a query joined to a box.
    """

    radius_km: float
    span: timedelta

    def holds(self, point_col: str) -> Column:
        """True if `point_col`, a struct column with `x`, `y`, `z` and `t`, is in range."""
        in_radius = self._within(f"{point_col}.{axis} - {axis}" for axis in AXES)
        return F.expr(f"{point_col}.t >= t_from AND {point_col}.t <= t_to") & in_radius

    def touches_box(self) -> Column:
        """True if the bounding box intersects the search range, so it may contain a match."""
        in_radius = self._within(
            f"greatest(low_{axis} - {axis}, {axis} - high_{axis}, 0)" for axis in AXES
        )
        return F.expr("low_t <= t_to AND high_t >= t_from") & in_radius

    def covers_box(self) -> Column:
        """True only if every point in the box is within both the time range and the radius."""
        return F.expr("low_t >= t_from AND high_t <= t_to") & self.covers_box_in_space()

    def covers_box_in_space(self) -> Column:
        """True only if every point in the box is within the radius."""
        return self._within(
            f"greatest({axis} - low_{axis}, high_{axis} - {axis})" for axis in AXES
        )

    def _within(self, offsets: Iterable[str]) -> Column:
        squared_distance = " + ".join(f"({offset}) * ({offset})" for offset in offsets)
        return F.expr(f"{squared_distance} <= {chord_km(self.radius_km) ** 2!r}D")


@dataclass(frozen=True)
class ProximitySearch:
    """A range search that computes partial aggregates over the points near each query point.

    Attributes:
        reach: The search range around each query point.
        summaries: Maps each output column to an aggregate function (sum, min or max) and its
            per-point input expression.
        settled: Predicate that is true if a box's aggregates answer the query for all its points.
        relevant: Predicate that is false if a box or point cannot affect the query's result.
        keep_apart: Summary columns whose values must be the same for all points in a box.
        least: A grouping key and a summary name, set if only that summary's minimum per key is
            needed. Boxes that cannot improve on the current minimum are then pruned.
        time_first: Split dense boxes by time before space. Use when searching for the latest point.
        cell_size: Cell width as a multiple of the neighbourhood size. Queries overlap fewer cells
            when cells are wide, which is faster for sparse data.
    """

    reach: Neighbourhood
    summaries: Mapping[str, tuple[Callable[[str], Column], Column]]
    settled: Column
    relevant: Column = field(default_factory=lambda: F.lit(True))
    keep_apart: Sequence[str] = ()
    least: tuple[Column, str] | None = None
    time_first: bool = False
    cell_size: int = 2

    def run(
        self,
        queries: DataFrame,
        points: DataFrame,
        finalize: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Run the search and apply `finalize` to the matches.

        Each match has the query's columns and the summary columns of one box or point.

        Both inputs need a unique `id` and the coordinates `x`, `y` and `z`. Points also need the
        time `t` in microseconds, and queries `t_from` and `t_to`. A query matches each point at
        most once. Queries are assumed to be no denser than the points, e.g. a subset of them.

        If any cell is dense, only the final result stays materialized and the temporary tables
        for each level are dropped.
        """
        frontier = self._with_cells_in_reach(queries)
        points = points.select(
            "id",
            *_DIMENSIONS,
            *(value.alias(name) for name, (_, value) in self.summaries.items()),
            F.xxhash64(
                *(self._cell_index(F.col(dim), dim) for dim in _DIMENSIONS)
            ).alias("box"),
        )
        with closing(TemporaryTables(points.sparkSession)) as temp_tables:
            cell_counts = points.groupBy("box").count()
            dense_cells = temp_tables.settle(
                cell_counts.filter(F.col("count") > SMALL_CELL)
            )
            if dense_cells.isEmpty():
                pairs = frontier.join(self._contents(points).hint(_PAIRING), "box")
                return finalize(self._compared(pairs))

            cell_load = frontier.select("box", F.lit(0).alias("points")).union(
                dense_cells
            )
            salts = temp_tables.settle(_salts(cell_load))
            sparse_points, dense_points = (
                salted_join(points, dense_cells, "box", how, spread="id", salts=salts)
                for how in ("left_anti", "left_semi")
            )
            box_keys = {
                "parent": F.col("box"),
                "box": F.xxhash64("box", *self.keep_apart),
            }
            boxed_points = temp_tables.settle(dense_points.withColumns(box_keys))
            root_frontier = frontier.withColumnRenamed("box", "parent")
            levels = self._descend(root_frontier, boxed_points, salts, temp_tables)
            matches = reduce(
                DataFrame.union, levels, self._open(frontier, sparse_points, salts)
            )
            return held(finalize(matches))

    def _descend(
        self,
        frontier: DataFrame,
        points: DataFrame,
        salts: DataFrame,
        temp_tables: TemporaryTables,
    ) -> Iterator[DataFrame]:
        """Traverse the boxes under each query's `parent` level by level, yielding the matches.

        Salt counts are computed once per level from its queries and reused for all its joins.
        """
        query_cols = frontier.drop("parent").columns
        parent_key = F.xxhash64("box", "split.by").alias("parent")
        group_keys = self.least[:1] if self.least else ()
        while True:
            candidates = temp_tables.settle(
                self._meet(frontier, self._boxes(points), salts)
            )
            settled = candidates.filter("settled").select(*query_cols, *self.summaries)
            yield settled
            pending = candidates.filter("NOT settled")
            salts = temp_tables.settle(_salts(pending, parent_key, *group_keys))
            join = partial(salted_join, spread="id", salts=salts)
            if self.least:
                pending = temp_tables.settle(
                    self._still_promising(pending, settled, join)
                )
            leaf_queries = pending.filter(F.isnull("split")).select(*query_cols, "box")
            leaf_points = join(
                points, leaf_queries.select("box").distinct(), "box", "left_semi"
            )
            yield self._open(leaf_queries, leaf_points, salts)

            to_split = pending.filter(F.isnotnull("split"))
            if to_split.isEmpty():
                return
            frontier = to_split.select(*query_cols, parent_key)
            splits = to_split.select("box", "split", parent_key).distinct()
            points = temp_tables.settle(
                _split(join(points.drop("parent"), splits, "box"))
            )

    def _cell_index(self, coordinate: Column, dim: str) -> Column:
        extent = to_micros(self.reach.span) if dim == "t" else 2 * self.reach.radius_km
        return F.floor(coordinate / (extent * self.cell_size))

    def _with_cells_in_reach(self, queries: DataFrame) -> DataFrame:
        radius = self.reach.radius_km
        extents = {axis: (F.col(axis) - radius, F.col(axis) + radius) for axis in AXES}
        extents["t"] = (F.col("t_from"), F.col("t_to"))
        exploded = queries
        for dim, bounds in extents.items():
            indexes = F.sequence(*(self._cell_index(bound, dim) for bound in bounds))
            exploded = exploded.withColumn(f"cell_{dim}", F.explode(indexes))
        cell_key = F.xxhash64(*(f"cell_{dim}" for dim in _DIMENSIONS))
        return exploded.select(*queries.columns, cell_key.alias("box"))

    def _boxes(self, points: DataFrame) -> DataFrame:
        return points.groupBy("parent", "box").agg(
            F.count("*").alias("points"),
            *(F.min(dim).alias(f"low_{dim}") for dim in _DIMENSIONS),
            *(F.max(dim).alias(f"high_{dim}") for dim in _DIMENSIONS),
            *(
                aggregate(name).alias(name)
                for name, (aggregate, _) in self.summaries.items()
            ),
        )

    def _meet(
        self, frontier: DataFrame, boxes: DataFrame, salts: DataFrame
    ) -> DataFrame:
        """Join queries to relevant intersecting boxes, adding a `split` spec for dense boxes."""
        has_duration = F.col("low_t") < F.col("high_t")
        split_by = (
            F.when(has_duration & F.lit(self.time_first), "time")
            .when(~self.reach.covers_box_in_space(), "space")
            .when(has_duration, "time")
            .otherwise("id")
        )
        bounds = (f"{bound}_{dim}" for bound in ("low", "high") for dim in _DIMENSIONS)
        query_cols = frontier.drop("parent").columns
        split_spec = F.when(
            F.col("points") > SMALL_BOX, F.struct(split_by.alias("by"), *bounds)
        )
        return (
            salted_join(
                frontier, boxes, "parent", spread="id", salts=salts, strategy=_PAIRING
            )
            .filter(self.relevant & self.reach.touches_box())
            .withColumns({"settled": self.settled, "split": split_spec})
            .select(*query_cols, *self.summaries, "box", "points", "settled", "split")
        )

    def _still_promising(
        self, pending: DataFrame, settled: DataFrame, join: Callable[..., DataFrame]
    ) -> DataFrame:
        group_key, summary_col = self.least
        minimums = settled.groupBy(group_key.alias("goal")).agg(
            F.min(summary_col).alias("best")
        )
        joined = join(pending.withColumn("goal", group_key), minimums, "goal", "left")
        candidates = joined.filter(
            F.isnull("best") | (F.col(summary_col) < F.col("best"))
        )
        return candidates.drop("goal", "best", *self.summaries)

    def _open(
        self, queries: DataFrame, points: DataFrame, salts: DataFrame
    ) -> DataFrame:
        box_points = self._contents(points)
        pairs = salted_join(
            queries, box_points, "box", spread="id", salts=salts, strategy=_PAIRING
        )
        return self._compared(pairs)

    def _contents(self, points: DataFrame) -> DataFrame:
        return points.select(
            "box", F.struct(*_DIMENSIONS).alias("point"), *self.summaries
        )

    def _compared(self, pairs: DataFrame) -> DataFrame:
        return pairs.filter(self.relevant & self.reach.holds("point")).drop(
            "box", "point"
        )


def _salts(df: DataFrame, *other_keys: Column) -> DataFrame:
    """Compute salt counts for `box` and any other join keys.

    Each box is sized by the larger of its row count and `points`; other keys by row count alone.
    """
    sizes = [("box", F.col("points")), *((key, F.lit(0)) for key in other_keys)]
    keys = (
        F.struct(F.xxhash64(key).alias("hashed"), size.alias("size"))
        for key, size in sizes
    )
    size = F.greatest(F.count("*"), F.max("size"))
    return compute_salt_counts(df.select(F.inline(F.array(*keys))), size)


def _split(points: DataFrame) -> DataFrame:
    """Assign each point to a child box of its `parent` according to its `split` spec."""

    def bucketize(dim: str, num_buckets: int) -> Column:
        bucket = F.width_bucket(
            dim, f"split.low_{dim}", f"split.high_{dim}", num_buckets
        )
        return F.least(bucket, F.lit(num_buckets))

    split_by = F.col("split.by")
    child_key = (
        F.when(split_by == "time", bucketize("t", _PARTS_BY_TIME))
        .when(
            split_by == "space",
            F.xxhash64(*(bucketize(axis, _PARTS_BY_AXIS) for axis in AXES)),
        )
        .otherwise(F.pmod(F.xxhash64("parent", "id"), _PARTS_BY_ID))
    )
    return points.withColumn("box", F.xxhash64("parent", child_key)).drop("split")
