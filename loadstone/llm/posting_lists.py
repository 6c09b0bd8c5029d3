"""Approximate nearest neighbour search by cosine similarity, with balanced posting lists.

The design follows Chen et al., "SPANN", 2021. Only the centroids are kept in memory, indexed by a
graph; the posting lists are stored in a table. Vectors near a cluster boundary are replicated to
several lists. A query probes the lists whose centroids are within a given ratio of the distance to
its nearest centroid.

Comparisons are split into tiles, each pairing a bounded subset of a list's vectors (`part`) with a
bounded subset of its queries (`lane`). This avoids task skew from long or frequently probed lists.

The required search width depends on the data, so `tune_search_params` runs a brute-force search
over all rows for a bounded sample of queries and picks the narrowest search that meets the target
recall.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstone.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    deterministic_row_sums,
    normalise_rows,
)
from loadstone.llm.vectors import (
    as_matrix,
    top_k_indices,
    prune_duplicate_vectors,
    filter_finite_vectors,
    rank_matches,
)
from loadstone.session import create_literal_df, get_shuffle_partitions
from loadstone.sources.filesystem import TemporaryTables, held

TILE_KEY = ("list", "part", "lane")
TILE_SIDE = 8192

_SAMPLES_PER_LIST = 16
_POSTING_BEAM_WIDTH = 16
# A vector is also assigned to centroids within this multiple of its minimum squared distance.
_BOUNDARY_RATIO = 1.2
# Added to squared distances to keep their ratio well defined when a vector equals a centroid.
_DISTANCE_EPSILON = 1e-3
_COSINE_BATCH_SIZE = 2**20
_EXACT_COSINE_BATCH_SIZE = 2**14
_ROUNDING_TOLERANCE = 1e-12
_MATCH_SCHEMA = "query_id long, vec_id long, score double"
_MATCH_ARROW_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class Index:
    """The centroid `graph` and the indexed `vectors`, each stored once with its posting `lists`."""

    graph: CentroidGraph
    vectors: DataFrame


@dataclass(frozen=True)
class SearchParams:
    """A query finds `beam` centroids and probes those within `ratio` times the minimum distance."""

    beam: int
    ratio: float


def build_index(
    df: DataFrame,
    *,
    vectors_per_list: int = 64,
    most_lists: int = 8192,
    max_replicas: int = 8,
) -> Index:
    """Index every valid `vec_id` and `embedding`. Other columns are ignored.

    The centroids are fitted on a sample of 16 vectors per list, so at most 16 * `most_lists`. Rows
    with a null id, a null or zero vector, or a null or non-finite component are dropped. Shorter
    vectors are zero-padded.
    """
    spark = df.sparkSession
    with closing(TemporaryTables(spark)) as temp_tables:
        vectors = temp_tables.settle(_nonzero_vectors(df))
        num_lists = min(most_lists, vectors.count() // vectors_per_list + 1)
        sample = _sample_by_hash(vectors, num_lists * _SAMPLES_PER_LIST)["embedding"]
        points = normalise_rows(as_matrix(sample)) if len(sample) else np.ones((1, 1))
        graph = CentroidGraph(fit_balanced_centroids(points, num_lists))

        @F.arrow_udf("array<int>")
        def assign_lists(embeddings: pa.Array) -> pa.Array:
            nodes, distances = _nearest_centroids(
                graph, embeddings, _POSTING_BEAM_WIDTH
            )
            return _to_list_array(
                nodes, _select_replicas(graph.centroids, nodes, distances, max_replicas)
            )

        repartitioned = vectors.repartition(
            get_shuffle_partitions(spark), "vec_id", "embedding"
        )
        return Index(
            graph, held(repartitioned.withColumn("lists", assign_lists("embedding")))
        )


def tune_search_params(
    index: Index,
    queries: DataFrame,
    k: int,
    target_recall: float = 0.97,
    sample_size: int = 256,
) -> SearchParams:
    """Find a small beam width and ratio that achieve `target_recall` at `k` on sampled queries."""
    sample = _sample_by_hash(_nonzero_vectors(queries), sample_size)
    ground_truth = rank_matches(_brute_force_search(index.vectors, sample, k), k)
    neighbour_lists = (
        index.vectors.join(F.broadcast(ground_truth), "vec_id")
        .withColumn("list", F.explode("lists"))
        .groupBy("query_id", "vec_id")
        .agg(F.collect_set("list"))
        .collect()
    )
    num_lists = len(index.graph.centroids)
    row_by_query_id = {
        query_id: row for row, query_id in enumerate(sample["vec_id"].to_pylist())
    }
    beam_width = _POSTING_BEAM_WIDTH
    while neighbour_lists:
        nodes, distances = _nearest_centroids(
            index.graph, sample["embedding"], beam_width
        )
        ratios = np.full((len(sample), num_lists), np.inf)
        np.put_along_axis(ratios, nodes, _distance_ratios(distances), 1)
        required_ratios = np.sort(
            [
                ratios[row_by_query_id[query_id], list_ids].min()
                for query_id, _, list_ids in neighbour_lists
            ]
        )
        # Allow the beam width to cause half of the permitted misses, and the ratio the other half.
        if np.isfinite(required_ratios).mean() >= (1 + target_recall) / 2:
            return SearchParams(
                beam_width,
                float(
                    required_ratios[
                        int(np.ceil(target_recall * len(required_ratios))) - 1
                    ]
                ),
            )
        beam_width += beam_width // 2
    return SearchParams(num_lists, np.inf)


def search(
    index: Index,
    queries: DataFrame,
    k: int,
    params: SearchParams,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` of the `k` nearest neighbours found.

    Self-matches are excluded. The score is the exact cosine similarity in double precision, and
    ties go to the smaller id. A query returns fewer than `k` rows only if there are no more
    candidates. Queries that would be invalid for indexing return no rows. Duplicate ids count once,
    with their highest score.
    """

    def search_tile(tile_queries: pa.Table, tile_postings: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _iter_top_k_matches(tile_queries, tile_postings, k), _MATCH_ARROW_SCHEMA
        )

    # Set the partition count explicitly, since scoring costs far more than the data size suggests.
    probes, postings = (
        df.repartition(get_shuffle_partitions(queries.sparkSession), *TILE_KEY).groupBy(
            *TILE_KEY
        )
        for df in tiles(index, queries, k, params, tile_side)
    )
    return rank_matches(
        probes.cogroup(postings).applyInArrow(search_tile, _MATCH_SCHEMA), k
    )


def tiles(
    index: Index, queries: DataFrame, k: int, params: SearchParams, tile_side: int
) -> tuple[DataFrame, DataFrame]:
    """Return the probes and postings to compare, each with `TILE_KEY`, `vec_id` and `embedding`.

    A list's vectors are hash-bucketed by `part` and its queries by `lane`, with at most about
    `tile_side` rows per bucket. Every part is paired with every lane. Unprobed lists have no tiles.
    """
    candidates = held(prune_duplicate_vectors(index.vectors, k))
    count_exprs = F.count("*"), F.count_distinct("vec_id")
    list_sizes = _explode_lists(candidates).groupBy("list").agg(*count_exprs).collect()
    has_enough_ids = np.zeros(len(index.graph.centroids), bool)
    has_enough_ids[[list_id for list_id, _, num_ids in list_sizes if num_ids > k]] = (
        True
    )
    probes = held(
        _with_probe_lists(
            _nonzero_vectors(queries), index.graph, params, has_enough_ids
        )
    )
    probe_counts = dict(_explode_lists(probes).groupBy("list").count().collect())
    bucket_counts = [
        (list_id, -(-size // tile_side), -(-probe_counts[list_id] // tile_side))
        for list_id, size, _ in list_sizes
        if list_id in probe_counts
    ]
    tile_grid = F.broadcast(
        create_literal_df(
            queries.sparkSession, bucket_counts, "list int, parts int, lanes int"
        )
    )

    def assign_tiles(df: DataFrame, bucket_col: str, replica_col: str) -> DataFrame:
        return (
            _explode_lists(df)
            .join(tile_grid, "list")
            .withColumn(
                bucket_col,
                F.pmod(F.xxhash64("vec_id", "embedding"), f"{bucket_col}s").cast("int"),
            )
            .withColumn(
                replica_col,
                F.explode(F.sequence(F.lit(0), F.col(f"{replica_col}s") - 1)),
            )
            .select(*TILE_KEY, "vec_id", "embedding")
        )

    return assign_tiles(probes, "lane", "part"), assign_tiles(
        candidates, "part", "lane"
    )


def measure_recall(
    index: Index,
    queries: DataFrame,
    matches: DataFrame,
    k: int,
    sample_size: int = 2048,
) -> float:
    """Return the recall at `k` of `matches` against a brute-force search on sampled queries."""
    sample = _sample_by_hash(_nonzero_vectors(queries), sample_size, seed=1)
    ground_truth = held(rank_matches(_brute_force_search(index.vectors, sample, k), k))
    num_missed = ground_truth.join(matches, ["query_id", "vec_id"], "left_anti").count()
    return 1 - num_missed / max(1, ground_truth.count())


def _nonzero_vectors(df: DataFrame) -> DataFrame:
    return filter_finite_vectors(df).filter(F.exists("embedding", lambda x: x != 0))


def _sample_by_hash(vectors: DataFrame, sample_size: int, seed: int = 0) -> pa.Table:
    """Return the `sample_size` vectors with the smallest hashes."""
    row_hash = F.xxhash64(F.lit(seed), "vec_id", "embedding")
    return (
        vectors.select("vec_id", "embedding")
        .orderBy(row_hash)
        .limit(sample_size)
        .toArrow()
    )


def _nearest_centroids(
    graph: CentroidGraph, embeddings: pa.Array, beam_width: int
) -> tuple[np.ndarray, np.ndarray]:
    return graph.nearest(
        normalise_rows(as_matrix(embeddings, graph.centroids.shape[1])), beam_width
    )


def _distance_ratios(distances: np.ndarray) -> np.ndarray:
    return (distances + _DISTANCE_EPSILON) / (distances[:, :1] + _DISTANCE_EPSILON)


def _select_replicas(
    centroids: np.ndarray, nodes: np.ndarray, distances: np.ndarray, max_replicas: int
) -> np.ndarray:
    """Return a mask of the nearest centroids whose posting lists each vector is assigned to.

    A centroid is skipped if it is closer to an already selected centroid than to the vector,
    because queries that probe one of the two lists usually probe the other too.
    """
    selected = _distance_ratios(distances) <= _BOUNDARY_RATIO
    for rank in range(1, nodes.shape[1]):
        rows = np.flatnonzero(selected[:, rank])
        previous = centroids[nodes[rows, :rank]]
        current = centroids[nodes[rows, rank]]
        centroid_distances = 2 - 2 * np.einsum("pnd,pd->pn", previous, current)
        is_redundant = (
            selected[rows, :rank] & (centroid_distances < distances[rows, rank, None])
        ).any(axis=1)
        selected[rows, rank] = ~is_redundant & (
            selected[rows, :rank].sum(axis=1) < max_replicas
        )
    return selected


def _with_probe_lists(
    queries: DataFrame,
    graph: CentroidGraph,
    params: SearchParams,
    has_enough_ids: np.ndarray,
) -> DataFrame:
    """Add a `lists` column with the posting lists that each query probes.

    Regardless of the ratio, a query probes up to and including the first list with enough distinct
    ids to fill its result. If the beam contains no such list, it falls back to all lists.
    """

    @F.arrow_udf("array<int>")
    def select_probe_lists(embeddings: pa.Array) -> pa.Array:
        nodes, distances = _nearest_centroids(graph, embeddings, params.beam)
        can_fill_result = has_enough_ids[nodes]
        is_required = np.cumsum(can_fill_result, axis=1) == can_fill_result
        lists = _to_list_array(
            nodes, is_required | (_distance_ratios(distances) <= params.ratio)
        )
        return pc.if_else(can_fill_result.any(axis=1), lists, None)

    all_lists = F.sequence(F.lit(0), F.lit(len(has_enough_ids) - 1))
    return queries.withColumn(
        "lists", F.coalesce(select_probe_lists("embedding"), all_lists)
    )


def _to_list_array(nodes: np.ndarray, mask: np.ndarray) -> pa.Array:
    offsets = np.append(0, np.cumsum(mask.sum(axis=1)))
    return pa.ListArray.from_arrays(offsets, nodes[mask].astype(np.int32))


def _explode_lists(vectors: DataFrame) -> DataFrame:
    return vectors.select(F.explode("lists").alias("list"), "vec_id", "embedding")


def _brute_force_search(vectors: DataFrame, sample: pa.Table, k: int) -> DataFrame:
    """Compare a bounded sample of queries with all rows, one Arrow batch at a time."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _iter_top_k_matches(sample, pa.table(batch), k)

    return vectors.select("vec_id", "embedding").mapInArrow(
        search_partition, _MATCH_SCHEMA
    )


def _iter_top_k_matches(
    queries: pa.Table, candidates: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top `k` candidates and cosine similarities, one query block at a time."""
    tables = queries, candidates
    if not all(map(len, tables)):
        return
    query_ids, ids = (table["vec_id"].to_numpy() for table in tables)
    dim = max(
        pc.max(pc.list_value_length(table["embedding"])).as_py() for table in tables
    )
    query_matrix, candidate_matrix = (
        normalise_rows(as_matrix(table["embedding"], dim)) for table in tables
    )
    # Matmul rounding depends on position, so use it only to shortlist, allowing for duplicate ids.
    shortlist_size = min(len(ids), k + len(ids) - len(np.unique(ids)))
    for block in _slices(len(query_matrix), -(-_COSINE_BATCH_SIZE // len(ids))):
        is_not_self = query_ids[block, None] != ids
        approx_scores = np.where(
            is_not_self, query_matrix[block] @ candidate_matrix.T, -np.inf
        )
        thresholds = (
            np.partition(approx_scores, -shortlist_size, axis=1)[
                :, -shortlist_size, None
            ]
            - _ROUNDING_TOLERANCE
        )
        rows, columns = np.nonzero(is_not_self & (approx_scores >= thresholds))
        rows += block.start
        cosines = np.zeros(len(rows))
        for chunk in _slices(len(rows), _EXACT_COSINE_BATCH_SIZE):
            cosines[chunk] = deterministic_row_sums(
                query_matrix[rows[chunk]] * candidate_matrix[columns[chunk]]
            )
        top_indices = top_k_indices(rows, ids[columns], cosines, k)
        matches = [
            query_ids[rows[top_indices]],
            ids[columns[top_indices]],
            cosines[top_indices],
        ]
        yield pa.record_batch(matches, schema=_MATCH_ARROW_SCHEMA)


def _slices(length: int, step: int) -> Iterator[slice]:
    return (slice(start, start + step) for start in range(0, length, step))
