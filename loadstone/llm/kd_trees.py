"""Exact top-k inner product search over integer vectors, with one KD-tree per shard.

Each tree splits its points at the median of their widest axis and stores a tight bounding box for
every node. A box's highest-scoring corner is an upper bound for the points inside it, so a query
visits nodes in descending order of that bound and stops when it falls below the current kth score.

Shards are searched in batches of increasing size, and each query carries its kth score from earlier
batches. Later trees can therefore prune from the root and return only matches that improve the
result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.llm.vectors import (
    as_matrix,
    top_k_indices,
    prune_duplicate_vectors,
    filter_finite_vectors,
    offsets_within_runs,
    rank_matches,
)
from loadstone.session import create_literal_df, get_shuffle_partitions
from loadstone.sources.filesystem import held

# Every query is sent to every shard, so shards are as large as a task's memory allows.
SHARD_SIZE = 65_536
LEAF_SIZE = 128

_COMPONENTS_PER_SHARD = 2**22
_MIN_LEAVES = 16
_QUERIES_PER_BLOCK = 2048
_BATCH_GROWTH_FACTOR = 16
_MATCH_SCHEMA = "query_id long, vec_id long, score long"
_INT64_MAX = np.iinfo(np.int64).max
# Sentinel below every real score, since scores are clipped to just inside the range of a long.
_NO_SCORE = -_INT64_MAX


def quantize(embedding: Column, scale: float) -> Column:
    """Map each component x to floor(scale * x), as a double. Null, NaN and infinity propagate."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(
            F.abs(scaled) < 2**53, F.floor(scaled).cast("double")
        ).otherwise(scaled)

    return F.transform(embedding, quantize_component)


def top_inner_products(
    candidates: DataFrame,
    queries: DataFrame,
    k: int,
    shard_size: int = SHARD_SIZE,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` of each query's top `k`, excluding itself.

    Both inputs have `vec_id` and an integer-valued `embedding`; other columns are ignored. Ties go
    to the smaller id, and a query with fewer than `k` candidates gets them all. Rows with a null
    id, a null vector or a null or non-finite component are dropped. Shorter vectors are
    zero-padded. Duplicate ids count once, with their highest score. Scores saturate at 64 bits.
    """
    spark = candidates.sparkSession
    points = held(prune_duplicate_vectors(filter_finite_vectors(candidates), k))
    valid_queries = held(filter_finite_vectors(queries))
    num_points, num_components = points.agg(
        F.count("*"), F.zeroifnull(F.sum(F.size("embedding")))
    ).first()
    num_shards = max(
        -(-num_points // shard_size),
        num_components // _COMPONENTS_PER_SHARD,
        min(get_shuffle_partitions(spark), num_points // (_MIN_LEAVES * leaf_size)),
    )
    num_blocks = -(-valid_queries.count() // _QUERIES_PER_BLOCK)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = shard = None
        for batch in batches:
            for row in range(len(batch)):
                if batch["shard"][row] != shard:
                    shard = batch["shard"][row]
                    ids, vectors = batch["points"][row].values.flatten()
                    tree = KdTree(ids.to_numpy(), as_matrix(vectors), leaf_size)
                ids, vectors, *kth_columns = batch["queries"][row].values.flatten()
                query_matrix = as_matrix(vectors, tree.width)
                yield tree.search(
                    ids.to_numpy(),
                    query_matrix,
                    k,
                    *(column.to_numpy() for column in kth_columns),
                )

    def bucket_by_hash(
        df: DataFrame, bucket_col: str, num_buckets: int, rows_col: str
    ) -> DataFrame:
        bucket = F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(num_buckets)).alias(
            bucket_col
        )
        return df.groupBy(bucket).agg(
            F.collect_list(F.struct(*df.columns)).alias(rows_col)
        )

    top_matches = rank_matches(create_literal_df(spark, [], _MATCH_SCHEMA), k)
    if not (num_shards and num_blocks):
        return top_matches
    shards = held(bucket_by_hash(points, "shard", num_shards, "points"))
    first_shard = 0
    while first_shard < num_shards:
        last_shard = min(num_shards, max(1, first_shard * _BATCH_GROWTH_FACTOR)) - 1
        kth_matches = (
            top_matches.filter(F.col("rank") == k)
            .drop("rank")
            .toDF("vec_id", "kth_id", "kth_score")
        )
        queries_with_bounds = valid_queries.join(
            kth_matches, "vec_id", "left"
        ).withColumns(
            {
                "kth_id": F.coalesce("kth_id", F.lit(_INT64_MAX)),
                "kth_score": F.coalesce("kth_score", F.lit(_NO_SCORE)),
            }
        )
        query_blocks = bucket_by_hash(
            queries_with_bounds, "block", num_blocks, "queries"
        ).withColumn(
            "shard", F.explode(F.expr(f"sequence({first_shard}L, {last_shard}L)"))
        )
        # Replicate shards across salt values (`lane`) so that a small batch still uses every task.
        num_salts = min(
            num_blocks,
            -(-get_shuffle_partitions(spark) // (last_shard - first_shard + 1)),
        )
        shard_batch = shards.filter(
            F.col("shard").between(first_shard, last_shard)
        ).withColumn("lane", F.explode(F.expr(f"sequence(0L, {num_salts - 1}L)")))
        new_matches = (
            query_blocks.withColumn("lane", F.col("block") % num_salts)
            .repartition(get_shuffle_partitions(spark), "shard", "lane")
            .join(shard_batch.hint("merge"), ["shard", "lane"])
            .mapInArrow(search_partition, _MATCH_SCHEMA)
        )
        top_matches = held(
            rank_matches(new_matches.unionByName(top_matches.drop("rank")), k)
        )
        first_shard = last_shard + 1
    return top_matches


class KdTree:
    """A complete binary tree in heap order: the root is 1, and n has children 2n and 2n + 1."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_size: int) -> None:
        self.width = points.shape[1]
        self.leaves_opened = 0
        self._first_leaf = 1 << ((len(ids) - 1) // max(2, leaf_size)).bit_length()
        self._lows, self._highs = np.zeros((2, 2 * self._first_leaf, self.width))
        node_rows = {1: np.arange(len(ids))}
        for node in range(1, 2 * self._first_leaf):
            node_points = points[node_rows[node]]
            self._lows[node], self._highs[node] = node_points.min(
                axis=0
            ), node_points.max(axis=0)
            if node < self._first_leaf:
                split_axis = np.argmax(self._highs[node] - self._lows[node])
                mid = len(node_points) // 2
                partitioned = node_rows.pop(node)[
                    np.argpartition(node_points[:, split_axis], mid)
                ]
                node_rows[2 * node], node_rows[2 * node + 1] = (
                    partitioned[:mid],
                    partitioned[mid:],
                )
        self._leaves = {
            node: (ids[rows], points[rows].T) for node, rows in node_rows.items()
        }
        self._largest = np.abs(points).max()

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        kth_ids: np.ndarray,
        kth_scores: np.ndarray,
    ) -> pa.RecordBatch:
        """Find up to `k` matches per query that outrank its kth match from earlier shards.

        Each query has its own priority queue of nodes. Every iteration pops the node with the
        highest bound for all active queries at once.
        """
        top_k = _TopK(query_ids, kth_ids, kth_scores, k)
        # Doubles represent integers exactly below 2^53. Beyond that, fall back to Python integers.
        fits_in_double = np.abs(queries).max() * self._largest * self.width < 2**53
        to_exact = np.asarray if fits_in_double else np.frompyfunc(int, 1, 1)
        queries = to_exact(queries)
        lows = to_exact(self._lows)
        highs = to_exact(self._highs)
        queue = np.full((len(queries), 2 * self._first_leaf), _NO_SCORE - 1)
        queue[:, 1] = _INT64_MAX
        active = np.arange(len(queries))
        while len(active):
            nodes = queue[active].argmax(axis=1)
            can_improve = queue[active, nodes] >= top_k.scores[active, -1]
            active = active[can_improve]
            nodes = nodes[can_improve]
            queue[active, nodes] = _NO_SCORE - 1
            is_leaf = nodes >= self._first_leaf
            non_leaf_rows = active[~is_leaf]
            vectors = queries[non_leaf_rows]
            for children in (2 * nodes[~is_leaf], 2 * nodes[~is_leaf] + 1):
                corners = np.where(vectors > 0, highs[children], lows[children])
                queue[non_leaf_rows, children] = _as_scores(
                    np.einsum("qd,qd->q", vectors, corners)
                )
            leaf_results = []
            for leaf in np.unique(nodes[is_leaf]):
                query_rows = active[nodes == leaf]
                ids, points = self._leaves[leaf]
                leaf_results.append(
                    (
                        query_rows,
                        ids,
                        _as_scores(queries[query_rows] @ to_exact(points)),
                    )
                )
            top_k.admit(leaf_results)
            self.leaves_opened += int(is_leaf.sum())
        return top_k.improvements()


class _TopK:
    """Each query's current top `k`. Unfilled slots hold its kth match from earlier shards."""

    def __init__(
        self, query_ids: np.ndarray, kth_ids: np.ndarray, kth_scores: np.ndarray, k: int
    ) -> None:
        self._query_ids, self._k = query_ids, k
        self._is_won = np.zeros((len(query_ids), k), bool)
        self._ids = np.repeat(kth_ids[:, None], k, axis=1)
        self.scores = np.repeat(kth_scores[:, None], k, axis=1)

    def admit(
        self, leaf_results: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    ) -> None:
        """Merge each leaf's (query rows, candidate ids, score matrix) into the current top `k`."""
        candidates = [np.empty((3, 0), np.int64)]
        for query_rows, ids, scores in leaf_results:
            kth_ids = self._ids[query_rows, -1:]
            kth_scores = self.scores[query_rows, -1:]
            outranks_kth = scores > kth_scores - (ids < kth_ids)
            rows, columns = np.nonzero(
                outranks_kth & (ids != self._query_ids[query_rows, None])
            )
            candidates.append([query_rows[rows], ids[columns], scores[rows, columns]])
        candidates = np.hstack(candidates)
        affected_rows = np.unique(candidates[0])
        rows, slots = np.nonzero(self._is_won[affected_rows])
        filled_slots = affected_rows[rows], slots
        query_rows, ids, scores = np.hstack(
            [
                candidates,
                [filled_slots[0], self._ids[filled_slots], self.scores[filled_slots]],
            ]
        )
        top_indices = top_k_indices(query_rows, ids, scores, self._k)
        target_slots = query_rows[top_indices], offsets_within_runs(
            query_rows[top_indices]
        )
        (
            self._is_won[target_slots],
            self._ids[target_slots],
            self.scores[target_slots],
        ) = (True, ids[top_indices], scores[top_indices])

    def improvements(self) -> pa.RecordBatch:
        filled_slots = np.nonzero(self._is_won)
        columns = [
            self._query_ids[filled_slots[0]],
            self._ids[filled_slots],
            self.scores[filled_slots],
        ]
        return pa.record_batch(columns, ["query_id", "vec_id", "score"])


def _as_scores(products: np.ndarray) -> np.ndarray:
    if products.dtype == object:
        products = products.clip(_NO_SCORE + 1, _INT64_MAX)
    return products.astype(np.int64)
