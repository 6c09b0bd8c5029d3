"""Test exact and approximate vector search against a brute-force reference."""

import math
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from loadstone.llm import posting_lists, queries
from loadstone.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    normalise_rows,
)
from loadstone.llm.kd_trees import KdTree, quantize, top_inner_products
from loadstone.llm.vectors import prune_duplicate_vectors
from tests.llm.support import collect_multiset, read_sample_rows, table

INVALID_VECTOR_ROWS = [
    (900, None),
    (901, [1.0, None]),
    (902, [math.nan]),
    (903, [-math.inf]),
    (None, [1.0]),
]


def vectors(spark, rows):
    return table(spark, rows, "vec_id long, embedding array<double>")


def inner_product(a, b) -> int:
    dot_product = sum(int(x) * int(y) for x, y in zip(a, b))
    return max(-(2**63) + 2, min(2**63 - 1, dot_product))


def cosine(a, b) -> float:
    return math.fsum(x * y for x, y in zip(a, b)) / math.hypot(*a) / math.hypot(*b)


def brute_force_top_k(rows, query_rows, score_fn, k: int = 5) -> dict[tuple, float]:
    scores_by_query = {}
    for query_id, query in query_rows:
        best_scores = scores_by_query.setdefault(query_id, {})
        for vec_id, vector in rows:
            if vec_id != query_id:
                best_scores[vec_id] = max(
                    score_fn(query, vector), best_scores.get(vec_id, -math.inf)
                )
    return {
        (query_id, rank, vec_id): best_scores[vec_id]
        for query_id, best_scores in scores_by_query.items()
        for rank, vec_id in enumerate(
            sorted(best_scores, key=lambda i: (-best_scores[i], i))[:k], start=1
        )
    }


def collect_scores(result_df) -> dict[tuple, float]:
    return {row[:3]: row.score for row in result_df.collect()}


def make_edge_case_rows(spread: int) -> list[tuple]:
    points = (
        np.random.default_rng(0)
        .integers(-spread, spread, (400, 6))
        .astype(float)
        .tolist()
    )
    duplicates = [(vec_id, points[0]) for vec_id in range(400, 600)]
    edge_cases = [
        (5, points[9]),
        (7, points[7]),
        (7, points[7]),
        (700, [3.0]),
        (705, [1.0, -2.0] * 5),
    ]
    return [*enumerate(points), *duplicates, *edge_cases]


def test_quantize_rounds_down_and_keeps_extreme_and_null_components(spark):
    vectors_df = vectors(spark, [(1, [0.5, -0.001, 0.0039, 1e30, math.inf, None])])
    quantized = vectors_df.select(quantize(F.col("embedding"), 256)).first()[0]
    assert quantized == [128, -1, 0, 2.56e32, math.inf, None]


def test_duplicates_outside_top_k_are_pruned_before_shuffle(spark):
    duplicates = [(vec_id, [1.0, 2.0]) for vec_id in range(100, 0, -1)]
    pruned_df = prune_duplicate_vectors(
        vectors(spark, [*duplicates, (200, [2.0, 1.0])]).repartition(3), k=2
    )
    assert sorted(row.vec_id for row in pruned_df.collect()) == [1, 2, 3, 200]
    assert (
        "row_number(), 3, Partial"
        in pruned_df._jdf.queryExecution().executedPlan().toString()
    )


def test_kd_tree_search_is_exact_across_shards(spark, as_on_a_cluster):
    rows = [
        *make_edge_case_rows(4),
        (710, []),
        (715, [0.0] * 6),
        (720, [2.0**60, 1.0]),
        (721, [1.0, 2.0**80]),
    ]
    vectors_df = vectors(spark, rows + INVALID_VECTOR_ROWS)
    result_df = top_inner_products(
        vectors_df, vectors_df.filter("vec_id % 5 = 0"), 5, shard_size=30, leaf_size=4
    )
    query_rows = [row for row in rows if row[0] % 5 == 0]
    assert collect_scores(result_df) == brute_force_top_k(
        rows, query_rows, inner_product
    )


def test_kd_tree_prunes_by_bounding_box_and_kth_score():
    rng = np.random.default_rng(0)
    points, query_vectors = (
        rng.integers(-999, 999, (size, 3)).astype(float) for size in (4096, 50)
    )
    tree = KdTree(np.arange(4096), points, 16)
    query_ids = np.full(50, -1)
    result = tree.search(query_ids, query_vectors, 5, query_ids, np.full(50, -(10**9)))
    assert (
        result["score"].to_pylist()
        == (-np.sort(-query_vectors @ points.T))[:, :5].ravel().tolist()
    )
    assert tree.leaves_opened < 0.05 * 50 * 256
    tree.leaves_opened = 0
    assert not len(
        tree.search(query_ids, query_vectors, 5, query_ids, np.full(50, 10**9))
    )
    assert tree.leaves_opened == 0


def test_exact_neighbours_match_sql(spark, corpus_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus_dir}/embeddings.parquet").create_view(
        "embeddings"
    )
    expected = Counter(connection.sql(queries.EXACT_NEIGHBOURS_SQL).fetchall())
    assert collect_multiset(queries.exact_neighbours(spark, corpus_dir)) == expected


def test_centroids_balance_skewed_data_and_graph_finds_nearest():
    rng = np.random.default_rng(0)
    points = normalise_rows(
        np.vstack([rng.normal(size=(4000, 8)), rng.normal(3, 1, (4000, 8))])
    )
    graph = CentroidGraph(fit_balanced_centroids(points, 200))
    nearest_centroid_ids = (points @ graph.centroids.T).argmax(axis=1)
    assert np.bincount(nearest_centroid_ids).max() < 2.5 * 40
    assert (graph.nearest(points, 16)[0][:, 0] == nearest_centroid_ids).mean() > 0.99


def test_exhaustive_posting_list_search_is_exact(spark, as_on_a_cluster, small_batches):
    rows = make_edge_case_rows(10**6)
    vectors_df = vectors(
        spark, [*rows, *INVALID_VECTOR_ROWS, (710, []), (715, [0.0] * 6)]
    )
    index = posting_lists.build_index(vectors_df, vectors_per_list=30)
    search_params = posting_lists.SearchParams(beam=100, ratio=math.inf)
    result_df = posting_lists.search(
        index, vectors_df.filter("vec_id % 5 = 0"), 5, search_params, tile_side=40
    )
    expected = brute_force_top_k(rows, [row for row in rows if row[0] % 5 == 0], cosine)
    assert collect_scores(result_df) == pytest.approx(expected, abs=1e-14)


def test_skewed_posting_list_is_tiled_on_both_join_sides(spark):
    points = np.random.default_rng(0).normal(size=(400, 4))
    vectors_df = vectors(spark, list(enumerate(points.tolist())))
    index = posting_lists.build_index(vectors_df, most_lists=1)
    for tiled_df in posting_lists.tiles(
        index, vectors_df, 5, posting_lists.SearchParams(1, 1), tile_side=40
    ):
        tile_sizes = [
            row["count"]
            for row in tiled_df.groupBy(*posting_lists.TILE_KEY).count().collect()
        ]
        assert len(tile_sizes) == 10 * 10 and max(tile_sizes) < 80


def test_tuned_search_probes_few_lists_and_meets_recall_target(spark):
    points = np.random.default_rng(0).normal(size=(8000, 8))
    vectors_df = vectors(spark, list(enumerate(points.tolist())))
    index = posting_lists.build_index(vectors_df)
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    assert (
        index.vectors.count() == 8000
        and index.vectors.filter("size(lists) > 1").count() > 400
    )
    search_params = posting_lists.tune_search_params(index, queries_df, 5)
    assert (
        search_params.beam < len(index.graph.centroids) / 4
        and search_params.ratio < math.inf
    )
    result_df = posting_lists.search(index, queries_df, 5, search_params)
    true_neighbours = np.argsort(
        -normalise_rows(points[::10]) @ normalise_rows(points).T
    )[:, 1:6]
    recall = np.mean(
        [
            row.vec_id in true_neighbours[row.query_id // 10]
            for row in result_df.collect()
        ]
    )
    assert posting_lists.measure_recall(
        index, queries_df, result_df, 5
    ) == pytest.approx(recall)
    assert recall >= 0.93


def test_approximate_neighbours_recall_and_scores_on_sample_corpus(spark, corpus_dir):
    rows = read_sample_rows(corpus_dir, "embeddings", "vec_id", "embedding")
    expected = brute_force_top_k(
        rows, [row for row in rows if row[0] % 50 == 0], cosine
    )
    actual = collect_scores(queries.approximate_neighbours(spark, corpus_dir))
    embeddings_by_id = dict(rows)
    assert {key[:2] for key in actual} == {key[:2] for key in expected}
    assert len(
        {key[::2] for key in actual} & {key[::2] for key in expected}
    ) >= 0.9 * len(expected)
    for (query_id, _, vec_id), score in actual.items():
        assert score == pytest.approx(
            cosine(embeddings_by_id[query_id], embeddings_by_id[vec_id]), abs=1e-14
        )


@pytest.mark.parametrize("size", [0, 1, 4])
def test_returns_all_candidates_when_fewer_than_k(spark, size):
    rows = make_edge_case_rows(1000)[:size]
    vectors_df = vectors(spark, rows + INVALID_VECTOR_ROWS)
    assert collect_scores(
        top_inner_products(vectors_df, vectors_df, 5)
    ) == brute_force_top_k(rows, rows, inner_product)
    index = posting_lists.build_index(vectors_df, vectors_per_list=1)
    for search_params in (
        posting_lists.tune_search_params(index, vectors_df, 5),
        posting_lists.SearchParams(beam=1, ratio=1),
    ):
        result_df = posting_lists.search(index, vectors_df, 5, search_params)
        assert collect_scores(result_df) == pytest.approx(
            brute_force_top_k(rows, rows, cosine)
        )
