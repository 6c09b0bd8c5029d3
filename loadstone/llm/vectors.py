"""Shared vector search helpers: input filtering, matrix conversion and top-k ranking."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadstone.llm.batches import limit_arrow_batch_size, run_start_mask


def filter_finite_vectors(df: DataFrame) -> DataFrame:
    """Return the distinct (`vec_id`, `embedding`) rows with no null or non-finite values."""
    limit_arrow_batch_size(df.sparkSession)
    # Spark orders NaN above infinity, so this also rejects NaN.
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    vectors = df.select(F.col("vec_id").cast("long"), "embedding")
    return vectors.filter(F.isnotnull("vec_id") & is_finite).distinct()


def prune_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the `k` + 1 smallest ids per embedding in the output of `filter_finite_vectors`.

    Duplicates score equally, ties go to the smaller id, and a query excludes only its own id, so
    dropping the remaining duplicates cannot change any top-k result. Spark also applies the limit
    before the shuffle, so a heavily duplicated vector does not cause skew.
    """
    # Put the hash first so that the sort rarely has to compare whole vectors.
    embedding_window = Window.partitionBy(F.xxhash64("embedding"), "embedding")
    row_number = F.row_number().over(embedding_window.orderBy("vec_id"))
    return (
        vectors.withColumn("copy", row_number)
        .filter(F.col("copy") <= k + 1)
        .drop("copy")
    )


def as_matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Convert vectors to the rows of a float64 matrix, zero-padded or truncated to `width`.

    `width` defaults to the length of the longest vector.
    """
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=width or 1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :width]


def top_k_indices(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's top `k` distinct ids, ordered by query and then rank."""
    id_order = np.lexsort((-scores, vec_ids, query_ids))
    deduplicated = id_order[run_start_mask(query_ids[id_order], vec_ids[id_order])]
    ranked = deduplicated[np.lexsort((-scores[deduplicated], query_ids[deduplicated]))]
    return ranked[offsets_within_runs(query_ids[ranked]) < k]


def offsets_within_runs(sorted_values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based offset within its run of equal values in a sorted array."""
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)


def rank_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return the top `k` distinct matches per `query_id`, by descending score and then `vec_id`."""
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        matches.groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )
