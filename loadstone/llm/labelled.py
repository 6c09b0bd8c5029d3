"""Labelled training data for the text classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.llm.batches import limit_arrow_batch_size, text_bytes
from loadstone.sources.filesystem import held

# Default maximum number of labelled rows used to fit a classifier.
MAX_EXAMPLES = 20_000


def is_held_out(num_folds: int = 5) -> Column:
    """Return whether a row is in the evaluation fold, by CRC32 of `doc_id`. False for null ids."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == 0, F.lit(False)
    )


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return `draw`, `label` and `text` for at most `max_examples` labelled documents.

    Selects the documents with the smallest id hash (`draw`), so the sample does not depend on
    partitioning. Labels other than 0 and 1, and ids with conflicting labels, are dropped. If an id
    has several texts, the lexicographically greatest is used.
    """
    limit_arrow_batch_size(documents.sparkSession)
    sampled_labels = held(
        labels.filter(F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label_col).alias("label"), F.max(label_col).alias("highest"))
        .filter("label = highest")
        .join(documents.select("doc_id").distinct(), "doc_id")
        .select(
            "doc_id", F.col("label").cast("int"), F.xxhash64("doc_id").alias("draw")
        )
        .orderBy("draw")
        .limit(max_examples)
    )
    return held(
        documents.select("doc_id", text_bytes().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("draw", "label")
        .agg(F.max("text").alias("text"))
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
