"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the table directory from which the
classifiers read their training labels. All stages but the last preserve the `documents` schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstone.llm import queries
from loadstone.llm.packing import assemble_sequences, assign_pieces_to_sequences
from loadstone.llm.quality import drop_low_quality, fit_quality
from loadstone.llm.repeats import drop_duplicate_spans
from loadstone.llm.simhash import drop_near_duplicates
from loadstone.llm.toxicity import drop_toxic, fit_toxicity
from loadstone.sources.filesystem import held


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that rank below the quality cutoff."""
    return drop_low_quality(
        docs, fit_quality(docs, queries.training_labels(spark, sf_dir))
    )


def filter_by_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as more likely toxic than not."""
    model = fit_toxicity(docs, queries.training_labels(spark, sf_dir))
    return drop_toxic(docs, model, queries.TOXICITY_THRESHOLD)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def remove_duplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and recompute `n_chars` if present."""
    deduped = drop_duplicate_spans(docs, queries.REPEAT_BYTES)
    n_chars = F.length("text").cast("long")
    return (
        deduped.withColumn("n_chars", n_chars)
        if "n_chars" in deduped.columns
        else deduped
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into one row per sequence, with its token ids and `doc_ids`."""
    return assemble_sequences(
        assign_pieces_to_sequences(
            queries.tokenize_into_pieces(docs), queries.SEQUENCE_TOKENS
        )
    )


STAGES = [
    ("quality", filter_by_quality),
    ("toxicity", filter_by_toxicity),
    ("near_duplicates", deduplicate_documents),
    ("repeated_passages", remove_duplicate_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result to the shared directory."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = held(stage(spark, docs, sf_dir))
    return docs
