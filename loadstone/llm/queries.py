"""Queries that run each corpus operator with its production settings on a data directory.

The directory holds `documents`, `labels` and `embeddings`, each as `NAME.parquet`. Large outputs
are returned as counts and digests, so that two runs or two implementations can be compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstone.llm import bpe, packing, posting_lists
from loadstone.llm.batches import text_bytes
from loadstone.llm.kd_trees import quantize, top_inner_products
from loadstone.llm.labelled import is_held_out
from loadstone.llm.quality import PASS_SCORE, fit_quality, with_quality
from loadstone.llm.repeats import with_duplicate_spans
from loadstone.llm.simhash import near_duplicate_groups
from loadstone.llm.token_store import read_tokens, write_tokens
from loadstone.llm.tokens import (
    ID_BYTES,
    build_library_encoder,
    tokenizer_path,
    with_token_ids,
)
from loadstone.llm.toxicity import fit_toxicity, with_toxicity
from loadstone.session import scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
STORE_END_ID = 0
WORD_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1
SEQUENCE_TOKENS = 4096
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
REPEAT_BYTES = 50
TOXICITY_THRESHOLD = 0.5
NEIGHBOURS, QUERY_EVERY, QUANTIZATION = 5, 50, 256


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels outside the held-out fold."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def tokenize_into_pieces(documents: DataFrame) -> DataFrame:
    """Tokenize documents, append the EOS token, and split those that exceed the sequence length."""
    encoder = build_library_encoder(
        documents.sparkSession, tokenizer_path(WORD_TOKENIZER)
    )
    return packing.split_into_pieces(
        with_token_ids(documents, encoder, PACKING_END_ID), SEQUENCE_TOKENS
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write tokens as directly addressable codes, read them back and summarise each document."""
    store_dir = scratch_folder(spark, "tokens")
    encoder = build_library_encoder(spark, tokenizer_path(BYTE_TOKENIZER))
    write_tokens(_read_texts(spark, data_dir), store_dir, encoder, STORE_END_ID)
    checksum = F.crc32("ids").alias("ids_crc32")
    return read_tokens(spark, store_dir).select("doc_id", "start", "n_tokens", checksum)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        _read_texts(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on all but the held-out fold and score every document."""
    documents = _read_texts(spark, data_dir)
    model = fit_toxicity(documents, training_labels(spark, data_dir))
    return _predictions(with_toxicity(documents, model), TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on all but the held-out fold and score every document."""
    documents = _read_texts(spark, data_dir)
    model = fit_quality(documents, training_labels(spark, data_dir))
    return _predictions(with_quality(documents, model), PASS_SCORE)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packed sequence, offset and token id checksum of every document piece."""
    pieces = tokenize_into_pieces(_read_texts(spark, data_dir)).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return packing.assign_pieces_to_sequences(pieces.drop("ids"), SEQUENCE_TOKENS)


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate cosine nearest neighbours for every fiftieth id, using posting lists."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    index = posting_lists.build_index(embeddings)
    queries = _select_query_vectors(embeddings)
    search_params = posting_lists.tune_search_params(index, queries, NEIGHBOURS)
    return posting_lists.search(index, queries, NEIGHBOURS, search_params)


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-k quantized vectors by inner product for every fiftieth id."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.withColumn(
        "embedding", quantize(F.col("embedding"), QUANTIZATION)
    )
    return top_inner_products(vectors, _select_query_vectors(vectors), NEIGHBOURS)


EXACT_NEIGHBOURS_SQL = f"""
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor({QUANTIZATION} * x::DOUBLE)) AS v
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, max(list_inner_product(q.v, c.v))::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % {QUERY_EVERY} = 0
    GROUP BY ALL
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= {NEIGHBOURS}
"""


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning its token count and digests of both outputs."""
    tokenizer_file = tokenizer_path(WORD_TOKENIZER)
    encoded = bpe.encode(_read_texts(spark, data_dir), tokenizer_file)
    return bpe.decode(encoded, tokenizer_file).select(
        "doc_id",
        (F.length("ids") / ID_BYTES).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate byte and span counts, and a digest of the remaining text."""
    n_bytes = F.length(text_bytes()).cast("long")
    return with_duplicate_spans(_read_texts(spark, data_dir), REPEAT_BYTES).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _select_query_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.filter(F.col("vec_id") % QUERY_EVERY == 0)


def _predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)
