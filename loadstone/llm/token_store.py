"""Binary storage for the token ids of a corpus, with random access to any token.

    FOLDER/tokens-PART-ATTEMPT.dac   concatenated segments
    FOLDER/manifest/                 Parquet: the file, byte offset and size of every segment

A segment holds whole documents: `MAGIC`, an 8-byte document count, one `_DOCUMENT_DTYPE` record per
document, and then the token ids as directly addressable codes (see `dac`).

Each task attempt writes a uniquely named file, and Spark commits the manifest rows of only one
attempt, so orphaned files from a lost executor are never read. Tasks access the folder through
PyArrow, which supports local and mounted paths, HDFS, S3 and GCS.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadstone.llm import dac
from loadstone.llm.batches import (
    flatten_binary_array,
    limit_arrow_batch_size,
    to_binary_array,
    text_bytes,
)
from loadstone.llm.tokens import ID_BYTES, ID_TYPE, Encoder
from loadstone.session import get_shuffle_partitions
from loadstone.sources.filesystem import get_qualified_uri

MAGIC = b"TOKDAC01"
_HEADER_BYTES = len(MAGIC) + 8
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<u4"), ("has_id", "<u4")])
_MANIFEST_SCHEMA = (
    "part int, file string, offset long, start_in_part long, n_tokens long"
)
# Positions are matched to segments by an equi-join on blocks of this many tokens.
_TOKENS_PER_BLOCK = 2**18


def write_tokens(
    documents: DataFrame, folder: str, encoder: Encoder, end_id: int
) -> None:
    """Write the token ids of each `text`, followed by `end_id`, in ascending `doc_id` order.

    A null or empty text is stored as just `end_id`. Every row is stored: a null `doc_id` sorts
    first, and rows with the same `doc_id` are ordered by text hash. Other columns are ignored, and
    empty input produces an empty store. Fails if the folder already contains a store.
    """
    limit_arrow_batch_size(documents.sparkSession)
    uri = get_qualified_uri(documents.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        file_name = f"tokens-{partition_id:06d}-{uuid4().hex}.dac"
        fs, root = FileSystem.from_uri(uri)
        fs.create_dir(root)
        offsets, token_counts = [], []
        with fs.open_output_stream(f"{root}/{file_name}") as stream:
            for batch in chain([first_batch], batches):
                segment, n_tokens = _encode_segment(
                    batch["doc_id"], encoder(batch["text"]), end_id
                )
                offsets.append(stream.tell())
                token_counts.append(n_tokens)
                stream.write(segment)
        yield pa.record_batch(
            {
                "part": np.full(len(token_counts), partition_id, np.int32),
                "file": [file_name] * len(token_counts),
                "offset": offsets,
                "start_in_part": np.cumsum(token_counts) - token_counts,
                "n_tokens": token_counts,
            }
        )

    # The last two keys avoid skew: a hot doc_id or heavily duplicated row can span many partitions.
    sort_keys = ("doc_id", "text_hash", "origin")
    keyed_df = documents.select(
        F.col("doc_id").cast("long"),
        text_bytes().alias("text"),
        F.xxhash64(text_bytes()).alias("text_hash"),
        F.spark_partition_id().alias("origin"),
    )
    sorted_df = keyed_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document: `doc_id`, global token offset `start`, `n_tokens` and `ids`."""
    uri = get_qualified_uri(spark, folder)

    def read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for segment in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{root}/{segment['file']}") as file:
                records, reader = _open_segment(file, segment["offset"])
                token_ids = reader.to_array()
            token_counts = records["n_tokens"].astype(np.int64)
            offsets = np.concatenate([[0], np.cumsum(token_counts)])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(records["doc_id"], mask=records["has_id"] == 0),
                    "start": segment["start"] + offsets[:-1],
                    "n_tokens": token_counts,
                    "ids": to_binary_array(
                        token_ids.view(np.uint8), offsets * ID_BYTES
                    ),
                }
            )

    segments = _read_manifest(spark, folder).repartition(
        get_shuffle_partitions(spark), "start"
    )
    return segments.mapInArrow(
        read_segments, "doc_id long, start long, n_tokens long, ids binary"
    )


def lookup_tokens(positions: DataFrame, folder: str) -> DataFrame:
    """Return the `token_id` at each distinct `position`, decoding only the requested tokens.

    Positions are zero-based offsets into the whole corpus. Null and out-of-range ones are dropped.
    """
    uri = get_qualified_uri(positions.sparkSession, folder)

    def lookup_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            token_ids = []
            by_segment = groupby(
                batch.to_pylist(), lambda row: (row["file"], row["offset"])
            )
            for (file_name, offset), rows in by_segment:
                with fs.open_input_file(f"{root}/{file_name}") as file:
                    _, reader = _open_segment(file, offset)
                    token_ids += [
                        reader[row["position"] - row["start"]] for row in rows
                    ]
            yield pa.record_batch(
                {"position": batch["position"], "token_id": token_ids}
            )

    block_ids = F.expr(
        f"sequence(start div {_TOKENS_PER_BLOCK}, (start + n_tokens - 1) div {_TOKENS_PER_BLOCK})"
    )
    segments = _read_manifest(positions.sparkSession, folder).withColumn(
        "stretch", F.explode(block_ids)
    )
    return (
        positions.select(F.col("position").cast("long"))
        .distinct()
        .withColumn("stretch", F.expr(f"position div {_TOKENS_PER_BLOCK}"))
        .join(segments, "stretch")
        .filter("position >= start AND position < start + n_tokens")
        .sortWithinPartitions("position")
        .mapInArrow(lookup_partition, "position long, token_id long")
    )


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest and add each segment's global token offset as `start`.

    The unpartitioned window for the running sum only processes one row per file.
    """
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    partition_offsets = (
        manifest.groupBy("part")
        .agg(F.sum("n_tokens").alias("size"))
        .select(
            "part",
            F.coalesce(F.sum("size").over(preceding_window), F.lit(0)).alias("before"),
        )
    )
    start = (F.col("before") + F.col("start_in_part")).alias("start")
    return manifest.join(partition_offsets, "part").select(
        "file", "offset", "n_tokens", start
    )


def _encode_segment(
    doc_ids: pa.Array, token_ids: pa.Array, end_id: int
) -> tuple[bytes, int]:
    data, offsets = flatten_binary_array(token_ids)
    tokens = np.insert(data.view(ID_TYPE), offsets[1:] // ID_BYTES, end_id)
    records = np.empty(len(doc_ids), _DOCUMENT_DTYPE)
    records["doc_id"] = doc_ids.fill_null(0)
    records["has_id"] = doc_ids.is_valid()
    records["n_tokens"] = np.diff(offsets) // ID_BYTES + 1
    header = MAGIC + len(records).to_bytes(8, "little")
    return header + records.tobytes() + dac.encode(tokens), len(tokens)


def _open_segment(file: pa.NativeFile, offset: int) -> tuple[np.ndarray, dac.Reader]:
    header = file.read_at(_HEADER_BYTES, offset)
    if not header.startswith(MAGIC):
        raise ValueError(f"No token segment begins at byte {offset}")
    record_bytes = (
        int.from_bytes(header[len(MAGIC) :], "little") * _DOCUMENT_DTYPE.itemsize
    )
    records = np.frombuffer(
        file.read_at(record_bytes, offset + _HEADER_BYTES), _DOCUMENT_DTYPE
    )
    return records, dac.Reader(file.read_at, offset + _HEADER_BYTES + record_bytes)
