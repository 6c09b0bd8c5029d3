"""Shared helpers for passing text to Python workers in memory-bounded batches."""

from __future__ import annotations

import pickle
from collections.abc import Callable
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# A task's working memory is a few dozen times the larger of this limit and the size of one row.
BATCH_BYTES = 2 * 2**20

Built = TypeVar("Built")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size in bytes, since document sizes vary widely."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def document_key() -> Column:
    """Build a non-null key that is equal for rows with the same `doc_id` and `text`."""
    return F.concat_ws(":", F.col("doc_id"), F.xxhash64(text_bytes()))


def decoded(texts: pa.Array) -> list[str]:
    """Decode `text_bytes` values to Python strings, replacing invalid UTF-8 with U+FFFD."""
    return [
        text.decode(errors="replace") for text in texts.to_numpy(zero_copy_only=False)
    ]


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a contiguous byte view of a binary array and the offsets that delimit its values."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. Inverse of `flatten_binary_array`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element and wherever any key changes."""
    mask = np.ones(len(keys[0]), bool)
    mask[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return mask


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Built]
) -> Callable[[], Built]:
    """Return a getter that calls `factory` once per Python worker and caches the result.

    `factory` is broadcast, so it must capture only fixed-size data. Workers reuse broadcast
    values across tasks, so the result cached in that value is reused too.
    """
    broadcast = spark.sparkContext.broadcast({"build": cloudpickle.dumps(factory)})

    def get_or_create() -> Built:
        state = broadcast.value
        if "built" not in state:
            state["built"] = pickle.loads(state["build"])()
        return state["built"]

    return get_or_create
