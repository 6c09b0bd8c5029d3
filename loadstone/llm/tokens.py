"""Tokenize whole texts using a vocabulary file from the `tokenizers` library.

Token ids are packed into one binary value of little-endian unsigned 32-bit integers. Spark copies,
slices and hashes binary far faster than arrays. Unpack with `numpy.frombuffer(ids, ID_TYPE)`.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loadstone.llm.batches import (
    decoded,
    flatten_binary_array,
    limit_arrow_batch_size,
    cache_per_worker,
    to_binary_array,
    text_bytes,
)

ID_TYPE = np.dtype("<u4")
ID_BYTES = ID_TYPE.itemsize

# Maps a batch of UTF-8 texts to their token ids. Runs inside a task.
Encoder = Callable[[pa.Array], pa.Array]

_MAX_CACHED_CHUNKS = 600_000
_MAX_CACHED_CHUNK_BYTES = 48
_ENCODE_BATCH_SIZE = 100

# Tokenizer steps that never depend on text across a chunk boundary.
_WORD_PATTERN = {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}
_CHUNK_SAFE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_CHUNK_SAFE_PRE_TOKENIZERS = (
    [
        {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "trim_offsets": True,
            "use_regex": True,
        }
    ],
    [
        {
            "type": "Split",
            "pattern": _WORD_PATTERN,
            "behavior": "Removed",
            "invert": True,
        },
        {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "trim_offsets": True,
            "use_regex": False,
        },
    ],
)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pack_ids(ids: Sequence[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def build_library_encoder(spark: SparkSession, tokenizer_file: str) -> Encoder:
    """Build an encoder backed by `tokenizers`, without special tokens, truncation or padding.

    The file is read on the driver and shipped with the tasks, so executors do not need a copy.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def build_encoder() -> Encoder:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

        def encode(texts: list[str]) -> list[bytes]:
            return [
                pack_ids(encoding.ids)
                for start in range(0, len(texts), _ENCODE_BATCH_SIZE)
                for encoding in tokenizer.encode_batch_fast(
                    texts[start : start + _ENCODE_BATCH_SIZE], add_special_tokens=False
                )
            ]

        return build_caching_encoder(json.loads(tokenizer_json), encode)

    get_encoder = cache_per_worker(spark, build_encoder)
    return lambda texts: get_encoder()(texts)


def with_token_ids(
    documents: DataFrame, encoder: Encoder, end_id: int | None = None
) -> DataFrame:
    """Add or replace `ids` with the token ids of `text`, followed by `end_id` if given.

    Null text is treated as empty.
    """
    limit_arrow_batch_size(documents.sparkSession)

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return encoder(texts)

    ids = encode(text_bytes())
    if end_id is not None:
        ids = F.concat(ids, F.lit(pack_ids([end_id])))
    return documents.withColumn("ids", ids)


def build_caching_encoder(
    config: dict, encode: Callable[[list[str]], list[bytes]]
) -> Encoder:
    """Wrap `encode` with a cache to avoid re-encoding repeated chunks of text.

    A chunk ends where whitespace begins, or between a letter and a comma or period. Texts are
    encoded whole, without caching, unless the tokenizer config is known to split tokens there.
    """
    if not _is_chunk_safe(config):
        return lambda texts: pa.array(encode(decoded(texts)), pa.binary())
    cache: dict[bytes, bytes] = {}
    ends_in_space = _whitespace_suffix_table()

    def encode_batch(texts: pa.Array) -> pa.Array:
        data, text_offsets = flatten_binary_array(texts)
        chunk_offsets = _chunk_bounds(data, text_offsets, ends_in_space)
        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
        unique_chunks = chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(cache.get, unique_chunks))
        misses = [i for i, ids in enumerate(encoded) if ids is None]
        if len(cache) + len(misses) > _MAX_CACHED_CHUNKS:
            # Evict the newest entries, since frequent chunks tend to be cached early.
            for _ in range(min(len(cache), len(misses))):
                cache.popitem()
        for i, ids in zip(
            misses, encode([unique_chunks[i].decode(errors="replace") for i in misses])
        ):
            encoded[i] = ids
            if len(unique_chunks[i]) <= _MAX_CACHED_CHUNK_BYTES:
                cache[unique_chunks[i]] = ids
        all_ids, id_offsets = flatten_binary_array(
            pa.array(encoded, pa.large_binary()).take(chunks.indices)
        )
        return to_binary_array(
            all_ids, id_offsets[np.searchsorted(chunk_offsets, text_offsets)]
        )

    return encode_batch


def get_component_steps(component: dict | None) -> list[dict]:
    """Return the steps of a normalizer or pre-tokenizer from a tokenizer config."""
    if component is None:
        return []
    return component.get("normalizers") or component.get("pretokenizers") or [component]


def _is_chunk_safe(config: dict) -> bool:
    return (
        all(
            step in _CHUNK_SAFE_NORMALIZERS
            for step in get_component_steps(config["normalizer"])
        )
        and get_component_steps(config["pre_tokenizer"]) in _CHUNK_SAFE_PRE_TOKENIZERS
        and not any(
            token["rstrip"] or re.search(r"[\s,.]", token["content"])
            for token in config["added_tokens"]
        )
    )


def _whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table of the UTF-8 byte pairs that may end a whitespace character."""
    table = np.zeros((256, 256), bool)
    table[:, : ord(" ") + 1] = True
    for space in filter(str.isspace, map(chr, range(0x80, 0x3001))):
        table[tuple(space.encode()[-2:])] = True
    return table


def _chunk_bounds(
    data: np.ndarray, text_offsets: np.ndarray, ends_in_space: np.ndarray
) -> np.ndarray:
    spaces = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    punctuation = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord("."))) + 1
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces] = ~ends_in_space[data[spaces - 2], data[spaces - 1]]
    is_boundary[punctuation] = (data[punctuation - 1] >= ord("a")) & (
        data[punctuation - 1] <= ord("z")
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
