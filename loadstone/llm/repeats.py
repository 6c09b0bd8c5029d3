"""Exact substring deduplication across documents, using suffix arrays.

A window is a string of `min_length` bytes. Suffixes that begin with the same window are adjacent
in a suffix array, which identifies the first document containing it. A corpus-wide array would need
the full text on every machine, so suffixes are partitioned into self-contained shards:

1. A window's signature is its minimizer: the minimum hash of its half-length substrings. Equal
   windows have equal signatures, as do most adjacent ones. A run of such neighbours is a segment.
2. Signatures are shuffled without their text. One unique to a document cannot mark a duplicate.
3. The remaining segments are deduplicated within each batch, then sharded by signature. Shards
   that are still skewed are repartitioned by individual window.
4. Each shard sorts the suffixes of its segments, bucket by bucket (see `suffix_array`).
5. Duplicate windows are joined back to their documents and removed from the text.

Hashes only route windows to shards. Equality is always checked on the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.llm.batches import (
    flatten_binary_array,
    limit_arrow_batch_size,
    concat_ranges,
    run_start_mask,
    to_binary_array,
    text_bytes,
)
from loadstone.llm.suffix_array import SuffixSorter, sliding_word_view
from loadstone.session import get_shuffle_partitions
from loadstone.sources.filesystem import TemporaryTables, held

SHARD_BYTES = 2**20

_SUFFIXES_PER_BUCKET = 2**16
# Signatures are far smaller than segments, so a group of them covers more text than a shard.
_SHARDS_PER_SIGNATURE_GROUP = 8
_GROUPS_PER_PARTITION = 4
_SKEW_FACTOR = 3
# Segments overlap, so their shuffle is the largest. Only one pass's data is on disk at a time.
_SHARD_PASSES = 2
_MAX_WINDOWS_PER_SEGMENT = 1024
_HASH_BATCH_SIZE = 2**15
# 2^64 divided by the golden ratio, the usual multiplier of multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E37_79B9_7F4A_7C15)

# A run of `windows` consecutive windows in a document, beginning at byte offset `start`.
_RUN_SCHEMA = "doc_id long, text_hash long, start int, windows int"
# A run with its text, which may occur at several offsets (`starts`) in the document.
_SEGMENT_SCHEMA = "doc_id long, text_hash long, windows int, signature long, bytes binary, starts array<int>"


def with_duplicate_spans(
    documents: DataFrame, min_length: int = 50, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Add or replace `removed`, the maximal duplicate byte spans in `text`, and `kept`, the rest.

    A byte is removed if it lies in a window that also occurs in a document with a smaller `doc_id`.
    Windows are matched on the original input and never cross documents. A span's `end` is
    exclusive. `kept` is binary, since a span boundary may split a multi-byte character.

    A null text is treated as empty. Rows with the same id are not deduplicated against each other,
    and rows with a null id are excluded from matching. All rows and other columns are preserved.
    """
    with_spans = _with_removed_spans(documents, min_length, shard_bytes)
    input_row = F.col("given").dropFields("removed", "kept")
    return with_spans.withColumn("given", input_row).select(
        "given.*", "removed", "kept"
    )


def drop_duplicate_spans(documents: DataFrame, min_length: int = 50) -> DataFrame:
    """Replace `text` with the bytes `with_duplicate_spans` keeps, dropping partial characters.

    A document whose text is entirely removed is dropped. One with no duplicate spans is unchanged,
    even if its text is null or empty.
    """
    with_spans = _with_removed_spans(
        documents, min_length, SHARD_BYTES, whole_characters=True
    )
    is_unchanged = F.size("removed") == 0
    text = F.when(is_unchanged, F.col("given.text")).otherwise(
        F.col("kept").cast("string")
    )
    retained_docs = with_spans.filter(is_unchanged | (F.length("kept") > 0))
    return retained_docs.select(
        F.col("given").withField("text", text).alias("row")
    ).select("row.*")


def _with_removed_spans(
    documents: DataFrame,
    min_length: int,
    shard_bytes: int,
    whole_characters: bool = False,
) -> DataFrame:
    """Return each input row as the struct `given`, along with `removed` and `kept`."""
    if min_length < 1:
        raise ValueError("A window must be at least one byte long")
    limit_arrow_batch_size(documents.sparkSession)
    join_keys = F.col("doc_id").cast("long"), F.xxhash64(text_bytes()).alias(
        "text_hash"
    )
    texts = documents.select(*join_keys, text_bytes().alias("text"))
    texts = texts.filter(F.isnotnull("doc_id") & (F.length("text") >= min_length))
    span = F.struct(
        "start", (F.col("start") + F.col("windows") + min_length - 1).alias("end")
    )
    with closing(TemporaryTables(documents.sparkSession)) as temp_tables:
        shared_signatures = temp_tables.settle(
            _shared_signatures(texts, min_length, shard_bytes)
        )
        segments = temp_tables.settle(
            _candidate_segments(texts, shared_signatures, min_length)
        )
        spans = held(
            _find_duplicate_runs(segments, min_length, shard_bytes, temp_tables)
            .groupBy("doc_id", "text_hash")
            .agg(_merge_spans(F.sort_array(F.collect_set(span))).alias("removed"))
        )
    text = F.col("given.text").cast("string").cast("binary")
    return (
        documents.select(*join_keys, F.struct("*").alias("given"))
        .join(spans, ["doc_id", "text_hash"], "left")
        .select("given", F.coalesce("removed", F.array()).alias("removed"))
        .withColumn("kept", _remove_spans(text, F.col("removed"), whole_characters))
    )


class _SignatureRuns(NamedTuple):
    """Runs of windows sharing a signature: text index, start offset, window count and signature."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    signature: np.ndarray


def _shared_signatures(
    texts: DataFrame, min_length: int, shard_bytes: int
) -> DataFrame:
    """Return, per `doc_id`, the low 32 bits of the `signatures` shared with another document.

    There is about one signature per dozen bytes, so they are packed into one array per batch and
    group for the shuffle.
    """
    total_bytes = texts.agg(F.sum(F.length("text"))).first()[0]
    num_groups = _group_count(
        texts, total_bytes, shard_bytes * _SHARDS_PER_SIGNATURE_GROUP
    )

    def partition_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = _signature_runs(*flatten_binary_array(batch["text"]), min_length)
            signatures = runs.signature
            doc_ids = batch["doc_id"].to_numpy()[runs.text]
            # Send each signature to its own group once per batch to avoid hot-key skew. Signatures
            # shared within the batch also go together to one group chosen by a hash of the batch.
            unique_idx, shared_idx = _find_shared(signatures, doc_ids)
            batch_keys = np.full(
                len(shared_idx), np.bitwise_xor.reduce(signatures ^ doc_ids)
            )
            group_ids = (
                np.concatenate([signatures[unique_idx], batch_keys]) % num_groups
            )
            order = np.argsort(
                group_ids.astype(np.min_scalar_type(num_groups)), kind="stable"
            )
            output_idx = np.concatenate([unique_idx, shared_idx])[order]
            offsets = np.append(
                np.flatnonzero(run_start_mask(group_ids[order])), len(output_idx)
            )
            yield pa.record_batch(
                {
                    "group": group_ids[order[offsets[:-1]]],
                    "signatures": to_binary_array(
                        signatures[output_idx].view(np.uint8), 8 * offsets
                    ),
                    "doc_ids": to_binary_array(
                        doc_ids[output_idx].view(np.uint8), 8 * offsets
                    ),
                }
            )

    def filter_shared_signatures(group: pa.Table) -> pa.Table:
        signatures, doc_ids = (
            flatten_binary_array(group[name].combine_chunks())[0].view(np.int64)
            for name in ("signatures", "doc_ids")
        )
        _, shared_idx = _find_shared(signatures, doc_ids)
        return pa.table(
            {
                "doc_id": doc_ids[shared_idx],
                "half": signatures[shared_idx].astype(np.int32),
            }
        )

    return (
        texts.select("doc_id", "text")
        .mapInArrow(
            partition_signatures, "`group` long, signatures binary, doc_ids binary"
        )
        .groupBy("group")
        .applyInArrow(filter_shared_signatures, "doc_id long, half int")
        .groupBy("doc_id")
        .agg(F.collect_set("half").alias("signatures"))
    )


def _candidate_segments(
    texts: DataFrame, shared_signatures: DataFrame, min_length: int
) -> DataFrame:
    """Extract the segments whose signature is shared with another document."""

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flatten_binary_array(batch["text"])
            runs = _signature_runs(data, offsets, min_length)
            is_candidate = pc.is_in(
                runs.signature.astype(np.int32), batch["signatures"].flatten()
            )
            runs = _SignatureRuns(
                *(column[np.flatnonzero(is_candidate)] for column in runs)
            )
            starts = offsets[runs.text] + runs.start
            slices = map(
                slice,
                starts.tolist(),
                (starts + runs.windows + min_length - 1).tolist(),
            )
            segments = {
                "doc_id": batch["doc_id"].take(runs.text),
                "text_hash": batch["text_hash"].take(runs.text),
                "start": runs.start.astype(np.int32),
                "windows": runs.windows.astype(np.int32),
                "signature": runs.signature,
                "bytes": pa.array(map(data.tobytes().__getitem__, slices), pa.binary()),
            }
            yield _deduplicate_batch_segments(pa.record_batch(segments))

    candidates = texts.join(shared_signatures, "doc_id").select(
        "doc_id", "text_hash", "text", "signatures"
    )
    return candidates.mapInArrow(extract_segments, _SEGMENT_SCHEMA)


def _find_duplicate_runs(
    segments: DataFrame, min_length: int, shard_bytes: int, temp_tables: TemporaryTables
) -> DataFrame:
    """Partition the segments into balanced shards and return the runs of duplicate windows."""
    candidates = segments.filter(F.isnotnull("signature"))
    byte_count = F.sum(F.col("windows") + min_length - 1).alias("weight")
    total_bytes = candidates.agg(byte_count).first()[0] or 0
    num_shards = _group_count(segments, total_bytes, shard_bytes)
    shard_id = F.pmod(F.xxhash64("signature"), F.lit(num_shards)).alias("shard")
    shard_sizes = candidates.groupBy(shard_id).agg(byte_count)
    skewed_shards = temp_tables.settle(
        shard_sizes.filter(F.col("weight") > _SKEW_FACTOR * total_bytes / num_shards)
    )
    candidates = candidates.select("*", shard_id)

    window = F.expr(f"substring(bytes, skipped + 1, {min_length})")
    exploded_windows = temp_tables.settle(
        candidates.join(skewed_shards, "shard", "left_semi")
        .withColumn("start", F.explode("starts"))
        .withColumn("skipped", F.explode(F.expr("sequence(0, windows - 1)")))
        .withColumns(
            {
                "start": F.col("start") + F.col("skipped"),
                "windows": F.lit(1),
                "signature": F.xxhash64(window),
                "bytes": window,
            }
        )
        .drop("shard", "starts", "skipped")
        .mapInArrow(
            lambda batches: map(_deduplicate_batch_segments, batches), _SEGMENT_SCHEMA
        )
    )
    candidate_windows = exploded_windows.filter(F.isnotnull("signature"))
    # Either all or none of a signature's windows are repartitioned, so equal ones stay co-located.
    total_shards = _group_count(
        segments, total_bytes + candidate_windows.count() * min_length, shard_bytes
    )
    sharded_segments = (
        candidates.join(skewed_shards, "shard", "left_anti")
        .select(segments.columns)
        .union(candidate_windows)
        .withColumn("shard", F.pmod(F.xxhash64("signature"), F.lit(total_shards)))
        .drop("signature")
    )
    known_duplicates = segments.union(exploded_windows).filter(F.isnull("signature"))
    runs = known_duplicates.select(
        "doc_id", "text_hash", F.explode("starts").alias("start"), "windows"
    )
    for pass_idx in range(_SHARD_PASSES):
        pass_shards = sharded_segments.filter(
            F.col("shard") % _SHARD_PASSES == pass_idx
        ).groupBy("shard")
        pass_runs = pass_shards.applyInArrow(
            lambda shard: _search_shard(shard, min_length), _RUN_SCHEMA
        )
        runs = runs.union(temp_tables.settle(pass_runs))
    return runs


def _search_shard(shard: pa.Table, min_length: int) -> pa.Table:
    """Scan a shard's suffix array for windows that also occur in an earlier document."""
    segments = pa.concat_batches(shard.to_batches())
    encoded = segments["bytes"].dictionary_encode()
    text, offsets = flatten_binary_array(encoded.dictionary)
    suffixes = concat_ranges(offsets[:-1], np.diff(offsets) - min_length + 1).astype(
        np.int32
    )

    # Adjacent suffixes that begin with the same window get the same rank.
    sorter = SuffixSorter(text)
    ranks = np.zeros(len(text), np.int32)
    previous_suffix = suffixes[:0]
    for bucket in sorter.buckets(suffixes, _SUFFIXES_PER_BUCKET):
        sorted_suffixes = np.concatenate([previous_suffix, bucket])
        is_new_window = ~sorter.share_prefix(
            sorted_suffixes[:-1], sorted_suffixes[1:], min_length
        )
        ranks[sorted_suffixes[1:]] = ranks[sorted_suffixes[0]] + np.cumsum(
            is_new_window
        )
        previous_suffix = bucket[-1:]

    parent_idx = pc.list_parent_indices(segments["starts"]).to_numpy()
    counts = segments["windows"].to_numpy()[parent_idx]
    row_idx = np.repeat(parent_idx, counts)
    window_offsets = concat_ranges(np.zeros_like(counts), counts)
    starts = np.repeat(segments["starts"].flatten().to_numpy(), counts) + window_offsets
    window_ranks = ranks[offsets[encoded.indices.to_numpy()[row_idx]] + window_offsets]
    duplicate_idx = np.flatnonzero(
        _has_earlier_occurrence(window_ranks, segments["doc_id"].to_numpy()[row_idx])
    )
    runs = _merge_adjacent_runs(
        segments,
        row_idx[duplicate_idx],
        starts[duplicate_idx],
        np.ones_like(duplicate_idx),
    )
    return pa.table(runs)


def _deduplicate_batch_segments(segments: pa.RecordBatch) -> pa.RecordBatch:
    """Deduplicate segments within a batch to reduce shuffle size.

    A segment that also occurs in an earlier document contains only duplicate windows, so it is
    emitted as a run with null signature and bytes. Copies within the earliest document, as in
    periodic text, become one row with several `starts`.
    """
    content_ids = segments["bytes"].dictionary_encode().indices.to_numpy()
    is_duplicate = _has_earlier_occurrence(content_ids, segments["doc_id"].to_numpy())
    duplicate_idx = np.flatnonzero(is_duplicate)
    extents = (
        segments[name].to_numpy()[duplicate_idx] for name in ("start", "windows")
    )
    known_duplicates = pa.table(_merge_adjacent_runs(segments, duplicate_idx, *extents))
    candidates = pa.table(segments.filter(~is_duplicate))
    keys = ["doc_id", "text_hash", "windows", "signature", "bytes"]
    combined = (
        pa.concat_tables([candidates, known_duplicates], promote_options="default")
        .group_by(keys, use_threads=False)
        .aggregate([("start", "distinct")])
    )
    return pa.record_batch(
        [column.combine_chunks() for column in combined], [*keys, "starts"]
    )


def _merge_adjacent_runs(
    segments: pa.RecordBatch,
    row_idx: np.ndarray,
    starts: np.ndarray,
    window_counts: np.ndarray,
) -> dict[str, np.ndarray]:
    """Build a run for each selected row and merge consecutive runs in the same document."""
    doc_ids, hashes = (
        segments[name].to_numpy()[row_idx] for name in ("doc_id", "text_hash")
    )
    prefix_sums = np.cumsum(window_counts) - window_counts
    first_idx = np.flatnonzero(run_start_mask(doc_ids, hashes, starts - prefix_sums))
    return {
        "doc_id": doc_ids[first_idx],
        "text_hash": hashes[first_idx],
        "start": starts[first_idx].astype(np.int32),
        "windows": np.diff(prefix_sums[first_idx], append=window_counts.sum()).astype(
            np.int32
        ),
    }


def _has_earlier_occurrence(keys: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Flag the entries whose key, a small integer, also occurs with a smaller document id."""
    min_doc_ids = np.full(keys.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, keys, doc_ids)
    return doc_ids > min_doc_ids[keys]


def _find_shared(
    signatures: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct signature, and all indices of those in multiple documents."""
    order = np.argsort(signatures)
    is_run_start = run_start_mask(signatures[order])
    ranks = np.cumsum(is_run_start)
    is_shared = np.zeros(len(order) + 1, bool)
    is_shared[ranks[run_start_mask(doc_ids[order]) & ~is_run_start]] = True
    return np.sort(order[is_run_start]), np.sort(order[is_shared[ranks]])


def _signature_runs(
    data: np.ndarray, offsets: np.ndarray, min_length: int
) -> _SignatureRuns:
    """Split concatenated texts, each at least one window long, into runs of equal signature."""
    step = _HASH_BATCH_SIZE
    signatures = np.empty(len(data) - min_length + 1, np.uint64)
    for pos in range(0, len(signatures), step):
        signatures[pos : pos + step] = _window_signatures(
            data[pos : pos + step + min_length - 1], min_length
        )
    past_last_window = offsets[1:] - min_length + 1
    is_boundary = np.append(run_start_mask(signatures), True)
    is_boundary[offsets[:-1]] = is_boundary[past_last_window] = is_boundary[
        ::_MAX_WINDOWS_PER_SEGMENT
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    text_idx = np.repeat(
        np.arange(len(offsets) - 1), np.diff(np.searchsorted(boundaries[:-1], offsets))
    )
    valid_idx = np.flatnonzero(boundaries[:-1] < past_last_window[text_idx])
    text_idx = text_idx[valid_idx]
    starts = boundaries[valid_idx]
    # Multiplication only propagates bits upwards, so XOR the high bits into the low ones.
    mixed = signatures[starts] ^ signatures[starts] >> 29
    return _SignatureRuns(
        text_idx,
        starts - offsets[text_idx],
        boundaries[valid_idx + 1] - starts,
        mixed.view(np.int64),
    )


def _window_signatures(data: np.ndarray, min_length: int) -> np.ndarray:
    """Return each window's minimum n-gram hash, where n is about half the window length."""
    ngram_length = min_length // 16 * 8 or -(-min_length // 2)
    words = sliding_word_view(np.pad(data, (0, 7)), "<") << 8 * max(0, 8 - ngram_length)
    words ^= words >> 32
    hashes = np.zeros(len(data) - ngram_length + 1, np.uint64)
    for offset in range(0, ngram_length, 8):
        hashes += words[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    ngrams_covered = 1
    while step := min(ngrams_covered, min_length - ngram_length + 1 - ngrams_covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        ngrams_covered += step
    return hashes


def _group_count(df: DataFrame, total_bytes: int | None, bytes_per_group: int) -> int:
    min_groups = _GROUPS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    return max(min_groups, (total_bytes or 0) // bytes_per_group)


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans in a sorted, non-empty list."""

    @F.arrow_udf("array<struct<start: int, end: int>>")
    def merge(span_lists: pa.Array) -> pa.Array:
        row_idx = pc.list_parent_indices(span_lists).to_numpy()
        starts, ends = (
            row_idx << 32 | endpoint.to_numpy()
            for endpoint in span_lists.flatten().flatten()
        )
        running_max_end = np.maximum.accumulate(ends)
        first_idx = np.flatnonzero(starts > np.append(-1, running_max_end[:-1]))
        last_idx = np.append(first_idx[1:], len(starts)) - 1
        endpoints = [
            starts[first_idx].astype(np.int32),
            running_max_end[last_idx].astype(np.int32),
        ]
        offsets = np.searchsorted(row_idx[first_idx], np.arange(len(span_lists) + 1))
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(endpoints, ["start", "end"])
        )

    return merge(spans)


def _remove_spans(text: Column, spans: Column, whole_characters: bool) -> Column:
    """Return the bytes of `text` outside `spans`, which must be sorted and disjoint."""

    def remove_from_text(text: bytes, spans: list[dict[str, int]]) -> bytes:
        endpoints = [
            0,
            *(endpoint for span in spans for endpoint in span.values()),
            len(text),
        ]
        parts = (text[start:end] for start, end in zip(endpoints[::2], endpoints[1::2]))
        if whole_characters:
            parts = (part.decode(errors="ignore").encode() for part in parts)
        return b"".join(parts)

    @F.arrow_udf("binary")
    def remove_from_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        texts = texts.fill_null(b"").to_pylist()
        return pa.array(
            map(remove_from_text, texts, span_lists.to_pylist()), pa.binary()
        )

    return remove_from_batch(text, spans)
