"""SimHash near-duplicate detection, using a grid range join on per-segment bit counts.

A fingerprint is split into 32 two-bit segments, and the number of bits set in each is one
coordinate of a point. Flipping a bit moves one coordinate by one, so the Manhattan distance of two
points is a lower bound on the Hamming distance of their fingerprints. Wider segments would give
fewer axes, but their counts cluster at the middle value and put most of a corpus into a few cells.

The axes are partitioned across grids of unit cells, and the distance across their radii, so that
two points in range are within the radius of at least one grid. Each point is replicated to its own
cell and the adjacent ones, so that such points share a cell. These candidate pairs are filtered by
the full Manhattan bound, then by the exact Hamming distance. There are no false negatives.

Identical fingerprints are deduplicated first. A skewed cell is split into tiles that are compared
across many tasks, and each task returns only enough edges to connect the components it found.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from loadstone.llm.batches import document_key, limit_arrow_batch_size, text_bytes
from loadstone.operators.graphs import union_edges, with_component_aggregates
from loadstone.operators.skew import salted_join
from loadstone.sources.filesystem import held

HASH_SEED = 42
POINTS_PER_TILE = 256

_NUM_DIMENSIONS = 32
_SEGMENT_LOW_BIT_MASK = 0x5555_5555_5555_5555
# Two points this far apart still share a cell when both are replicated to adjacent cells.
_MAX_RADIUS = 2
_SAMPLING_INTERVAL = 16
_SHINGLE_BATCH_SIZE = 2**15


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    points_per_tile: int = POINTS_PER_TILE,
) -> DataFrame:
    """Return each row's `doc_id`, its `fingerprint` and its `component_id`.

    Fingerprints match if they differ in at most `max_distance` bits, and `component_id` is the
    smallest id in the connected component. Texts without words, including null, have fingerprint 0
    and match like any other. Duplicate rows are preserved. Rows with a null id are matched too,
    and a group of only such rows has a null `component_id`. Other columns are ignored.
    """
    fingerprints = _compute_fingerprints(documents, shingle_words)
    representatives = _find_group_representatives(
        fingerprints, max_distance, points_per_tile
    )
    components = representatives.select(
        "fingerprint", F.col("leader.doc_id").alias("component_id")
    )
    return salted_join(fingerprints, components, "fingerprint", spread="key").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each of the `near_duplicate_groups`.

    A row with the group's smallest id is kept, with null ids ordered last.
    """
    representatives = _find_group_representatives(
        _compute_fingerprints(documents, shingle_words), max_distance, POINTS_PER_TILE
    )
    representative_keys = representatives.filter("first.key = leader.key").select(
        "leader.key"
    )
    keyed_docs = documents.select(
        document_key().alias("key"), F.struct("*").alias("given")
    )
    return (
        keyed_docs.dropDuplicates(["key"])
        .join(representative_keys, "key")
        .select("given.*")
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash, setting each bit that is set in over half of its shingle hashes.

    Words are split on ASCII whitespace, with A to Z lowercased, and shingles are hashed with XXH64.
    Repeated shingles count each time, and a text with fewer words than a shingle is one shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), ">u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def segment_counts(fingerprints: Column) -> Column:
    """Embed fingerprints: each two-bit segment becomes its bit count in unary, 00, 01 or 11.

    In this form the Manhattan distance of two points is the bit count of their XOR.
    """
    low = fingerprints.bitwiseAND(_SEGMENT_LOW_BIT_MASK)
    high = F.shiftrightunsigned(fingerprints, 1).bitwiseAND(_SEGMENT_LOW_BIT_MASK)
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def find_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, points_per_tile: int
) -> DataFrame:
    """Return edges giving the distinct `fingerprint`s the same components as all pairs in range."""
    cell_assignments = _assign_grid_cells(fingerprints, max_distance)
    # The sample only determines the number of tiles per cell, never which points are compared.
    sample = fingerprints.filter(F.xxhash64("fingerprint") % _SAMPLING_INTERVAL == 0)
    num_tiles = F.ceil(F.count("*") * _SAMPLING_INTERVAL / points_per_tile).alias(
        "tiles"
    )
    skewed_cells = held(
        _assign_grid_cells(sample, max_distance)
        .groupBy("cell")
        .agg(num_tiles)
        .filter("tiles > 1")
    )
    tile_pair = F.xxhash64(
        "cell", F.least("tile", "other"), F.greatest("tile", "other")
    )
    bucketed_points = (
        cell_assignments.join(skewed_cells, "cell", "left")
        .fillna({"tiles": 1})
        .withColumn("tile", F.pmod(F.xxhash64("cell", "fingerprint"), "tiles"))
        .withColumn("other", F.explode(F.expr("sequence(0L, tiles - 1)")))
        # Pairs within a tile are already compared whenever it shares a bucket with another tile.
        .filter("tile != other OR tiles = 1")
        .select(tile_pair.alias("meeting"), "fingerprint")
        .repartition("meeting")
        .sortWithinPartitions("meeting")
        .withColumn("point", segment_counts(F.col("fingerprint")))
    )

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in _rebatch_by_bucket(batches):
            yield _find_spanning_edges(*columns, max_distance)

    return bucketed_points.mapInArrow(
        find_partition_edges, "fingerprint long, other long"
    )


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    limit_arrow_batch_size(documents.sparkSession)

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = [fingerprint(text, shingle_words) for text in texts.to_pylist()]
        return pa.array(fingerprints, pa.int64())

    fingerprint_col = simhash(text_bytes()).alias("fingerprint")
    return held(
        documents.select("doc_id", document_key().alias("key"), fingerprint_col)
    )


def _find_group_representatives(
    fingerprints: DataFrame, max_distance: int, points_per_tile: int
) -> DataFrame:
    """Return each distinct `fingerprint`, its `first` row and its group representative `leader`."""
    sort_key = F.struct(F.isnull("doc_id").alias("has_no_id"), "doc_id", "key")
    vertices = held(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    edges = held(find_fingerprint_edges(vertices, max_distance, points_per_tile))
    representative = F.min("first").alias("leader")
    return with_component_aggregates(
        vertices, "fingerprint", edges, totals=[representative], spread="fingerprint"
    )


def _assign_grid_cells(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Replicate each `fingerprint` to its own `cell` and the adjacent ones in every grid.

    A pair that is beyond every grid's radius is further apart than `max_distance`, since the radii,
    each plus one, add up to `max_distance` plus one. Steps of -1 suffice for a radius of one.
    """
    num_grids = max_distance // (_MAX_RADIUS + 1) + 1
    cell_offsets = []
    for grid in range(num_grids):
        radius = min(_MAX_RADIUS, max_distance - grid * (_MAX_RADIUS + 1))
        shifts = range(2 * grid, 2 * _NUM_DIMENSIONS, 2 * num_grids)
        axis_mask = np.uint64(sum(0b11 << shift for shift in shifts)).view(np.int64)
        steps = [(0, 0)] + [
            (shift, step) for shift in shifts for step in (-1, 1)[:radius]
        ]
        cell_offsets += [
            f"({grid}, {axis_mask}L, {shift}, {step})" for shift, step in steps
        ]
    return (
        fingerprints.select(
            "fingerprint", segment_counts(F.col("fingerprint")).alias("point")
        )
        .selectExpr(
            "*",
            f"inline(array({', '.join(cell_offsets)})) AS (grid, axes, shift, step)",
        )
        .selectExpr("*", "bit_count(point & (3L << shift)) + step AS moved")
        .filter("moved BETWEEN 0 AND 2")
        .selectExpr(
            "fingerprint",
            "xxhash64(grid, axes & (point & ~(3L << shift) | ((1L << moved) - 1) << shift)) cell",
        )
    )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch rows sorted by bucket id (the first column) so that no bucket spans batches."""
    buffer = np.empty((3, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        last_bucket_start = np.searchsorted(buffer[0], buffer[0, -1])
        yield buffer[:, :last_bucket_start]
        buffer = buffer[:, last_bucket_start:]
    yield buffer


def _find_spanning_edges(
    bucket_ids: np.ndarray,
    fingerprints: np.ndarray,
    points: np.ndarray,
    max_distance: int,
) -> pa.RecordBatch:
    """Compare all pairs in each bucket by increasing offset and return a spanning forest."""
    unique_fingerprints, vertex_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(unique_fingerprints))
    fingerprints = fingerprints.view(np.uint64)
    points = points.view(np.uint64)
    remaining_in_bucket = (
        np.searchsorted(bucket_ids, bucket_ids, "right")
        - np.arange(len(bucket_ids))
        - 1
    )
    row_idx, offset = np.arange(len(bucket_ids)), 1
    while len(row_idx := row_idx[remaining_in_bucket[row_idx] >= offset]):
        manhattan = np.bitwise_count(points[row_idx] ^ points[row_idx + offset])
        candidates = row_idx[manhattan <= max_distance]
        matches = candidates[
            np.bitwise_count(
                fingerprints[candidates] ^ fingerprints[candidates + offset]
            )
            <= max_distance
        ]
        roots = union_edges(roots, vertex_ids[matches], vertex_ids[matches + offset])
        offset += 1
    non_roots = np.flatnonzero(roots != np.arange(len(unique_fingerprints)))
    return pa.record_batch(
        {
            "fingerprint": unique_fingerprints[non_roots],
            "other": unique_fingerprints[roots[non_roots]],
        }
    )
