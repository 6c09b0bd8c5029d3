"""Bin-pack documents into training sequences, using large-item matching and best-fit decreasing.

A sequence holds at most two pieces longer than a third of its capacity. These large pieces are
paired greedily, the longest with the longest that still fits. The remaining pieces, longest first,
each go into the smallest gap that fits them, or start a new sequence.

Pieces of equal length are interchangeable, so the whole corpus is planned at once from its length
histogram, which has at most `capacity` entries. Each piece's placement is then computed from its
row number in length order. The result does not depend on how the input is partitioned.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstone.llm.tokens import ID_BYTES
from loadstone.operators.ordered import with_row_number
from loadstone.session import create_literal_df
from loadstone.sources.filesystem import held


class PlacementRun(NamedTuple):
    """`size` pieces of equal length, numbered from `first`, assigned to consecutive sequences."""

    length: int
    first: int
    size: int
    first_sequence: int
    per_sequence: int
    offset: int


def split_into_pieces(documents: DataFrame, capacity: int) -> DataFrame:
    """Split each row's `ids` every `capacity` tokens: `doc_id`, `piece`, `start`, `length`, `ids`.

    A document within `capacity` produces one piece. Null or empty `ids` produce none.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    piece_bytes = capacity * ID_BYTES
    # A filter on empty pieces would be pushed below the encoder, which would then run twice.
    piece_indices = F.expr(
        f"IF(length(ids) > 0, sequence(0, int((length(ids) - 1) div {piece_bytes})), NULL)"
    )
    ids = F.expr(f"substring(ids, piece * {piece_bytes} + 1, {piece_bytes})")
    return documents.select(
        "doc_id", "ids", F.explode(piece_indices).alias("piece")
    ).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        (F.length(ids) / ID_BYTES).cast("long").alias("length"),
        ids.alias("ids"),
    )


def assign_pieces_to_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add or replace each piece's `sequence_id` and `offset` within it, both contiguous from 0.

    `pieces` has `doc_id`, `piece` and a `length` from 1 to `capacity`, and is evaluated once. Other
    columns are preserved. Pieces of equal length are ordered by `doc_id` and `piece`. Duplicate
    rows and rows with a null id are placed like any other. Empty input produces empty output.
    """
    pieces_with_id = held(
        pieces.select(
            F.monotonically_increasing_id().alias("row"),
            F.col("length").cast("long"),
            "doc_id",
            "piece",
            F.struct("*").dropFields("sequence_id", "offset").alias("given"),
        )
    )
    counts = dict(pieces_with_id.groupBy("length").count().collect())
    ddl = ", ".join(f"`{name}` long" for name in PlacementRun._fields)
    runs = create_literal_df(pieces.sparkSession, plan_runs(counts, capacity), ddl)
    placements = (
        with_row_number(
            pieces_with_id.drop("given"),
            ["length", "doc_id", "piece", "row"],
            "number",
            held,
        )
        .join(F.broadcast(runs), "length")
        .filter("number >= `first` AND number < `first` + size")
        .selectExpr(
            "row",
            "first_sequence + (number - `first`) div per_sequence AS sequence_id",
            "`offset` + (number - `first`) % per_sequence * length AS `offset`",
        )
    )
    return pieces_with_id.join(placements, "row").select(
        "given.*", "sequence_id", "offset"
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Aggregate pieces into `sequence_id`, `n_tokens`, `doc_ids`, `pieces`, `offsets` and `ids`.

    The three arrays record where each piece starts, as needed to build an attention mask.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "piece", "ids")))
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), parts.alias("parts"))
        .select(
            "sequence_id",
            "n_tokens",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.piece").alias("pieces"),
            F.col("parts.offset").alias("offsets"),
            F.expr(
                "aggregate(parts.ids, X'', (ids, more) -> concat(ids, more)) AS ids"
            ),
        )
    )


def plan_runs(counts: Mapping[int, int], capacity: int) -> list[PlacementRun]:
    """Pack `counts[length]` pieces of each length. Pieces are numbered from 1, shortest first.

    Sequences with the same layout are handled as one range. Each length adds at most three ranges,
    and a range holds fewer than sqrt(2 * capacity) distinct lengths, so the plan size does not grow
    with the counts.
    """
    if not all(length and 1 <= length <= capacity for length in counts):
        raise ValueError(f"Every piece must be from 1 to {capacity} tokens long")
    plan = _PackingPlan(counts, capacity)
    plan.match([length for length in sorted(counts) if 3 * length > capacity])
    for length in sorted(counts, reverse=True):
        plan.best_fit(length)
    return plan.runs


class _PackingPlan:
    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        self.runs: list[PlacementRun] = []
        self._capacity = capacity
        self._unplaced = dict(counts)
        self._next_number, row_number = {}, 1
        for length in sorted(counts):
            self._next_number[length] = row_number
            row_number += counts[length]
        self._opened = 0
        # Sequence ranges as (gap, first sequence, sequence count), smallest gap first.
        self._gaps: list[tuple[int, int, int]] = []

    def match(self, large_lengths: list[int]) -> None:
        """Allocate a sequence for each pair of large pieces, and for each unpaired large piece."""
        while large_lengths:
            length = large_lengths[-1]
            remaining = self._unplaced[length]
            gap = self._capacity - length
            num_fitting = bisect_right(
                large_lengths, gap, hi=len(large_lengths) - (remaining == 1)
            )
            paired_length = large_lengths[num_fitting - 1] if num_fitting else 0
            max_pairs = (
                remaining // 2
                if paired_length == length
                else self._unplaced.get(paired_length, remaining)
            )
            num_sequences = min(remaining, max_pairs)
            first_sequence = self._open(num_sequences)
            self._place(length, first_sequence, num_sequences, 1, self._capacity)
            if paired_length:
                self._place(paired_length, first_sequence, num_sequences, 1, gap)
            self._offer(gap - paired_length, first_sequence, num_sequences)
            for placed_length in {length, paired_length}:
                if self._unplaced.get(placed_length) == 0:
                    del large_lengths[bisect_left(large_lengths, placed_length)]

    def best_fit(self, length: int) -> None:
        """Place the remaining pieces of `length`. A gap stays the best fit until no more fit."""
        while remaining := self._unplaced[length]:
            gap_index = bisect_left(self._gaps, (length,))
            if gap_index < len(self._gaps):
                gap, first_sequence, num_sequences = self._gaps.pop(gap_index)
            else:
                gap = self._capacity
                num_sequences = max(1, remaining // (self._capacity // length))
                first_sequence = self._open(num_sequences)
            per_sequence = min(remaining, gap // length)
            num_filled = min(num_sequences, remaining // per_sequence)
            self._place(length, first_sequence, num_filled, per_sequence, gap)
            self._offer(gap - per_sequence * length, first_sequence, num_filled)
            self._offer(gap, first_sequence + num_filled, num_sequences - num_filled)

    def _open(self, num_sequences: int) -> int:
        self._opened += num_sequences
        return self._opened - num_sequences

    def _offer(self, gap: int, first_sequence: int, num_sequences: int) -> None:
        if gap and num_sequences:
            insort(self._gaps, (gap, first_sequence, num_sequences))

    def _place(
        self,
        length: int,
        first_sequence: int,
        num_sequences: int,
        per_sequence: int,
        gap: int,
    ) -> None:
        num_pieces = num_sequences * per_sequence
        offset = self._capacity - gap
        self.runs.append(
            PlacementRun(
                length,
                self._next_number[length],
                num_pieces,
                first_sequence,
                per_sequence,
                offset,
            )
        )
        self._next_number[length] += num_pieces
        self._unplaced[length] -= num_pieces
