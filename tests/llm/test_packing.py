"""Test histogram-based packing against a sequential reference, and verify the packed sequences."""

import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadstone.llm import queries
from loadstone.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    assign_pieces_to_sequences,
    plan_runs,
)
from tests.llm.support import (
    token_ids_to_bytes,
    collect_multiset,
    reference_token_ids,
    read_sample_rows,
    table,
)


def pack_sequentially(lengths: list[int], capacity: int) -> list[list[int]]:
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    sequences = []
    while large_lengths:
        sequences.append([large_lengths.pop()])
        if candidates := [
            length for length in large_lengths if length + sequences[-1][0] <= capacity
        ]:
            large_lengths.remove(candidates[-1])
            sequences[-1].append(candidates[-1])
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidates := [
            sequence for sequence in sequences if sum(sequence) + length <= capacity
        ]:
            max(candidates, key=sum).append(length)
        else:
            sequences.append([length])
    return sequences


def lengths_by_sequence(placements) -> list[list[int]]:
    """Assert that sequence ids and offsets are contiguous and return piece lengths per sequence."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
    assert list(sequences) == list(range(len(sequences)))
    return list(sequences.values())


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.integers(1, 40), st.lists(st.integers(0, 39) | st.integers(0, 5), max_size=60)
)
def test_plan_equals_sequential_matching_and_best_fit(capacity, raw_lengths):
    lengths = [raw_length % capacity + 1 for raw_length in raw_lengths]
    placements, length_by_rank = [], {}
    for run in plan_runs(Counter(lengths), capacity):
        for i in range(run.size):
            sequence_index, slot = divmod(i, run.per_sequence)
            offset = run.offset + slot * run.length
            placements.append((run.first_sequence + sequence_index, offset, run.length))
            length_by_rank[run.first + i] = run.length
    assert lengths_by_sequence(placements) == pack_sequentially(lengths, capacity)
    assert length_by_rank == dict(enumerate(sorted(lengths), start=1))


def test_plan_stays_small_for_trillions_of_pieces():
    assert (
        len(plan_runs({length: 10**12 // length for length in range(1, 4097)}, 4096))
        < 30_000
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        plan_runs({length: 1}, 10)


def test_edge_case_rows_round_trip_through_packing(spark, as_on_a_cluster):
    tokenized_docs = [(i, list(range(i, i + i * 7 % 45))) for i in range(90)]
    tokenized_docs += [
        (None, [1, 2, 3]),
        (500, list(range(1000))),
        (501, [9] * 16),
        *[(502, [4] * 6)] * 60,
    ]
    rows = [(doc_id, token_ids_to_bytes(ids)) for doc_id, ids in tokenized_docs] + [
        (600, None)
    ]
    pieces_df = split_into_pieces(table(spark, rows, "doc_id long, ids binary"), 16)
    conflicting_df = pieces_df.selectExpr(
        "*", "'x' AS row", "'x' AS number", "'x' AS `offset`"
    )
    sequences = assemble_sequences(
        assign_pieces_to_sequences(conflicting_df, 16)
    ).collect()

    actual = Counter(
        (doc_id, piece, row.ids[4 * start : 4 * end])
        for row in sequences
        for doc_id, piece, start, end in zip(
            row.doc_ids, row.pieces, row.offsets, [*row.offsets[1:], row.n_tokens]
        )
    )
    assert actual == Counter(
        (doc_id, start // 16, token_ids_to_bytes(ids[start : start + 16]))
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 16)
    )
    assert all(len(row.ids) == 4 * row.n_tokens <= 64 for row in sequences)


def test_empty_input(spark):
    pieces_df = split_into_pieces(table(spark, [], "doc_id long, ids binary"), 16)
    assert assemble_sequences(assign_pieces_to_sequences(pieces_df, 16)).collect() == []


def test_texts_are_encoded_once(spark, corpus_dir):
    pieces_df = queries.tokenize_into_pieces(
        queries.read_corpus_table(spark, corpus_dir, "documents")
    )
    assert (
        pieces_df._jdf.queryExecution().executedPlan().toString().count("encode(") == 1
    )


def test_packing_matches_reference_on_sample_corpus(spark, corpus_dir):
    expected = Counter()
    for doc_id, text in read_sample_rows(corpus_dir, "documents", "doc_id", "text"):
        ids = reference_token_ids(queries.WORD_TOKENIZER, text) + [1]
        for start in range(0, len(ids), 4096):
            piece = ids[start : start + 4096]
            expected[
                doc_id,
                start // 4096,
                start,
                len(piece),
                zlib.crc32(token_ids_to_bytes(piece)),
            ] += 1
    packed_df = queries.packed_pieces(spark, corpus_dir)
    assert (
        collect_multiset(packed_df, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    sequences = lengths_by_sequence(
        collect_multiset(packed_df, "sequence_id", "offset", "length").elements()
    )
    assert sequences == pack_sequentially([row[3] for row in expected], 4096)
    assert len(sequences) <= 1.01 * sum(map(sum, sequences)) / 4096 + 1
