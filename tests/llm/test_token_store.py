"""Tests for directly addressable codes (DAC) and the DAC-encoded token store."""

import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from loadstone.llm import dac, queries
from loadstone.llm.token_store import read_tokens, lookup_tokens, write_tokens
from loadstone.llm.tokens import build_library_encoder, tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    token_ids_to_bytes,
    collect_multiset,
    documents,
    reference_token_ids,
    generate_text,
    read_sample_rows,
    table,
)


def make_reader(data: bytes, read_sizes: list[int]) -> dac.Reader:
    def read_at(size: int, offset: int) -> bytes:
        read_sizes.append(size)
        return data[offset : offset + size]

    return dac.Reader(read_at)


def write_token_store(spark, rows, store_dir) -> str:
    encoder = build_library_encoder(spark, tokenizer_path(queries.BYTE_TOKENIZER))
    write_tokens(documents(spark, rows), str(store_dir), encoder, end_id=0)
    return str(store_dir)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))))
def test_dac_round_trips_with_bulk_and_elementwise_reads(values):
    reader = make_reader(dac.encode(np.array(values, np.uint32)), [])
    assert reader.to_array().tolist() == list(reader) == values


def test_skewed_values_use_multiple_levels_with_bounded_lookup_reads():
    values = np.minimum(
        np.random.default_rng(0).zipf(1.3, 100_000), 2**32 - 1
    ).astype(np.uint32)
    encoded, read_sizes = dac.encode(values), []
    reader = make_reader(encoded, read_sizes)
    num_levels = len(dac.optimal_chunk_widths(values))
    assert num_levels > 2 and len(encoded) < 1.2 * len(values)
    assert np.array_equal(reader.to_array(), values)
    for index in (*range(500, 530), len(values) - 1, int(values.argmax())):
        read_sizes.clear()
        assert reader[index] == values[index]
        assert sum(read_sizes) <= 80 * num_levels


def test_edge_case_rows_are_stored_in_doc_id_order(
    spark, tmp_path, as_on_a_cluster, small_batches
):
    rows = [(5 * i % 301 - 9, generate_text(40, i)) for i in range(300)]
    rows += [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (2**62, generate_text(90_000, 0)),
    ]
    rows += [(7, "copy")] * 200
    store_dir = write_token_store(spark, rows, tmp_path / "a store")
    # Simulate a partial file left by a failed task attempt.
    (tmp_path / "a store" / "tokens-000000-lost.dac").write_bytes(b"half a file")

    actual = read_tokens(spark, store_dir).orderBy("start").collect()
    expected = [
        (doc_id, reference_token_ids(queries.BYTE_TOKENIZER, text) + [0])
        for doc_id, text in rows
    ]
    assert Counter((row.doc_id, row.ids) for row in actual) == Counter(
        (doc_id, token_ids_to_bytes(token_ids)) for doc_id, token_ids in expected
    )
    assert [row.doc_id for row in actual] == [
        None,
        *sorted(row.doc_id for row in actual[1:]),
    ]
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([row.n_tokens for row in actual])[:-1],
    ]

    token_stream = np.frombuffer(b"".join(row.ids for row in actual), "<u4")
    valid_positions = [*range(0, len(token_stream), 997), len(token_stream) - 1]
    positions_df = table(
        spark,
        [
            (position,)
            for position in (*valid_positions, 0, -1, len(token_stream), None)
        ],
        "position long",
    )
    assert collect_multiset(lookup_tokens(positions_df, store_dir)) == Counter(
        {(position, int(token_stream[position])) for position in valid_positions}
    )


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    assert read_tokens(spark, write_token_store(spark, [], tmp_path)).collect() == []
    with pytest.raises(AnalysisException):
        write_token_store(spark, [(1, "late")], tmp_path)


def test_stored_tokens_match_reference_on_sample_corpus(spark, corpus_dir):
    expected, offset = Counter(), 0
    for doc_id, text in sorted(
        read_sample_rows(corpus_dir, "documents", "doc_id", "text")
    ):
        token_ids = reference_token_ids(queries.BYTE_TOKENIZER, text) + [0]
        expected[
            doc_id, offset, len(token_ids), zlib.crc32(token_ids_to_bytes(token_ids))
        ] += 1
        offset += len(token_ids)
    assert collect_multiset(queries.stored_tokens(spark, corpus_dir)) == expected
