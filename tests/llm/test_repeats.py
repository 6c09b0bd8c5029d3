"""Test suffix sorting against Python's sort, and span removal against a brute-force reference."""

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadstone.llm import queries
from loadstone.llm.repeats import drop_duplicate_spans, with_duplicate_spans
from loadstone.llm.suffix_array import DIFFERENCE_COVER, COVER_PERIOD, SuffixSorter
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    documents,
    reference_span_removals,
    generate_text,
    read_sample_rows,
)

REPETITIVE_BYTES = st.lists(
    st.tuples(
        st.sampled_from([b"\0", b"a", b"ab", b"\xff", b"abaab"]), st.integers(1, 90)
    ),
    max_size=8,
).map(lambda parts: b"".join(pattern * count for pattern, count in parts))


def collect_span_removals(spark, rows, min_length: int, **options) -> Counter:
    result_rows = with_duplicate_spans(
        documents(spark, rows), min_length, **options
    ).collect()
    assert all(row.given == "extra" for row in result_rows)
    return Counter(
        (row.doc_id, tuple(map(tuple, row.removed)), row.kept) for row in result_rows
    )


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % COVER_PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(COVER_PERIOD))


@settings(max_examples=200, deadline=None, database=None)
@given(REPETITIVE_BYTES | st.binary(max_size=200), st.integers(20, 400))
def test_concatenated_buckets_equal_suffix_array(text, bucket_size):
    buckets = SuffixSorter(np.frombuffer(text, np.uint8)).buckets(
        np.arange(len(text)), bucket_size
    )
    suffix_array = [position for bucket in buckets for position in bucket]
    assert suffix_array == sorted(
        range(len(text)), key=lambda position: text[position:]
    )


def test_bucket_size_is_bounded_when_all_bytes_are_equal():
    buckets = list(
        SuffixSorter(np.full(50_000, 7, np.uint8)).buckets(np.arange(50_000), 2_000)
    )
    assert max(map(len, buckets)) < 4_000
    assert np.array_equal(np.concatenate(buckets), np.arange(50_000)[::-1])


def test_span_removal_matches_hand_computed_example(spark):
    rows = [
        (1, "abcdef"),
        (2, "xxabcdxcdefabab"),
        (3, "bcdx-ababab"),
        (4, "ef"),
        (5, "xx"),
    ]
    assert collect_span_removals(spark, rows, 4) == Counter(
        [
            (1, (), b"abcdef"),
            (2, ((2, 6), (7, 11)), b"xxxabab"),
            (3, ((0, 4), (5, 11)), b"-"),
            (4, (), b"ef"),
            (5, (), b"xx"),
        ]
    )


@pytest.mark.parametrize("length", [1, 13, 17, 50])
def test_span_removal_matches_reference_on_overlapping_texts(spark, length):
    rng = random.Random(length)
    source = "".join(rng.choices("abé", k=3000))
    starts_per_doc = [[rng.randrange(3000) for _ in range(4)] for _ in range(60)]
    texts = [
        "".join(source[start : start + rng.randrange(90)] for start in starts)
        for starts in starts_per_doc
    ]
    rows = [(rng.randrange(50), text) for text in texts]
    assert collect_span_removals(spark, rows, length) == Counter(
        reference_span_removals(rows, length)
    )


def test_span_removal_handles_edge_cases_and_frequent_passage(
    spark, as_on_a_cluster, small_batches
):
    passage = generate_text(60, 0)
    long_text = generate_text(40_000, 1)
    rows = [
        (1000 - i, f"{generate_text(9, i + 2)} {passage} {generate_text(9, -i)}")
        for i in range(300)
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (None, passage),
        (-5, long_text),
        (2000, long_text[999:] + passage),
    ]
    rows += [(50, generate_text(30, 999))] * 5
    assert collect_span_removals(spark, rows, 50, shard_bytes=20_000) == Counter(
        reference_span_removals(rows, 50)
    )


def test_drop_duplicate_spans_leaves_no_partial_utf8_characters(spark):
    rows = [
        (1, "shared é"),
        (2, "one shared è two"),
        (3, "shared é"),
        (4, None),
        (5, ""),
    ]
    input_df = documents(spark, rows)
    deduped_df = drop_duplicate_spans(input_df, 6)
    assert deduped_df.columns == input_df.columns
    expected = [(1, "shared é"), (2, "one  two"), (4, None), (5, "")]
    assert collect_multiset(deduped_df, "doc_id", "text") == Counter(expected)


def test_span_removal_handles_empty_input(spark):
    assert not collect_span_removals(spark, [], 50)


def test_repeated_passages_match_reference_on_sample_corpus(spark, corpus_dir):
    expected = Counter()
    rows = read_sample_rows(corpus_dir, "documents", "doc_id", "text")
    for doc_id, spans, remaining_bytes in reference_span_removals(rows, 50):
        removed_length = sum(end - start for start, end in spans)
        expected[
            doc_id,
            removed_length + len(remaining_bytes),
            removed_length,
            len(spans),
            sha256(remaining_bytes).hexdigest(),
        ] += 1
    assert collect_multiset(queries.repeated_passages(spark, corpus_dir)) == expected
