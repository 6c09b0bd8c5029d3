"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loadstone.llm import queries
from loadstone.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_edges,
    near_duplicate_groups,
    segment_counts,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    documents,
    reference_connected_components,
    reference_duplicate_groups,
    generate_text,
    read_sample_rows,
    table,
)


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def make_edge_case_rows() -> list[tuple]:
    original = generate_text(600, 0)
    near_duplicates = [
        (100 + i, f"{original} {generate_text(i % 9 + 1, i)}") for i in range(30)
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        *near_duplicates,
        *[(200, "the same row")] * 40,
        (201, "THE\tSame\nROW"),
        (201, generate_text(50, 1)),
        (None, original),
        (None, generate_text(50, 2)),
        (None, generate_text(50, 2)),
        (300, generate_text(80_000, 3)),
    ]


def test_segment_counts_encodes_popcount_per_segment(spark):
    fingerprints = [0, 2**64 - 1, *map(random.Random(0).getrandbits, [64] * 50)]
    fingerprints_df = table(
        spark, [(to_signed_int64(value),) for value in fingerprints], "fingerprint long"
    )
    for value, embedding in fingerprints_df.select(
        "fingerprint", segment_counts(F.col("fingerprint"))
    ).collect():
        for shift in range(0, 64, 2):
            assert embedding >> shift & 3 == 2 ** (value >> shift & 3).bit_count() - 1


@pytest.mark.parametrize(
    ("max_distance", "tile"), [(0, 256), (3, 256), (4, 256), (4, 16), (6, 64)]
)
def test_grid_join_preserves_connected_components(
    spark, small_batches, max_distance, tile
):
    rng = random.Random(max_distance)

    def flip_random_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centres = [rng.getrandbits(64) for _ in range(120)]
    fingerprints = {
        flip_random_bits(value, max_distance + i % 4 // 3)
        for i, value in enumerate(centres)
    }
    fingerprints |= {
        *centres,
        *(flip_random_bits(centres[0], rng.randint(1, 4)) for _ in range(100)),
    }
    fingerprints_df = table(
        spark, [(to_signed_int64(value),) for value in fingerprints], "fingerprint long"
    )
    edges = {
        frozenset(edge)
        for edge in find_fingerprint_edges(
            fingerprints_df, max_distance, tile
        ).collect()
    }
    actual = reference_connected_components(
        fingerprints, lambda a, b: frozenset(map(to_signed_int64, (a, b))) in edges
    )
    expected = reference_connected_components(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= max_distance
    )
    assert sorted(map(sorted, actual)) == sorted(map(sorted, expected))


def test_near_duplicate_groups_handles_edge_cases(spark, as_on_a_cluster):
    expected = [
        (doc_id, to_signed_int64(fingerprint), min_doc_id)
        for doc_id, fingerprint, min_doc_id in reference_duplicate_groups(
            make_edge_case_rows()
        )
    ]
    assert collect_multiset(
        near_duplicate_groups(documents(spark, make_edge_case_rows()))
    ) == Counter(expected)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    input_df = documents(spark, make_edge_case_rows())
    deduped_df = drop_near_duplicates(input_df)
    assert deduped_df.columns == input_df.columns
    assert collect_multiset(deduped_df, "doc_id") == Counter(
        {
            (min_doc_id,)
            for _, _, min_doc_id in reference_duplicate_groups(make_edge_case_rows())
        }
    )
    assert not collect_multiset(deduped_df) - collect_multiset(input_df)


def test_near_duplicate_groups_handles_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_simhash_groups_match_reference_on_sample_corpus(spark, corpus_dir):
    groups = reference_duplicate_groups(
        read_sample_rows(corpus_dir, "documents", "doc_id", "text")
    )
    expected = Counter(
        (doc_id, f"{fingerprint:016x}", min_doc_id)
        for doc_id, fingerprint, min_doc_id in groups
    )
    assert collect_multiset(queries.simhash_groups(spark, corpus_dir)) == expected
