"""Test both BPE encoders and the decoder against the tokenizers library."""

import json
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loadstone.llm import bpe, queries
from loadstone.llm.tokens import build_library_encoder, tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    token_ids_to_bytes,
    collect_multiset,
    documents,
    reference_token_ids,
    load_reference_tokenizer,
    generate_text,
    read_sample_rows,
    table,
)

TOKENIZERS = [queries.BYTE_TOKENIZER, queries.WORD_TOKENIZER]
EDGE_CASE_FRAGMENTS = [*" \n\t.,'!-0aeEsß ́ ", "the", "aaa", "ll", "<|endoftext|>", "é"]
TEXTS = st.text(max_size=40) | st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30
).map("".join)


@pytest.mark.parametrize("name", TOKENIZERS)
@pytest.mark.parametrize(
    "make_encoder", [bpe.build_trie_encoder, build_library_encoder]
)
def test_batch_encoding_matches_per_text_encoding(spark, make_encoder, name):
    encoder = make_encoder(spark, tokenizer_path(name))

    @settings(max_examples=300, deadline=None, database=None)
    @given(st.lists(TEXTS, min_size=1, max_size=5))
    def assert_matches_reference(texts):
        actual = encoder(pa.array(texts).cast(pa.binary())).to_pylist()
        assert actual == [
            token_ids_to_bytes(reference_token_ids(name, text)) for text in texts
        ]

    assert_matches_reference()


@pytest.mark.parametrize("name", TOKENIZERS)
def test_encodes_and_decodes_edge_case_rows(spark, name):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(60_000, 1)),
        (3, "a"),
        (3, "a"),
    ]
    path = tokenizer_path(name)
    actual = bpe.decode(bpe.encode(documents(spark, rows), path), path).collect()
    assert len(actual) == len(rows)
    for row in actual:
        ids = reference_token_ids(name, row.text)
        assert (row.ids, row.key) == (token_ids_to_bytes(ids), "extra")
        assert row.decoded == load_reference_tokenizer(name).decode(
            ids, skip_special_tokens=False
        )


@pytest.mark.parametrize("name", TOKENIZERS)
def test_decode_matches_library_for_unknown_ids_and_invalid_utf8(spark, name):
    cases = [
        [],
        [70_000],
        [5, 70_000, 6, 2**32 - 1],
        reference_token_ids(name, "日本語")[:-1],
        [160, 64],
    ]
    ids_df = table(
        spark, [(None,), *((token_ids_to_bytes(ids),) for ids in cases)], "ids binary"
    )
    decode = load_reference_tokenizer(name).decode
    expected = {
        token_ids_to_bytes(ids): decode(ids, skip_special_tokens=False) for ids in cases
    }
    decoded_df = bpe.decode(ids_df, tokenizer_path(name)).select("ids", "decoded")
    assert dict(decoded_df.collect()) == expected | {None: ""}


def test_empty_input(spark):
    path = tokenizer_path(queries.WORD_TOKENIZER)
    assert bpe.decode(bpe.encode(documents(spark, []), path), path).collect() == []


def test_text_is_not_split_when_tokenizer_merges_across_spaces(spark, tmp_path):
    config = json.loads(Path(tokenizer_path(queries.BYTE_TOKENIZER)).read_text())
    config["pre_tokenizer"] |= {"use_regex": False, "add_prefix_space": True}
    (path := tmp_path / "whole.json").write_text(json.dumps(config))
    text = "One, two.\n\nThree  four"
    expected = token_ids_to_bytes(Tokenizer.from_file(str(path)).encode(text).ids)
    for make_encoder in (bpe.build_trie_encoder, build_library_encoder):
        assert make_encoder(spark, str(path))(
            pa.array([text.encode()])
        ).to_pylist() == [expected]


def test_rejects_unsupported_model(spark, tmp_path):
    config = json.loads(Path(tokenizer_path(queries.BYTE_TOKENIZER)).read_text())
    config["model"]["dropout"] = 0.1
    (path := tmp_path / "dropout.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="plain byte-level"):
        bpe.build_trie_encoder(spark, str(path))


def test_round_trip_matches_reference_on_sample_corpus(spark, corpus_dir):
    expected = set()
    for doc_id, text in read_sample_rows(corpus_dir, "documents", "doc_id", "text"):
        ids = reference_token_ids(queries.WORD_TOKENIZER, text)
        decoded = load_reference_tokenizer(queries.WORD_TOKENIZER).decode(
            ids, skip_special_tokens=False
        )
        digests = (
            sha256(data).hexdigest()
            for data in (token_ids_to_bytes(ids), decoded.encode())
        )
        expected.add((doc_id, len(ids), *digests))
    assert set(collect_multiset(queries.bpe_round_trip(spark, corpus_dir))) == expected
