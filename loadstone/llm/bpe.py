"""Byte-pair encoding (BPE) in a single traversal of a trie of distinct words, plus decoding.

Removing the last token from a BPE encoding leaves the encoding of the remaining prefix. Each prefix
therefore only needs its last token: the unique token that is a suffix of it and is compatible with
the preceding token (van Antwerpen and Neubeck, "So many tokens, so little time", 2024). A
depth-first traversal finds that token once per trie node, for all words sharing that prefix.

Each task keeps its own trie and cache of recent words, so no text is shuffled.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loadstone.llm.batches import (
    flatten_binary_array,
    limit_arrow_batch_size,
    cache_per_worker,
)
from loadstone.llm.tokens import (
    ID_BYTES,
    ID_TYPE,
    Encoder,
    build_caching_encoder,
    pack_ids,
    get_component_steps,
    with_token_ids,
)

# With an end-of-word suffix, a word's last character is shifted to a distinct code point.
_WORD_END_SHIFT = 0x200
_PAIR_CACHE_SIZE = 2**17
# Symbols beyond this depth share one edge, so very long words don't need a node per symbol.
_MAX_TRIE_DEPTH = 64


def encode(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add or replace `ids` by encoding the full `text` with the byte-level BPE in `tokenizer_file`.

    Special tokens are not added, but any that appear in the text map to their ids. Null or empty
    text yields no ids. Rows are encoded independently, preserving duplicates and other columns.
    """
    return with_token_ids(
        documents, build_trie_encoder(documents.sparkSession, tokenizer_file)
    )


def decode(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add or replace `decoded` by decoding `ids` to text, including special tokens.

    With a byte-level decoder, the bytes are restored and invalid UTF-8 becomes U+FFFD. Without a
    decoder, tokens are joined with spaces. Unknown ids are skipped, and null `ids` decode to an
    empty string.
    """
    limit_arrow_batch_size(df.sparkSession)
    definition = _read_definition(tokenizer_file)
    get_table = cache_per_worker(
        df.sparkSession, lambda: _build_decode_table(definition)
    )
    sep = b"" if definition["decoder"] else b" "

    # Pass the ids through the UDF, otherwise Spark would evaluate an upstream encoder twice.
    @F.arrow_udf("ids binary, text binary")
    def decode_batch(packed_ids: pa.Array) -> pa.Array:
        data, offsets = flatten_binary_array(packed_ids)
        tokens = get_table().take(np.minimum(data.view(ID_TYPE), len(get_table()) - 1))
        unknown_indices = np.flatnonzero(tokens.is_null())
        offsets = offsets // ID_BYTES - np.searchsorted(
            unknown_indices, offsets // ID_BYTES
        )
        texts = pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, tokens.drop_null()), sep
        )
        return pa.StructArray.from_arrays([packed_ids, texts], ["ids", "text"])

    result = decode_batch("ids")
    text = F.make_valid_utf8(result.text.cast("string"))
    return df.withColumns({"ids": result.ids, "decoded": text})


def build_trie_encoder(spark: SparkSession, tokenizer_file: str) -> Encoder:
    """Build an encoder that uses `tokenizers` only for normalization and pre-tokenization."""
    definition = _read_definition(tokenizer_file)

    def build_encoder() -> Encoder:
        vocabulary = Vocabulary(definition["model"])
        splitter = _WordSplitter(definition)

        def encode_texts(texts: list[str]) -> list[bytes]:
            split_texts = [tuple(splitter.words(text)) for text in texts]
            distinct = {
                word for words in split_texts for word in words
            } - splitter.added_ids.keys()
            ids_by_word = vocabulary.encode_words(distinct) | splitter.added_ids
            return [b"".join(map(ids_by_word.get, words)) for words in split_texts]

        return build_caching_encoder(definition, encode_texts)

    get_encoder = cache_per_worker(spark, build_encoder)
    return lambda texts: get_encoder()(texts)


class Vocabulary:
    """The tokens and merges of a BPE model, indexed for looking up the last token of a prefix."""

    def __init__(self, model: dict) -> None:
        ids = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self._end_shift = _WORD_END_SHIFT if suffix else 0
        alphabet = [token for token in ids if len(token) == 1]
        text_by_id = {ids[char]: char for char in alphabet}
        text_by_id |= {ids[char + suffix]: self._symbols(char) for char in alphabet}
        self._ranks: dict[tuple[int, int], int] = {}
        self._origins: dict[int, tuple[int, int, int]] = dict.fromkeys(
            text_by_id, (-1, -1, -1)
        )
        for rank, merge in enumerate(model["merges"]):
            first, second = merge.split(" ") if isinstance(merge, str) else merge
            left = ids[first]
            right = ids[second]
            merged = ids[first + second]
            # A token is unreachable if an earlier merge crosses the boundary between its parts.
            if (
                left in text_by_id
                and right in text_by_id
                and self._stay_apart(left, right)
            ):
                text_by_id[merged] = text_by_id[left] + text_by_id[right]
                self._origins[merged] = rank, left, right
            self._ranks[left, right] = rank
        self._lengths = {token: len(text) for token, text in text_by_id.items()}
        self._endings = _suffix_tokens_by_prefix(text_by_id)
        self._can_follow = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Encode non-empty words, processing each shared prefix only once."""
        suffix_tokens = self._endings
        can_follow = self._can_follow
        encodings = {}
        # Last token of each prefix on the path to the current node, indexed by prefix length.
        path = [-1]
        stack = [(0, "", edge, node) for edge, node in self._trie(words).items()]
        while stack:
            depth, suffix, edge, node = stack.pop()
            del path[depth + 1 :]
            for symbol in edge:
                depth, suffix = depth + 1, suffix + symbol
                while suffix not in suffix_tokens:
                    suffix = suffix[1:]
                for token, length in suffix_tokens[suffix]:
                    if length == depth or can_follow(path[depth - length], token):
                        path.append(token)
                        break
            for edge, child in node.items():
                if edge:
                    stack.append((depth, suffix, edge, child))
                else:
                    encodings[child] = self._read_back(path)
        return encodings

    def _trie(self, words: Iterable[str]) -> dict:
        """Build a trie of nested dicts. The empty key holds the word that ends at a node."""
        root: dict = {}
        for word in words:
            node, edges = root, self._symbols(word)
            if len(edges) > _MAX_TRIE_DEPTH:
                edges = [*edges[:_MAX_TRIE_DEPTH], edges[_MAX_TRIE_DEPTH:]]
            for edge in edges:
                node = node.get(edge) or node.setdefault(edge, {})
            node[""] = word
        return root

    def _read_back(self, path: list[int]) -> bytes:
        ids, depth = [], len(path) - 1
        while depth:
            ids.append(path[depth])
            depth -= self._lengths[path[depth]]
        return pack_ids(ids[::-1])

    def _symbols(self, word: str) -> str:
        return word[:-1] + chr(ord(word[-1]) + self._end_shift)

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether the concatenated text of two tokens encodes to the same two tokens.

        Undo their merges, latest first, to check if a merge across the boundary takes precedence.
        """
        rank_limit = math.inf
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_inner = self._origins[left]
            right_rank, right_inner, _ = self._origins[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_inner
            elif right_rank >= 0:
                # Equal-rank merges apply left to right, so the cross-boundary merge wins a tie.
                rank_limit, right = right_rank + 1, right_inner
            else:
                return True
        return False


class _WordSplitter:
    """Pre-tokenizer that splits text into byte-level words and emits added tokens as ids."""

    def __init__(self, definition: dict) -> None:
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        tokenizer = Tokenizer.from_str(json.dumps(definition | empty_model))
        self._normalize = (
            tokenizer.normalizer.normalize_str if definition["normalizer"] else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._added = {
            added["content"]: added["id"] for added in definition["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self.added_ids = {token: pack_ids([token]) for token in self._added.values()}

    def words(self, text: str) -> Iterator[str | int]:
        for part in self._added_pattern.split(text):
            if part in self._added:
                yield self._added[part]
            else:
                for word, _ in self._split(self._normalize(part)):
                    yield word


def _suffix_tokens_by_prefix(
    text_by_id: dict[int, str],
) -> dict[str, tuple[tuple[int, int], ...]]:
    """Map each token prefix to the (id, length) pairs of its suffix tokens, longest first."""
    id_by_text = {text: token for token, text in text_by_id.items()}
    prefixes = {text[:end] for text in id_by_text for end in range(1, len(text) + 1)}
    suffix_tokens: dict[str, tuple[tuple[int, int], ...]] = {"": ()}
    for prefix in sorted(prefixes, key=len):
        suffix = prefix[1:]
        while suffix not in suffix_tokens:
            suffix = suffix[1:]
        exact_match = (
            ((id_by_text[prefix], len(prefix)),) if prefix in id_by_text else ()
        )
        suffix_tokens[prefix] = exact_match + suffix_tokens[suffix]
    return suffix_tokens


def _byte_alphabet() -> dict[str, int]:
    """Map characters to bytes. Printable bytes represent themselves; the rest start at U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(0x100)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(0x100 + i): byte for i, byte in enumerate(non_printable)
    }


def _build_decode_table(definition: dict) -> pa.Array:
    """Build the id-to-bytes lookup table, with nulls for unused ids and a trailing sentinel."""
    alphabet = _byte_alphabet()
    text_by_id = {token: text for text, token in definition["model"]["vocab"].items()}
    text_by_id |= {
        added["id"]: added["content"] for added in definition["added_tokens"]
    }
    bytes_by_id = {
        token: (
            bytes(map(alphabet.get, text))
            if definition["decoder"] and alphabet.keys() >= set(text)
            else text.encode()
        )
        for token, text in text_by_id.items()
    }
    return pa.array(map(bytes_by_id.get, range(max(bytes_by_id) + 2)), pa.binary())


def _read_definition(tokenizer_file: str) -> dict:
    definition = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
    model = definition["model"]
    options = list(
        map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
    )
    for added in definition["added_tokens"]:
        options += [added["lstrip"], added["rstrip"], added["single_word"]]
        options.append(added["normalized"] and definition["normalizer"])
    is_supported = (
        model["type"] == "BPE"
        and not any(options)
        and _byte_alphabet().keys() <= model["vocab"].keys()
        and [
            step["type"]
            for step in get_component_steps(definition["pre_tokenizer"])[-1:]
        ]
        == ["ByteLevel"]
        and (
            definition["decoder"] is None
            or definition["decoder"]["type"] == "ByteLevel"
        )
    )
    if not is_supported:
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE")
    return definition
