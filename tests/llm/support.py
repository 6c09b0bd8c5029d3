"""Synthetic test data and naive reference implementations of the corpus operators."""

from __future__ import annotations

import random
import re
from collections import Counter
from functools import cache

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64

from loadstone.llm.tokens import tokenizer_path
from loadstone.session import create_literal_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a",
    " \t\r\n\x0b\x0c",
    "It's 3.14, isn't it?  We'll see...\n\n  They'RE here ,.",
    "two  kinds  of　 space\x85 and\x1c a separator \x00 nul",
    "Café ́x ΟΔΟΣ İstanbul ﬁ 日本語のテキスト 👩‍👩‍👧 �",
    "before  <|endoftext|> after<|startoftext|><|ENDOFTEXT|> </w> <|endoftext",
    "a" * 3000,
    "word " * 5000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "ids key given row length start point score shard group part first kept".split()
)


def generate_words(count: int, seed: int = 0) -> list[str]:
    rng = random.Random(seed)
    syllables = "ka lo mi re tu na se vi do é ñu ba ge pi".split()
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(word_count: int, seed: int) -> str:
    return " ".join(generate_words(word_count, seed)).capitalize() + "."


def table(spark, rows, ddl: str):
    """Create a multi-partition DataFrame with extra columns to test for name collisions."""
    df = create_literal_df(spark, rows, ddl).repartition(3)
    extra_columns = [
        name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns
    ]
    return df.withColumns(dict.fromkeys(extra_columns, F.lit("extra")))


def documents(spark, rows):
    return table(spark, rows, "doc_id long, text string")


def read_sample_rows(corpus_dir: str, name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{corpus_dir}/{name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def collect_multiset(df, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns or "*").collect()))


@cache
def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return (
        load_reference_tokenizer(name).encode(text or "", add_special_tokens=False).ids
    )


def token_ids_to_bytes(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def reference_simhash(text: str | None, shingle_size: int = 4) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    hashes = [
        xxh64(" ".join(words[i : i + shingle_size]).encode(), 42).intdigest()
        for i in starts
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def reference_connected_components(nodes, has_edge) -> list[set]:
    components, unvisited = [], set(nodes)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbours = {other for other in unvisited if has_edge(node, other)}
            unvisited -= neighbours
            component += neighbours
        components.append(set(component))
    return components


def reference_duplicate_groups(rows, max_distance: int = 4) -> list[tuple]:
    """Compare all pairs and return each row's id, SimHash and the minimum id in its component."""
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    min_id_by_hash = {}
    nodes = [simhash for _, simhash in fingerprints]
    for group in reference_connected_components(
        nodes, lambda a, b: (a ^ b).bit_count() <= max_distance
    ):
        ids = [
            doc_id
            for doc_id, simhash in fingerprints
            if simhash in group and doc_id is not None
        ]
        min_id_by_hash |= dict.fromkeys(group, min(ids, default=None))
    return [
        (doc_id, simhash, min_id_by_hash[simhash]) for doc_id, simhash in fingerprints
    ]


def reference_span_removals(rows, window_size: int) -> list[tuple]:
    """Index all byte windows and return each row's id, removed spans and remaining bytes."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_id_by_window = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for start in range(len(text) - window_size + 1):
            min_id_by_window.setdefault(text[start : start + window_size], doc_id)
    removals = []
    for doc_id, text in texts:
        mask = bytearray(len(text))
        for start in range(len(text) - window_size + 1 if doc_id is not None else 0):
            if min_id_by_window[text[start : start + window_size]] < doc_id:
                mask[start : start + window_size] = b"x" * window_size
        spans = tuple(match.span() for match in re.finditer(b"x+", mask))
        removals.append(
            (
                doc_id,
                spans,
                bytes(byte for byte, masked in zip(text, mask) if not masked),
            )
        )
    return removals
