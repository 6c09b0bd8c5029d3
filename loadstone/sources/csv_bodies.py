"""Decode a column of complete CSV documents, each with its own header.

Spark's CSV reader and `from_csv` bind columns by position, and `from_csv` takes a single line, so
neither can read bodies with varying column order and multiline quoted fields. Bodies are therefore
decoded by Arrow's CSV reader on the executors, a few MB at a time. Each body stays in one row, so
no shuffle is needed and a whole body can be validated with a column expression.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv as arrow_csv
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.operators.reshape import with_pushdown_barrier

# Decoding uses over ten times the input size in memory, and Spark's batches can be tens of MB.
SLICE_BYTES = 2 * 2**20

_NUMBER_PATTERN = r"^[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|(?i:inf(?:inity)?))$"
_NON_EMPTY_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"|[^",\r\n]+)'


@dataclass(frozen=True)
class CsvColumn:
    """A required CSV column, with its exact header name and its output column name."""

    header: str
    name: str
    numeric: bool = False


@dataclass(frozen=True)
class CsvFormat:
    """A feed's CSV columns in their usual order, and the tokens that represent null."""

    columns: tuple[CsvColumn, ...]
    null_tokens: tuple[str, ...] = ("", "NA", "NaN", "null")

    def with_rows(self, responses: DataFrame, body: Column | str = "body") -> DataFrame:
        """Parse `body` into `rows`, an array of structs of the declared columns and `bad_number`.

        Columns are matched by header name, and undeclared ones are dropped. Blank lines are
        skipped. Null tokens and fields missing from short rows become null. Any other non-numeric
        text in a numeric column also becomes null, and sets `bad_number`.

        `rows` is null for a malformed body: its header lacks a column, its quoting is invalid, a
        row has more fields than the header, or an unquoted field contains a bare carriage return.
        """
        fields = (
            f"`{c.name}`: {'double' if c.numeric else 'string'}" for c in self.columns
        )

        @F.arrow_udf(f"array<struct<{', '.join(fields)}, bad_number: boolean>>")
        def decode_csv(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for bodies in batches:
                yield from map(self.decode, _iter_slices(bodies))

        return with_pushdown_barrier(responses, "rows", decode_csv(body))

    def decode(self, bodies: pa.Array) -> pa.Array:
        """Decode a batch of bodies, first normalizing the few that are not in canonical form."""
        header = [column.header for column in self.columns]
        row_pattern = rf"{_NON_EMPTY_FIELD_PATTERN}(?:,{_NON_EMPTY_FIELD_PATTERN}?){{{len(header) - 1}}}\r?\n"
        canonical_mask = pc.match_substring_regex(
            bodies, rf"^{re.escape(','.join(header))}\r?\n(?:{row_pattern})*$"
        )
        texts = [
            body.partition("\n")[2] if is_canonical else _normalize_body(body, header)
            for body, is_canonical in zip(
                bodies.to_pylist(), canonical_mask.to_pylist()
            )
        ]
        unquoted = pc.replace_substring_regex(
            pa.array(texts, pa.large_string()), '"[^"]*"', ""
        )
        row_counts = pc.count_substring(unquoted, "\n")
        offsets = pa.array(
            np.cumsum([0, *row_counts.fill_null(0).to_numpy()]), pa.int32()
        )
        rows = self._read_regular("".join(filter(None, texts)))
        return pa.ListArray.from_arrays(offsets, rows, mask=row_counts.is_null())

    def _read_regular(self, lines: str) -> pa.StructArray:
        names = [column.name for column in self.columns]
        data = f"{','.join(names)}\n{lines}".encode()
        table = arrow_csv.read_csv(
            pa.py_buffer(data),
            arrow_csv.ReadOptions(use_threads=False, block_size=len(data)),
            arrow_csv.ParseOptions(newlines_in_values=True),
            arrow_csv.ConvertOptions(
                column_types=dict.fromkeys(names, pa.string()),
                null_values=list(self.null_tokens),
                strings_can_be_null=True,
            ),
        )
        arrays = []
        bad_number_masks = [pa.repeat(False, len(table))]
        for column in self.columns:
            array = table[column.name].combine_chunks()
            if column.numeric:
                trimmed = pc.ascii_trim(array, " ")
                is_number = pc.match_substring_regex(trimmed, _NUMBER_PATTERN)
                bad_number_masks.append(pc.invert(is_number).fill_null(False))
                array = pc.if_else(is_number, trimmed, None).cast(pa.float64())
            arrays.append(array)
        bad_number = reduce(pc.or_, bad_number_masks)
        return pa.StructArray.from_arrays([*arrays, bad_number], [*names, "bad_number"])


def _iter_slices(bodies: pa.Array) -> Iterator[pa.Array]:
    """Yield slices of whole bodies up to `SLICE_BYTES`. An oversized body gets its own slice."""
    offsets = np.cumsum([0, *pc.binary_length(bodies).fill_null(0).to_pylist()])
    start = 0
    while start < len(bodies):
        boundary = (
            np.searchsorted(offsets, offsets[start] + SLICE_BYTES, side="right") - 1
        )
        stop = max(int(boundary), start + 1)
        yield bodies[start:stop]
        start = stop


def _normalize_body(body: str | None, columns: Sequence[str]) -> str | None:
    """Rewrite a body's rows with only the given columns. Return None if it is malformed."""
    if not body:
        return None
    csv.field_size_limit(max(csv.field_size_limit(), len(body)))
    try:
        header, *rows = filter(
            None, csv.reader(io.StringIO(body, newline="\n"), strict=True)
        )
        indices = [header.index(name) for name in columns]
    except (csv.Error, ValueError):
        return None
    if any(len(row) > len(header) for row in rows):
        return None
    buffer = io.StringIO(newline="")
    csv.writer(buffer).writerows(
        [row[i] if i < len(row) else "" for i in indices] for row in rows
    )
    return buffer.getvalue()
