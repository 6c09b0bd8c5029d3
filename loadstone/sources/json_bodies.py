"""Decode a column of JSON documents against a declared list of leaf fields.

`from_json` returns null for missing fields, explicit nulls and truncated documents alike, and
ignores anything after the first value. A bad response could then overwrite good data. Bodies are
therefore parsed strictly on the executors, one Arrow batch at a time, into typed, nested records.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from loadstone.operators.reshape import with_pushdown_barrier

BAD_JSON = "bad_json"
BAD_SHAPE = "bad_shape"

_INT64_RANGE = range(-(2**63), 2**63)
_MAX_INT64_CHARS = len(str(_INT64_RANGE.start))
_STRING_OR_BRACKET = re.compile(r'("(?:[^"\\]++|\\.)*+"?|[][{}])', re.DOTALL)
# Integers are kept as byte strings, since Python limits the number of digits it converts to int.
_JSON_TYPES = {
    str: "string",
    bytes: "number",
    float: "number",
    bool: "boolean",
    list: "array",
    type(None): "null",
}

# Maps the path of each declared leaf field present in a record to its value.
Record = dict[str, Any]


@dataclass(frozen=True)
class Leaf:
    """An expected leaf field of a record. It is always nullable.

    Attributes:
        path: The dot-separated field path.
        accepts: `str`, `int` or both. Decoded as a string unless it accepts only integers.
    """

    path: str
    accepts: tuple[type, ...] = (str,)


@dataclass(frozen=True)
class JsonFormat:
    """A feed's leaf fields, and the optional envelope field that contains its array of records."""

    leaves: tuple[Leaf, ...]
    envelope: str | None = None

    def with_records(
        self,
        responses: DataFrame,
        include: Collection[str] | None = None,
        body: Column | str = "body",
    ) -> DataFrame:
        """Parse `body` into a `records` column of nested structs, or an error code in `fault`.

        Undeclared fields are dropped, and a leaf missing from only some records is null in those.
        `fault` is `bad_json` unless the body is exactly one JSON value. It is `bad_shape` if a
        record is not an object, a leaf has an invalid value, or a leaf is missing from all records.
        All leaves are validated, even if `include` selects only some for output.
        """

        @F.arrow_udf(
            from_arrow_type(self.decode(pa.array([], pa.string()), include).type)
        )
        def decode_json(bodies: pa.Array) -> pa.Array:
            return self.decode(bodies, include)

        decoded = with_pushdown_barrier(responses, "_decoded", decode_json(body))
        return decoded.select(*responses.columns, "_decoded.*")

    def shapes(self, body: Column) -> Column:
        """Return a JSON list of leaf paths and types for each record in a valid body."""

        def infer_shapes(text: str | None) -> list[str]:
            objects, _, _ = self._parse(text)
            return [json.dumps(list(_iter_leaves(obj))) for obj in objects]

        @F.arrow_udf("array<string>")
        def json_shapes(bodies: pa.Array) -> pa.Array:
            return pa.array(
                map(infer_shapes, bodies.to_pylist()), pa.list_(pa.string())
            )

        return json_shapes(body)

    def decode(
        self, bodies: pa.Array, include: Collection[str] | None = None
    ) -> pa.Array:
        """Decode a batch of bodies to structs of `records` and `fault`."""
        leaves = [
            leaf for leaf in self.leaves if include is None or leaf.path in include
        ]
        paths = [leaf.path for leaf in leaves]
        values, offsets, errors = [], [0], []
        for body in bodies.to_pylist():
            _, records, error = self._parse(body)
            for record in records:
                values.extend(map(record.get, paths))
            offsets.append(offsets[-1] + len(records))
            errors.append(error)

        columns = {
            leaf.path: _to_arrow_array(leaf, values[i :: len(leaves)])
            for i, leaf in enumerate(leaves)
        }
        errors = pa.array(errors, pa.string())
        records = _to_struct_array(_unflatten(columns))
        record_lists = pa.ListArray.from_arrays(
            offsets, records, mask=errors.is_valid()
        )
        return pa.StructArray.from_arrays([record_lists, errors], ["records", "fault"])

    @cached_property
    def _declared(self) -> dict:
        return _unflatten({leaf.path: leaf for leaf in self.leaves})

    def _parse(self, body: str | None) -> tuple[list[dict], list[Record], str | None]:
        """Return a body's JSON objects, records and error code. Both lists are empty on error."""
        try:
            document = _parse_json(body or "")
        except ValueError:
            return [], [], BAD_JSON
        objects = [document]
        if self.envelope is not None:
            objects = isinstance(document, dict) and document.get(self.envelope)
        if not isinstance(objects, list) or not all(
            isinstance(item, dict) for item in objects
        ):
            return [], [], BAD_SHAPE
        records: list[Record] = [{} for _ in objects]
        is_valid = all(
            _extract_leaves(self._declared, *pair) for pair in zip(objects, records)
        )
        if not is_valid or len(set().union(*records)) < len(self.leaves):
            return [], [], BAD_SHAPE
        return objects, records, None


def _parse_json(text: str) -> Any:
    """Parse exactly one JSON value of any depth, or raise `ValueError`."""
    try:
        return _parse_with_placeholders(text, [])
    except RecursionError:
        return _parse_iteratively(text)


def _parse_with_placeholders(text: str, children: list) -> Any:
    """Parse text, replacing each `NaN` placeholder (not valid JSON) with the next child value."""
    remaining = children[::-1]

    def resolve_placeholder(name: str) -> Any:
        if not remaining:
            raise ValueError(f"{name} is not JSON")
        return remaining.pop()

    return json.loads(text, parse_int=str.encode, parse_constant=resolve_placeholder)


def _parse_iteratively(text: str) -> Any:
    """Parse each array and object separately, innermost first, to avoid recursion."""
    stack: list[tuple[list[str], list]] = [([], [])]
    for token in _STRING_OR_BRACKET.split(text):
        if token in ("[", "{"):
            stack.append(([], []))
        stack[-1][0].append(token)
        if token in ("]", "}") and len(stack) > 1:
            tokens, children = stack.pop()
            stack[-1][0].append(" NaN ")
            stack[-1][1].append(_parse_with_placeholders("".join(tokens), children))
    tokens, children = stack.pop()
    if stack:
        raise ValueError("A bracket is never closed")
    return _parse_with_placeholders("".join(tokens), children)


def _extract_leaves(schema: dict, obj: dict, record: Record) -> bool:
    """Copy the declared leaves from `obj` into `record`. Return whether all values are valid."""
    for name, expected in schema.items():
        if name not in obj:
            continue
        value = obj[name]
        if isinstance(expected, dict):
            if isinstance(value, dict) and not _extract_leaves(expected, value, record):
                return False
        elif (
            value is None
            or type(value) in expected.accepts
            or _accepts_integer(expected, value)
        ):
            record[expected.path] = value
        elif not isinstance(value, dict):
            return False
    return True


def _accepts_integer(leaf: Leaf, value: Any) -> bool:
    if not isinstance(value, bytes) or int not in leaf.accepts:
        return False
    return str in leaf.accepts or (
        len(value) <= _MAX_INT64_CHARS and int(value) in _INT64_RANGE
    )


def _iter_leaves(obj: dict) -> Iterator[tuple[str, str]]:
    """Yield the dotted path and JSON type of every non-object value, at any depth."""
    path: list[str] = []
    stack = [(0, name, value) for name, value in obj.items()]
    while stack:
        depth, name, value = stack.pop()
        path[depth:] = [name]
        if isinstance(value, dict):
            stack += [(depth + 1, *item) for item in value.items()]
        else:
            yield ".".join(path), _JSON_TYPES[type(value)]


def _to_arrow_array(leaf: Leaf, values: list) -> pa.Array:
    try:
        strings = pa.array(values, pa.string())
    except UnicodeEncodeError:
        # Replace unpaired surrogates from JSON escapes with a question mark.
        encoded = (
            v.encode(errors="replace") if isinstance(v, str) else v for v in values
        )
        strings = pa.array(encoded, pa.string())
    return strings if str in leaf.accepts else strings.cast(pa.int64())


def _unflatten(values_by_path: Mapping[str, Any]) -> Any:
    """Convert a mapping keyed by dotted path into nested dictionaries."""
    if "" in values_by_path:
        return values_by_path[""]
    fields: dict[str, dict[str, Any]] = defaultdict(dict)
    for path, value in values_by_path.items():
        name, _, subpath = path.partition(".")
        fields[name][subpath] = value
    return {name: _unflatten(children) for name, children in fields.items()}


def _to_struct_array(columns: dict | pa.Array) -> pa.Array:
    if not isinstance(columns, dict):
        return columns
    return pa.StructArray.from_arrays(
        list(map(_to_struct_array, columns.values())), list(columns)
    )
