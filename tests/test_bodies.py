"""Tests for decoding CSV and JSON response bodies. The malformed bodies are synthetic."""

import csv
import io
import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadstone.sources.csv_bodies import CsvColumn, CsvFormat
from loadstone.sources.json_bodies import JsonFormat, Leaf

CSV = CsvFormat(
    (
        CsvColumn("Id", "id"),
        CsvColumn("mag", "mag", numeric=True),
        CsvColumn("place", "place"),
    )
)
JSON = JsonFormat(
    (Leaf("n", (int,)), Leaf("name.first", (str, int))), envelope="results"
)


def decode_csv(*bodies):
    decoded = CSV.decode(pa.array(bodies, pa.string())).to_pylist()
    return [rows and [tuple(row.values()) for row in rows] for rows in decoded]


def decode_json(body):
    return JSON.decode(pa.array([body], pa.string()))[0].as_py()


@pytest.mark.parametrize(
    ("body", "rows"),
    [
        ("Id,mag,place\n", []),
        ("Id,mag,place", []),
        (
            'Id,mag,place\r\na,1.5,"x, ""y""\r\nz\\"\r\n',
            [("a", 1.5, 'x, "y"\r\nz\\', False)],
        ),
        ("place,spare,Id,mag\n p ,s,a,-2e1", [("a", -20.0, " p ", False)]),
        (
            "Id,mag,place\n\na\n\n,,\n",
            [("a", None, None, False), (None, None, None, False)],
        ),
        ('Id,mag,place\nNA,NaN,"null"\n', [(None, None, None, False)]),
        (
            "Id,mag,place\na,deep,\nb,1d,\n",
            [("a", None, None, True), ("b", None, None, True)],
        ),
        ('Id,mag,place\na, 1 ,5" of snow\n', [("a", 1.0, '5" of snow', False)]),
        ("Id,mag,place,Id\na,1,p,b\n", [("a", 1.0, "p", False)]),
    ],
)
def test_decodes_csv_rows(body, rows):
    assert decode_csv(body) == [rows]


@pytest.mark.parametrize(
    "body",
    [
        None,
        "",
        "\n",
        "<html>",
        "id,mag,place\n",
        'Id,mag,place\na,1,"cut',
        "Id,mag,place\na,1,p,\n",
        "Id,mag,place\na,1,bare\rreturn\n",
    ],
)
def test_malformed_csv_body_does_not_affect_rest_of_batch(body):
    valid_body = "Id,mag,place\na,1,p\n"
    assert decode_csv(valid_body, body, valid_body) == [
        [("a", 1.0, "p", False)],
        None,
        [("a", 1.0, "p", False)],
    ]


@pytest.mark.parametrize("header", ["Id,mag,place", "Id,mag,place,spare"])
def test_long_csv_field_is_not_truncated(header):
    place = "far, and wide\n" * 200_000
    assert decode_csv(f'{header}\na,1,"{place}"\n') == [[("a", 1.0, place, False)]]


def test_large_csv_batch_is_fully_decoded_in_bounded_chunks(spark):
    class MemoryLimitedCsvFormat(CsvFormat):
        def decode(self, bodies):
            if len(bodies) > 1 and bodies.nbytes > 4_000_000:
                raise MemoryError(f"{bodies.nbytes} bytes at once")
            return super().decode(bodies)

    lengths = [
        None,
        *range(50_000, 50_100),
        5_000_000,
        None,
        *range(60_000, 60_100),
        None,
    ]
    bodies = [
        size and f"Id,mag,place\n{i},1,{'x' * size}\n" for i, size in enumerate(lengths)
    ]
    responses_df = spark.createDataFrame(
        list(enumerate(bodies)), "number int, body string"
    ).coalesce(1)
    decoded_df = MemoryLimitedCsvFormat(CSV.columns).with_rows(responses_df)
    actual = decoded_df.selectExpr(
        "number", "rows.id", "length(rows[0].place)"
    ).collect()
    assert actual == [(i, size and [str(i)], size) for i, size in enumerate(lengths)]


TEXTS = st.text(alphabet='a ,"\\\r\n\0é🌋﻿', min_size=1)
ROWS = st.lists(
    st.tuples(TEXTS, st.none() | st.floats(allow_nan=False), st.none() | TEXTS),
    max_size=4,
)
HEADERS = st.just(["Id", "mag", "place"]) | st.permutations(
    ["Id", "mag", "place", "spare"]
)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(ROWS, HEADERS, st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
    )
)
def test_csv_round_trip(documents):
    bodies = []
    for rows, header, quoting in documents:
        buffer = io.StringIO()
        writer = csv.DictWriter(buffer, header, quoting=quoting)
        writer.writeheader()
        writer.writerows(dict(zip(("Id", "mag", "place"), row)) for row in rows)
        bodies.append(buffer.getvalue())
    assert decode_csv(*bodies) == [
        [(*row, False) for row in rows] for rows, *_ in documents
    ]


def test_json_decoding_distinguishes_nulls_empty_strings_and_integers():
    records = [
        {"n": 1, "name": {"first": 10**30, "extra": []}},
        {"name": {"first": ""}},
        {"name": None},
    ]
    assert decode_json(json.dumps({"results": records}, indent=1)) == {
        "records": [
            {"n": 1, "name": {"first": "1" + "0" * 30}},
            {"n": None, "name": {"first": ""}},
            {"n": None, "name": {"first": None}},
        ],
        "fault": None,
    }


@pytest.mark.parametrize(
    "extra",
    [
        '"name.first": "EXTRA"',
        '"long": ' + "9" * 5_000,
        '"deep": ' + '{"a": ' * 1_200 + "1" + "}" * 1_200,
        '"deeper": ' + '{"]\\"": [1, ' * 30_000 + '"{"' + "]}" * 30_000,
    ],
    ids=lambda extra: extra[:12],
)
def test_extra_json_fields_do_not_affect_declared_fields(extra):
    decoded = decode_json(
        '{"results": [{"n": -7, "name": {"first": "REAL"}, %s}]}' % extra
    )
    assert decoded == {"records": [{"n": -7, "name": {"first": "REAL"}}], "fault": None}


def test_unpaired_surrogate_does_not_fail_task():
    decoded = decode_json(r'{"results": [{"n": null, "name": {"first": "a\ud800"}}]}')
    assert decoded["records"] == [{"n": None, "name": {"first": "a?"}}]


@pytest.mark.parametrize(
    "body",
    [
        None,
        "",
        "{",
        '{"results": []} more',
        "{'results': []}",
        '{"results": NaN}',
        "[" * 100_000,
        *(
            "[" * 50_000 + fragment + "]" * 50_000
            for fragment in ("[] []", "}", '"', "[], NaN", "]")
        ),
    ],
    ids=lambda body: repr(body)[:24],
)
def test_malformed_json_is_reported_as_bad_json(body):
    assert decode_json(body) == {"records": None, "fault": "bad_json"}


@pytest.mark.parametrize(
    "results",
    [
        "none",
        [],
        [{"n": 1}],
        [{"n": 1, "name": {"first": "a"}}, None],
        *(
            [{"n": invalid_value, "name": {"first": "a"}}]
            for invalid_value in ("1", 1.0, True, 2**63, [1], {})
        ),
    ],
)
def test_schema_mismatch_is_reported_as_bad_shape(results):
    assert decode_json(json.dumps({"results": results})) == {
        "records": None,
        "fault": "bad_shape",
    }
