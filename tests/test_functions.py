"""Edge case tests for column expressions."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from loadstone.functions.names import clean_name, clean_name_expr
from loadstone.functions.times import (
    parse_iso_timestamp,
    partition_name,
    partitions_between,
)
from loadstone.functions.values import is_outside_float_range, finite_or_null, too_long
from loadstone.session import create_literal_df


def assert_column_function_results(spark, column_fn, data_type, cases):
    df = create_literal_df(spark, [(value,) for value in cases], f"value {data_type}")
    assert [row[0] for row in df.select(column_fn(F.col("value"))).collect()] == list(
        cases.values()
    )


def test_parse_iso_timestamp_accepts_only_valid_iso_timestamps(spark):
    cases = {
        "2024-01-08T03:15:20.120Z": datetime(2024, 1, 8, 3, 15, 20, 120000),
        "2024-01-08T03:15:20": datetime(2024, 1, 8, 3, 15, 20),
        "2024-01-08T03:15:20+05:30": datetime(2024, 1, 7, 21, 45, 20),
        "2024-01-08T03:15-01": datetime(2024, 1, 8, 4, 15),
        "1661-02-11T12:00:00Z": datetime(1661, 2, 11, 12),
        **dict.fromkeys(
            ["2024-02-30T00:00:00Z", "2024", "2024-01-08", "T10:00", "soon", "", None]
        ),
        **dict.fromkeys(["2024-01-08T03:15:20Z\n", "2024-01-08T03:15:20 CET"]),
    }
    assert_column_function_results(spark, parse_iso_timestamp, "string", cases)


@pytest.mark.parametrize(
    ("dec31_to_default", "expected"),
    [
        (False, "default old old old 2000 2000 default"),
        (True, "default old old default 2000 default default"),
    ],
)
def test_partition_name(spark, dec31_to_default, expected):
    def to_partition_name(column):
        return partition_name(
            column.cast("timestamp"), dec31_to_default=dec31_to_default
        )

    days = [
        "1660-06-01",
        "1661-01-01",
        "1998-12-31",
        "1999-12-31",
        "2000-01-01",
        "2000-12-31",
        None,
    ]
    assert_column_function_results(
        spark, to_partition_name, "string", dict(zip(days, expected.split()))
    )


def test_partitions_between_treats_end_as_exclusive():
    assert partitions_between(date(1990, 1, 1), date(2002, 1, 1)) == [
        "2000",
        "2001",
        "old",
    ]
    assert partitions_between(date(1600, 1, 1), datetime(1661, 1, 1, 0, 1)) == [
        "default",
        "old",
    ]


def test_detects_values_outside_float_range(spark):
    out_of_range = dict.fromkeys(
        [1e300, -4e38, 1e-60, float("inf"), float("nan")], True
    )
    assert_column_function_results(
        spark,
        is_outside_float_range,
        "double",
        out_of_range | dict.fromkeys([0.0, 3e38, 1e-45], False),
    )


def test_non_finite_values_become_null(spark):
    null_cases = dict.fromkeys([float("inf"), float("-inf"), float("nan"), None])
    assert_column_function_results(
        spark, finite_or_null, "double", null_cases | {-1e300: -1e300}
    )


def test_too_long_counts_code_points_and_ignores_trailing_spaces(spark):
    cases = {
        "abc": False,
        "🌋🌋🌋": False,
        "abc   ": False,
        "abcd": True,
        " abc": True,
        "abc\t": True,
    }
    assert_column_function_results(
        spark, lambda column: too_long(column, 3), "string", cases
    )


def test_clean_name_matches_clean_name_expr(spark):
    cases = {
        "location.street.number": "location_street_number",
        "Price (USD)": "Price_USD",
        "a - b": "a___b",
        "x~y/z\\`é": "x~yz\\`é",
        "/(),'\"!@#$%^&*+=?<>|:;[]{}": "",
    }
    assert {name: clean_name(name) for name in cases} == cases
    assert_column_function_results(spark, clean_name_expr, "string", cases)
