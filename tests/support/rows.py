"""Helpers to convert dictionary rows to and from Spark and Parquet, and to compare them."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, Row, SparkSession

from loadstone.sources.landing import table_path
from loadstone.tables import Table

Rows = DataFrame | Iterable[Row] | Iterable[dict]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "float": pa.float32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def get_sample_dir(name: str) -> str:
    """Return the directory of a sample dataset, such as `sf0.01`."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


def to_arrow_table(table: Table, rows: Iterable[dict]) -> pa.Table:
    """Convert rows to Arrow using the table's schema. Missing columns are null."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.columns.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, table: Table, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(table, rows))


def write_table(data_dir: Path, table: Table, rows: Iterable[dict]) -> None:
    pq.write_table(to_arrow_table(table, rows), table_path(str(data_dir), table))


def read_rows(data_dir: str, table: Table) -> list[dict]:
    """Read a table's rows without Spark, using naive timestamps to match Spark's `collect()`."""
    return [
        {
            name: value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for name, value in row.items()
        }
        for row in pq.read_table(table_path(data_dir, table)).to_pylist()
    ]


def run_sql(data_dir: str, statement: str) -> list[dict]:
    """Run a SQL statement in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        result = connection.sql(statement)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect(rows: Rows) -> list[dict]:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return [row.asDict() if isinstance(row, Row) else row for row in rows]


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=_sort_key)


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that rows match in any order, with a tolerance for floating-point rounding."""
    actual, expected = collect(actual), collect(expected)
    float_columns = {
        name
        for row in actual
        for name, value in row.items()
        if isinstance(value, float)
    }
    for rows in (actual, expected):
        names = (
            sorted(rows[0], key=lambda name: (name in float_columns, name))
            if rows
            else []
        )
        rows.sort(key=lambda row, names=names: _sort_key(map(row.get, names)))
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"Columns {list(actual_row)} instead of {list(expected_row)}"
        mismatches = {
            name: expected_row[name]
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"{actual_row} should have {mismatches}"


def _sort_key(values: Iterable) -> list[tuple]:
    return [
        (0,) if value is None else (2,) if _is_nan(value) else (1, value)
        for value in values
    ]


def _is_nan(value: object) -> bool:
    return isinstance(value, float) and math.isnan(value)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, abs_tol=1e-9) or (
            _is_nan(actual) and _is_nan(expected)
        )
    return actual == expected
