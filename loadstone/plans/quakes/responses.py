"""Parse raw CSV responses into staged rows and validate each batch.

Each response is one batch, stored as a single input row. Every batch check is therefore an
expression over that row's arrays, so validation never requires a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.functions.times import parse_iso_timestamp
from loadstone.functions.values import (
    successful_response_body,
    any_of,
    is_outside_float_range,
    has_duplicates,
    request_failed,
    too_long,
)
from loadstone.operators.reshape import with_pushdown_barrier, explode_with_position
from loadstone.plans.ledger import LOADED
from loadstone.sources.csv_bodies import CsvColumn, CsvFormat
from loadstone.tables import QUAKE_FIELDS, MAX_TEXT_LENGTH

QUAKE_CSV = CsvFormat(
    tuple(
        CsvColumn(field.header, field.staged, numeric=field.staged_type == "double")
        for field in QUAKE_FIELDS
    )
)

# The first logical date for which the service has data.
FIRST_DATE = date(1661, 2, 11)
# Batches with an earlier logical date are loaded only into history, regardless of event time.
WAREHOUSE_START = date(2000, 1, 1)

FAILED = "failed"
MALFORMED = "malformed"
EMPTY = "empty"
INVALID_VALUE = "unfit"
BEFORE_CUTOFF = "before_cutoff"
BAD_KEY = "bad_key"
HISTORY_OUTCOMES = (BEFORE_CUTOFF, BAD_KEY, LOADED)
REJECTED_OUTCOMES = (FAILED, MALFORMED, INVALID_VALUE, BAD_KEY)


def filter_daily_responses(responses: DataFrame) -> DataFrame:
    """Return the responses to daily requests, excluding yearly probes."""
    return responses.filter(F.col("logical_date").isNotNull())


def is_invalid_for_type(target_type: str, value: Column) -> Column:
    """True if a decoded value cannot be stored as `target_type`. Nulls are always valid."""
    if target_type == "timestamp":
        return value.isNotNull() & parse_iso_timestamp(value).isNull()
    return (
        is_outside_float_range(value)
        if target_type == "float"
        else too_long(value, MAX_TEXT_LENGTH)
    )


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add each response's decoded `rows` and its `outcome`: the first failed check, or `LOADED`."""
    return with_pushdown_barrier(
        QUAKE_CSV.with_rows(responses, successful_response_body()),
        "outcome",
        _outcome(),
    )


def staged_rows(decoded_df: DataFrame, passthrough_columns: Sequence[str]) -> DataFrame:
    """Explode `rows`, returning `passthrough_columns`, `line_no`, feed fields and `bad_number`."""
    return explode_with_position(decoded_df, "rows", "line_no", "row").select(
        *passthrough_columns, "line_no", "row.*"
    )


def decode_responses(responses: DataFrame) -> DataFrame:
    """Decode responses into typed rows, skipping failed and malformed responses."""
    return staged_rows(
        QUAKE_CSV.with_rows(responses.filter(~request_failed())), ["request_id"]
    )


def build_run_ledger(responses: DataFrame) -> DataFrame:
    """Return each daily response's outcome and the number of rows it would load into each layer."""
    outcome = F.col("outcome")
    row_count = F.size("rows").cast("long")
    return validate_responses(filter_daily_responses(responses)).select(
        "request_id",
        "logical_date",
        "outcome",
        F.when(~outcome.isin(FAILED, MALFORMED), row_count)
        .otherwise(0)
        .alias("csv_rows"),
        F.when(outcome.isin(*HISTORY_OUTCOMES), row_count)
        .otherwise(0)
        .alias("history_rows"),
        F.when(outcome == LOADED, row_count).otherwise(0).alias("warehouse_rows"),
    )


@cache
def _outcome() -> Column:
    def any_invalid_for_type(target_type: str) -> Column:
        names = (
            field.staged for field in QUAKE_FIELDS if field.stored_type == target_type
        )
        values = F.concat(*(f"rows.{name}" for name in names))
        return F.exists(values, lambda value: is_invalid_for_type(target_type, value))

    has_invalid_value = any_of(
        map(any_invalid_for_type, ("float", "string", "timestamp"))
    )
    ids = F.col("rows.id")
    return (
        F.when(request_failed(), FAILED)
        .when(F.isnull("rows"), MALFORMED)
        .when(F.size("rows") == 0, EMPTY)
        .when(
            F.array_contains("rows.bad_number", True) | has_invalid_value, INVALID_VALUE
        )
        .when(F.col("logical_date") < WAREHOUSE_START, BEFORE_CUTOFF)
        .when(F.exists(ids, F.isnull) | has_duplicates(ids), BAD_KEY)
        .otherwise(LOADED)
    )
