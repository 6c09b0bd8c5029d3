"""Validate staged seismic rows, cast them to the target schema and identify batches to reject."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.functions.times import parse_iso_timestamp
from loadstone.functions.values import any_of
from loadstone.operators.skew import salted_join
from loadstone.plans.quakes.responses import (
    BAD_KEY,
    INVALID_VALUE,
    WAREHOUSE_START,
    is_invalid_for_type,
)
from loadstone.tables import QUAKE_FIELDS, MAX_TEXT_LENGTH, QuakeField

# Sort keys for the load order of batches and of the rows within them.
BATCH_ORDER = ("loaded_at", "batch_id")
ROW_ORDER = (*BATCH_ORDER, "line_no")


@cache
def is_invalid(field: QuakeField) -> Column:
    """True if the field's target column cannot store its staged value. Nulls are always valid."""
    return is_invalid_for_type(field.stored_type, F.col(field.staged))


@cache
def has_invalid_value() -> Column:
    """True if any feed field of a staged row is invalid; never null."""
    return F.coalesce(any_of(map(is_invalid, QUAKE_FIELDS)), F.lit(False))


def is_in_warehouse_range() -> Column:
    """True if a row's logical date is on or after the cutoff for loading the event tables."""
    return F.col("logical_date") >= WAREHOUSE_START


def to_target_schema(
    stage: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Select the feed fields with their target names and types, then `passthrough_columns`."""
    return stage.select(*map(_to_target_column, QUAKE_FIELDS), *passthrough_columns)


def validate_batches(stage: DataFrame) -> DataFrame:
    """Return each batch's `staged_rows`, `rows_after_cutoff` and rejection `reason`, if any."""
    key_stats = stage.groupBy("batch_id", "id").agg(
        F.count("*").alias("rows"),
        F.count_if(is_in_warehouse_range()).alias("rows_after_cutoff"),
        F.bool_or(has_invalid_value()).alias("unfit"),
    )
    is_bad_key = F.isnull("id") | (F.col("rows") > 1)
    return key_stats.groupBy("batch_id").agg(
        F.sum("rows").alias("staged_rows"),
        F.sum("rows_after_cutoff").alias("rows_after_cutoff"),
        F.when(F.bool_or("unfit"), INVALID_VALUE)
        .when(F.bool_or(is_bad_key), BAD_KEY)
        .alias("reason"),
    )


def find_warehouse_rejects(stage: DataFrame) -> DataFrame:
    """Return `batch_id` and `reason` for batches with invalid values, or null or duplicate ids."""
    return (
        validate_batches(stage)
        .filter(F.col("reason").isNotNull())
        .select("batch_id", "reason")
    )


def find_history_rejects(stage: DataFrame) -> DataFrame:
    """Return `batch_id` and `reason` for batches with invalid values. History has no key to check."""
    invalid_batches = stage.filter(has_invalid_value()).select("batch_id").distinct()
    return invalid_batches.withColumn("reason", F.lit(INVALID_VALUE))


def exclude_rejected_batches(
    stage: DataFrame, rejected_batches: DataFrame
) -> DataFrame:
    """Return the staged rows that do not belong to a rejected batch."""
    return salted_join(
        stage,
        rejected_batches.select("batch_id"),
        "batch_id",
        "left_anti",
        spread="line_no",
    )


def get_rejected_rows(stage: DataFrame, rejected_batches: DataFrame) -> DataFrame:
    """Return the staged rows of rejected batches, each with its batch's rejection `reason`."""
    return salted_join(stage, rejected_batches, "batch_id", spread="line_no")


@cache
def _to_target_column(field: QuakeField) -> Column:
    value = F.col(field.staged)
    if field.stored_type == "timestamp":
        value = parse_iso_timestamp(value)
    elif field.stored_type == "float":
        value = value.cast("float")
    else:
        value = F.substring(value, 1, MAX_TEXT_LENGTH)
    return value.alias(field.stored)
