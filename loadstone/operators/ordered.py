"""Row numbers and running aggregates over sequences too long for one task.

A window function sends all rows of a key to one task. Here the rows are range-partitioned into
slices by key and sort order, so a hot key spans many slices. Each slice is processed independently
and then combined with the carry-over from the preceding slices, which is one small row per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loadstone.session import checkpoint_reliably

_SLICE_COLUMN = "_slice"


def with_row_number(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    materialise: Callable[[DataFrame], DataFrame] = checkpoint_reliably,
) -> DataFrame:
    """Add `output_col` with consecutive row numbers starting at 1, sorted by `order_by`.

    The rows are computed once, by `materialise`, so the result is cheap to read again.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_columns = {
        _SLICE_COLUMN: F.spark_partition_id(),
        output_col: F.monotonically_increasing_id(),
    }
    sliced_df = materialise(sorted_df.withColumns(id_columns))
    slice_stats = sorted(
        sliced_df.groupBy(_SLICE_COLUMN).agg(F.min(output_col), F.count("*")).collect()
    )
    offsets = [0] * (slice_stats[-1][_SLICE_COLUMN] + 1 if slice_stats else 1)
    next_number = 1
    for slice_id, first_id, row_count in slice_stats:
        offsets[slice_id] = next_number - first_id
        next_number += row_count
    offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{_SLICE_COLUMN}]"
    )
    return sliced_df.withColumn(output_col, F.col(output_col) + offset).drop(
        _SLICE_COLUMN
    )


def partition_into_slices(
    df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Range-partition `df` into slices for `with_preceding_aggregates`.

    `key` must be non-null, and `order_by` must be unique within each key.
    """
    return checkpoint_reliably(
        df.repartitionByRange(key, *order_by).withColumn(
            _SLICE_COLUMN, F.spark_partition_id()
        )
    )


def with_preceding_aggregates(
    sliced_df: DataFrame,
    key: str,
    order_by: Sequence[str],
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running aggregates per `key`, sorted by `order_by` and excluding the current row.

    `sliced_df` comes from `partition_into_slices`. With no preceding rows, a sum is 0 and a maximum
    is null. The maximum of a struct that starts with the `order_by` columns is the previous row.
    """
    sums, maxima = sums or {}, maxima or {}
    aggregates = {name: F.sum(name) for name in sums} | {
        name: F.max(name) for name in maxima
    }
    values_df = sliced_df.withColumns({**sums, **maxima})

    def running_aggregates(window: WindowSpec, frame_end: int) -> dict[str, Column]:
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return {name: aggregate.over(frame) for name, aggregate in aggregates.items()}

    # Only the last key of a slice can continue into the next one, so there is one row per slice.
    last_keys = F.broadcast(sliced_df.groupBy(_SLICE_COLUMN).agg(F.max(key).alias(key)))
    next_slice = (
        F.lead(_SLICE_COLUMN).over(Window.orderBy(_SLICE_COLUMN)).alias(_SLICE_COLUMN)
    )
    carry_over_df = (
        values_df.join(last_keys, [key, _SLICE_COLUMN], "left_semi")
        .groupBy(key, _SLICE_COLUMN)
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .coalesce(1)
        .withColumns(
            running_aggregates(
                Window.partitionBy(key).orderBy(_SLICE_COLUMN), Window.currentRow
            )
        )
        .select(key, next_slice, F.struct(*aggregates).alias("_carried"))
    )
    combined = {
        name: F.zeroifnull(name) + F.zeroifnull(f"_carried.{name}") for name in sums
    }
    combined |= {name: F.greatest(name, f"_carried.{name}") for name in maxima}
    return (
        values_df.withColumns(
            running_aggregates(
                Window.partitionBy(key, _SLICE_COLUMN).orderBy(*order_by), -1
            )
        )
        .join(F.broadcast(carry_over_df), [key, _SLICE_COLUMN], "left")
        .withColumns(combined)
        .drop("_carried")
    )
