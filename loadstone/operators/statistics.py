"""Exact and approximate statistics with bounded work per task, regardless of group size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadstone.functions.values import finite_or_null

# Log-scale bands per power of two. At this resolution, each band holds under 200,000 distinct
# 32-bit floats, and the full float range spans under 40,000 bands.
_BANDS_PER_OCTAVE = 64
_MIN_OCTAVE = -150

_MAX_TRACKED_VALUES = 4096
_SKETCH_MERGE_GROUPS = 256


def exact_median(
    df: DataFrame, keys: Sequence[str], column: str, output_column: str
) -> DataFrame:
    """Compute the exact median of a 32-bit float column's finite values, grouped by `keys`.

    Spark's `median` collects all of a group's values in one task. This first counts values by band
    to find the bands that contain the middle ranks, and then sorts only those bands' values.
    `df` is scanned twice, and its `keys` must be non-null.
    """
    value = F.col("value")
    octave = F.log2(F.abs(value)) - _MIN_OCTAVE
    band = F.zeroifnull(F.signum(value) * F.floor(octave * _BANDS_PER_OCTAVE)).cast(
        "int"
    )
    value_counts = (
        df.select(*keys, finite_or_null(column).cast("double").alias("value"))
        .filter(F.isnotnull("value"))
        .groupBy(*keys, "value")
        .count()
        .withColumn("band", band)
    )

    group_window = Window.partitionBy(*keys)
    total = F.sum("count").over(group_window)
    count = F.col("count")
    running_count = F.col("through")
    middle_ranks = F.array(F.floor((total + 1) / 2), F.floor(total / 2) + 1)
    contains_rank = F.col("rank").between(running_count - count + 1, running_count)
    middle_bands = (
        value_counts.groupBy(*keys, "band")
        .agg(F.sum("count").alias("count"))
        .withColumns(
            {
                "through": F.sum("count").over(group_window.orderBy("band")),
                "ranks": middle_ranks,
            }
        )
        .withColumn("rank", F.explode("ranks"))
        .filter(contains_rank)
        .select(*keys, "band", (F.col("rank") - running_count + count).alias("rank"))
        .distinct()
    )
    band_window = Window.partitionBy(*keys, "band", "rank").orderBy("value")
    return (
        value_counts.join(middle_bands, [*keys, "band"])
        .withColumn("through", F.sum("count").over(band_window))
        .filter(contains_rank)
        .groupBy(*keys)
        .agg(F.avg("value").alias(output_column))
    )


def with_subtotals(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by the non-null string `keys` and each prefix of them, and add a grand total.

    `level` is the number of keys a row is grouped by; the other keys are set to `all`. Unlike a
    rollup, this returns a grand total even for empty input. `df` is scanned twice, so
    pre-aggregate it.
    """
    prefixes = [keys[:length] for length in range(1, len(keys) + 1)]
    level = len(keys) - F.bit_count(F.grouping_id())
    subtotals = df.groupingSets(prefixes, *keys).agg(level.alias("level"), *aggregates)
    grand_total = df.agg(F.lit(0).alias("level"), *aggregates)
    combined = subtotals.unionByName(grand_total, allowMissingColumns=True).fillna(
        "all", list(keys)
    )
    return combined.select("level", *keys, *grand_total.columns[1:])


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile string and double columns: null and exact distinct counts, finite range, max length.

    Counting by value first needs one shuffle for all columns, and partial aggregation collapses
    skewed values before that shuffle.
    """
    dtypes = dict(df.dtypes)
    stack_args = ", ".join(
        (
            f"{position}, string(NULL), `{name}`"
            if dtypes[name] == "double"
            else f"{position}, `{name}`, double(NULL)"
        )
        for position, name in enumerate(columns)
    )
    stacked = df.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (position, text, number)"
    )
    value_counts = stacked.groupBy("position", "text", "number").count()
    is_not_null = F.isnotnull("text") | F.isnotnull("number")
    profiles = value_counts.groupBy("position").agg(
        F.sum(F.when(~is_not_null, F.col("count"))).alias("null_rows"),
        F.sum(F.when(is_not_null, F.col("count"))).alias("filled_rows"),
        F.count_if(is_not_null).alias("distinct_values"),
        F.min(finite_or_null("number")).alias("min_value"),
        F.max(finite_or_null("number")).alias("max_value"),
        F.max(F.length("text")).alias("max_length"),
    )
    column_names = df.sparkSession.tvf.posexplode(F.lit(list(columns))).toDF(
        "position", "column_name"
    )
    named_profiles = column_names.join(profiles, "position", "left").drop("position")
    return named_profiles.fillna(0, ["null_rows", "filled_rows", "distinct_values"])


def frequent_values(df: DataFrame, columns: Sequence[str], share: float) -> DataFrame:
    """Find the non-null values of string columns with an estimated frequency of at least `share`.

    Each task keeps one fixed-size frequent-items sketch per column, so no raw values are shuffled.
    The error in `approx_rows` is less than 0.1 percent of the total row count.
    """
    top_k = min(int(1 / share) + 2, _MAX_TRACKED_VALUES)

    def build_sketch(name: str) -> Column:
        return F.call_function(
            "approx_top_k_accumulate", name, F.lit(_MAX_TRACKED_VALUES)
        ).alias(name)

    def estimate_top_k(name: str) -> Column:
        merged_sketch = F.call_function(
            "approx_top_k_combine", name, F.lit(_MAX_TRACKED_VALUES)
        )
        items = F.call_function("approx_top_k_estimate", merged_sketch, F.lit(top_k))
        return F.struct(F.lit(name).alias("column_name"), items.alias("items"))

    # Merge sketches in two stages so that no task receives one from every other task. The second
    # stage groups by an always-true key because Spark cannot merge an empty set of sketches.
    return (
        df.select(
            *columns, (F.spark_partition_id() % _SKETCH_MERGE_GROUPS).alias("merger")
        )
        .groupBy("merger")
        .agg(F.count("*").alias("total"), *map(build_sketch, columns))
        .groupBy(F.isnotnull("merger"))
        .agg(
            F.sum("total").alias("total"),
            F.array(*map(estimate_top_k, columns)).alias("estimates"),
        )
        .select("total", F.inline("estimates"))
        .select("total", "column_name", F.inline("items").alias("value", "approx_rows"))
        .filter(F.isnotnull("value") & (F.col("approx_rows") >= F.col("total") * share))
        .drop("total")
    )
