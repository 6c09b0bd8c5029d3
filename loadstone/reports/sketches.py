"""Approximate statistics for the seismic staging table, computed from bounded-size sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstone.functions.values import finite_or_null, coalesce_unknown
from loadstone.operators.statistics import with_subtotals
from loadstone.sources.warehouse import Warehouse
from loadstone.tables import Table

EVENT_SKETCHES = Table("quake_event_sketches", "stage", "quake_event_sketches")

# 2^14 registers give a standard error of 0.8 percent in about 8 kB.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def store_event_sketches(stage: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Publish and return `EVENT_SKETCHES`: a HyperLogLog of the ids per network and load month."""
    sketches = (
        stage.filter(F.isnotnull("id"))
        .groupBy(
            coalesce_unknown("net").alias("net"),
            F.trunc("loaded_at", "month").alias("load_month"),
        )
        # Hash the ids first, because the sketch ignores the empty string, which is a valid id.
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(F.xxhash64("id"), _HLL_LG_CONFIG_K).alias("ids"),
        )
        .withColumn("load_month", F.date_format("load_month", "yyyy-MM"))
    )
    return warehouse.publish(EVENT_SKETCHES, sketches)


def estimate_distinct_events(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct events per network and month, per network and overall."""
    return with_subtotals(
        sketches,
        ["net", "load_month"],
        F.zeroifnull(F.sum("row_count")).alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("approx_events"),
    )


def estimate_quantiles(stage: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Estimate the median and upper quantiles of each measure's finite values, per network."""
    summaries = (
        F.struct(
            F.lit(measure).alias("measure"),
            F.count(finite_or_null(measure)).alias("value_count"),
            F.percentile_approx(
                finite_or_null(measure), list(_QUANTILES.values()), _QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
        for measure in measures
    )
    quantiles = (
        F.col("quantiles")[index].alias(name) for index, name in enumerate(_QUANTILES)
    )
    return (
        stage.groupBy(coalesce_unknown("net").alias("net"))
        .agg(F.array(*summaries).alias("summaries"))
        .select("net", F.inline("summaries"))
        .filter(F.col("value_count") > 0)
        .select("net", "measure", "value_count", *quantiles)
    )
