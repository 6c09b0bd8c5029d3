"""Summaries of the catalog by day, region, grid cell, magnitude and network.

Each takes the fact table, joined with the detail tables whose columns it uses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadstone.functions.geo import grid_cell_columns, is_valid_position
from loadstone.functions.values import finite_or_null, coalesce_unknown
from loadstone.operators.statistics import exact_median
from loadstone.session import checkpoint_reliably

EARTHQUAKE = "earthquake"


def is_plausible_magnitude() -> Column:
    """Check that `mag` is in a plausible range, which excludes the sentinel value -9.99."""
    return F.col("mag").between(-2, 10)


def summarize_by_day(events: DataFrame, strong_mag: float = 4.5) -> DataFrame:
    """Count events for every day from the first event to the last, with a rolling 30-day total."""
    dated_events = events.filter(F.isnotnull("time")).withColumn(
        "event_date", F.to_date("time")
    )
    daily_stats = dated_events.groupBy("event_date").agg(
        F.count("*").alias("events"),
        F.count_if(finite_or_null("mag") >= strong_mag).alias("strong_events"),
        F.max(finite_or_null("mag")).alias("max_mag"),
    )
    # Unpartitioned windows are safe here: there is at most one row per calendar day.
    by_date = Window.orderBy("event_date")
    fill_until = F.coalesce(F.lead("event_date").over(by_date) - 1, "event_date")
    is_event_date = F.col("day") == F.col("event_date")
    return (
        daily_stats.withColumn("until", fill_until)
        .withColumn("day", F.explode(F.sequence("event_date", "until")))
        .select(
            F.col("day").alias("event_date"),
            *(
                F.when(is_event_date, F.col(name)).alias(name)
                for name in daily_stats.columns[1:]
            ),
        )
        .fillna(0, ["events", "strong_events"])
        .withColumn("events_30d", F.sum("events").over(by_date.rowsBetween(-29, 0)))
    )


def find_strongest_per_region(events: DataFrame, top_n: int = 3) -> DataFrame:
    """List the strongest earthquakes per year and region (the text after `place`'s last comma).

    Spark also applies the limit before the shuffle, so a skewed region shuffles few rows per task.
    """
    region = F.lower(F.trim(F.substring_index("place", ",", -1)))
    strongest_first = Window.partitionBy("region", "event_year").orderBy(
        F.desc("mag"), "time", "id"
    )
    return (
        events.filter(
            (F.col("type") == EARTHQUAKE)
            & F.isnotnull("time")
            & finite_or_null("mag").isNotNull()
        )
        .withColumns({"region": region, "event_year": F.year("time")})
        .filter(F.col("region") != "")
        .withColumn("position", F.row_number().over(strongest_first))
        .filter(F.col("position") <= top_n)
        .select("region", "event_year", "position", "id", "time", "mag", "place")
    )


def summarize_by_grid_cell(events: DataFrame) -> DataFrame:
    """Summarize count, magnitude and `depth` per one-degree cell, skipping invalid coordinates."""
    strongest = F.min(F.when(F.isnotnull("mag"), F.struct(-F.col("mag"), "id")))
    return (
        events.filter(is_valid_position())
        .withColumns({**grid_cell_columns(), "mag": finite_or_null("mag")})
        .groupBy("cell_lat", "cell_lon")
        .agg(
            F.count("*").alias("events"),
            F.max("mag").alias("max_mag"),
            strongest["id"].alias("strongest_id"),
            F.avg(finite_or_null("depth")).alias("mean_depth"),
        )
    )


def summarize_by_magnitude(events: DataFrame, bin_width: float = 0.25) -> DataFrame:
    """Compute the magnitude-frequency distribution of earthquakes for each magnitude scale."""
    by_scale = Window.partitionBy("mag_scale")
    return (
        events.filter((F.col("type") == EARTHQUAKE) & is_plausible_magnitude())
        .groupBy(
            coalesce_unknown(F.lower(F.trim("mag_type"))).alias("mag_scale"),
            (F.floor(F.col("mag") / bin_width) * bin_width).alias("bin_start"),
        )
        .agg(F.count("*").alias("events"))
        .withColumn(
            "at_or_above", F.sum("events").over(by_scale.orderBy(F.desc("bin_start")))
        )
        .withColumn(
            "share_at_or_above", F.col("at_or_above") / F.sum("events").over(by_scale)
        )
    )


def summarize_by_network(events: DataFrame) -> DataFrame:
    """Summarize review rate, station count and `horizontal_error` per `net` and year."""
    keys = ["net", "event_year"]
    metrics = checkpoint_reliably(
        events.filter(F.isnotnull("time")).select(
            coalesce_unknown("net").alias("net"),
            F.year("time").alias("event_year"),
            F.col("status").eqNullSafe("reviewed").alias("reviewed"),
            "nst",
            "horizontal_error",
        )
    )
    means = metrics.groupBy(*keys).agg(
        F.count("*").alias("events"),
        (F.count_if("reviewed") / F.count("*")).alias("reviewed_share"),
        F.avg(finite_or_null("nst")).alias("mean_nst"),
    )
    medians = exact_median(metrics, keys, "horizontal_error", "median_horizontal_error")
    return means.join(medians, keys, "left")
