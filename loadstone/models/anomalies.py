"""Detect staged rows that fit the target schema but are outliers for their network.

A network's normal range for a measure runs from its 5th to its 95th percentile. A value's score is
its distance outside that range, in range widths. Most measures are long-tailed, so scores use an
asinh scale, which is logarithmic for large values.

Two adjustments, applied at every sample size, account for the uncertainty of small samples. The
percentiles move inwards by 1/n, so that a single outlier never becomes a range bound. Each
network's range is also shrunk towards the pooled range of all networks, whose weight decreases as
the network's sample grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.functions.values import finite_or_null, coalesce_unknown
from loadstone.operators.skew import salted_join
from loadstone.operators.upsert import get_latest_per_key
from loadstone.plans.quakes.stage import ROW_ORDER, has_invalid_value
from loadstone.sources.warehouse import Warehouse
from loadstone.tables import Table

NORMAL_RANGES = Table("usual_ranges", "model", "usual_ranges")

MEASURES = (
    "mag",
    "depth",
    "nst",
    "gap",
    "dmin",
    "rms",
    "horizontalerror",
    "deptherror",
    "magerror",
    "magnst",
)
# Shrinkage weight of the pooled range, as an equivalent number of the network's own observations.
POOLED_WEIGHT = 10

# Coordinate bounds are fixed rather than fitted: any location on the globe is valid.
_COORDINATE_LIMITS = {"latitude": 90, "longitude": 180}
_MIN_RANGE_WIDTH = 0.25
_QUANTILE_ACCURACY = 1_000
_TAIL_PERCENT = 5


def fit_normal_ranges(staged_df: DataFrame, warehouse: Warehouse) -> None:
    """Fit and publish `NORMAL_RANGES`: one row per network, plus a pooled row with a null `net`.

    Only the latest record per event is used, so repeated deliveries cannot bias the ranges.
    """

    def build_range_agg(measure: str) -> Column:
        levels = F.expr(
            f"array({', '.join(f'{percent}E-2' for percent in range(101))})"
        )
        percentiles = F.percentile_approx(F.asinh(measure), levels, _QUANTILE_ACCURACY)
        percent_per_value = F.round(F.try_divide(F.lit(100), F.count(measure))).cast(
            "int"
        )
        tail = F.least(_TAIL_PERCENT + percent_per_value, F.lit(50))
        bounds = percentiles[tail].alias("low"), percentiles[100 - tail].alias("high")
        return F.struct(*bounds, F.count(measure).alias("size")).alias(measure)

    events = get_latest_per_key(
        staged_df.filter(F.isnotnull("id")), "id", ROW_ORDER
    ).withColumns(
        {
            "net": coalesce_unknown("net"),
            **{name: finite_or_null(name) for name in MEASURES},
        }
    )
    ranges = events.rollup("net").agg(
        F.struct(*map(build_range_agg, MEASURES)).alias("usual")
    )
    warehouse.publish(NORMAL_RANGES, ranges)


def flag_anomalies(
    staged_df: DataFrame, warehouse: Warehouse, threshold: float = 2.0
) -> DataFrame:
    """Return the values flagged as `impossible`, or as `unusual` with a `score` above `threshold`.

    `network_values` is the network's sample size for a fitted range, and null for fixed bounds.
    """
    ranges = warehouse.read(NORMAL_RANGES)
    pooled_ranges = ranges.filter(F.isnull("net")).select("usual").scalar()
    valid_df = staged_df.filter(~has_invalid_value()).withColumn(
        "net", coalesce_unknown("net")
    )

    def build_bound_sql(measure: str, bound: str) -> str:
        network_bound = f"usual.{measure}.{bound}"
        count = f"zeroifnull(usual.{measure}.size)"
        weighted_sum = f"zeroifnull({network_bound}) * {count} + overall.{measure}.{bound} * {POOLED_WEIGHT}"
        return f"sinh(({weighted_sum}) / ({count} + {POOLED_WEIGHT}))"

    bounds = {
        name: f"{build_bound_sql(name, 'low')}, {build_bound_sql(name, 'high')}, zeroifnull(usual.{name}.size)"
        for name in MEASURES
    }
    bounds |= {
        name: f"-{limit}D, {limit}D, NULL" for name, limit in _COORDINATE_LIMITS.items()
    }
    stack_args = ", ".join(
        f"'{name}', {name}, {range_sql}" for name, range_sql in bounds.items()
    )
    output_columns = "measure, value, usual_low, usual_high, network_values"
    unpivot_expr = f"stack({len(bounds)}, {stack_args}) AS ({output_columns})"

    value, low, high = map(F.asinh, ("value", "usual_low", "usual_high"))
    score = F.greatest(low - value, value - high) / F.greatest(
        high - low, F.lit(_MIN_RANGE_WIDTH)
    )
    is_coordinate = F.col("measure").isin(*_COORDINATE_LIMITS)
    return (
        salted_join(valid_df, ranges, "net", "left", spread="batch_id")
        .withColumn("overall", pooled_ranges)
        .selectExpr("batch_id", "line_no", "id", "net", unpivot_expr)
        .filter("value < usual_low OR value > usual_high")
        .withColumn("score", score)
        .filter(is_coordinate | (F.col("score") > threshold))
        .withColumn("reason", F.when(is_coordinate, "impossible").otherwise("unusual"))
        .distinct()
    )
