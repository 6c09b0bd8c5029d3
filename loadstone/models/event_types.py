"""Classify events as earthquakes or other sources, such as blasts.

Other sources tend to be shallow, low in magnitude and more common in daytime. Fitting and scoring
both take the fact table joined with its locations and observations.
"""

from __future__ import annotations

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.models import linear
from loadstone.reports.seismicity import EARTHQUAKE
from loadstone.sources.warehouse import Warehouse

EVENT_TYPE_MODEL = linear.model_table("event_type_model")

# The local solar time as an angle.
_TIME_OF_DAY = "radians(15 * (hour(time) + minute(time) / 60) + longitude)"

_FEATURES = {
    **linear.with_missing_indicator(
        "depth",
        "depth BETWEEN -100 AND 1000",
        scaled="asinh(depth)",
        near_surface="asinh(least(depth, 4))",
    ),
    **linear.with_missing_indicator(
        "mag", "mag BETWEEN -2 AND 10", value="mag", excess="greatest(mag - 1.75, 0)"
    ),
    **linear.with_missing_indicator(
        "hour",
        "time IS NOT NULL AND longitude BETWEEN -180 AND 180",
        cosine=f"cos({_TIME_OF_DAY})",
        sine=f"sin({_TIME_OF_DAY})",
    ),
}


def is_other() -> Column:
    """Return the label column: true for non-earthquake events, and null if `type` is null."""
    return F.col("type") != EARTHQUAKE


def fit_event_types(events: DataFrame, warehouse: Warehouse) -> None:
    """Fit a logistic regression to the reviewed, labelled events, and publish it."""
    training_df = events.filter((F.col("status") == "reviewed") & F.isnotnull("type"))
    # Iteratively reweighted least squares converges in a few passes; gradient descent needs dozens.
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=1e-2, maxIter=8, tol=0.05
    )
    weights = linear.fit(estimator, training_df, _FEATURES, is_other())
    linear.store_weights(warehouse, EVENT_TYPE_MODEL, weights)


def score_event_types(events: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add `score`: the published model's probability that an event is not an earthquake."""
    log_odds = linear.weighted_sum(
        linear.read_weights(warehouse, EVENT_TYPE_MODEL), _FEATURES
    )
    return events.withColumn("score", 1 / (1 + F.exp(-log_odds)))
