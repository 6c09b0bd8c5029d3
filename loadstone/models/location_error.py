"""Estimate an event's horizontal location error from its station coverage.

The error is approximately a product of powers of its predictors, so the model is log-linear.
Fitting and prediction both take the fact table joined to its observations.
"""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.functions.values import finite_or_null
from loadstone.models import linear
from loadstone.sources.warehouse import Warehouse

LOCATION_ERROR_MODEL = linear.model_table("location_error_model")

# The natural log of the predicted error in km is clamped to plus or minus this value.
_LOG_ERROR_BOUND = 20.0

_BASE_FEATURES = {
    **linear.with_missing_indicator("nst", "nst BETWEEN 0 AND 1e5", log="ln(nst + 1)"),
    **linear.with_missing_indicator(
        "gap", "gap BETWEEN 0 AND 360", value="gap", log="ln(gap + 1)"
    ),
    **linear.with_missing_indicator(
        "dmin", "dmin BETWEEN 0 AND 180", log="ln(dmin + 0.01)", far="ln(dmin + 1)"
    ),
    **linear.with_missing_indicator(
        "rms", "rms BETWEEN 0 AND 1000", log="ln(rms + 0.01)"
    ),
    **linear.with_missing_indicator(
        "depth", "depth BETWEEN -100 AND 1000", scaled="asinh(depth)"
    ),
    **linear.with_missing_indicator("mag", "mag BETWEEN -2 AND 10", value="mag"),
}
# Distance to the nearest station matters most. Interaction terms are proxies when it is missing.
_FEATURES = {
    **_BASE_FEATURES,
    **{
        f"{name}_for_dmin": f"{_BASE_FEATURES['dmin_missing']} * {_BASE_FEATURES[name]}"
        for name in ("rms_log", "mag_value")
    },
}


def known_error() -> Column:
    """Return `horizontal_error` if it is finite and positive, otherwise null."""
    return F.when(F.col("horizontal_error") > 0, finite_or_null("horizontal_error"))


def fit_location_error(events: DataFrame, warehouse: Warehouse) -> None:
    """Fit a ridge regression to the events with a known error, in one pass, and publish it."""
    estimator = LinearRegression(solver="normal", regParam=1e-4)
    weights = linear.fit(
        estimator,
        events.filter(known_error().isNotNull()),
        _FEATURES,
        F.ln("horizontal_error"),
    )
    linear.store_weights(warehouse, LOCATION_ERROR_MODEL, weights)


def predict_location_error(events: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add `predicted_error` in km from the published model. It is always finite and positive."""
    log_error = linear.weighted_sum(
        linear.read_weights(warehouse, LOCATION_ERROR_MODEL), _FEATURES
    )
    clamped = F.greatest(
        F.least(log_error, F.lit(_LOG_ERROR_BOUND)), F.lit(-_LOG_ERROR_BOUND)
    )
    return events.withColumn("predicted_error", F.exp(clamped))
