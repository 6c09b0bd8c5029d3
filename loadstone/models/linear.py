"""Linear models, stored as a table of weights and applied as one column expression."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.session import checkpoint_reliably, create_literal_df
from loadstone.sources.warehouse import Warehouse
from loadstone.tables import Table

INTERCEPT = "intercept"

# Maps each feature name to a SQL expression that is finite for every row.
Features = Mapping[str, str]


def model_table(name: str) -> Table:
    """Return the table definition for a model's weights."""
    return Table(name, "model", name, columns={"feature": "string", "weight": "double"})


def store_weights(
    warehouse: Warehouse, model: Table, weights: Mapping[str, float]
) -> None:
    """Publish a model's weights to the warehouse."""
    warehouse.publish(
        model, create_literal_df(warehouse.spark, list(weights.items()), model.ddl)
    )


def read_weights(warehouse: Warehouse, model: Table) -> dict[str, float]:
    """Read a published model as a mapping from feature name to weight."""
    snapshot = warehouse.snapshot(model.group)
    if not snapshot.has(model):
        raise LookupError(f"{model.name} has not been fitted in {warehouse.root}")
    return dict(snapshot.read(model).collect())


def with_missing_indicator(name: str, is_present: str, **terms: str) -> dict[str, str]:
    """Build zero-imputed features for a value that may be missing, plus a missing indicator."""
    features = {
        f"{name}_{term}": f"if({is_present}, {expr}, 0)" for term, expr in terms.items()
    }
    return {**features, f"{name}_missing": f"if({is_present}, 0, 1)"}


def fit(
    estimator: Estimator, df: DataFrame, features: Features, label: Column
) -> dict[str, float]:
    """Fit a Spark ML linear estimator and return its weights, or an empty dict if `df` is empty."""
    feature_array = F.array(*map(F.expr, features.values())).cast("array<double>")
    labelled_df = df.select(array_to_vector(feature_array), label.cast("double")).toDF(
        "features", "label"
    )
    training_df = checkpoint_reliably(labelled_df)
    if training_df.isEmpty():
        return {}
    model = estimator.fit(training_df)
    weights = dict(zip(features, model.coefficients.toArray().tolist()))
    return {INTERCEPT: model.intercept, **weights}


def weighted_sum(weights: Mapping[str, float], features: Features) -> Column:
    """Return the model's linear predictor as a column expression."""
    exprs = {INTERCEPT: "1", **features}
    terms = (
        f"double('{weight}') * ({exprs[name]})"
        for name, weight in sorted(weights.items())
    )
    return F.expr(" + ".join(["0D", *terms]))
