"""Predefined queries that run each job against a directory of tables.

Each query takes `(spark, data_dir)` and returns a DataFrame. `data_dir` is treated as read-only;
all writes go to a new warehouse in the session's checkpoint directory. Queries that can be
expressed in plain SQL have an equivalent DuckDB statement next to them, which is also tested.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession


def find_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions in this package, keyed by name."""
    modules = (
        import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
