"""Key constraint checks. Each returns the violations, so an empty result means it passed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def orphan_keys(
    child: DataFrame, foreign_key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return the distinct non-null `foreign_key` values in `child` with no match in `parent`."""
    child_keys = (
        child.select(foreign_key).filter(F.col(foreign_key).isNotNull()).distinct()
    )
    # Semi-join first to avoid shuffling the parent when the child's keys can be broadcast.
    matched_keys = parent.select(F.col(parent_key).alias(foreign_key)).join(
        child_keys, foreign_key, "left_semi"
    )
    return child_keys.join(matched_keys, foreign_key, "left_anti")
