"""Sanitize feed field names into valid warehouse column names."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators become underscores. All other ASCII punctuation is removed unless explicitly allowed.
_SEPARATORS = " .-"
_ALLOWED_PUNCTUATION = "_\\`~"
_REMOVED_PUNCTUATION = "".join(
    char
    for char in string.punctuation
    if char not in _SEPARATORS + _ALLOWED_PUNCTUATION
)
_UNDERSCORES = "_" * len(_SEPARATORS)


def clean_name(name: str) -> str:
    """Sanitize a name, keeping case: `Price (USD)` -> `Price_USD`, `name.first` -> `name_first`."""
    return name.translate(
        str.maketrans(_SEPARATORS, _UNDERSCORES, _REMOVED_PUNCTUATION)
    )


def clean_name_expr(name: Column | str) -> Column:
    """Apply the `clean_name` rules to the values of a string column."""
    return F.translate(name, _SEPARATORS + _REMOVED_PUNCTUATION, _UNDERSCORES)
