"""Value-level validation expressions, such as numeric checks and target column limits."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Return false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Return true if there are none."""
    return reduce(and_, conditions, F.lit(True))


def finite_or_null(number: Column | str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    number = F.col(number) if isinstance(number, str) else number
    return F.when(F.abs(number) < float("inf"), number)


def is_outside_float_range(number: Column) -> Column:
    """Return true if a double is non-finite or underflows to zero when cast to a 32-bit float."""
    as_float = number.cast("float")
    return (F.abs(as_float) >= float("inf")) | ((as_float == 0) & (number != 0))


def too_long(text: Column, max_length: int) -> Column:
    """Return true if the text exceeds `max_length` characters, ignoring trailing spaces."""
    return F.length(F.rtrim(text)) > max_length


def has_duplicates(values: Column) -> Column:
    """Return true if an array contains duplicate non-null values."""
    non_null = F.array_compact(values)
    return F.size(F.array_distinct(non_null)) < F.size(non_null)


def coalesce_unknown(text: Column | str) -> Column:
    """Replace null with `unknown` so that the value can be used as a group label."""
    return F.coalesce(text, F.lit("unknown"))


def request_failed() -> Column:
    """Return true if `http_status` is null (no response), 4xx or 5xx."""
    return F.coalesce(F.col("http_status").between(400, 599), F.lit(True))


def successful_response_body() -> Column:
    """Return `body`, or null for failed requests to avoid the cost of parsing them."""
    return F.when(~request_failed(), F.col("body"))
