"""Timestamp parsing, formatting and history partition assignment."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# History stores the sparse early years in one cold partition and partitions later data by year.
FIRST_COLD_YEAR = 1661
FIRST_YEARLY_PARTITION = 2000
COLD_PARTITION = "old"
DEFAULT_PARTITION = "default"

# Spark's cast is too lenient on its own: it also accepts bare years, bare times and zone names.
_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(?::\d\d(?:\.\d++)?)?(?:Z|[+-]\d\d(?::?\d\d)?)?\z"
)


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null if invalid."""
    with_seconds = F.regexp_replace(text, r"(T\d\d:\d\d)(?!:)", "$1:00")
    timestamp = F.coalesce(
        text.try_cast("timestamp"), with_seconds.try_cast("timestamp")
    )
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), timestamp)


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format as a millisecond-precision UTC string, for clients that can't represent year 1661."""
    return F.date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of `unix_micros`."""
    return duration // timedelta(microseconds=1)


def to_utc(value: date | datetime) -> datetime:
    """Convert to a UTC datetime. Dates map to midnight, and naive datetimes are treated as UTC."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time())
    return (
        value.astimezone(timezone.utc)
        if value.tzinfo
        else value.replace(tzinfo=timezone.utc)
    )


def in_time_range(column: str, start: date | datetime, end: date | datetime) -> Column:
    """Return true if the timestamp is in the half-open range [`start`, `end`)."""
    lower, upper = (
        F.lit(to_utc(bound).isoformat()).cast("timestamp") for bound in (start, end)
    )
    return (F.col(column) >= lower) & (F.col(column) < upper)


def partition_name(timestamp: Column, *, dec31_to_default: bool = False) -> Column:
    """Return a timestamp's history partition: cold, its year, or default if null or too early.

    `dec31_to_default` reproduces range partitions whose exclusive upper bound is 31 December,
    so the last day of each range falls through to the default partition.
    """
    year = F.year(timestamp)
    use_default = year.isNull() | (year < FIRST_COLD_YEAR)
    if dec31_to_default:
        is_dec31 = (F.month(timestamp) == 12) & (F.dayofmonth(timestamp) == 31)
        use_default |= is_dec31 & (year >= FIRST_YEARLY_PARTITION - 1)
    return (
        F.when(use_default, DEFAULT_PARTITION)
        .when(year < FIRST_YEARLY_PARTITION, COLD_PARTITION)
        .otherwise(year.cast("string"))
    )


def partitions_between(start: date | datetime, end: date | datetime) -> list[str]:
    """List the partitions that overlap the half-open range [`start`, `end`)."""

    def partition_for_year(year: int) -> str:
        if year < FIRST_COLD_YEAR:
            return DEFAULT_PARTITION
        return COLD_PARTITION if year < FIRST_YEARLY_PARTITION else str(year)

    last = to_utc(end) - timedelta(microseconds=1)
    return sorted(
        {partition_for_year(year) for year in range(to_utc(start).year, last.year + 1)}
    )
