"""Helpers for publication times, which are `yyyyMMddHHmm` strings with no time zone and may be malformed."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    substring,
    substring_index,
    timestamp_diff,
    translate,
    try_make_timestamp_ntz,
    when,
)

UNKNOWN_PERIOD = "unknown"

# Length of the timestamp prefix that identifies each period.
PERIOD_DIGITS = {"month": 6, "day": 8, "hour": 10}

# Start position and width of the year, month, day, hour and minute fields.
_TIMESTAMP_FIELD_SPANS = ((1, 4), (5, 2), (7, 2), (9, 2), (11, 2))


def published_time(published: Column) -> Column:
    """Parse a twelve-digit `yyyyMMddHHmm` string as `timestamp_ntz`, returning null if it is invalid."""
    fields = [
        substring(published, start, width).cast("int")
        for start, width in _TIMESTAMP_FIELD_SPANS
    ]
    return when(
        published.rlike(r"\A[0-9]{12}\z"), try_make_timestamp_ntz(*fields, lit(0))
    )


def published_month(published: Column) -> Column:
    """Return the month as `yyyyMM`, or "unknown" if the timestamp is invalid."""
    return _period(published, "month")


def published_day(published: Column) -> Column:
    """Return the day as `yyyyMMdd`, or "unknown" if the timestamp is invalid."""
    return _period(published, "day")


def epoch_minute(timestamp: Column) -> Column:
    """Convert a `timestamp_ntz` to minutes since the Unix epoch, regardless of the session time zone."""
    return timestamp_diff("MINUTE", lit("1970-01-01").cast("timestamp_ntz"), timestamp)


def format_published(timestamp: Column) -> Column:
    """Format a `timestamp_ntz` as `yyyyMMddHHmm`, regardless of the session's daylight saving rules."""
    return translate(substring_index(timestamp.cast("string"), ":", 2), "- :", "")


def _period(published: Column, period: str) -> Column:
    is_valid = published_time(published).isNotNull()
    return when(is_valid, substring(published, 1, PERIOD_DIGITS[period])).otherwise(
        UNKNOWN_PERIOD
    )
