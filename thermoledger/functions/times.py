"""UTC timestamp helpers, independent of the session and system time zones."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# Lookback window for recent readings, in calendar days.
RECENT_DAYS = 3

# A date and a 24-hour time such as 2024-01-29T18:05:00. Zero-padding is optional after the year.
_TIMESTAMP_PATTERN = r"\A\s*(\d{4}-\d\d?-\d\d?T\d\d?:\d\d?:\d\d?)"


def parse_timestamp_sql(text_expr: str) -> str:
    """Build SQL that parses a string's leading timestamp as UTC, with second precision.

    Fractional seconds, offsets and other suffixes are ignored. Invalid dates and times yield null.
    """
    return f"try_cast(regexp_extract({text_expr}, r'{_TIMESTAMP_PATTERN}') || 'Z' AS TIMESTAMP_LTZ)"


def parse_timestamp(column: str) -> Column:
    return F.expr(parse_timestamp_sql(f"`{column}`"))


def as_utc(timestamp: datetime) -> datetime:
    """Interpret a naive datetime as UTC; return a timezone-aware datetime unchanged."""
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def timestamp_or_now(timestamp: datetime | None) -> Column:
    """Return the timestamp as a literal column, or the current timestamp if it is None."""
    return F.current_timestamp() if timestamp is None else F.lit(as_utc(timestamp))


def periods_since_epoch(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of periods between the Unix epoch and the timestamp, rounded down."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def utc_day(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        periods_since_epoch(timestamp, SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    return F.timestamp_seconds(
        periods_since_epoch(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds elapsed from ``start`` to ``end``, rounded towards negative infinity."""
    return F.unix_seconds(F.timestamp_micros(micros_between(start, end)))


def recency_cutoff(now: Column | str, days: int = RECENT_DAYS) -> Column:
    """Return midnight UTC ``days`` calendar days before ``now``. Only readings strictly after it are recent."""
    return F.timestamp_seconds(
        (periods_since_epoch(now, SECONDS_PER_DAY) - days) * SECONDS_PER_DAY
    )
