"""UTC calendar arithmetic.

Spark's built-in date functions use the session time zone. These helpers operate on epoch values
instead, which keeps days and hours in UTC in every session and avoids per-row time zone lookups.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Inclusive epoch millisecond bounds of the years 1 to 9999.
MIN_EPOCH_MS = -62_135_596_800_000
MAX_EPOCH_MS = 253_402_300_799_999


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity."""
    return F.call_function("div", dividend, F.lit(divisor)) - (
        dividend % divisor < 0
    ).cast("bigint")


def to_event_time(epoch_ms: Column) -> Column:
    """Convert a producer's epoch milliseconds to a timestamp, truncated toward zero to seconds.

    Returns null outside the years 1 to 9999.
    """
    seconds = F.call_function("div", epoch_ms, F.lit(SECOND_MS))
    return F.when(
        epoch_ms.between(MIN_EPOCH_MS, MAX_EPOCH_MS), F.timestamp_seconds(seconds)
    )


def floor_timestamp(timestamp: Column | str, interval_ms: int) -> Column:
    """Round a timestamp down to the start of its epoch-aligned interval."""
    epoch_ms = F.unix_millis(timestamp)
    return F.timestamp_millis(epoch_ms - F.pmod(epoch_ms, F.lit(interval_ms)))


def add_millis(timestamp: Column | str, delta_ms: Column | int) -> Column:
    """Add elapsed milliseconds to a timestamp, unaffected by daylight saving transitions."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(delta_ms).cast("bigint") * 1_000
    )


def epoch_ms_to_date(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return F.date_from_unix_date(floor_div(epoch_ms, DAY_MS).cast("int"))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return epoch_ms_to_date(F.unix_millis(timestamp))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.pmod(floor_div(F.unix_millis(timestamp), HOUR_MS), F.lit(24)).cast("int")


def utc_midnight(date: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of the given date."""
    return F.timestamp_millis(F.unix_date(date).cast("bigint") * DAY_MS)


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch).cast("string")


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO 8601 for lookup responses, e.g. ``2025-12-01T08:05:09+00:00``."""
    return F.concat(
        F.translate(format_utc_timestamp(timestamp), " ", "T"), F.lit("+00:00")
    )


def calendar_parts(timestamp: Column | str) -> dict[str, Column]:
    """Return the UTC year, month, day and hour of a timestamp, keyed by name."""
    date = utc_date(timestamp)
    return {
        "year": F.year(date),
        "month": F.month(date),
        "day": F.dayofmonth(date),
        "hour": utc_hour(timestamp),
    }
