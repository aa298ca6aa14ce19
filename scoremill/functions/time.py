"""UTC event-time helpers. Epoch arithmetic keeps them independent of the session time zone."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
ZERO_DURATION = timedelta(0)

# Window duration for the live scoreboard.
SHORT_WINDOW = timedelta(seconds=30)

# Inclusive epoch millisecond bounds for the years 1 to 9999.
MIN_EPOCH_MS = -62_135_596_800_000
MAX_EPOCH_MS = 253_402_300_799_999

UNKNOWN_DAY = "unknown"

TimestampLike = datetime | date | str

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def duration_to_millis(duration: timedelta, *, allow_zero: bool = False) -> int:
    """Convert a duration to whole milliseconds. It must be positive, or zero if ``allow_zero``."""
    millis, remainder = divmod(duration, MILLISECOND)
    if remainder or millis < (0 if allow_zero else 1):
        expected = "zero or more" if allow_zero else "a positive number of"
        raise ValueError(f"expected {expected} whole milliseconds, got {duration!r}")
    return millis


def to_epoch_millis(timestamp: TimestampLike) -> int:
    """Convert a datetime, date or string such as ``2025-03-17 10:00:00 UTC`` to epoch milliseconds.

    Values without a time zone are interpreted as UTC.
    """
    parsed = datetime.fromisoformat(str(timestamp).removesuffix("UTC").strip())
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=UTC)
    return (parsed - _EPOCH) // MILLISECOND


def timestamp_literal(timestamp: TimestampLike) -> Column:
    """Create a timestamp literal from a datetime, date or string."""
    return F.timestamp_millis(F.lit(to_epoch_millis(timestamp)))


def is_valid_epoch_millis(epoch_ms: Column) -> Column:
    """Check whether epoch milliseconds fall within the years 1 to 9999."""
    return epoch_ms.between(MIN_EPOCH_MS, MAX_EPOCH_MS)


def to_event_time(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if outside the years 1 to 9999."""
    return F.when(is_valid_epoch_millis(epoch_ms), F.timestamp_millis(epoch_ms))


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact for every 64-bit value."""
    divisor = F.lit(divisor)
    return F.call_function("div", value, divisor) - (value % divisor < 0).cast("long")


def window_index(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the window containing a timestamp; window 0 starts at the epoch."""
    return floor_div(F.unix_millis(timestamp), duration_to_millis(duration))


def window_start(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the start of the epoch-aligned window containing a timestamp, even before 1970."""
    epoch_ms = F.unix_millis(timestamp)
    return F.timestamp_millis(
        epoch_ms - F.pmod(epoch_ms, F.lit(duration_to_millis(duration)))
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(window_index(timestamp, DAY).cast("int"))


def format_day_partition(timestamp: Column | str) -> Column:
    """Format the UTC date as a ``yyyy-MM-dd`` partition value, or ``unknown`` if null."""
    return F.coalesce(utc_date(timestamp).cast("string"), F.lit(UNKNOWN_DAY))


def format_hour_partition(timestamp: Column | str) -> Column:
    """Format the UTC hour as a ``yyyy-MM-dd_HH`` partition value."""
    hour_of_day = F.pmod(window_index(timestamp, HOUR), F.lit(24))
    return F.concat(
        format_day_partition(timestamp),
        F.lit("_"),
        F.lpad(hour_of_day.cast("string"), 2, "0"),
    )


def format_timestamp(epoch_ms: Column) -> Column:
    """Format epoch milliseconds as ``yyyy-MM-dd HH:mm:ss.000`` in UTC, floored to seconds."""
    since_epoch = F.expr("INTERVAL 1 SECOND") * floor_div(
        epoch_ms, duration_to_millis(SECOND)
    )
    timestamp_ntz = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch
    return F.concat(timestamp_ntz.cast("string"), F.lit(".000"))
