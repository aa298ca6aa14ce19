"""Shifted event-time clock for streaming windows and watermarks.

Spark's watermark starts at the epoch, so a stream would drop every event from before 1970 as late,
even in its first batch. The clock column is therefore the event time shifted forward by about two
thousand years. Results are shifted back, so the offset is visible only in the watermark in Spark's
progress reports.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoremill.functions.time import DAY, MIN_EPOCH_MS, duration_to_millis


def interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{duration_to_millis(duration, allow_zero=True)} milliseconds"


def clock_shift_ms(step: timedelta) -> int:
    """Return the clock offset, a multiple of ``step`` so that windows stay epoch-aligned."""
    return (-MIN_EPOCH_MS // duration_to_millis(step) + 1) * duration_to_millis(step)


def with_clock(
    df: DataFrame,
    time_col: str,
    watermark_delay: timedelta,
    *,
    step: timedelta = DAY,
    name: str = "clock",
) -> DataFrame:
    """Add the shifted event-time column and set a watermark on it with the given delay."""
    shifted_time = F.timestamp_micros(
        F.unix_micros(time_col) + clock_shift_ms(step) * 1000
    )
    return df.withColumn(name, shifted_time).withWatermark(
        name, interval(watermark_delay)
    )
