"""Score totals by key and by event-time window.

Every total uses map-side partial aggregation before a single shuffle, so a hot key costs no more
than any other.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from scoremill.functions.sums import total, checked_sum_if
from scoremill.functions.time import (
    ZERO_DURATION,
    SECOND,
    duration_to_millis,
    window_start,
)
from scoremill.operators.clock import clock_shift_ms, interval, with_clock
from scoremill.operators.parsing import is_accepted
from scoremill.schemas import require_columns, drop_nulls


def totals_by(events: DataFrame, key: str) -> DataFrame:
    """Return ``total_score`` per key, ignoring rows with a null key or score."""
    return (
        drop_nulls(events, key, "score")
        .groupBy(key)
        .agg(total("score").alias("total_score"))
    )


def windowed_totals(
    events: DataFrame,
    key: str,
    duration: timedelta,
    lateness: timedelta = ZERO_DURATION,
) -> DataFrame:
    """Return ``key, total_score, window_start`` for epoch-aligned, end-exclusive tumbling windows.

    On a stream, a window is finalized once an event ``lateness`` past its end has been seen, and
    late events that arrive afterwards are dropped. Lateness does not apply to batch input.
    """
    if events.isStreaming:
        totals = sliding_totals(events, key, duration, duration, lateness)
    else:
        totals = (
            drop_nulls(events, key, "score", "event_time")
            .groupBy(key, window_start("event_time", duration).alias("window_start"))
            .agg(total("score").alias("total_score"))
        )
    return totals.select(key, "total_score", "window_start")


def sliding_totals(
    events: DataFrame,
    key: str,
    duration: timedelta,
    slide: timedelta,
    lateness: timedelta = ZERO_DURATION,
) -> DataFrame:
    """Return ``key, window_start, window_end, total_score`` for windows starting every ``slide``.

    Rows with a null key or score are excluded from totals but still advance the watermark. They
    are therefore filtered after the aggregation, where the optimizer cannot push the filter down.
    """
    require_columns(events, key, "score", "event_time")
    if duration_to_millis(slide) > duration_to_millis(duration):
        raise ValueError("windows may not slide further than they are long")

    def window_bound(name: str) -> Column:
        return F.timestamp_millis(
            F.unix_millis(f"window.{name}") - clock_shift_ms(slide)
        )

    is_valid = F.col(key).isNotNull() & F.col("score").isNotNull()
    return (
        with_clock(events, "event_time", lateness, step=slide)
        .groupBy(key, F.window("clock", interval(duration), interval(slide)))
        .agg(
            checked_sum_if(is_valid, "score").alias("total_score"),
            F.bool_or(is_valid).alias("scored"),
        )
        .filter("scored")
        .select(
            key,
            window_bound("start").alias("window_start"),
            window_bound("end").alias("window_end"),
            "total_score",
        )
    )


def truncate_window_starts(totals: DataFrame) -> DataFrame:
    """Truncate ``window_start`` to seconds. Windows starting in the same second are not merged."""
    return totals.withColumn("window_start", window_start("window_start", SECOND))


def aggregate_lines(parsed: DataFrame, **keys: Column) -> DataFrame:
    """Sum the scores of accepted lines and group rejected lines in a single pass over the input.

    Accepted rows in the result contain the keys and their ``total_score``. Rejected rows contain
    ``file_name, raw_line, reason``. In both, ``lines`` is the number of input lines in the group.
    The result is small, so a job can persist it and write both tables without parsing twice.
    """
    return group_by_outcome(parsed, **keys).agg(
        checked_sum_if(is_accepted(), "score").alias("total_score"),
        F.count("*").alias("lines"),
    )


def group_by_outcome(parsed: DataFrame, **keys: Column) -> GroupedData:
    """Group accepted lines by ``keys`` and rejected lines by ``reason, file_name, raw_line``."""
    is_valid = is_accepted()
    group_cols = {name: F.when(is_valid, key) for name, key in keys.items()}
    group_cols |= {
        name: F.when(~is_valid, F.col(name)) for name in ("file_name", "raw_line")
    }
    return parsed.groupBy(
        "reason", *[column.alias(name) for name, column in group_cols.items()]
    )


def team_window_keys(duration: timedelta) -> dict[str, Column]:
    """Return the grouping keys of a team score table, for use with ``aggregate_lines``."""
    return {"team": F.col("team"), "window_start": window_start("event_time", duration)}
