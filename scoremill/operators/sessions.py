"""Sessionization: group each key's events into sessions separated by an inactivity gap."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoremill.functions.sums import total
from scoremill.functions.time import (
    MILLISECOND,
    ZERO_DURATION,
    duration_to_millis,
    window_index,
)
from scoremill.operators.clock import interval, with_clock
from scoremill.schemas import require_columns, drop_nulls

SESSION_GAP = timedelta(minutes=5)


def sessionize(
    events: DataFrame,
    key: str,
    gap: timedelta = SESSION_GAP,
    lateness: timedelta = ZERO_DURATION,
) -> DataFrame:
    """Return ``key, session_start, last_event, events, total_score`` for every session.

    Events exactly ``gap`` apart stay in the same session. On a stream, a session is finalized once
    an event more than ``gap + lateness`` after its last event has been seen.
    """
    require_columns(events, key, "score", "event_time")
    if gap <= ZERO_DURATION:
        raise ValueError(f"the gap between sessions must be positive, not {gap}")
    if events.isStreaming:
        sessions = _sessionize_stream(events, key, gap, lateness)
    else:
        sessions = _sessionize_batch(events, key, gap)
    return sessions.select(key, "session_start", "last_event", "events", "total_score")


def _sessionize_batch(events: DataFrame, key: str, gap: timedelta) -> DataFrame:
    """Sessionize a batch by pre-aggregating events into time buckets of length ``gap``.

    Events in one bucket always share a session, so the window function runs over buckets instead
    of events: at most 288 per day with a five-minute gap, even for a hot key.
    """
    buckets = (
        drop_nulls(events, key, "score", "event_time")
        .groupBy(key, window_index("event_time", gap).alias("slice"))
        .agg(
            F.min("event_time").alias("first"),
            F.max("event_time").alias("last"),
            F.count("*").alias("rows"),
            total("score").alias("score"),
        )
    )
    key_window = Window.partitionBy(key).orderBy("slice")
    inactivity_ms = F.unix_millis("first") - F.unix_millis(
        F.lag("last").over(key_window)
    )
    return (
        buckets.withColumn("after_break", inactivity_ms > duration_to_millis(gap))
        .withColumn("session", F.count_if("after_break").over(key_window))
        .groupBy(key, "session")
        .agg(
            F.min("first").alias("session_start"),
            F.max("last").alias("last_event"),
            F.sum("rows").alias("events"),
            total("score").alias("total_score"),
        )
    )


def _sessionize_stream(
    events: DataFrame, key: str, gap: timedelta, lateness: timedelta
) -> DataFrame:
    """Sessionize a stream using session windows.

    Rows with a null key or score only advance the watermark: their sessions have an event count of
    zero and are filtered out.
    """
    keyed_events = events.withColumn(
        key, F.when(F.col("score").isNotNull(), F.col(key))
    )
    return (
        # Add 1 ms: Spark finalizes a session exactly at its end, when an event could still join it.
        with_clock(keyed_events, "event_time", lateness + MILLISECOND)
        .groupBy(key, F.session_window("clock", interval(gap)))
        .agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("last_event"),
            F.count(key).alias("events"),
            total("score").alias("total_score"),
        )
        .filter(F.col("events") > 0)
    )
