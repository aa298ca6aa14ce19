"""Data quality checks for feeds and stored tables: late data, mismatches and duplicates."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoremill.functions.sums import total, checked_sum_if
from scoremill.functions.text import null_if_empty
from scoremill.functions.time import (
    HOUR,
    SECOND,
    SHORT_WINDOW,
    TimestampLike,
    floor_div,
    timestamp_literal,
    duration_to_millis,
    window_index,
    window_start,
)
from scoremill.operators.skew import join_group_summary
from scoremill.schemas import EVENTS, drop_nulls
from scoremill.storage.scratch import materialize

ALLOWED_LATENESS_SECONDS = (0, 30, 60, 300, 600, 3600)


def lateness_profile(
    messages: DataFrame,
    allowed_lateness_seconds: Sequence[int] = ALLOWED_LATENESS_SECONDS,
    window_duration: timedelta = SHORT_WINDOW,
) -> DataFrame:
    """Count the valid messages and points that would miss their window at each allowed lateness.

    All thresholds share one aggregation, so the messages are scanned once and never duplicated.
    """
    window_end_ms = F.unix_millis(
        window_start("event_time", window_duration)
    ) + duration_to_millis(window_duration)
    with_lateness = messages.withColumn(
        "overdue_ms", F.unix_millis("publish_time") - window_end_ms
    )

    def build_lateness_metrics(seconds: int) -> Column:
        is_late = F.col("overdue_ms") >= seconds * duration_to_millis(SECOND)
        return F.struct(
            F.lit(seconds).alias("allowance_seconds"),
            F.count_if(is_late).alias("late_messages"),
            checked_sum_if(is_late, "score").alias("late_score"),
            F.try_divide(F.count_if(is_late), F.count("*")).alias("late_share"),
        )

    profile = F.array(
        *[build_lateness_metrics(seconds) for seconds in allowed_lateness_seconds]
    )
    return with_lateness.agg(profile.alias("profile")).select(F.inline("profile"))


def find_timestamp_mismatches(
    messages: DataFrame, window_duration: timedelta = SHORT_WINDOW
) -> DataFrame:
    """Return distinct valid messages whose time attribute differs from their payload timestamp."""
    attribute_ms = F.unix_millis("event_time")
    payload_window = floor_div(F.col("timestamp"), duration_to_millis(window_duration))
    return (
        messages.filter(F.col("timestamp") != attribute_ms)
        .select(
            "message_id",
            "team",
            F.col("timestamp").alias("payload_ms"),
            attribute_ms.alias("attribute_ms"),
            (payload_window != window_index("event_time", window_duration)).alias(
                "other_window"
            ),
        )
        .distinct()
    )


def reconcile_hours(
    log_events: DataFrame,
    topic_events: DataFrame,
    start: TimestampLike,
    end: TimestampLike,
) -> DataFrame:
    """Return the hourly team totals in ``[start, end)`` that differ between the logs and the topic.

    Aggregating the union of both sources avoids a second aggregation and a full outer join.
    """

    def sum_source_scores(in_source: Column) -> Column:
        return F.when(F.bool_or(in_source), checked_sum_if(in_source, "score"))

    log_total = F.col("log_total")
    topic_total = F.col("topic_total")
    status = F.when(topic_total.isNull(), "log_only").when(
        log_total.isNull(), "topic_only"
    )
    return (
        _union_sources(log_events, topic_events)
        .filter(_in_period(start, end))
        .groupBy("team", window_start("event_time", HOUR).alias("window_start"))
        .agg(
            sum_source_scores(F.col("in_log")).alias("log_total"),
            sum_source_scores(~F.col("in_log")).alias("topic_total"),
        )
        .filter(~log_total.eqNullSafe(topic_total))
        .withColumn("status", status.otherwise("different"))
    )


def find_missing_events(
    log_events: DataFrame,
    topic_events: DataFrame,
    start: TimestampLike,
    end: TimestampLike,
) -> DataFrame:
    """Return full records of events in ``[start, end)`` found only in the logs or only in the topic.

    Two rows match if they have the same id, or if either has no id and they share the same user,
    team (case-insensitive), score and timestamp. The time filter is applied after matching, so a
    duplicate with a corrupt timestamp still counts as a match. The earliest duplicate is reported.
    """
    in_log = F.col("in_log")
    has_id = F.col("event_id").isNotNull()
    content_key = F.struct("user", F.lower("team").alias("team"), "score", "timestamp")
    deduplicated = materialize(
        _union_sources(log_events, topic_events)
        .groupBy(content_key.alias("content"), "event_id", "in_log")
        .agg(F.min(F.struct("event_time", *EVENTS.names)).alias("event"))
    )
    # Look up content keys in the other source. A content match needs at least one row with no id.
    other_source = deduplicated.groupBy("content", (~in_log).alias("in_log")).agg(
        F.bool_or(~has_id).alias("twin_without_id")
    )
    match_without_id = F.col("twin_without_id")
    has_content_match = F.when(has_id, match_without_id.eqNullSafe(True)).otherwise(
        match_without_id.isNotNull()
    )
    absent_source = F.when(F.bool_and(in_log), "topic").when(~F.bool_or(in_log), "logs")
    missing_from = F.when(~F.bool_or(has_content_match), absent_source)
    return (
        join_group_summary(deduplicated, other_source, ["content", "in_log"], "left")
        .groupBy("event_id", F.when(~has_id, F.col("content")))
        .agg(F.min("event").alias("event"), missing_from.alias("missing_from"))
        .select("event_id", "event.*", "missing_from")
        .filter(F.col("missing_from").isNotNull() & _in_period(start, end))
    )


def _union_sources(log_events: DataFrame, topic_events: DataFrame) -> DataFrame:
    columns = [*EVENTS.names, "event_id", "event_time"]
    return log_events.select(*columns, F.lit(True).alias("in_log")).union(
        topic_events.select(*columns, F.lit(False))
    )


def _in_period(start: TimestampLike, end: TimestampLike) -> Column:
    return (F.col("event_time") >= timestamp_literal(start)) & (
        F.col("event_time") < timestamp_literal(end)
    )


def find_duplicate_windows(team_scores: DataFrame) -> DataFrame:
    """Return team windows stored more than once, flagging those with conflicting totals."""
    row_count = F.count("*")
    non_null_count = F.count("total_score")
    min_total = F.min("total_score")
    max_total = F.max("total_score")
    return (
        drop_nulls(team_scores, "team", "window_start")
        .groupBy("team", "window_start")
        .agg(
            row_count.alias("row_count"),
            min_total.alias("min_total"),
            max_total.alias("max_total"),
            (
                (non_null_count > 0)
                & ((non_null_count < row_count) | (min_total != max_total))
            ).alias("conflicting"),
        )
        .filter(F.col("row_count") > 1)
    )


def score_inflation(events: DataFrame) -> DataFrame:
    """Compare each team's row count and total score before and after deduplicating by event id.

    Deduplication keeps the highest score per id. Rows without an id count as distinct events.
    """
    event_stats = (
        drop_nulls(events, "team", "score")
        .groupBy("team", null_if_empty(F.col("event_id")).alias("event_id"))
        .agg(
            F.count("*").alias("rows"),
            total("score").alias("all"),
            F.max("score").alias("best"),
        )
    )
    is_missing_id = F.col("event_id").isNull()
    return event_stats.groupBy("team").agg(
        F.sum("rows").alias("row_count"),
        total("all").alias("total_score"),
        F.sum(F.when(is_missing_id, F.col("rows")).otherwise(1)).alias("event_count"),
        total(F.when(is_missing_id, F.col("all")).otherwise(F.col("best"))).alias(
            "distinct_score"
        ),
    )
