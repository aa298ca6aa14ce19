"""Reports on the jobs' output tables. Every lookup filter is pushed down to the scan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoremill.functions.time import TimestampLike, timestamp_literal
from scoremill.operators.skew import join_group_summary, with_rows_before
from scoremill.schemas import require_columns

_NULL_TIME_SENTINEL = -(2**63)

# 2**36 microseconds is about 19 hours.
_TIME_BLOCK_BITS = 36


def count_distinct_teams(events: DataFrame) -> DataFrame:
    """Return a single row with the exact number of distinct teams."""
    return events.agg(F.count_distinct("team").alias("team_count"))


def get_user_score(user_scores: DataFrame, user: str) -> DataFrame:
    """Return a user's total score, with one row per run that stored it."""
    require_columns(user_scores, "user")
    return user_scores.filter(F.col("user") == user).select("total_score")


def get_team_window_score(
    team_scores: DataFrame, team: str, window_start: TimestampLike
) -> DataFrame:
    """Return a team's total score for a window, with one row per run that stored it."""
    predicate = (F.col("team") == team) & (
        F.col("window_start") == timestamp_literal(window_start)
    )
    return team_scores.filter(predicate).select("total_score")


def get_team_history(team_scores: DataFrame, team: str) -> DataFrame:
    """Return all stored window totals for a team."""
    return team_scores.filter(F.col("team") == team).select(
        "window_start", "total_score"
    )


def get_score_history(team_scores: DataFrame) -> DataFrame:
    """Return all rows with a ``history_rank``, ordered by ``window_start`` descending, nulls last.

    Rows with the same start share a rank, so ranks are derived from per-window counts, avoiding a
    single-partition shuffle. The secondary sort keys spread a skewed window across tasks.
    """
    window_counts = team_scores.groupBy("window_start").agg(F.count("*").alias("rows"))
    start_micros = F.coalesce(F.unix_micros("window_start"), F.lit(_NULL_TIME_SENTINEL))
    cumulative_counts = with_rows_before(
        window_counts, [], start_micros, descending=True, block_bits=_TIME_BLOCK_BITS
    )
    ranks = cumulative_counts.select(
        "window_start", (F.col("rows_before") + 1).alias("history_rank")
    )
    return (
        join_group_summary(team_scores, ranks, ["window_start"])
        .select("team", "window_start", "total_score", "history_rank")
        .orderBy(F.desc_nulls_last("window_start"), "team", "total_score")
    )
