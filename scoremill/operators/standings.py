"""Leaderboards and team statistics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoremill.functions.sums import fail_on_overflow, total
from scoremill.functions.time import HOUR, duration_to_millis, utc_date
from scoremill.operators.skew import (
    histogram_median,
    join_group_summary,
    with_rows_before,
)
from scoremill.operators.totals import windowed_totals
from scoremill.schemas import drop_nulls

# Grain labels for ``score_rollup``, indexed by Spark's grouping id.
_ROLLUP_LEVELS = ["team_day", "team", "day", "all"]


def top_by_score(totals: DataFrame, name_col: str, top_n: int) -> DataFrame:
    """Return the top N rows by ``total_score``, ranked in ``place``; ``name_col`` breaks ties.

    Each task keeps only its local top N, and the ranking window processes at most ``top_n`` rows.
    """
    order = [F.desc("total_score"), F.asc(name_col)]
    rank = F.row_number().over(Window.orderBy(*order))
    return totals.orderBy(*order).limit(top_n).select(rank.alias("place"), "*")


def user_leaderboard(events: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the top N users by all-time total score."""
    totals = (
        drop_nulls(events, "user", "score")
        .groupBy("user")
        .agg(total("score").alias("total_score"), F.count("*").alias("events"))
    )
    return top_by_score(totals, "user", top_n)


def hourly_top_teams(events: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top N teams per hour and their score gap to the leader. Ties share a rank.

    The rank filter is kept separate so that Spark pushes it down before the shuffle by hour.
    """
    hour_window = Window.partitionBy("window_start").orderBy(F.desc("total_score"))
    gap = fail_on_overflow(
        F.try_subtract(F.max("total_score").over(hour_window), "total_score")
    )
    return (
        windowed_totals(events, "team", HOUR)
        .withColumn("place", F.rank().over(hour_window))
        .filter(F.col("place") <= top_n)
        .select(
            "window_start", "team", "place", "total_score", gap.alias("behind_leader")
        )
    )


def member_shares(events: DataFrame) -> DataFrame:
    """Return each user's total score, rank and share of the team score for each of their teams."""
    member_totals = (
        drop_nulls(events, "team", "user", "score")
        .groupBy("team", "user")
        .agg(total("score").alias("total_score"))
    )
    histogram = member_totals.groupBy("team", "total_score").agg(
        F.count("*").alias("rows")
    )
    weighted_score = F.col("total_score").cast("decimal(19,0)") * F.col("rows")
    ranks = with_rows_before(
        histogram,
        ["team"],
        F.col("total_score"),
        descending=True,
        group_sums={"team_score": weighted_score},
    ).select(
        "team",
        "total_score",
        (F.col("rows_before") + 1).cast("int").alias("place"),
        F.try_divide("total_score", F.col("team_score").cast("double")).alias("share"),
    )
    return join_group_summary(member_totals, ranks, ["team", "total_score"])


def running_totals(events: DataFrame) -> DataFrame:
    """Return each team's hourly total, running total and change from the previous clock hour.

    The window runs over hourly totals, so even the busiest team contributes only one row per hour.
    """
    team_window = Window.partitionBy("team").orderBy("window_start")
    start_ms = F.unix_millis("window_start")
    is_consecutive = start_ms - F.lag(start_ms).over(team_window) == duration_to_millis(
        HOUR
    )
    previous_total = F.when(
        is_consecutive, F.lag("total_score").over(team_window)
    ).otherwise(0)
    return windowed_totals(events, "team", HOUR).select(
        "team",
        "window_start",
        "total_score",
        fail_on_overflow(F.try_sum("total_score").over(team_window)).alias(
            "running_total"
        ),
        fail_on_overflow(F.try_subtract("total_score", previous_total)).alias(
            "hour_change"
        ),
    )


def score_rollup(events: DataFrame) -> DataFrame:
    """Return totals, event counts and exact user counts by team-day, team, day and overall.

    Events are pre-aggregated to one row per team, day and user, so the cube expands only those.
    """
    daily_user_totals = (
        drop_nulls(events, "user", "team", "score", "event_time")
        .groupBy("team", utc_date("event_time").alias("event_day"), "user")
        .agg(total("score").alias("score"), F.count("*").alias("rows"))
    )
    return (
        daily_user_totals.cube("team", "event_day")
        .agg(
            F.get(F.lit(_ROLLUP_LEVELS), F.grouping_id().cast("int")).alias("grain"),
            total("score").alias("total_score"),
            F.sum("rows").alias("events"),
            F.count_distinct("user").alias("users"),
        )
        .select("grain", "team", "event_day", "total_score", "events", "users")
    )


def score_statistics(events: DataFrame) -> DataFrame:
    """Return per-team score count, min, max, mean, population standard deviation and exact median.

    All are computed from a histogram, so no task holds a team's raw scores. The mean uses an exact
    sum and deviations are taken from that mean, which avoids precision loss on extreme scores.
    """
    histogram = (
        drop_nulls(events, "team", "score")
        .groupBy("team", "score")
        .agg(F.count("*").alias("rows"))
    )
    decimal_score = F.col("score").cast("decimal(19,0)")
    cumulative_histogram = with_rows_before(
        histogram,
        ["team"],
        F.col("score"),
        group_sums={"points": decimal_score * F.col("rows")},
    )
    count = F.col("group_rows")
    deviation = (decimal_score * count - F.col("points")).cast("double") / count
    return cumulative_histogram.groupBy("team").agg(
        F.sum("rows").alias("events"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        F.max(F.col("points").cast("double") / count).alias("mean_score"),
        F.sqrt(F.sum(deviation * deviation * F.col("rows")) / F.sum("rows")).alias(
            "stddev_score"
        ),
        histogram_median("score").alias("median_score"),
    )
