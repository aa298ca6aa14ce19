"""Robot detection heuristics: multi-team play, high event rates and fast reaction times."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoremill.functions.sums import total, checked_sum_if
from scoremill.functions.text import get_attribute, to_unsigned_millis
from scoremill.functions.time import HOUR, window_start
from scoremill.operators.parsing import accepted, parse_plays
from scoremill.operators.skew import (
    histogram_median,
    join_group_summary,
    with_rows_before,
)
from scoremill.schemas import TIME_ATTRIBUTE, drop_nulls
from scoremill.storage.scratch import materialize

# The game's built-in robots use this name prefix and react in under this many milliseconds.
ROBOT_PREFIX = "Robot"
ROBOT_REACTION_MS = 200


def is_named_robot() -> Column:
    """Return whether the user name starts with the robot prefix."""
    return F.col("user").startswith(ROBOT_PREFIX)


def human_and_robot_scores(events: DataFrame) -> DataFrame:
    """Compute the human score, robot score and distinct robot count per team and hour."""
    subtotals = (
        drop_nulls(events, "user", "team", "score", "event_time")
        .groupBy(
            "team",
            window_start("event_time", HOUR).alias("window_start"),
            F.when(is_named_robot(), F.col("user")).alias("robot"),
        )
        .agg(total("score").alias("score"))
    )
    return subtotals.groupBy("team", "window_start").agg(
        checked_sum_if(F.col("robot").isNull(), "score").alias("human_score"),
        checked_sum_if(F.col("robot").isNotNull(), "score").alias("robot_score"),
        F.count("robot").alias("robots"),
    )


def find_multi_team_users(events: DataFrame) -> DataFrame:
    """Return users who score for multiple teams, along with their most frequent team."""
    memberships = (
        drop_nulls(events, "user", "team", "score")
        .groupBy("user", "team")
        .agg(F.count("*").alias("rows"), total("score").alias("score"))
    )
    team_sort_key = F.struct(-F.col("rows"), "team")
    return (
        memberships.groupBy("user")
        .agg(
            F.count("*").alias("teams"),
            total("score").alias("total_score"),
            F.min(team_sort_key)["team"].alias("main_team"),
            F.max("rows").alias("main_team_events"),
        )
        .filter(F.col("teams") > 1)
    )


def find_high_rate_users(
    events: DataFrame, min_events: int = 10, factor: float = 2
) -> DataFrame:
    """Return users with a high hourly event count relative to their teammates.

    The count must be at least ``min_events`` and exceed ``factor`` times the teammates' mean.
    """
    team_hour_keys = ["team", "window_start"]
    user_counts = (
        drop_nulls(events, "user", "team", "event_time")
        .groupBy("user", "team", window_start("event_time", HOUR).alias("window_start"))
        .agg(F.count("*").alias("events"))
    )
    team_stats = (
        user_counts.groupBy(*team_hour_keys)
        .agg(
            F.count("*").alias("members"),
            F.sum("events").alias("team_events"),
            F.max("events").alias("most_events"),
        )
        .filter((F.col("most_events") >= min_events) & (F.col("members") > 1))
    )
    candidates = user_counts.filter(F.col("events") >= min_events)
    return (
        join_group_summary(candidates, team_stats, team_hour_keys)
        .select(
            *user_counts.columns,
            (F.col("members") - 1).alias("teammates"),
            (F.col("team_events") - F.col("events")).alias("teammate_events"),
        )
        .filter(
            F.col("events") * F.col("teammates") > F.col("teammate_events") * factor
        )
    )


def play_reactions(messages: DataFrame) -> DataFrame:
    """Return distinct ``message_id, publish_time, user, reaction_ms`` rows for valid play messages.

    The reaction time runs from the move to its score. The time attribute holds the score's
    backdated timestamp, so the delay is added back.
    """
    scored_ms = to_unsigned_millis(get_attribute(TIME_ATTRIBUTE)) + F.col("delay_ms")
    plays = accepted(parse_plays(messages)).select(
        "message_id",
        "publish_time",
        "user",
        (scored_ms - F.col("play_ms")).alias("reaction_ms"),
    )
    return drop_nulls(plays, "reaction_ms").distinct()


def reaction_times(
    reactions: DataFrame, threshold_ms: int = ROBOT_REACTION_MS
) -> DataFrame:
    """Compute each user's exact median reaction time and flag medians below ``threshold_ms``.

    Negative reaction times (moves made after their score) are ignored.
    """
    reaction_ms = F.col("reaction_ms")
    histogram = (
        reactions.filter(reaction_ms >= 0)
        .groupBy("user", reaction_ms)
        .agg(F.count("*").alias("rows"))
    )
    return (
        with_rows_before(histogram, ["user"], reaction_ms)
        .groupBy("user")
        .agg(
            F.sum("rows").alias("plays"),
            checked_sum_if(reaction_ms < threshold_ms, "rows").alias("fast_plays"),
            histogram_median("reaction_ms").alias("median_reaction_ms"),
        )
        .withColumn("robot_like", F.col("median_reaction_ms") < threshold_ms)
    )


def find_outlier_users(events: DataFrame, num_stddevs: int = 3) -> DataFrame:
    """Return users whose peak hourly event count is an outlier, using iterative sigma clipping.

    Each pass removes users more than ``num_stddevs`` standard deviations above the mean of those
    remaining. This needs only a histogram of the peaks, which is small enough to collect: k
    distinct peaks require k(k+1)/2 events, so even 10**12 events yield under 1.5 million entries.
    """
    peaks = materialize(
        drop_nulls(events, "user", "event_time")
        .groupBy("user", window_start("event_time", HOUR))
        .count()
        .groupBy("user")
        .agg(F.max("count").alias("peak_events"))
    )
    peak_histogram = dict(peaks.groupBy("peak_events").count().collect())
    thresholds = F.lit(sigma_clip_thresholds(peak_histogram, num_stddevs)).cast(
        "array<bigint>"
    )
    rounds_retained = F.size(
        F.filter(thresholds, lambda threshold: F.col("peak_events") < threshold)
    )
    outliers = peaks.filter(F.col("peak_events") >= F.array_min(thresholds))
    return outliers.withColumn("removal_round", rounds_retained + 1)


def sigma_clip_thresholds(histogram: Mapping[int, int], num_stddevs: int) -> list[int]:
    """Return the smallest value removed by each sigma clipping pass, using exact integer arithmetic."""
    values = sorted(histogram)
    moments = [
        sum(histogram[value] * value**power for value in values) for power in range(3)
    ]
    thresholds = []
    while True:
        count, sum_values, sum_squares = moments
        # Test value - mean > k * sigma, with both sides multiplied by the count and squared.
        bound = num_stddevs**2 * (count * sum_squares - sum_values**2)
        outliers = []
        while values and max(count * values[-1] - sum_values, 0) ** 2 > bound:
            outliers.append(values.pop())
        if not outliers:
            return thresholds
        thresholds.append(outliers[-1])
        for power in range(3):
            moments[power] -= sum(histogram[value] * value**power for value in outliers)
