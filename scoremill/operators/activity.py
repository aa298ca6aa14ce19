"""Player activity and cohort retention metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoremill.functions.time import HOUR, utc_date, window_start
from scoremill.schemas import drop_nulls


def hourly_activity(events: DataFrame) -> DataFrame:
    """Compute exact hourly counts of events, active teams, active users and new users.

    Grouping sets produce a row per (hour, team), per (hour, user) and per user in one scan. Each
    row is counted in the hour of its earliest event, so the per-user rows give the new users.
    """
    hourly_events = drop_nulls(events, "user", "team", "event_time").withColumn(
        "hour", window_start("event_time", HOUR)
    )
    group_stats = hourly_events.groupingSets(
        [("hour", "team"), ("hour", "user"), ("user",)], "hour", "team", "user"
    ).agg(F.min("event_time").alias("earliest"), F.count("*").alias("rows"))
    is_team_row = F.col("team").isNotNull()
    is_user_rollup = F.col("hour").isNull()
    return group_stats.groupBy(
        window_start("earliest", HOUR).alias("window_start")
    ).agg(
        F.sum(F.when(is_team_row, F.col("rows"))).alias("events"),
        F.count_if(is_team_row).alias("teams"),
        F.count_if(~is_team_row & ~is_user_rollup).alias("users"),
        F.count_if(is_user_rollup).alias("new_users"),
    )


def retention(events: DataFrame) -> DataFrame:
    """Compute daily retention for cohorts defined by each user's first active day.

    Both window functions run over one row per day, so their partitions stay small even for the
    most active user and the largest cohort.
    """
    active_days = (
        drop_nulls(events, "user", "event_time")
        .select("user", utc_date("event_time").alias("day"))
        .distinct()
    )
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_day"))
    return (
        active_days.withColumn(
            "cohort_day", F.min("day").over(Window.partitionBy("user"))
        )
        .groupBy("cohort_day", F.datediff("day", "cohort_day").alias("day_offset"))
        .agg(F.count("*").alias("active_users"))
        .withColumn("cohort_users", cohort_size)
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )
