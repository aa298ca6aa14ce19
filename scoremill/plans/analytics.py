"""Queries for user and team rankings and player activity."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from scoremill.operators import activity, rosters, sessions, standings
from scoremill.plans.sql_terms import (
    ASSIGNED_EVENTS,
    EVENT_DAY,
    HOUR_START,
    TIMED_EVENTS,
    sessions_sql,
    team_totals_sql,
)
from scoremill.sources.capture import Capture

_TEAM_HOURS = f"""{TIMED_EVENTS},
team_hours AS (
    {team_totals_sql("timed_events WHERE team IS NOT NULL AND score IS NOT NULL", HOUR_START)}
)"""

USER_LEADERBOARD_SQL = """
SELECT (row_number() OVER (ORDER BY sum(score) DESC, username))::INT AS place,
       username AS "user", sum(score)::BIGINT AS total_score, count(*) AS events
FROM game_events WHERE username IS NOT NULL AND score IS NOT NULL
GROUP BY username QUALIFY place <= 100"""


def user_leaderboard(
    spark: SparkSession, data_dir: str, places: int = 100
) -> DataFrame:
    """List the users with the highest all-time totals."""
    return standings.user_leaderboard(Capture(spark, data_dir).events(), places)


HOURLY_TOP_TEAMS_SQL = f"""
WITH {_TEAM_HOURS}
SELECT window_start, team,
       (rank() OVER (PARTITION BY window_start ORDER BY total_score DESC))::INT AS place,
       total_score,
       max(total_score) OVER (PARTITION BY window_start) - total_score AS behind_leader
FROM team_hours QUALIFY place <= 3"""


def hourly_top_teams(spark: SparkSession, data_dir: str, places: int = 3) -> DataFrame:
    """List the top teams per hour, with their score gap to the leader."""
    return standings.hourly_top_teams(Capture(spark, data_dir).timed_events(), places)


MEMBER_SHARES_SQL = """
SELECT team, username AS "user", sum(score)::BIGINT AS total_score,
       (rank() OVER (PARTITION BY team ORDER BY sum(score) DESC))::INT AS place,
       sum(score)::DOUBLE / nullif(sum(sum(score)) OVER (PARTITION BY team), 0) AS share
FROM game_events WHERE username IS NOT NULL AND team IS NOT NULL AND score IS NOT NULL
GROUP BY team, username"""


def team_member_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's share of the total score for each of their teams."""
    return standings.member_shares(Capture(spark, data_dir).events())


RUNNING_TOTALS_SQL = f"""
WITH {_TEAM_HOURS}
SELECT now.team, now.window_start, now.total_score,
       (sum(now.total_score) OVER (PARTITION BY now.team ORDER BY now.window_start))::BIGINT
           AS running_total,
       now.total_score - coalesce(earlier.total_score, 0) AS hour_change
FROM team_hours AS now LEFT JOIN team_hours AS earlier
  ON earlier.team = now.team AND earlier.window_start = now.window_start - INTERVAL 1 HOUR"""


def team_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's running total and hour-over-hour score change."""
    return standings.running_totals(Capture(spark, data_dir).timed_events())


SCORE_ROLLUP_SQL = f"""
WITH {TIMED_EVENTS}
SELECT CASE WHEN team IS NOT NULL AND event_day IS NOT NULL THEN 'team_day'
            WHEN team IS NOT NULL THEN 'team' WHEN event_day IS NOT NULL THEN 'day'
            ELSE 'all' END AS grain,
       team, event_day, sum(score)::BIGINT AS total_score, count(*) AS events,
       count(DISTINCT "user") AS users
FROM (SELECT *, {EVENT_DAY} AS event_day FROM timed_events
      WHERE "user" IS NOT NULL AND team IS NOT NULL AND score IS NOT NULL)
GROUP BY CUBE (team, event_day) HAVING count(*) > 0"""


def team_score_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dashboard totals and exact user counts by team-day, team, day and overall."""
    return standings.score_rollup(Capture(spark, data_dir).timed_events())


SCORE_STATISTICS_SQL = """
SELECT team, count(*) AS events, min(score) AS min_score, max(score) AS max_score,
       avg(score) AS mean_score, stddev_pop(score) AS stddev_score,
       median(score::DOUBLE) AS median_score
FROM game_events WHERE team IS NOT NULL AND score IS NOT NULL GROUP BY team"""


def team_score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, min, max, mean, standard deviation and median of each team's scores."""
    return standings.score_statistics(Capture(spark, data_dir).events())


LIFE_SCORES_SQL = f"""
WITH {ASSIGNED_EVENTS}
SELECT roster_id, team, count(score) AS events, coalesce(sum(score), 0)::BIGINT AS total_score,
       count(DISTINCT username) AS users
FROM team_rosters LEFT JOIN assigned USING (roster_id) GROUP BY roster_id, team"""


def team_life_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate scores per roster, since team names are reused after a team is dissolved."""
    capture = Capture(spark, data_dir)
    return rosters.roster_scores(capture.events(), capture.table("team_rosters"))


HOURLY_ACTIVITY_SQL = f"""
WITH {TIMED_EVENTS}
SELECT window_start, count(*) AS events, count(DISTINCT team) AS teams,
       count(DISTINCT "user") AS users,
       count(DISTINCT "user") FILTER (window_start = first_hour) AS new_users
FROM (SELECT *, {HOUR_START} AS window_start,
             min({HOUR_START}) OVER (PARTITION BY "user") AS first_hour
      FROM timed_events WHERE "user" IS NOT NULL AND team IS NOT NULL)
GROUP BY window_start"""


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, teams, users and new users per hour."""
    return activity.hourly_activity(Capture(spark, data_dir).timed_events())


USER_SESSIONS_SQL = "WITH " + TIMED_EVENTS + sessions_sql("timed_events", '"user"')


def user_sessions(
    spark: SparkSession, data_dir: str, gap: timedelta = sessions.SESSION_GAP
) -> DataFrame:
    """Sessionize each user's events, returning the time range and total score of each session."""
    return sessions.sessionize(Capture(spark, data_dir).timed_events(), "user", gap)


RETENTION_SQL = f"""
WITH {TIMED_EVENTS},
active AS (SELECT DISTINCT "user", {EVENT_DAY} AS day FROM timed_events WHERE "user" IS NOT NULL),
members AS (SELECT "user", min(day) AS cohort_day FROM active GROUP BY ALL),
cohorts AS (SELECT cohort_day, count(*) AS cohort_users FROM members GROUP BY ALL)
SELECT cohort_day, (day - cohort_day)::INT AS day_offset, count(*) AS active_users, cohort_users,
       count(*) / cohort_users AS retention
FROM active JOIN members USING ("user") JOIN cohorts USING (cohort_day)
GROUP BY cohort_day, day, cohort_users"""


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-N retention for each daily cohort of new users."""
    return activity.retention(Capture(spark, data_dir).timed_events())
