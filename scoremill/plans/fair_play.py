"""Queries that detect robots and exclude them from scoring."""

from pyspark.sql import DataFrame, SparkSession

from scoremill.operators import robots, rosters, team_links
from scoremill.plans.sql_terms import (
    ASSIGNED_EVENTS,
    HOUR_START,
    LINES,
    PLAYS,
    TIMED_EVENTS,
)
from scoremill.sources.capture import Capture

HUMAN_AND_ROBOT_SCORES_SQL = f"""
WITH {LINES}
SELECT team, {HOUR_START} AS window_start,
       sum(CASE WHEN robot THEN 0 ELSE score END)::BIGINT AS human_score,
       sum(CASE WHEN robot THEN score ELSE 0 END)::BIGINT AS robot_score,
       count(DISTINCT "user") FILTER (robot) AS robots
FROM (SELECT *, starts_with("user", 'Robot') AS robot FROM timed_lines) GROUP BY ALL"""


def team_scores_without_robots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly team totals from the logs, with human and robot scores in separate columns."""
    return robots.human_and_robot_scores(Capture(spark, data_dir).logged_events())


MULTI_TEAM_USERS_SQL = """
SELECT username AS "user", count(*) AS teams, sum(points)::BIGINT AS total_score,
       first(team ORDER BY n DESC, team) AS main_team, max(n) AS main_team_events
FROM (SELECT username, team, count(*) AS n, sum(score) AS points FROM game_events
      WHERE username IS NOT NULL AND team IS NOT NULL AND score IS NOT NULL GROUP BY ALL)
GROUP BY username HAVING count(*) > 1"""


def multi_team_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who score for multiple teams, a pattern typical of shared robots."""
    return robots.find_multi_team_users(Capture(spark, data_dir).events())


HIGH_RATE_USERS_SQL = f"""
WITH {TIMED_EVENTS}
SELECT *, count(*) OVER team_hour - 1 AS teammates,
       (sum(events) OVER team_hour - events)::BIGINT AS teammate_events
FROM (SELECT "user", team, {HOUR_START} AS window_start, count(*) AS events
      FROM timed_events WHERE "user" IS NOT NULL AND team IS NOT NULL GROUP BY ALL)
WINDOW team_hour AS (PARTITION BY team, window_start)
QUALIFY events >= 10 AND teammates > 0 AND events * teammates > 2 * teammate_events"""


def high_rate_users(
    spark: SparkSession, data_dir: str, min_events: int = 10, rate_multiplier: float = 2
) -> DataFrame:
    """Flag users whose hourly event count exceeds ``rate_multiplier`` times their teammates' mean."""
    return robots.find_high_rate_users(
        Capture(spark, data_dir).timed_events(), min_events, rate_multiplier
    )


REACTION_TIMES_SQL = f"""
WITH {PLAYS}
SELECT "user", count(*) AS plays, count(*) FILTER (reaction < 200) AS fast_plays,
       median(reaction::DOUBLE) AS median_reaction_ms, median(reaction::DOUBLE) < 200 AS robot_like
FROM (SELECT DISTINCT message_id, "user", scored_ms + delay_ms - play_ms AS reaction
      FROM good_plays)
WHERE reaction >= 0 GROUP BY ALL"""


def user_reaction_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute play-to-score reaction times per user and flag users too fast to be human."""
    plays_df = Capture(spark, data_dir).table("play_messages")
    return robots.reaction_times(robots.play_reactions(plays_df))


LINKED_TEAMS_SQL = """
WITH RECURSIVE
members AS (SELECT DISTINCT username, team FROM game_events WHERE username <> '' AND team <> ''),
links AS (
    SELECT DISTINCT a.team, b.team AS other FROM members AS a JOIN members AS b USING (username)
),
reach(team, origin) AS (
    SELECT team, team FROM links GROUP BY team HAVING team = min(other)
    UNION
    SELECT other, origin FROM reach JOIN links USING (team) WHERE origin < other
)
SELECT team, min(origin) AS group_name, count(*) OVER (PARTITION BY min(origin)) AS group_teams
FROM reach GROUP BY team"""


def linked_team_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of teams linked by shared players, to detect robot rings."""
    return team_links.linked_teams(Capture(spark, data_dir).events())


TRIMMED_OUTLIERS_SQL = f"""
WITH RECURSIVE {TIMED_EVENTS},
peaks AS (
    SELECT "user", max(n)::HUGEINT AS peak
    FROM (SELECT "user", count(*) AS n FROM timed_events WHERE "user" IS NOT NULL
          GROUP BY "user", {HOUR_START})
    GROUP BY ALL
),
cuts(pass, cut) AS (
    SELECT 0, max(peak) + 1 FROM peaks
    UNION ALL
    SELECT pass + 1, min(peak)
    FROM (SELECT pass, peak, count(*) OVER () AS n, sum(peak) OVER () AS s,
                 sum(peak * peak) OVER () AS q
          FROM cuts JOIN peaks ON peak < cut)
    WHERE n * peak > s AND (n * peak - s) * (n * peak - s) > 9 * (n * q - s * s)
    GROUP BY pass
)
SELECT "user", peak::BIGINT AS peak_events, min(pass) AS removal_round
FROM peaks JOIN cuts ON peak >= cut GROUP BY ALL"""


def outlier_users_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find abnormally active users by iterative trimming, so extreme outliers do not mask others."""
    return robots.find_outlier_users(Capture(spark, data_dir).timed_events())


UNLISTED_PLAYERS_SQL = f"""
WITH {ASSIGNED_EVENTS},
listed AS (
    SELECT *, 'user' || unnest(range(num_members)) || '_' || team AS username FROM team_rosters
    UNION ALL SELECT *, robot FROM team_rosters
)
SELECT roster_id, team, username AS "user", count(*) AS events, sum(score)::BIGINT AS total_score
FROM assigned AS e JOIN team_rosters AS owner USING (roster_id)
WHERE username IS NOT NULL AND NOT EXISTS (
    SELECT * FROM listed AS l
    WHERE l.team = owner.team AND l.username = e.username
      AND timestamp_ms BETWEEN l.start_ms AND l.start_ms + l.lifetime_minutes::HUGEINT * 60000
)
GROUP BY ALL"""


def unlisted_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who scored for a team while not listed on any of its active rosters."""
    capture = Capture(spark, data_dir)
    return rosters.find_unlisted_players(
        capture.events(), capture.table("team_rosters")
    )
