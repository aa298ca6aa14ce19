"""Reporting queries over the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from scoremill.functions.time import TimestampLike
from scoremill.operators import reports
from scoremill.plans.sql_terms import STORED_WINDOWS
from scoremill.sources.capture import Capture

TEAM_COUNT_SQL = "SELECT count(DISTINCT team) AS team_count FROM game_events"


def distinct_team_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct teams in the event table."""
    return reports.count_distinct_teams(Capture(spark, data_dir).events())


USER_SCORE_SQL = (
    "SELECT total_score FROM stored_user_scores WHERE username = 'user0_CobaltHeron'"
)


def user_score_lookup(
    spark: SparkSession, data_dir: str, user: str = "user0_CobaltHeron"
) -> DataFrame:
    """Look up the totals stored for one user."""
    return reports.get_user_score(Capture(spark, data_dir).user_scores(), user)


TEAM_HOUR_SCORE_SQL = f"""
WITH {STORED_WINDOWS}
SELECT total_score FROM stored_windows
WHERE team = 'CobaltHeron' AND window_start = TIMESTAMP '2025-03-17 10:00:00'"""


def team_hour_lookup(
    spark: SparkSession,
    data_dir: str,
    team: str = "CobaltHeron",
    window_start: TimestampLike = "2025-03-17 10:00:00 UTC",
) -> DataFrame:
    """Look up the totals stored for one team in one hour."""
    team_scores_df = Capture(spark, data_dir).table("stored_team_scores")
    return reports.get_team_window_score(team_scores_df, team, window_start)


TEAM_HISTORY_SQL = f"""
WITH {STORED_WINDOWS}
SELECT window_start, total_score FROM stored_windows WHERE team = 'CobaltHeron'"""


def team_history(
    spark: SparkSession, data_dir: str, team: str = "CobaltHeron"
) -> DataFrame:
    """Return all window totals stored for one team."""
    return reports.get_team_history(
        Capture(spark, data_dir).table("stored_team_scores"), team
    )


SCORE_HISTORY_SQL = f"""
WITH {STORED_WINDOWS}
SELECT team, window_start, total_score,
       rank() OVER (ORDER BY window_start DESC NULLS LAST) AS history_rank
FROM stored_windows ORDER BY history_rank"""


def score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored team totals, latest window first."""
    return reports.get_score_history(
        Capture(spark, data_dir).table("stored_team_scores")
    )
