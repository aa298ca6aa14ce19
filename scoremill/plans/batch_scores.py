"""Batch score aggregations over the log files and the event table."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoremill.functions.time import HOUR, MILLISECOND, MINUTE
from scoremill.jobs import daily, scoring
from scoremill.operators import totals
from scoremill.plans.sql_terms import (
    HOUR_START,
    LINES,
    SHORT_WINDOW_START,
    STORED_WINDOWS,
    TIMED_EVENTS,
    floor_sql,
    team_totals_sql,
    timestamp_sql,
)
from scoremill.schemas import TEAM_SCORES, USER_SCORES
from scoremill.sources.capture import Capture
from scoremill.sources.replay import restored_logs
from scoremill.storage.scratch import create_scratch_folder
from scoremill.storage.tables import open_table

USER_SCORES_SQL = f"""
WITH {LINES}
SELECT sum(score)::BIGINT AS total_score, "user" FROM good_lines GROUP BY ALL"""


def user_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum scores per user from the log files and write them to a new table."""
    with restored_logs(Capture(spark, data_dir).table("score_lines")) as logs_path:
        return scoring.score_users(
            spark, logs_path, create_scratch_folder(spark, "dataset")
        ).table.read()


def user_scores_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute user totals and overwrite a copy of the stored table."""
    capture = Capture(spark, data_dir)
    target = open_table(
        spark, create_scratch_folder(spark, "dataset"), "user_scores", USER_SCORES
    )
    target.write(capture.user_scores())
    scoring.write_user_totals(capture.table("score_lines"), target, replace=True)
    return target.read()


HOURLY_TEAM_SCORES_SQL = f"WITH {LINES} {team_totals_sql('timed_lines', HOUR_START)}"


def hourly_team_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum scores per team and event-time hour from the log files and write them to a new table."""
    with restored_logs(Capture(spark, data_dir).table("score_lines")) as logs_path:
        return scoring.score_team_hours(
            spark, logs_path, create_scratch_folder(spark, "dataset")
        ).table.read()


APPENDED_TEAM_SCORES_SQL = f"""
WITH {LINES}, {STORED_WINDOWS}
SELECT * FROM stored_windows
UNION ALL {team_totals_sql("timed_lines", HOUR_START)}"""


def hourly_team_scores_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append hourly team totals to a copy of the stored table, preserving its existing rows."""
    capture = Capture(spark, data_dir)
    target = open_table(
        spark,
        create_scratch_folder(spark, "dataset"),
        "hourly_team_scores",
        TEAM_SCORES,
    )
    target.write(capture.table("stored_team_scores"))
    scoring.write_team_totals(capture.table("score_lines"), target, HOUR)
    return target.read()


SHORT_WINDOW_SCORES_SQL = (
    f"WITH {LINES} {team_totals_sql('timed_lines', SHORT_WINDOW_START)}"
)


def short_window_team_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoreboard job on the log files, writing 30-second team totals to a new table."""
    with restored_logs(Capture(spark, data_dir).table("score_lines")) as logs_path:
        result = scoring.score_teams(
            spark, create_scratch_folder(spark, "dataset"), input_path=logs_path
        )
    return result.table.read()


SUBSECOND_SCORES_SQL = f"""
WITH {LINES}
SELECT team, sum(score)::BIGINT AS total_score, {timestamp_sql(floor_sql("start", 1000))} AS window_start
FROM (SELECT *, {floor_sql("ms", 30)} AS start FROM timed_lines) GROUP BY team, start"""


def subsecond_team_scores(
    spark: SparkSession, data_dir: str, length: timedelta = 30 * MILLISECOND
) -> DataFrame:
    """Sum team scores over subsecond windows, truncating window starts to whole seconds."""
    events_df = Capture(spark, data_dir).logged_events()
    return totals.truncate_window_starts(
        totals.windowed_totals(events_df, "team", length)
    )


TOTALS_BY_FIELD_SQL = """
SELECT field, key_value, sum(score)::BIGINT AS total_score
FROM (SELECT 'username' AS field, username AS key_value, score FROM game_events
      UNION ALL SELECT 'team', team, score FROM game_events)
WHERE key_value IS NOT NULL AND score IS NOT NULL GROUP BY ALL"""


def totals_by_field(
    spark: SparkSession, data_dir: str, fields: tuple[str, ...] = ("username", "team")
) -> DataFrame:
    """Sum the event table's scores by each of ``fields`` separately and union the results."""
    events_df = Capture(spark, data_dir).table("game_events")

    def aggregate_by_field(field: str) -> DataFrame:
        key_value = F.col(field).cast("string").alias("key_value")
        totals_df = totals.totals_by(events_df, field)
        return totals_df.select(F.lit(field).alias("field"), key_value, "total_score")

    return reduce(DataFrame.union, map(aggregate_by_field, fields))


QUARTER_HOUR_USER_TOTALS_SQL = f"""
WITH {TIMED_EVENTS}
SELECT "user" AS key_value, sum(score)::BIGINT AS total_score,
       {timestamp_sql(floor_sql("ms", 900_000))} AS window_start
FROM timed_events WHERE "user" IS NOT NULL AND score IS NOT NULL GROUP BY ALL"""


def windowed_totals_by_field(
    spark: SparkSession,
    data_dir: str,
    field: str = "username",
    length: timedelta = 15 * MINUTE,
) -> DataFrame:
    """Sum the event table's scores by ``field`` over tumbling windows of the given ``length``."""
    events_df = (
        Capture(spark, data_dir).timed_events().withColumnRenamed("user", "username")
    )
    return totals.windowed_totals(events_df, field, length).withColumnRenamed(
        field, "key_value"
    )


CONTROL_TOTALS_SQL = f"""
WITH {LINES},
written AS (
    SELECT 'events' AS table_name, score FROM good_lines
    UNION ALL SELECT 'rejected_lines', 0 FROM all_lines WHERE fault IS NOT NULL
    UNION ALL SELECT 'user_scores', sum(score) FROM good_lines GROUP BY "user"
    UNION ALL SELECT 'hourly_team_scores', sum(score) FROM timed_lines GROUP BY team, {HOUR_START}
    UNION ALL SELECT 'streaming_team_scores', sum(score) FROM timed_lines
              GROUP BY team, {SHORT_WINDOW_START}
)
SELECT table_name, count(score) AS row_count, coalesce(sum(score), 0)::BIGINT AS score_sum
FROM (VALUES ('events'), ('rejected_lines'), ('user_scores'), ('hourly_team_scores'),
             ('streaming_team_scores')) AS names(table_name)
LEFT JOIN written USING (table_name) GROUP BY table_name"""


def daily_scoring_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all five output tables from the log files and return their validated control totals."""
    with restored_logs(Capture(spark, data_dir).table("score_lines")) as logs_path:
        return daily.run_daily_scoring(
            spark, logs_path, create_scratch_folder(spark, "dataset")
        )
