"""Table maintenance plans: merges, backfills and archiving. Each runs on a copy of the data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from scoremill.functions.time import TimestampLike, to_epoch_millis
from scoremill.jobs import maintenance, merging
from scoremill.plans.sql_terms import (
    HOUR_START,
    IN_TIMESTAMP_RANGE,
    LINES,
    STORED_WINDOWS,
    TIMED_EVENTS,
    epoch_ms_sql,
    team_totals_sql,
    timestamp_sql,
)
from scoremill.schemas import EVENTS_WITH_ID
from scoremill.sources.capture import Capture
from scoremill.storage.datasets import run_sql
from scoremill.storage.running_totals import team_window_totals
from scoremill.storage.scratch import create_scratch_folder
from scoremill.storage.snapshots import SnapshotTable
from scoremill.storage.tables import open_table

MERGED_USER_SCORES_SQL = f"""
WITH {LINES},
stored AS (
    SELECT username AS "user", sum(total_score) AS old FROM stored_user_scores
    WHERE username IS NOT NULL AND total_score IS NOT NULL GROUP BY ALL
),
delivered AS (SELECT "user", sum(score) AS new FROM good_lines GROUP BY ALL)
SELECT "user", (coalesce(old, 0) + coalesce(new, 0))::BIGINT AS total_score,
       CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'kept' ELSE 'updated' END
           AS change
FROM stored FULL JOIN delivered USING ("user")"""


def merge_user_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the log files into the stored user totals and return one current row per user."""
    return _merged_users(
        Capture(spark, data_dir), create_scratch_folder(spark, "dataset")
    ).read()


def _merged_users(capture: Capture, dataset: str) -> SnapshotTable:
    table = merging.open_merged_user_scores(capture.spark, dataset, "user_scores")
    merging.bootstrap_user_scores(capture.user_scores(), table)
    return merging.merge_user_scores(capture.table("score_lines"), table).table


MERGED_TEAM_SCORES_SQL = f"""
WITH {LINES}, {STORED_WINDOWS}
SELECT team, sum(total_score)::BIGINT AS total_score, window_start
FROM (SELECT * FROM stored_windows UNION ALL {team_totals_sql("timed_lines", HOUR_START)})
WHERE team IS NOT NULL AND total_score IS NOT NULL AND window_start IS NOT NULL GROUP BY ALL"""


def merge_hourly_team_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the log files, including late-arriving lines, into the stored hourly totals."""
    return _merged_hours(
        Capture(spark, data_dir), create_scratch_folder(spark, "dataset")
    ).read()


def _merged_hours(capture: Capture, dataset: str) -> SnapshotTable:
    table = team_window_totals(capture.spark, dataset, "hourly_team_scores")
    merging.bootstrap_team_scores(capture.table("stored_team_scores"), table)
    return merging.merge_team_hours(capture.table("score_lines"), table).table


_SCORE_REPORTS = """
SELECT 'user_total' AS report, s.user AS name, CAST(NULL AS TIMESTAMP) AS window_start, total_score
FROM user_scores AS s WHERE s.user = :user
UNION ALL
SELECT 'team_hour', team, window_start, total_score
FROM hourly_team_scores WHERE team = :team AND window_start = timestamp_millis(:hour)
UNION ALL
SELECT 'history', team, window_start, total_score FROM hourly_team_scores"""

REPORTS_ON_MERGED_TABLES_SQL = f"""
WITH users AS ({MERGED_USER_SCORES_SQL}), hours AS ({MERGED_TEAM_SCORES_SQL})
SELECT 'user_total' AS report, "user" AS name, NULL::TIMESTAMP AS window_start, total_score
FROM users WHERE "user" = 'user0_CobaltHeron'
UNION ALL SELECT 'team_hour', team, window_start, total_score
FROM hours WHERE team = 'CobaltHeron' AND window_start = TIMESTAMP '2025-03-17 10:00:00'
UNION ALL SELECT 'history', team, window_start, total_score FROM hours"""


def sql_result_reports(
    spark: SparkSession,
    data_dir: str,
    user: str = "user0_CobaltHeron",
    team: str = "CobaltHeron",
    hour: TimestampLike = "2025-03-17 10:00:00 UTC",
) -> DataFrame:
    """Merge the log files into both stored tables, then query the tables by name with SQL.

    Returns three reports: one user's total, one team's total for an hour, and all teams' history.
    """
    capture = Capture(spark, data_dir)
    dataset = create_scratch_folder(spark, "dataset")
    _merged_users(capture, dataset)
    _merged_hours(capture, dataset)
    query_params = {"user": user, "team": team, "hour": to_epoch_millis(hour)}
    return run_sql(spark, dataset, _SCORE_REPORTS, query_params)


NEW_EVENTS_SQL = f"""
WITH {LINES}
SELECT event_id, "user", team, score, "timestamp"
FROM good_lines ANTI JOIN game_events USING (event_id)
WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY file_name, line_no) = 1"""


def merge_new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the logs into the event table, deduplicating by event ID; return the inserted rows."""
    capture = Capture(spark, data_dir)
    table = open_table(
        spark, create_scratch_folder(spark, "dataset"), "events", EVENTS_WITH_ID
    )
    table.write(capture.events())
    inserted = merging.insert_new_events(capture.table("score_lines"), table)
    return inserted.select("event_id", "user", "team", "score", "timestamp")


BACKFILLED_TEAM_SCORES_SQL = f"""
WITH {TIMED_EVENTS}, {STORED_WINDOWS},
that_day AS (
    SELECT * FROM timed_events
    WHERE ms >= {epoch_ms_sql("2025-03-12")} AND ms < {epoch_ms_sql("2025-03-13")}
      AND team IS NOT NULL AND score IS NOT NULL
)
SELECT * FROM stored_windows WHERE window_start::DATE IS DISTINCT FROM DATE '2025-03-12'
UNION ALL {team_totals_sql("that_day", HOUR_START)}"""


def backfill_team_scores_day(
    spark: SparkSession, data_dir: str, day: date = date(2025, 3, 12)
) -> DataFrame:
    """Recompute one day of the stored hourly totals from the event table."""
    capture = Capture(spark, data_dir)
    table = team_window_totals(
        spark, create_scratch_folder(spark, "dataset"), "hourly_team_scores"
    )
    table.commit(capture.table("stored_team_scores"))
    maintenance.backfill_day(capture.events(), table, day)
    return table.read()


ARCHIVE_MANIFEST_SQL = f"""
SELECT CASE WHEN timestamp_ms {IN_TIMESTAMP_RANGE} THEN {timestamp_sql("timestamp_ms")}::DATE::VARCHAR
            ELSE 'unknown' END AS event_day,
       count(*) AS row_count, coalesce(sum(score), 0)::BIGINT AS score_sum,
       min(timestamp_ms) AS first_ms, max(timestamp_ms) AS last_ms
FROM game_events GROUP BY event_day"""


def archive_events_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the event table partitioned by day, and return a manifest of the partitions."""
    events = Capture(spark, data_dir).table("game_events")
    archive = maintenance.archive_by_day(
        events, create_scratch_folder(spark, "dataset"), time="timestamp_ms"
    )
    return maintenance.build_archive_manifest(archive.read(), time="timestamp_ms")
