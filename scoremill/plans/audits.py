"""Data quality audits for the input feeds and stored tables."""

from pyspark.sql import DataFrame, SparkSession

from scoremill.functions.time import TimestampLike
from scoremill.operators import audits
from scoremill.plans.sql_terms import (
    HOUR_START,
    LINES,
    MESSAGES,
    STORED_WINDOWS,
    epoch_ms_sql,
    floor_sql,
    team_totals_sql,
    timestamp_sql,
)
from scoremill.sources.capture import Capture

LATENESS_PROFILE_SQL = f"""
WITH {MESSAGES}
SELECT allowance_seconds, count(score) AS late_messages,
       coalesce(sum(score), 0)::BIGINT AS late_score,
       count(score) / (SELECT nullif(count(*), 0) FROM good_messages) AS late_share
FROM (VALUES (0), (30), (60), (300), (600), (3600)) AS allowances(allowance_seconds)
LEFT JOIN good_messages ON publish_ms >= {floor_sql("ms", 30_000)} + 30000 + allowance_seconds * 1000
GROUP BY allowance_seconds"""


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much data each allowed-lateness setting would drop, to tune the streaming job."""
    return audits.lateness_profile(Capture(spark, data_dir).published_events())


TIME_DISAGREEMENTS_SQL = f"""
WITH {MESSAGES}
SELECT DISTINCT message_id, team, "timestamp" AS payload_ms, ms AS attribute_ms,
       {floor_sql("payload_ms::HUGEINT", 30_000)} <> {floor_sql("ms", 30_000)} AS other_window
FROM good_messages WHERE "timestamp" <> ms"""


def event_time_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages to which the file jobs and topic jobs would assign different event times."""
    return audits.find_timestamp_mismatches(Capture(spark, data_dir).published_events())


# The captured topic's retention period, in event time (UTC).
RETAINED_FROM = "2025-03-17 18:00:00"
RETAINED_UNTIL = "2025-03-18 00:00:00"

_RETENTION_FILTER = (
    f"WHERE ms >= {epoch_ms_sql(RETAINED_FROM)} AND ms < {epoch_ms_sql(RETAINED_UNTIL)}"
)

DISAGREEING_HOURS_SQL = f"""
WITH {LINES}, {MESSAGES},
logged AS ({team_totals_sql(f"timed_lines {_RETENTION_FILTER}", HOUR_START)}),
published AS ({team_totals_sql(f"good_messages {_RETENTION_FILTER}", HOUR_START)})
SELECT team, window_start, logged.total_score AS log_total, published.total_score AS topic_total,
       CASE WHEN topic_total IS NULL THEN 'log_only' WHEN log_total IS NULL THEN 'topic_only'
            ELSE 'different' END AS status
FROM logged FULL JOIN published USING (team, window_start)
WHERE log_total IS DISTINCT FROM topic_total"""


def log_topic_reconciliation(
    spark: SparkSession,
    data_dir: str,
    start: TimestampLike = RETAINED_FROM,
    end: TimestampLike = RETAINED_UNTIL,
) -> DataFrame:
    """Find hourly team totals that differ between logs and topic within the retention period."""
    capture = Capture(spark, data_dir)
    return audits.reconcile_hours(
        capture.logged_events(), capture.published_events(), start, end
    )


_EVENT_FIELDS = '"user", team, score, "timestamp", timestamp_string'

LOST_EVENTS_SQL = f"""
WITH {LINES}, {MESSAGES},
copies AS (
    SELECT *, concat_ws(',', "user", lower(team), score, "timestamp") AS content,
           coalesce(event_id, content) AS identity
    FROM (SELECT 'topic' AS missing_from, event_id, ms, {_EVENT_FIELDS} FROM timed_lines
          UNION ALL SELECT 'logs', event_id, ms, {_EVENT_FIELDS} FROM good_messages)
),
on_both_sides AS (
    SELECT a.identity FROM copies AS a JOIN copies AS b USING (event_id)
    WHERE a.missing_from <> b.missing_from
    UNION SELECT a.identity FROM copies AS a JOIN copies AS b USING (content)
    WHERE a.missing_from <> b.missing_from AND (a.event_id IS NULL OR b.event_id IS NULL)
),
one_sided AS (
    SELECT * FROM copies ANTI JOIN on_both_sides USING (identity)
    QUALIFY row_number() OVER (PARTITION BY identity ORDER BY ms, {_EVENT_FIELDS}) = 1
)
SELECT event_id, {timestamp_sql("ms")} AS event_time, {_EVENT_FIELDS}, missing_from
FROM one_sided {_RETENTION_FILTER}"""


def lost_events(
    spark: SparkSession,
    data_dir: str,
    start: TimestampLike = RETAINED_FROM,
    end: TimestampLike = RETAINED_UNTIL,
) -> DataFrame:
    """Find events missing from either the logs or the topic so that they can be replayed."""
    capture = Capture(spark, data_dir)
    return audits.find_missing_events(
        capture.logged_events(), capture.published_events(), start, end
    )


REPEATED_WINDOWS_SQL = f"""
WITH {STORED_WINDOWS}
SELECT team, window_start, count(*) AS row_count,
       min(total_score) AS min_total, max(total_score) AS max_total,
       count(DISTINCT coalesce(total_score::VARCHAR, 'none')) > 1 AS conflicting
FROM stored_windows WHERE team IS NOT NULL AND window_start IS NOT NULL
GROUP BY team, window_start HAVING count(*) > 1"""


def rerun_duplicates_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate team-hour rows appended by reruns, flagging those with conflicting totals."""
    return audits.find_duplicate_windows(
        Capture(spark, data_dir).table("stored_team_scores")
    )


SCORE_INFLATION_SQL = """
SELECT team, count(*) AS row_count, sum(score)::BIGINT AS total_score,
       count(*) FILTER (counts) AS event_count,
       (sum(score) FILTER (counts))::BIGINT AS distinct_score
FROM (
    SELECT *, coalesce(event_id, '') = ''
              OR row_number() OVER (PARTITION BY team, event_id ORDER BY score DESC) = 1 AS counts
    FROM game_events WHERE team IS NOT NULL AND score IS NOT NULL
)
GROUP BY team"""


def duplicate_score_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate events inflate each team's total score."""
    return audits.score_inflation(Capture(spark, data_dir).events())
