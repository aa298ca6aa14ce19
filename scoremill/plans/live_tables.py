"""Streaming queries that incrementally update tables and monitor topics."""

from pyspark.sql import DataFrame, SparkSession

from scoremill.plans.live_runs import (
    DELIVERIES,
    create_job,
    run_with_restarts,
    run_without_restarts,
    score_topic_in_periods,
)
from scoremill.plans.sql_terms import (
    HOUR_START,
    LINES,
    MESSAGES,
    PLAYS,
    SHORT_WINDOW_START,
    floor_sql,
    team_totals_sql,
    timestamp_sql,
)
from scoremill.sources.capture import Capture
from scoremill.sources.replay import publish_periods, replayed_logs, replayed_topic
from scoremill.storage.scratch import create_scratch_folder
from scoremill.streaming import deduplication, matching, monitoring, upserts

USER_TOTALS_SQL = f"""
WITH {MESSAGES}
SELECT "user", sum(score)::BIGINT AS total_score, count(*) AS events,
       {timestamp_sql("max(ms)")} AS last_event
FROM good_messages GROUP BY ALL"""


def live_user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each user's running total after every delivery."""
    with score_topic_in_periods(spark, data_dir) as (job, replay):
        dataset_dir = create_scratch_folder(spark, "dataset")
        table = upserts.add_user_totals(job, replay.topic, dataset_dir)
        run_with_restarts(job, replay)
    return table.read()


TEAM_LEADERBOARD_SQL = f"""
WITH {MESSAGES}
SELECT (row_number() OVER (ORDER BY sum(score) DESC, team))::INT AS place,
       team, sum(score)::BIGINT AS total_score
FROM good_messages GROUP BY team QUALIFY place <= 10"""


def live_team_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top ten teams by running total, refreshed after each delivery."""
    with score_topic_in_periods(spark, data_dir) as (job, replay):
        table = upserts.add_team_leaderboard(
            job, replay.topic, create_scratch_folder(spark, "dataset")
        )
        run_with_restarts(job, replay)
    return table.read()


CORRECTED_HOURS_SQL = f"""
WITH {MESSAGES}
SELECT team, {HOUR_START} AS window_start,
       sum(CASE WHEN late THEN 0 ELSE score END)::BIGINT AS on_time_score,
       sum(score)::BIGINT AS total_score, count(*) FILTER (late) AS late_messages
FROM (SELECT *, publish_ms >= {floor_sql("ms", 3_600_000)} + 3600000 AS late FROM good_messages)
GROUP BY ALL"""


def live_hourly_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update hourly team totals for late messages, keeping both on-time and corrected totals."""
    with score_topic_in_periods(spark, data_dir) as (job, replay):
        table = upserts.add_hourly_corrections(
            job, replay.topic, create_scratch_folder(spark, "dataset")
        )
        run_with_restarts(job, replay)
    return table.read()


DEDUPLICATED_TEAM_SCORES_SQL = f"""
WITH {MESSAGES},
counted AS (
    SELECT * FROM good_messages
    QUALIFY coalesce(attributes['unique_id'], '') = '' OR 1 = row_number() OVER (
        PARTITION BY attributes['unique_id'] ORDER BY publish_time, message_id
    )
)
{team_totals_sql("counted", SHORT_WINDOW_START)}"""


def live_dedup_team_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute streaming team scores, deduplicating events by their publisher-assigned unique ID."""
    with score_topic_in_periods(spark, data_dir) as (job, replay):
        dataset_dir = create_scratch_folder(spark, "dataset")
        table = deduplication.add_deduplicated_team_scores(
            job, replay.topic, dataset_dir
        )
        run_with_restarts(job, replay)
    return table.read()


COUNTED_HOURS_SQL = f"""
WITH {LINES}
SELECT team, sum(score)::BIGINT AS total_score, {HOUR_START} AS window_start, count(*) AS events
FROM timed_lines GROUP BY ALL"""


def watch_log_folder(
    spark: SparkSession, data_dir: str, num_deliveries: int = 2
) -> DataFrame:
    """Update hourly totals as log files arrive, stopping the job after each delivery."""
    capture = Capture(spark, data_dir)
    job = create_job(spark)
    with replayed_logs(capture.table("score_lines"), num_deliveries) as replay:
        table = upserts.add_log_folder_totals(
            job, replay.folder, create_scratch_folder(spark, "dataset")
        )
        run_with_restarts(job, replay)
    return table.read()


FEED_HEALTH_SQL = f"""
WITH {MESSAGES}
SELECT {timestamp_sql(floor_sql("publish_ms", 60_000))} AS minute_start, count(*) AS received,
       count(*) - count(reason) AS accepted, count(reason) AS rejected,
       count(*) - count(DISTINCT message_id) AS redelivered,
       max(CASE WHEN reason IS NULL THEN publish_ms - ms END) AS max_delay_ms
FROM all_messages GROUP BY ALL"""


def live_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute metrics for the score topic: volume, rejections, redeliveries and latency."""
    with score_topic_in_periods(spark, data_dir) as (job, replay):
        table = monitoring.add_feed_health(
            job, replay.topic, create_scratch_folder(spark, "dataset")
        )
        run_with_restarts(job, replay)
    return table.read()


SCORES_OUTSIDE_ROSTERS_SQL = f"""
WITH {MESSAGES}
SELECT message_id, team, score, {timestamp_sql("ms")} AS event_time,
       CASE WHEN team IN (SELECT team FROM team_rosters) THEN 'outside_life'
            ELSE 'unknown_team' END AS reason
FROM good_messages AS m
WHERE NOT EXISTS (
    SELECT * FROM team_rosters AS r
    WHERE r.team = m.team AND ms BETWEEN start_ms AND start_ms + lifetime_minutes::HUGEINT * 60000
)"""


def live_roster_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag streamed scores whose team is unknown or had no active roster at the event time."""
    capture = Capture(spark, data_dir)
    topic = capture.topic("score_messages")
    rosters_df = capture.table("team_rosters")
    job = create_job(spark)
    table = monitoring.add_roster_check(
        job, topic, rosters_df, create_scratch_folder(spark, "dataset")
    )
    job.run_available()
    return table.read()


MATCHED_PLAYS_SQL = f"""
WITH {MESSAGES}, {PLAYS}
SELECT s.message_id AS score_message_id, p.message_id AS play_message_id,
       s."user", s.score, p.play_ms
FROM (SELECT DISTINCT ON (message_id) * FROM all_messages WHERE fault IS NULL) AS s
LEFT JOIN (SELECT DISTINCT ON (message_id) * FROM good_plays) AS p
  ON p.event_id = s.event_id
 AND abs(epoch_us(p.publish_time) - epoch_us(s.publish_time)) <= 60000000"""


def live_play_score_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the score stream to the play stream to identify scores with no matching play."""
    capture = Capture(spark, data_dir)
    scores_df = capture.table("score_messages")
    plays_df = capture.table("play_messages")
    delivery_col = publish_periods(scores_df, DELIVERIES)
    job = create_job(spark)
    with replayed_topic(scores_df, delivery_col) as score_replay, replayed_topic(
        plays_df, delivery_col
    ) as play_replay:
        dataset_dir = create_scratch_folder(spark, "dataset")
        table = matching.add_play_matching(
            job, score_replay.topic, play_replay.topic, dataset_dir
        )
        run_without_restarts(job, score_replay, play_replay, drain=True)
    return table.read()
