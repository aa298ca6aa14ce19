"""Streaming team totals per window, each appended once when its window closes."""

from collections.abc import Mapping
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoremill.functions.time import (
    HOUR,
    MILLISECOND,
    MINUTE,
    TimestampLike,
    to_epoch_millis,
    timestamp_literal,
    duration_to_millis,
    window_index,
)
from scoremill.jobs import publishing, scoring
from scoremill.jobs.cutover import add_team_scores_after_logs
from scoremill.plans.live_runs import (
    create_job,
    run_without_restarts,
    score_topic_in_deliveries,
)
from scoremill.plans.sql_terms import (
    BROKER_MESSAGES,
    ENCODABLE_EVENTS,
    LINES,
    MESSAGES,
    SHORT_WINDOW_START,
    epoch_ms_sql,
    floor_sql,
    sessions_sql,
    team_totals_sql,
    timestamp_sql,
)
from scoremill.schemas import TIME_ATTRIBUTE
from scoremill.sources.capture import Capture
from scoremill.sources.progress import ProgressReports
from scoremill.sources.replay import replayed_topic
from scoremill.sources.topics import FolderTopic, RecordedTopic
from scoremill.storage.scratch import create_scratch_folder, temporary_folder
from scoremill.storage.snapshots import SnapshotTable
from scoremill.streaming import windows
from scoremill.streaming.intake import PARSE_COUNTERS
from scoremill.streaming.job import LiveJob

# Use a short trigger interval, since replays do not need to wait between micro-batches.
_REPLAY_TRIGGER = 100 * MILLISECOND

# Cap the backlog read per micro-batch to limit reprocessing after a failure.
BACKLOG_READ_OPTIONS = {"maxBytesPerTrigger": str(16 << 30)}


def _on_time_messages_sql(delivery_expr: str, lateness_ms: int) -> str:
    """Build the CTEs for ``in_time``: messages whose window was not closed by an earlier delivery."""
    return f"""{MESSAGES},
delivered AS (
    SELECT *, {delivery_expr} AS delivery, {floor_sql("ms", 30_000)} + 30000 AS window_end
    FROM good_messages
),
closing AS (
    SELECT delivery, max(max(ms)) OVER (
               ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) - {lateness_ms} AS closed_to
    FROM delivered GROUP BY delivery
),
in_time AS (
    SELECT * FROM delivered JOIN closing USING (delivery)
    WHERE closed_to IS NULL OR window_end > closed_to
)"""


_BY_PUBLISH_HOUR = floor_sql("publish_ms", 3_600_000)

TOPIC_TEAM_SCORES_SQL = (
    f"WITH {MESSAGES} {team_totals_sql('good_messages', SHORT_WINDOW_START)}"
)


def live_team_scores(
    spark: SparkSession, data_dir: str, pace: Mapping[str, str] = BACKLOG_READ_OPTIONS
) -> DataFrame:
    """Run the scoreboard job on the topic's full backlog to compute 30-second team totals."""
    return _drained_team_scores(
        spark, Capture(spark, data_dir).topic("score_messages", **pace)
    )


_ARRIVAL_PERIOD = floor_sql("epoch_us(arrival_time)", 7_200_000_000)

REPORTED_WINDOW_SCORES_SQL = f"""
WITH {BROKER_MESSAGES},
reports AS (SELECT *, {_ARRIVAL_PERIOD} AS delivery FROM broker_progress),
furthest AS (
    SELECT d.delivery, max(progress_ms) AS progress_ms
    FROM (SELECT DISTINCT delivery FROM reports) AS d JOIN reports AS r ON r.delivery <= d.delivery
    GROUP BY d.delivery, partition_id
),
closing AS (
    SELECT delivery, min(progress_ms) AS closed_to FROM furthest GROUP BY delivery
    HAVING count(*) = (SELECT count(DISTINCT partition_id) FROM reports)
),
in_time AS (
    SELECT * FROM (SELECT *, {_ARRIVAL_PERIOD} AS arrived FROM good_records)
    WHERE arrived <= (
        SELECT min(delivery) FROM closing WHERE closed_to >= {floor_sql("ms", 30_000)} + 30000
    )
)
{team_totals_sql("in_time", SHORT_WINDOW_START)}"""


def broker_team_scores(
    spark: SparkSession,
    data_dir: str,
    topic: str = "broker_records",
    progress: str = "broker_progress",
    period: timedelta = 2 * HOUR,
) -> DataFrame:
    """Run the scoreboard job on a broker topic, using the broker's progress as the watermark.

    Records and progress reports are replayed to the running job in arrival order, one ``period``
    at a time. Reports continue after the last record, closing the final windows. The job is then
    cancelled; windows beyond the watermark, such as those of future-dated scores, stay open.
    """
    capture = Capture(spark, data_dir)
    delivery_col = window_index("arrival_time", period)
    num_partitions = capture.table(progress).select("partition_id").distinct().count()
    with (
        replayed_topic(capture.table(topic), delivery_col) as record_replay,
        replayed_topic(capture.table(progress), delivery_col) as progress_replay,
    ):
        job = create_job(
            spark, progress=ProgressReports(progress_replay.folder, num_partitions)
        )
        dataset_dir = create_scratch_folder(spark, "dataset")
        table = windows.add_team_scores(
            job, RecordedTopic(record_replay.folder), dataset_dir
        )
        run_without_restarts(job, record_replay, progress_replay)
    return table.read()


RUNNING_PARSE_COUNTERS_SQL = f"""
WITH {MESSAGES}
SELECT {timestamp_sql("hour")} AS delivery_start,
       (sum(count(*) - count(fault)) OVER so_far)::BIGINT AS parsed_records,
       (sum(count(fault)) OVER so_far)::BIGINT AS parse_errors,
       (sum(count(reason) - count(fault)) OVER so_far)::BIGINT AS untimed_records
FROM (SELECT *, {_BY_PUBLISH_HOUR} AS hour FROM all_messages)
GROUP BY hour WINDOW so_far AS (ORDER BY hour)"""


def live_parse_counters(
    spark: SparkSession,
    data_dir: str,
    restart_at: TimestampLike = "2025-03-17 21:00:00 UTC",
    time_attribute: str = TIME_ATTRIBUTE,
) -> DataFrame:
    """Run the scoreboard job on hourly deliveries and snapshot its parse counters after each.

    The counters table is read while the job runs. At ``restart_at``, a new job resumes from the
    same checkpoint.
    """
    dataset_dir = create_scratch_folder(spark, "dataset")
    delivery_col = window_index("publish_time", HOUR)
    counters_table = SnapshotTable(
        spark, dataset_dir, "scores_counters", PARSE_COUNTERS
    )

    def read_counters(hour: int) -> DataFrame:
        delivery_start = F.timestamp_millis(
            F.lit(hour * duration_to_millis(HOUR))
        ).alias("delivery_start")
        return counters_table.read().select(delivery_start, "*")

    # The table is empty before the first delivery, but still provides the schema.
    snapshots = [read_counters(0)]
    with score_topic_in_deliveries(spark, data_dir, delivery_col) as (
        initial_job,
        replay,
    ):
        hours = replay.pending()
        restart_index = sum(
            hour * duration_to_millis(HOUR) < to_epoch_millis(restart_at)
            for hour in hours
        )
        for run_hours in (hours[:restart_index], hours[restart_index:]):
            options = {"time_attribute": time_attribute, "stores_counters": True}
            job = LiveJob(
                spark, initial_job.checkpoint, initial_job.state_partitions, **options
            )
            windows.add_team_scores(job, replay.topic, dataset_dir, "scores")
            with job.running(_REPLAY_TRIGGER):
                for hour in run_hours:
                    replay.deliver(hour)
                    job.run_available()
                    snapshots.append(read_counters(hour))
    return reduce(DataFrame.union, snapshots)


REPLAYED_TEAM_SCORES_SQL = (
    f"WITH {ENCODABLE_EVENTS} {team_totals_sql('fit_events', SHORT_WINDOW_START)}"
)


def replay_events_through_topic(
    spark: SparkSession, data_dir: str, pace: Mapping[str, str] = BACKLOG_READ_OPTIONS
) -> DataFrame:
    """Backfill the scoreboard by publishing the event table to a topic and consuming it."""
    with temporary_folder(spark, "topic") as topic_dir:
        events_df = Capture(spark, data_dir).events()
        publishing.publish_events(
            events_df, FolderTopic(topic_dir), create_scratch_folder(spark, "dataset")
        )
        return _drained_team_scores(spark, FolderTopic(topic_dir, pace))


def _drained_team_scores(spark: SparkSession, topic: FolderTopic) -> DataFrame:
    dataset_dir = create_scratch_folder(spark, "dataset")
    job = create_job(spark, backlog=True)
    result = scoring.score_teams(
        spark, dataset_dir, topic=topic, live=job, run=LiveJob.drain
    )
    return result.table.read()


RESTARTED_TEAM_SCORES_SQL = f"""
WITH {_on_time_messages_sql(f"publish_ms >= {epoch_ms_sql('2025-03-17 21:00:00')}", 600_000)}
{team_totals_sql("in_time", SHORT_WINDOW_START)}"""


def live_team_scores_restart(
    spark: SparkSession,
    data_dir: str,
    stop_at: TimestampLike = "2025-03-17 21:00:00 UTC",
    lateness: timedelta = 10 * MINUTE,
) -> DataFrame:
    """Stop the scoreboard job at ``stop_at`` and resume from its checkpoint in a new job."""
    dataset_dir = create_scratch_folder(spark, "dataset")
    is_after_stop = (F.col("publish_time") >= timestamp_literal(stop_at)).cast("int")
    with score_topic_in_deliveries(spark, data_dir, is_after_stop) as (
        initial_job,
        replay,
    ):
        restarted_job = LiveJob(
            spark, initial_job.checkpoint, initial_job.state_partitions
        )
        runs = [(initial_job, LiveJob.run_available), (restarted_job, LiveJob.drain)]
        for delivery_id, (job, run_fn) in enumerate(runs):
            replay.deliver(delivery_id)
            result = scoring.score_teams(
                spark,
                dataset_dir,
                topic=replay.topic,
                lateness=lateness,
                live=job,
                run=run_fn,
            )
    return result.table.read()


SCORES_WITHOUT_LATE_MESSAGES_SQL = f"""
WITH {_on_time_messages_sql(_BY_PUBLISH_HOUR, 0)}
{team_totals_sql("in_time", SHORT_WINDOW_START)}"""


def live_late_data_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoreboard job on hourly deliveries with zero allowed lateness, dropping late data."""
    delivery_col = window_index("publish_time", HOUR)
    with score_topic_in_deliveries(spark, data_dir, delivery_col) as (job, replay):
        table = windows.add_team_scores(
            job, replay.topic, create_scratch_folder(spark, "dataset")
        )
        run_without_restarts(job, replay, drain=True)
    return table.read()


CLOSED_WINDOW_SCORES_SQL = f"""
WITH {_on_time_messages_sql(_BY_PUBLISH_HOUR, 600_000)},
closed AS (SELECT * FROM in_time WHERE window_end <= (SELECT max(ms) - 600000 FROM good_messages))
{team_totals_sql("closed", SHORT_WINDOW_START)}"""


def live_allowed_lateness(
    spark: SparkSession, data_dir: str, lateness: timedelta = 10 * MINUTE
) -> DataFrame:
    """Run the scoreboard job on hourly deliveries with allowed lateness; the last windows stay open."""
    delivery_col = window_index("publish_time", HOUR)
    with score_topic_in_deliveries(spark, data_dir, delivery_col) as (job, replay):
        dataset_dir = create_scratch_folder(spark, "dataset")
        table = windows.add_team_scores(
            job, replay.topic, dataset_dir, lateness=lateness
        )
        run_without_restarts(job, replay)
    return table.read()


SCORE_REVISIONS_SQL = f"""
WITH {_on_time_messages_sql(floor_sql("publish_ms", 7_200_000), 600_000)},
provisional AS (
    SELECT team, window_start, (row_number() OVER growth)::INT AS revision,
           (sum(sum(score)) OVER growth)::BIGINT AS total_score
    FROM (SELECT *, {SHORT_WINDOW_START} AS window_start FROM in_time)
    GROUP BY team, window_start, delivery
    WINDOW growth AS (PARTITION BY team, window_start ORDER BY delivery)
)
SELECT *, false AS is_final FROM provisional
UNION ALL
SELECT team, window_start, max(revision) + 1, arg_max(total_score, revision), true
FROM provisional GROUP BY team, window_start"""


def live_early_team_scores(
    spark: SparkSession, data_dir: str, lateness: timedelta = 10 * MINUTE
) -> DataFrame:
    """Emit provisional totals on a processing-time trigger, then final totals; return all revisions.

    The topic is replayed in two-hour deliveries without restarting the job.
    """
    delivery_col = window_index("publish_time", 2 * HOUR)
    with score_topic_in_deliveries(spark, data_dir, delivery_col) as (job, replay):
        dataset_dir = create_scratch_folder(spark, "dataset")
        scores = windows.add_early_team_scores(
            job, replay.topic, dataset_dir, lateness=lateness
        )
        run_without_restarts(job, replay, drain=True, trigger=_REPLAY_TRIGGER)
    return scores.revisions()


CUTOVER_TEAM_SCORES_SQL = f"""
WITH {LINES}, {MESSAGES},
counted AS (
    SELECT team, score, ms FROM timed_lines WHERE ms < {epoch_ms_sql("2025-03-17 19:00:00")}
    UNION ALL SELECT team, score, ms FROM good_messages WHERE ms >= {epoch_ms_sql("2025-03-17 19:00:00")}
)
{team_totals_sql("counted", SHORT_WINDOW_START)}"""


def team_scores_cutover(
    spark: SparkSession,
    data_dir: str,
    cutover: TimestampLike = "2025-03-17 19:00:00 UTC",
    pace: Mapping[str, str] = BACKLOG_READ_OPTIONS,
) -> DataFrame:
    """Backfill a scoreboard table from the logs up to ``cutover``, then continue from the topic."""
    capture = Capture(spark, data_dir)
    lines_df = capture.table("score_lines")
    topic = capture.topic("score_messages", **pace)
    dataset_dir = create_scratch_folder(spark, "dataset")
    job = create_job(spark, backlog=True)
    table = add_team_scores_after_logs(
        job, lines_df, topic, dataset_dir, cutover=cutover
    )
    job.drain()
    return table.read()


SLIDING_TEAM_SCORES_SQL = f"""
WITH {MESSAGES}
SELECT team, {timestamp_sql("start")} AS window_start, {timestamp_sql("start + 300000")} AS window_end,
       sum(score)::BIGINT AS total_score
FROM (SELECT team, score, {floor_sql("ms", 60_000)} - unnest(range(5)) * 60000 AS start
      FROM good_messages)
GROUP BY team, start"""


def live_sliding_team_scores(
    spark: SparkSession, data_dir: str, pace: Mapping[str, str] = BACKLOG_READ_OPTIONS
) -> DataFrame:
    """Sum team scores over five-minute sliding windows with a one-minute slide."""
    topic = Capture(spark, data_dir).topic("score_messages", **pace)
    job = create_job(spark, backlog=True)
    table = windows.add_sliding_team_scores(
        job, topic, create_scratch_folder(spark, "dataset")
    )
    job.drain()
    return table.read()


TEAM_SESSIONS_SQL = f"WITH {MESSAGES} {sessions_sql('good_messages', 'team')}"


def live_team_sessions(
    spark: SparkSession, data_dir: str, pace: Mapping[str, str] = BACKLOG_READ_OPTIONS
) -> DataFrame:
    """Group each team's events into session windows with a five-minute inactivity gap."""
    topic = Capture(spark, data_dir).topic("score_messages", **pace)
    job = create_job(spark, backlog=True)
    table = windows.add_team_sessions(
        job, topic, create_scratch_folder(spark, "dataset")
    )
    job.drain()
    return table.read()
