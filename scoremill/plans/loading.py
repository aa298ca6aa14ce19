"""Queries for event ingestion, parsing, quarantine, export and publishing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoremill.functions.text import get_attribute
from scoremill.jobs import maintenance, publishing, scoring
from scoremill.operators import parsing
from scoremill.plans.live_runs import (
    create_job,
    run_with_restarts,
    score_topic_in_periods,
)
from scoremill.plans.sql_terms import (
    ENCODABLE_EVENTS,
    LINES,
    MESSAGES,
    PLAYS,
    timestamp_sql,
)
from scoremill.schemas import ID_ATTRIBUTE, TIME_ATTRIBUTE
from scoremill.sources.capture import Capture
from scoremill.sources.events import read_events
from scoremill.sources.logs import read_lines
from scoremill.sources.replay import restored_logs
from scoremill.sources.topics import FolderTopic
from scoremill.storage.scratch import materialize, create_scratch_folder
from scoremill.storage.tables import open_table
from scoremill.streaming import imports
from scoremill.streaming.intake import add_dead_letters

IMPORTED_EVENTS_SQL = f"""
WITH {LINES}
SELECT "user", team, score, "timestamp", timestamp_string FROM good_lines"""


def import_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log files into a new typed event table; malformed lines are counted, not loaded."""
    with restored_logs(Capture(spark, data_dir).table("score_lines")) as logs_path:
        return scoring.import_events(
            spark, logs_path, create_scratch_folder(spark, "dataset")
        ).table.read()


PARSE_COUNTERS_SQL = f"""
WITH {LINES}
SELECT file_name, count(*) - count(fault) AS parsed_records, count(fault) AS parse_errors
FROM all_lines GROUP BY file_name"""


def parse_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and malformed lines per log file to identify servers that write bad records."""
    return parsing.counts_by_file(Capture(spark, data_dir).table("score_lines"))


REJECTED_LINES_SQL = f"""
WITH {LINES}
SELECT file_name, line_no, raw_line, fault AS reason FROM all_lines WHERE fault IS NOT NULL"""


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed log lines with their file, line number and parse error for later repair."""
    malformed_df = parsing.get_malformed_lines(
        Capture(spark, data_dir).table("score_lines")
    )
    return maintenance.quarantine_malformed_lines(
        malformed_df, create_scratch_folder(spark, "dataset")
    ).read()


REJECTED_MESSAGES_SQL = f"""
WITH {MESSAGES}
SELECT message_id, payload, reason FROM all_messages WHERE reason IS NOT NULL"""


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream messages with an invalid payload or time attribute into a dead-letter table."""
    topic = Capture(spark, data_dir).topic("score_messages")
    job = create_job(spark)
    parsed_df = parsing.parse_score_messages(job.subscribe(topic))
    table = add_dead_letters(
        job, parsed_df, create_scratch_folder(spark, "dataset"), "rejected_messages"
    )
    job.run_available()
    return table.read()


EVENTS_OF_BOTH_SOURCES_SQL = f"""
WITH {LINES}, {MESSAGES}
SELECT 'files' AS source, "user", team, score, {timestamp_sql("ms")} AS event_time FROM timed_lines
UNION ALL
SELECT 'topic', "user", team, score, {timestamp_sql("ms")} FROM good_messages"""


def read_game_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log files as a batch and the topic as a stream, using the same event reader."""
    capture = Capture(spark, data_dir)

    def tag_with_source(events_df: DataFrame, source: str) -> DataFrame:
        return events_df.select(
            F.lit(source).alias("source"), "user", "team", "score", "event_time"
        )

    with restored_logs(capture.table("score_lines")) as logs_path:
        file_events_df = materialize(
            tag_with_source(read_events(spark, input_path=logs_path), "files")
        )

    topic = capture.topic("score_messages")
    job = create_job(spark)
    topic_table = open_table(
        spark,
        create_scratch_folder(spark, "dataset"),
        "topic_events",
        file_events_df.schema,
    )
    job.append(tag_with_source(read_events(spark, topic=topic), "topic"), topic_table)
    job.run_available()
    return file_events_df.union(topic_table.read())


EVENTS_BY_MESSAGE_SQL = f"""
WITH {MESSAGES}
SELECT DISTINCT message_id, "user", team, score, "timestamp", timestamp_string,
       {timestamp_sql("ms")} AS event_time
FROM good_messages"""


def live_import_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the score topic into a typed table, deduplicating messages across job restarts."""
    with score_topic_in_periods(spark, data_dir) as (job, replay):
        table = imports.add_event_import(
            job, replay.topic, create_scratch_folder(spark, "dataset")
        )
        run_with_restarts(job, replay)
    return table.read().drop("publish_minute", "publish_hour")


IMPORTED_PLAYS_SQL = f"""
WITH {PLAYS}
SELECT message_id, "user", play_ms, delay_ms, event_id, unique_id FROM good_plays"""


def import_play_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the play topic (the moves preceding each score) into a typed table."""
    topic = Capture(spark, data_dir).topic("play_messages")
    job = create_job(spark)
    table = imports.add_play_import(job, topic, create_scratch_folder(spark, "dataset"))
    job.run_available()
    return table.read()


EXPORTED_LINES_SQL = f"WITH {ENCODABLE_EVENTS} SELECT line AS value FROM fit_events"


def export_score_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the event table as log files and return their lines."""
    export_dir = create_scratch_folder(spark, "export")
    publishing.export_lines(
        Capture(spark, data_dir).events(),
        export_dir,
        create_scratch_folder(spark, "dataset"),
    )
    return read_lines(spark, export_dir).select(F.col("raw_line").alias("value"))


PUBLISHED_MESSAGES_SQL = f"""
WITH {ENCODABLE_EVENTS}
SELECT line AS payload, ms::VARCHAR AS timestamp_attribute,
       nullif(event_id, '') || '_event' AS unique_id
FROM fit_events"""


def publish_score_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the event table to a new topic and return the published messages."""
    events_df = Capture(spark, data_dir).events()
    topic = FolderTopic(create_scratch_folder(spark, "topic"))
    publishing.publish_events(events_df, topic, create_scratch_folder(spark, "dataset"))
    return topic.read(spark).select(
        "payload",
        get_attribute(TIME_ATTRIBUTE).alias("timestamp_attribute"),
        get_attribute(ID_ATTRIBUTE).alias("unique_id"),
    )
