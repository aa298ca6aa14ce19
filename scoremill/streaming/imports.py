"""Streaming jobs that ingest topics into typed tables."""

from pyspark.sql import DataFrame

from scoremill.functions.text import get_attribute
from scoremill.operators.parsing import parse_plays
from scoremill.schemas import (
    BIGINT,
    EVENTS,
    ID_ATTRIBUTE,
    STRING,
    TIMESTAMP,
    make_schema,
)
from scoremill.sources.topics import Topic
from scoremill.storage.scratch import cached
from scoremill.storage.tables import Table, open_table
from scoremill.streaming.intake import for_each_score_batch, route_rejected_messages
from scoremill.streaming.job import LiveJob
from scoremill.streaming.redelivery import PublishSpan, with_publish_period

MESSAGE_EVENTS = make_schema(
    message_id=BIGINT,
    user=STRING,
    team=STRING,
    score=BIGINT,
    timestamp=BIGINT,
    timestamp_string=STRING,
    event_time=TIMESTAMP,
    publish_minute=BIGINT,
    publish_hour=STRING,
)
PLAY_EVENTS = make_schema(
    message_id=BIGINT,
    user=STRING,
    play_ms=BIGINT,
    delay_ms=BIGINT,
    event_id=STRING,
    unique_id=STRING,
)


def add_event_import(
    job: LiveJob, topic: str | Topic, dataset: str, table_name: str = "live_events"
) -> Table:
    """Store each valid score message once, regardless of how often or late it is redelivered.

    Each batch is anti-joined on message id against the stored messages for its publish minutes,
    so the job needs no streaming state or watermark. This also makes batch replays idempotent.
    """
    table = open_table(
        job.spark, dataset, table_name, MESSAGE_EVENTS, ("publish_hour",)
    )

    def append_new_messages(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            table.conformed(with_publish_period(batch_df)).distinct()
        ) as messages_df:
            existing_ids_df = (
                PublishSpan.of(messages_df).rows_in(table).select("message_id")
            )
            table.write(messages_df.join(existing_ids_df, "message_id", "left_anti"))

    columns = ["message_id", *EVENTS.names, "event_time", "publish_time"]
    for_each_score_batch(job, topic, dataset, table_name, columns, append_new_messages)
    return table


def add_play_import(
    job: LiveJob, topic: str | Topic, dataset: str, table_name: str = "play_events"
) -> Table:
    """Append every valid message from the play topic, including duplicates."""
    plays_df = route_rejected_messages(
        job, parse_plays(job.subscribe(topic)), dataset, table_name
    )
    table = open_table(job.spark, dataset, table_name, PLAY_EVENTS)
    return job.append(
        plays_df.withColumn("unique_id", get_attribute(ID_ATTRIBUTE)), table
    )
