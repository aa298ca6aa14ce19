"""Unified event reader for log files and topics."""

from pyspark.sql import DataFrame, SparkSession

from scoremill.operators.parsing import (
    accepted,
    parse_score_messages,
    parse_timed_lines,
)
from scoremill.schemas import TIME_ATTRIBUTE, TIMED_EVENTS, conform_to_schema
from scoremill.sources.logs import Paths, read_lines
from scoremill.sources.topics import Topic, open_topic


def require_one_source(input_path: Paths | None, topic: str | Topic | None) -> None:
    """Raise ``ValueError`` unless exactly one of ``input_path`` and ``topic`` is given."""
    if bool(input_path) == bool(topic):
        raise ValueError("give exactly one of an input path and a topic")


def read_events(
    spark: SparkSession,
    *,
    input_path: Paths | None = None,
    topic: str | Topic | None = None,
    time_attribute: str = TIME_ATTRIBUTE,
) -> DataFrame:
    """Read valid events with their ``event_time``, as a batch from files or a stream from a topic.

    Event time comes from the timestamp field for log lines, and ``time_attribute`` for messages.
    """
    require_one_source(input_path, topic)
    if input_path:
        parsed = parse_timed_lines(read_lines(spark, input_path))
    else:
        parsed = parse_score_messages(
            open_topic(topic).subscribe(spark), time_attribute
        )
    return conform_to_schema(accepted(parsed), TIMED_EVENTS)
