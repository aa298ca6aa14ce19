"""Parse raw lines and messages into typed rows, for both batch and streaming queries.

Parsing never drops a row. It adds typed columns and a ``reason``, which is null for a valid record
and otherwise names the first failed check. ``accepted`` and ``filter_rejected`` split the result.

A score line is ``user,team,score,epoch_ms,readable_time[,event_id]``. It is not standard CSV:
every comma is a delimiter, quotes are ordinary characters, and extra fields are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoremill.functions.text import (
    get_attribute,
    null_if_empty,
    strip,
    to_integer,
    to_unsigned_millis,
)
from scoremill.functions.time import to_event_time
from scoremill.schemas import REJECTED_LINES, TIME_ATTRIBUTE, require_columns

# Rejection reason for a message with a valid payload but a missing or invalid time attribute.
BAD_ATTRIBUTE = "bad_attribute"


def parse_scores(records: DataFrame, text: str = "raw_line") -> DataFrame:
    """Add user, team, score, timestamp, timestamp_string, event_id and reason to score lines.

    A line is valid if it has five or more fields, of which the third and fourth are 64-bit
    integers. Names are stripped and may be empty. The human-readable timestamp is kept verbatim.
    """
    parsed = _evaluate_once(
        _split(records, text, fields=6),
        score=to_integer(_field(2)),
        timestamp=to_integer(_field(3)),
    )
    columns = {
        "user": strip(_field(0)),
        "team": strip(_field(1)),
        "timestamp_string": _field(4),
        "event_id": null_if_empty(strip(_field(5))),
        "reason": F.when(_field(4).isNull(), "too_few_fields")
        .when(F.col("score").isNull(), "bad_score")
        .when(F.col("timestamp").isNull(), "bad_timestamp"),
    }
    return parsed.withColumns(columns).drop("fields")


def parse_plays(messages: DataFrame) -> DataFrame:
    """Add user, play_ms, delay_ms, event_id and reason to ``user,play_ms,delay_ms,id`` payloads."""
    parsed = _evaluate_once(
        _split(messages, "payload", fields=4),
        play_ms=to_unsigned_millis(_field(1)),
        delay_ms=to_unsigned_millis(_field(2)),
        event_id=null_if_empty(strip(_field(3))),
    )
    columns = {
        "user": strip(_field(0)),
        "reason": F.when(_field(3).isNull(), "too_few_fields")
        .when(F.col("play_ms").isNull(), "bad_play_time")
        .when(F.col("delay_ms").isNull(), "bad_delay")
        .when(F.col("event_id").isNull(), "no_event_id"),
    }
    return parsed.withColumns(columns).drop("fields")


def with_event_time(events: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Add ``event_time`` from a column of epoch milliseconds; null outside the years 1 to 9999."""
    return events.withColumn("event_time", to_event_time(F.col(time_col)))


def with_time_from_field(parsed: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Add ``event_time`` from a column of epoch milliseconds; reject out-of-range timestamps."""
    timestamped = with_event_time(parsed, time_col)
    return reject_where(timestamped, F.col("event_time").isNull(), "time_out_of_range")


def with_time_from_attribute(
    parsed: DataFrame, time_attribute: str = TIME_ATTRIBUTE
) -> DataFrame:
    """Add ``event_time`` from an attribute; reject messages where it is missing or invalid."""
    timestamped = (
        _evaluate_once(parsed, attribute_ms=to_integer(get_attribute(time_attribute)))
        .withColumn("event_time", to_event_time(F.col("attribute_ms")))
        .drop("attribute_ms")
    )
    return reject_where(timestamped, F.col("event_time").isNull(), BAD_ATTRIBUTE)


def parse_timed_lines(lines: DataFrame) -> DataFrame:
    """Parse log lines, using the fourth field as the event time."""
    return with_time_from_field(parse_scores(lines))


def parse_score_messages(
    messages: DataFrame, time_attribute: str = TIME_ATTRIBUTE
) -> DataFrame:
    """Parse messages, using an attribute as the event time. The payload must still be valid."""
    return with_time_from_attribute(parse_scores(messages, "payload"), time_attribute)


def publish_delay_ms() -> Column:
    """Return the delay from event time to publish time. Clock skew can make it negative."""
    return F.unix_millis("publish_time") - F.unix_millis("event_time")


def reject_where(parsed: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Mark records matching ``condition`` as rejected, preserving any existing reason."""
    return parsed.withColumn("reason", F.coalesce("reason", F.when(condition, reason)))


def is_accepted() -> Column:
    """Return whether a parsed record has no rejection reason."""
    return F.col("reason").isNull()


def accepted(parsed: DataFrame) -> DataFrame:
    """Return the valid records, without the ``reason`` column."""
    return parsed.filter(is_accepted()).drop("reason")


def filter_rejected(parsed: DataFrame) -> DataFrame:
    """Return the rejected records with their ``reason``."""
    return parsed.filter(~is_accepted())


def outcome_counts() -> list[Column]:
    """Return aggregates that count valid and rejected records, for ``agg`` or ``observe``."""
    return [
        F.count_if(is_accepted()).alias("parsed_records"),
        F.count_if(~is_accepted()).alias("parse_errors"),
    ]


def counts_by_file(lines: DataFrame) -> DataFrame:
    """Count the valid and malformed lines in each log file."""
    return parse_scores(lines).groupBy("file_name").agg(*outcome_counts())


def get_malformed_lines(numbered_lines: DataFrame) -> DataFrame:
    """Return every malformed line, untruncated, with its file, line number and reason."""
    return filter_rejected(parse_scores(numbered_lines)).select(*REJECTED_LINES.names)


def _split(records: DataFrame, text: str, fields: int) -> DataFrame:
    require_columns(records, text)
    return _evaluate_once(records, fields=F.split(text, ",", fields + 1))


def _field(index: int) -> Column:
    return F.get("fields", index)


def _evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a single-row generator so that they are evaluated once.

    The optimizer inlines a projected expression into every filter that references it, which would
    split each line repeatedly. A generator blocks that pushdown but still supports code generation.
    """
    values = F.struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", F.inline(F.array(values)))
