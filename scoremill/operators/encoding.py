"""Encode typed events in the line and message formats that game servers produce."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoremill.functions.text import null_if_empty
from scoremill.functions.time import is_valid_epoch_millis, format_timestamp
from scoremill.operators.parsing import accepted, is_accepted
from scoremill.schemas import ID_ATTRIBUTE, TIME_ATTRIBUTE, require_columns

_SEPARATORS = "[,\r\n]"


def validate_encodable(events: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to events that cannot be encoded in the unquoted line format."""
    require_columns(events, "user", "team", "score", "timestamp", "event_id")
    has_missing_value = (
        F.isnull("user") | F.isnull("team") | F.isnull("score") | F.isnull("timestamp")
    )
    return events.withColumn(
        "reason",
        F.when(has_missing_value, "missing_value")
        .when(~is_valid_epoch_millis(F.col("timestamp")), "time_out_of_range")
        .when(
            F.concat_ws("", "user", "team", "event_id").rlike(_SEPARATORS),
            "separator_in_text",
        ),
    )


def to_lines(events: DataFrame) -> DataFrame:
    """Format each encodable event as a six-field line in the ``value`` column."""
    return accepted(validate_encodable(events)).select(
        _format_score_line().alias("value")
    )


def to_messages(events: DataFrame, *, keep_unfit: bool = False) -> DataFrame:
    """Convert each encodable event to a ``payload`` with timestamp and unique id ``attributes``.

    With ``keep_unfit``, unencodable events are kept with a null payload and their columns stored
    as string attributes. See ``can_encode_as_attributes`` and ``from_attributes``.
    """
    time_entry = [F.lit(TIME_ATTRIBUTE), F.col("timestamp").cast("string")]
    unique_id = F.concat(null_if_empty(F.col("event_id")), F.lit("_event"))
    attributes = F.when(unique_id.isNull(), F.create_map(*time_entry)).otherwise(
        F.create_map(*time_entry, F.lit(ID_ATTRIBUTE), unique_id)
    )
    validated = validate_encodable(events)
    if not keep_unfit:
        return accepted(validated).select(
            _format_score_line().alias("payload"), attributes.alias("attributes")
        )
    string_values = F.array(*[F.col(name).cast("string") for name in events.columns])
    fallback_attributes = F.map_from_arrays(F.lit(events.columns), string_values)
    return validated.select(
        F.when(is_accepted(), _format_score_line()).alias("payload"),
        F.when(is_accepted(), attributes)
        .otherwise(fallback_attributes)
        .alias("attributes"),
    )


def can_encode_as_attributes(events: DataFrame) -> bool:
    """Return whether every column can be cast to a string and back without loss."""
    return all(dtype in ("string", "int", "bigint") for _, dtype in events.dtypes)


def from_attributes(messages: DataFrame, schema: StructType) -> DataFrame:
    """Restore events that ``to_messages`` stored as attributes to their original schema."""
    attributes = F.col("attributes")
    return messages.select(
        *[
            attributes[field.name].try_cast(field.dataType).alias(field.name)
            for field in schema
        ]
    )


def _format_score_line() -> Column:
    """Format an event as ``user,team,score, epoch_ms, readable_time,event_id``, spaces included."""
    return F.concat_ws(
        ",",
        "user",
        "team",
        F.col("score").cast("string"),
        F.concat(F.lit(" "), F.col("timestamp").cast("string")),
        F.concat(F.lit(" "), format_timestamp(F.col("timestamp"))),
        F.coalesce("event_id", F.lit("")),
    )
