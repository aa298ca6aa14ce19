"""Schema definitions for the main tables, and helpers to enforce them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    ByteType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BIGINT = LongType()
INT = IntegerType()
BINARY = BinaryType()
DATE = DateType()
TIMESTAMP = TimestampType()

_INTEGERS_BY_WIDTH = [ByteType(), ShortType(), INT, BIGINT]


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a new schema with the given columns appended."""
    return StructType(schema.fields + make_schema(**columns).fields)


MESSAGES = make_schema(
    message_id=BIGINT,
    publish_time=TIMESTAMP,
    payload=STRING,
    attributes=MapType(STRING, STRING),
)
EVENTS = make_schema(
    user=STRING, team=STRING, score=BIGINT, timestamp=BIGINT, timestamp_string=STRING
)
TIMED_EVENTS = extend_schema(EVENTS, event_time=TIMESTAMP)
EVENTS_WITH_ID = extend_schema(EVENTS, event_id=STRING)
USER_SCORES = make_schema(total_score=BIGINT, user=STRING)
TEAM_SCORES = make_schema(team=STRING, total_score=BIGINT, window_start=TIMESTAMP)
REJECTED_LINES = make_schema(
    file_name=STRING, line_no=BIGINT, raw_line=STRING, reason=STRING
)
REJECTED_MESSAGES = make_schema(message_id=BIGINT, payload=STRING, reason=STRING)
BROKER_RECORDS = make_schema(
    partition_id=BIGINT,
    record_offset=BIGINT,
    publish_time=TIMESTAMP,
    arrival_time=TIMESTAMP,
    payload=BinaryType(),
    headers=ArrayType(make_schema(key=STRING, value=BinaryType())),
)

# The attributes that publishers attach to every message.
TIME_ATTRIBUTE = "timestamp"
ID_ATTRIBUTE = "unique_id"


def require_columns(df: DataFrame, *columns: str) -> None:
    """Raise ``SchemaError`` if any of the given columns is missing.

    Spark's analyzer is not enough: it resolves a missing ``user`` column to ``current_user()``.
    """
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise SchemaError(f"missing columns {missing}; the input has {df.columns}")


def drop_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the given columns. The filter is pushed down to the scan."""
    require_columns(df, *columns)
    all_non_null = F.lit(True)
    for name in columns:
        all_non_null &= F.col(name).isNotNull()
    return df.filter(all_non_null)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the schema's columns, in order. Only integer widening casts are allowed."""
    require_columns(df, *schema.names)
    for field in schema:
        actual = df.schema[field.name].dataType
        if not _fits(actual, field.dataType):
            raise SchemaError(
                f"column {field.name!r} is {actual.simpleString()}, "
                f"but {field.dataType.simpleString()} is declared"
            )
    return df.select(*[F.col(field.name).cast(field.dataType) for field in schema])


def _fits(actual: DataType, expected: DataType) -> bool:
    if actual in _INTEGERS_BY_WIDTH and expected in _INTEGERS_BY_WIDTH:
        return _INTEGERS_BY_WIDTH.index(actual) <= _INTEGERS_BY_WIDTH.index(expected)
    return actual.simpleString() == expected.simpleString()
