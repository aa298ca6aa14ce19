"""Helpers for building test inputs and collecting results."""

import os
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoremill.functions.time import to_epoch_millis, to_event_time
from scoremill.schemas import MESSAGES
from scoremill.sources.topics import FolderTopic
from scoremill.streaming.job import LiveJob
from tests.odd_capture import to_arrow

BASE_EPOCH_MS = to_epoch_millis("2024-01-01")

# Synthetic test data. The first eight lines are valid; the last eight are deliberately malformed.
SAMPLE_LOG = [
    "ann,red,5,1704067200000,2024-01-01 00:00:00.000,e1",
    "ann,red,7, 1704070799999, 2024-01-01 00:59:59.000,e2",
    " bob\t, red ,3,1704070800000,x",
    "Robot-1,red,+4,1704070800029,x,e4,extra",
    "Robot-1,blue,-2,1704070800030,,e5",
    ",blue,0,1704067230000,x,e6",
    "ann,red,5,1704067200000,2024-01-01 00:00:00.000,e1",
    "bob,red,1,1704070800030,x,e8",
    "",
    "not an event",
    "user,team,score,timestamp,readable_time",
    "ann,red,5,1704067200000",
    "ann,red,1.5,1704067200000,x",
    "ann,red,,1704067200000,x",
    '"lee, jr",red,5,1704067200000,x',
    "ann,red,5,2024-01-01,x",
]


def epoch_ms_at(seconds: float) -> int:
    """Convert an offset in seconds from ``BASE_EPOCH_MS`` to epoch milliseconds."""
    return BASE_EPOCH_MS + round(seconds * 1000)


def make_df(
    spark: SparkSession, rows: list[tuple], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from tuples, with timestamps given in epoch microseconds."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(to_arrow(rows, schema), schema)


def make_events_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create events with an ``event_time`` column from ``(user, team, score, epoch_ms)`` tuples."""
    events = make_df(
        spark, rows, "user string, team string, score long, timestamp long"
    )
    return events.withColumn("event_time", to_event_time(F.col("timestamp")))


def make_log_lines_df(spark: SparkSession, **lines_by_file: list[str]) -> DataFrame:
    """Create a DataFrame of log lines, numbered from 1 within each file."""
    rows = [
        (name, *line)
        for name, lines in lines_by_file.items()
        for line in enumerate(lines, start=1)
    ]
    return make_df(spark, rows, "file_name string, line_no long, raw_line string")


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to epoch milliseconds."""
    columns = [
        F.unix_millis(name) if dtype == "timestamp" else name
        for name, dtype in df.dtypes
    ]
    return [tuple(row) for row in df.select(*columns).collect()]


def assert_rows_equal(df: DataFrame, expected: list[tuple]) -> None:
    """Assert that ``df`` contains exactly the expected rows, ignoring order."""
    assert Counter(collect_rows(df)) == Counter(expected)


def write_log(path: Path, lines: list[str]) -> str:
    """Write a log file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path)


class TopicFixture:
    """A folder-backed topic that tests publish to, with a checkpoint for the consuming job."""

    def __init__(self, spark: SparkSession, base_dir: Path):
        self.spark = spark
        self.home = base_dir
        (base_dir / "topic").mkdir(parents=True)
        self.topic = FolderTopic(str(base_dir / "topic"))
        self._messages = 0
        self._deliveries = 0

    def job(self, checkpoint: str = "checkpoint", **options) -> LiveJob:
        """Create a new job. Reusing a checkpoint simulates a process restart."""
        return LiveJob(
            self.spark, str(self.home / checkpoint), state_partitions=2, **options
        )

    def score(
        self,
        team,
        points,
        event_seconds,
        *,
        user="ann",
        published=None,
        event="",
        unique_id=None,
    ):
        """Build a score message with the next ID. Times are seconds after ``BASE_EPOCH_MS``."""
        attributes = [
            ("timestamp", str(epoch_ms_at(event_seconds))),
            ("unique_id", unique_id),
        ]
        payload = f"{user},{team},{points}, {epoch_ms_at(event_seconds)}, x,{event}"
        return self.message(
            payload, event_seconds if published is None else published, attributes
        )

    def message(self, payload, published=0, attributes=None) -> tuple:
        """Build a message with an arbitrary payload and the next message ID."""
        self._messages += 1
        return self._messages, epoch_ms_at(published) * 1000, payload, attributes

    def deliver(self, *messages: tuple) -> None:
        """Publish messages to the topic atomically as a single file."""
        self._deliveries += 1
        staging_path = self.home / "draft.parquet"
        pq.write_table(to_arrow(list(messages), MESSAGES), staging_path)
        os.utime(staging_path, (self._deliveries, self._deliveries))
        staging_path.rename(self.home / "topic" / f"{self._deliveries}.parquet")

    def one_delivery_per_batch(self) -> FolderTopic:
        """Return the topic configured to read one file per batch, in modification time order."""
        return FolderTopic(self.topic.path, {"maxFilesPerTrigger": "1"})
