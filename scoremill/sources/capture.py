"""Reader for captures: folders of Parquet tables with a period's logs, topics and results."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoremill.functions.text import strip_carriage_return
from scoremill.functions.time import is_valid_epoch_millis
from scoremill.operators.parsing import (
    accepted,
    parse_score_messages,
    parse_timed_lines,
)
from scoremill.schemas import (
    BIGINT,
    BROKER_RECORDS,
    INT,
    MESSAGES,
    STRING,
    TEAM_SCORES,
    TIMESTAMP,
    make_schema,
)
from scoremill.sources.topics import FolderTopic

CAPTURED_TABLES = {
    "score_lines": make_schema(file_name=STRING, line_no=BIGINT, raw_line=STRING),
    "score_messages": MESSAGES,
    "play_messages": MESSAGES,
    "game_events": make_schema(
        username=STRING,
        team=STRING,
        score=BIGINT,
        timestamp_ms=BIGINT,
        timestamp_string=STRING,
        event_id=STRING,
    ),
    "team_rosters": make_schema(
        roster_id=BIGINT,
        team=STRING,
        start_ms=BIGINT,
        lifetime_minutes=INT,
        num_members=INT,
        robot=STRING,
    ),
    "stored_user_scores": make_schema(total_score=BIGINT, username=STRING),
    "stored_team_scores": TEAM_SCORES,
    "broker_records": BROKER_RECORDS,
    "broker_progress": make_schema(
        partition_id=BIGINT, arrival_time=TIMESTAMP, progress_ms=BIGINT
    ),
}


@dataclass(frozen=True)
class Capture:
    """Reads ``<folder>/<table>.parquet`` with explicit schemas to avoid schema inference."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a captured table."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a captured table as stored."""
        return self.spark.read.schema(CAPTURED_TABLES[name]).parquet(self.path(name))

    def topic(self, name: str, **options: str) -> FolderTopic:
        """Return a topic with all captured messages as its backlog, without copying data."""
        return FolderTopic(self.path(name), options)

    def events(self) -> DataFrame:
        """Read the typed events, with columns renamed to match what the operators expect."""
        column_mapping = {"username": "user", "timestamp_ms": "timestamp"}
        return self.table("game_events").withColumnsRenamed(column_mapping)

    def timed_events(self) -> DataFrame:
        """Return events with a timestamp in the years 1 to 9999, adding ``event_time``."""
        events = self.events().filter(is_valid_epoch_millis(F.col("timestamp")))
        return events.withColumn("event_time", F.timestamp_millis("timestamp"))

    def logged_events(self) -> DataFrame:
        """Parse the log lines and return the valid events with their event time."""
        lines = self.table("score_lines").withColumn(
            "raw_line", strip_carriage_return(F.col("raw_line"))
        )
        return accepted(parse_timed_lines(lines))

    def published_events(self) -> DataFrame:
        """Parse the score messages and return the valid events with their event time."""
        return accepted(parse_score_messages(self.table("score_messages")))

    def user_scores(self) -> DataFrame:
        """Read the stored user totals, with columns renamed to match the jobs' output."""
        return self.table("stored_user_scores").withColumnRenamed("username", "user")
