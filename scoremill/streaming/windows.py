"""Streaming jobs that sum team scores per window and append each window once it closes."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoremill.functions.time import (
    MINUTE,
    ZERO_DURATION,
    SHORT_WINDOW,
    duration_to_millis,
)
from scoremill.operators.sessions import SESSION_GAP, sessionize
from scoremill.operators.totals import sliding_totals, windowed_totals
from scoremill.schemas import (
    BIGINT,
    STRING,
    TEAM_SCORES,
    TIMESTAMP,
    extend_schema,
    make_schema,
)
from scoremill.sources.topics import Topic
from scoremill.storage.tables import Table, open_table
from scoremill.streaming.intake import read_score_events
from scoremill.streaming.job import LiveJob

SLIDING_SCORES_SCHEMA = make_schema(
    team=STRING, window_start=TIMESTAMP, window_end=TIMESTAMP, total_score=BIGINT
)
TEAM_SESSIONS_SCHEMA = make_schema(
    team=STRING,
    session_start=TIMESTAMP,
    last_event=TIMESTAMP,
    events=BIGINT,
    total_score=BIGINT,
)
PROVISIONAL_SCORES_SCHEMA = extend_schema(TEAM_SCORES, batch=BIGINT)


def add_team_scores(
    job: LiveJob,
    topic: str | Topic,
    dataset: str,
    table_name: str = "streaming_team_scores",
    *,
    window: timedelta = SHORT_WINDOW,
    lateness: timedelta = ZERO_DURATION,
) -> Table:
    """Sum each team's scores per tumbling window, allowing ``lateness`` for delayed messages."""
    events = _read_events_with_progress_markers(job, topic, dataset, table_name, window)
    table = open_table(job.spark, dataset, table_name, TEAM_SCORES)
    return job.append(
        windowed_totals(events, "team", window, job.allowance(lateness)), table
    )


def add_sliding_team_scores(
    job: LiveJob,
    topic: str | Topic,
    dataset: str,
    table_name: str = "sliding_team_scores",
    *,
    window: timedelta = 5 * MINUTE,
    slide: timedelta = MINUTE,
    lateness: timedelta = ZERO_DURATION,
) -> Table:
    """Sum each team's scores over sliding windows of length ``window``, one every ``slide``."""
    events = _read_events_with_progress_markers(
        job, topic, dataset, table_name, window, slide
    )
    table = open_table(job.spark, dataset, table_name, SLIDING_SCORES_SCHEMA)
    return job.append(
        sliding_totals(events, "team", window, slide, job.allowance(lateness)), table
    )


def add_team_sessions(
    job: LiveJob,
    topic: str | Topic,
    dataset: str,
    table_name: str = "team_sessions",
    *,
    gap: timedelta = SESSION_GAP,
    lateness: timedelta = ZERO_DURATION,
) -> Table:
    """Sessionize each team's events, ending a session after more than ``gap`` of inactivity."""
    events = _read_events_with_progress_markers(job, topic, dataset, table_name, gap)
    table = open_table(job.spark, dataset, table_name, TEAM_SESSIONS_SCHEMA)
    return job.append(sessionize(events, "team", gap, job.allowance(lateness)), table)


@dataclass(frozen=True)
class EarlyScoreTables:
    """Tables holding the provisional and final totals for the same windows."""

    provisional: Table
    final: Table

    def revisions(self) -> DataFrame:
        """Return every emitted total per team and window, numbered with the final total last."""
        totals = self.provisional.read().unionByName(
            self.final.read(), allowMissingColumns=True
        )
        revision_window = Window.partitionBy("team", "window_start").orderBy(
            F.asc_nulls_last("batch")
        )
        return totals.select(
            "team",
            "window_start",
            F.row_number().over(revision_window).alias("revision"),
            "total_score",
            F.col("batch").isNull().alias("is_final"),
        )

    def read(self) -> DataFrame:
        """Return the latest total for each team and window."""
        latest_values = [
            F.max_by(name, "revision").alias(name)
            for name in ("total_score", "is_final")
        ]
        return self.revisions().groupBy("team", "window_start").agg(*latest_values)


def add_early_team_scores(
    job: LiveJob,
    topic: str | Topic,
    dataset: str,
    table_name: str = "early_team_scores",
    *,
    window: timedelta = SHORT_WINDOW,
    lateness: timedelta = ZERO_DURATION,
) -> EarlyScoreTables:
    """Write a provisional total when a trigger updates a window, and a final one when it closes."""
    events = _read_events_with_progress_markers(job, topic, dataset, table_name, window)
    totals = windowed_totals(events, "team", window, job.allowance(lateness))
    provisional_table = open_table(
        job.spark,
        dataset,
        f"{table_name}_provisional",
        PROVISIONAL_SCORES_SCHEMA,
        ("batch",),
    )

    def write_provisional_totals(updates: DataFrame, batch_id: int) -> None:
        provisional_table.replace_partitions(
            updates.withColumn("batch", F.lit(batch_id))
        )

    job.for_each_batch(
        provisional_table.name, totals, write_provisional_totals, mode="update"
    )
    final_table = job.append(
        totals, open_table(job.spark, dataset, table_name, TEAM_SCORES)
    )
    return EarlyScoreTables(provisional_table, final_table)


def _read_events_with_progress_markers(
    job: LiveJob,
    topic: str | Topic,
    dataset: str,
    table_name: str,
    *window_durations: timedelta,
) -> DataFrame:
    """Read valid events and progress markers, pinning the window durations across restarts."""
    job.pin(
        f"{table_name}_windows",
        " by ".join(
            f"{duration_to_millis(duration)} ms" for duration in window_durations
        ),
    )
    return job.with_progress(
        read_score_events(job, topic, dataset, table_name), "event_time"
    )
