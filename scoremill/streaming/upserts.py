"""Streaming jobs that maintain running totals and never drop messages as late.

User and team totals are kept in streaming state, and each batch writes only the changed totals.
Hourly totals are stored only in the result table, where each batch rewrites the affected hours.
In both cases, a single commit stores the changes and records the batch as applied.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoremill.functions.sums import total
from scoremill.functions.time import HOUR, window_start
from scoremill.jobs.intake import quarantine_new_rejects
from scoremill.operators.parsing import accepted, parse_timed_lines
from scoremill.operators.sketches import FREQUENT_ITEMS, update_frequent_items
from scoremill.operators.standings import top_by_score
from scoremill.operators.totals import aggregate_lines, team_window_keys, totals_by
from scoremill.schemas import (
    BIGINT,
    INT,
    STRING,
    TEAM_SCORES,
    TIMESTAMP,
    extend_schema,
    make_schema,
)
from scoremill.sources.logs import stream_lines
from scoremill.sources.topics import Topic
from scoremill.storage.running_totals import by_hour, team_window_totals
from scoremill.storage.scratch import cached
from scoremill.storage.snapshots import Commit, SnapshotTable
from scoremill.storage.tables import TableInUseError
from scoremill.storage.upserted import UpsertedTable
from scoremill.streaming.intake import for_each_score_batch, read_score_events
from scoremill.streaming.job import BatchAction, LiveJob

USER_TOTALS = make_schema(
    user=STRING, total_score=BIGINT, events=BIGINT, last_event=TIMESTAMP
)
TEAM_TOTALS = make_schema(team=STRING, total_score=BIGINT)
TEAM_LEADERBOARD = make_schema(place=INT, team=STRING, total_score=BIGINT)
CORRECTED_HOURS = make_schema(
    team=STRING,
    window_start=TIMESTAMP,
    on_time_score=BIGINT,
    total_score=BIGINT,
    late_messages=BIGINT,
)
COUNTED_HOURS = extend_schema(TEAM_SCORES, events=BIGINT)


def make_idempotent_batch_action(
    table: SnapshotTable, commit_batch: Callable[[DataFrame, Commit], None]
) -> BatchAction:
    """Wrap ``commit_batch(batch, base_commit)`` to skip batches that were already committed."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = table.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        current_commit = table.current()
        if current_commit.notes.get("stream", query_id) != query_id:
            raise TableInUseError(
                f"table {table.name} is kept by a stream with another checkpoint"
            )
        if batch_id > current_commit.notes.get("batch", -1):
            commit_batch(batch, current_commit.noting(stream=query_id, batch=batch_id))
        else:
            # Spark commits a batch's streaming state only if all its rows are consumed.
            batch.write.format("noop").mode("append").save()

    return process_batch


def add_user_totals(
    job: LiveJob, topic: str | Topic, dataset: str, table_name: str = "live_user_totals"
) -> UpsertedTable:
    """Maintain each user's total score, message count and latest event time."""
    table = UpsertedTable(job.spark, dataset, table_name, USER_TOTALS)
    events_by_user = read_score_events(job, topic, dataset, table_name).groupBy("user")
    totals = events_by_user.agg(
        total("score").alias("total_score"),
        F.count("*").alias("events"),
        F.max("event_time").alias("last_event"),
    )

    def upsert_totals(updates: DataFrame, base_commit: Commit) -> None:
        table.upsert(updates, "user", base_commit)

    job.for_each_batch(
        table_name,
        totals,
        make_idempotent_batch_action(table, upsert_totals),
        mode="update",
    )
    return table


def add_hourly_corrections(
    job: LiveJob,
    topic: str | Topic,
    dataset: str,
    table_name: str = "corrected_team_scores",
) -> SnapshotTable:
    """Maintain hourly team totals both with and without late messages.

    A message is late if it was published after the end of its event-time hour.
    """
    table = team_window_totals(
        job.spark, dataset, table_name, CORRECTED_HOURS, period=by_hour
    )
    event_hour = window_start("event_time", HOUR)
    is_late = window_start("publish_time", HOUR) > event_hour
    delta_columns = [
        "team",
        event_hour.alias("window_start"),
        F.when(~is_late, F.col("score")).alias("on_time_score"),
        F.col("score").alias("total_score"),
        is_late.cast("long").alias("late_messages"),
    ]
    for_each_score_batch(
        job,
        topic,
        dataset,
        table_name,
        delta_columns,
        make_idempotent_batch_action(table, table.add),
    )
    return table


def add_log_folder_totals(
    job: LiveJob, folder: str, dataset: str, table_name: str = "current_team_scores"
) -> SnapshotTable:
    """Update hourly team totals as log files arrive in a folder, reading each file once."""
    table = team_window_totals(job.spark, dataset, table_name, COUNTED_HOURS)

    def ingest_lines(lines: DataFrame, base_commit: Commit) -> None:
        with cached(
            aggregate_lines(parse_timed_lines(lines), **team_window_keys(HOUR))
        ) as aggregates:
            counters = quarantine_new_rejects(aggregates, dataset, table_name)
            table.add(
                accepted(aggregates).withColumnRenamed("lines", "events"), base_commit
            )
        job.counters.update(counters)

    job.for_each_batch(
        table_name,
        stream_lines(job.spark, folder),
        make_idempotent_batch_action(table, ingest_lines),
    )
    return table


def add_team_leaderboard(
    job: LiveJob,
    topic: str | Topic,
    dataset: str,
    table_name: str = "team_leaderboard",
    *,
    places: int = 10,
) -> SnapshotTable:
    """Maintain a leaderboard of the top teams, storing all team totals in ``<table_name>_totals``.

    Each batch ranks only the current leaders and the teams it updated. Other teams can move up only
    when a leader's score decreases, so only that case requires a full scan of the totals.
    """
    totals = UpsertedTable(job.spark, dataset, f"{table_name}_totals", TEAM_TOTALS)
    leaderboard = SnapshotTable(job.spark, dataset, table_name, TEAM_LEADERBOARD)
    upsert_totals = make_idempotent_batch_action(
        totals, lambda updates, base_commit: totals.upsert(updates, "team", base_commit)
    )

    def refresh_leaderboard(updates: DataFrame, batch_id: int) -> None:
        upsert_totals(updates, batch_id)
        previous_leaders = leaderboard.read().select(
            "team", F.col("total_score").alias("shown")
        )
        joined_scores = totals.last_changes().join(previous_leaders, "team", "full")
        candidates = joined_scores.select(
            "team", F.coalesce("total_score", "shown").alias("total_score")
        )
        if not joined_scores.filter(F.col("total_score") < F.col("shown")).isEmpty():
            candidates = totals.read()
        leaderboard.commit(top_by_score(candidates, "team", places))

    running_totals = totals_by(
        read_score_events(job, topic, dataset, table_name), "team"
    )
    job.for_each_batch(table_name, running_totals, refresh_leaderboard, mode="update")
    return leaderboard


def add_frequent_users(
    job: LiveJob,
    topic: str | Topic,
    dataset: str,
    table_name: str = "frequent_users",
    *,
    capacity: int = 2000,
) -> SnapshotTable:
    """Track the most active users in a frequent-items sketch of at most ``capacity`` entries."""
    table = SnapshotTable(job.spark, dataset, table_name, FREQUENT_ITEMS)

    def update_sketch(batch: DataFrame, base_commit: Commit) -> None:
        table.commit(
            update_frequent_items(table.read(), batch, "user", capacity), base_commit
        )

    for_each_score_batch(
        job,
        topic,
        dataset,
        table_name,
        ["user"],
        make_idempotent_batch_action(table, update_sketch),
    )
    return table
