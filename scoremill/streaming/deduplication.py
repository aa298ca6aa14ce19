"""Streaming team totals, deduplicated so that a republished event is counted only once."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoremill.functions.sums import checked_sum_if
from scoremill.functions.text import get_attribute, null_if_empty
from scoremill.functions.time import (
    SHORT_WINDOW,
    format_hour_partition,
    duration_to_millis,
    window_start,
)
from scoremill.schemas import BIGINT, ID_ATTRIBUTE, STRING, TEAM_SCORES, extend_schema
from scoremill.sources.topics import Topic
from scoremill.storage.running_totals import RunningTotals, by_hour, team_window_totals
from scoremill.storage.scratch import cached
from scoremill.storage.snapshots import Commit, SnapshotTable
from scoremill.storage.tables import FolderTable
from scoremill.streaming.intake import read_score_events
from scoremill.streaming.job import LiveJob
from scoremill.streaming.redelivery import with_publish_period
from scoremill.streaming.upserts import make_idempotent_batch_action

COUNTED_EVENTS = extend_schema(
    TEAM_SCORES, unique_id=STRING, publish_hour=STRING, batch=BIGINT
)


def add_deduplicated_team_scores(
    job: LiveJob,
    topic: str | Topic,
    dataset: str,
    table_name: str = "deduplicated_team_scores",
    *,
    window: timedelta = SHORT_WINDOW,
    retry_horizon: timedelta | None = None,
) -> SnapshotTable:
    """Sum team scores per window, counting only the first message for each unique id.

    Messages are ordered by publish time, then message id; ``dropDuplicates`` would keep an
    arbitrary row within a batch. All messages without a unique id are counted, and late data is
    never dropped.

    By default, ids stay in keyed streaming state indefinitely and each batch looks up only its
    own. If publishers stop retrying after a known duration, pass it as ``retry_horizon``. Ids are
    then stored in a ledger table alongside the checkpoint. Each batch reads only the hourly
    partitions within the lookback window, so older partitions can be expired.
    """
    job.pin(f"{table_name}_windows", f"{duration_to_millis(window)} ms")
    job.pin(f"{table_name}_ids", "in state" if retry_horizon is None else "in a ledger")
    table = team_window_totals(job.spark, dataset, table_name, period=by_hour)
    messages_df = read_score_events(job, topic, dataset, table_name).select(
        null_if_empty(get_attribute(ID_ATTRIBUTE)).alias("unique_id"),
        "publish_time",
        "message_id",
        "team",
        window_start("event_time", window).alias("window_start"),
        "score",
    )
    if retry_horizon is None:
        new_events_df = _deduplicate_with_state(messages_df)
        job.for_each_batch(
            table_name,
            new_events_df,
            make_idempotent_batch_action(table, table.add),
            mode="update",
        )
    else:
        dedup_handler = _make_ledger_dedup_handler(job, table, retry_horizon)
        job.for_each_batch(
            table_name, messages_df, make_idempotent_batch_action(table, dedup_handler)
        )
    return table


def deduplicate_messages(messages_df: DataFrame, batch_col: Column) -> DataFrame:
    """Return the first message for each unique id.

    ``one_batch`` is true if all messages with that id arrived in the same batch. Messages without
    an id are instead summed per team, window and batch.
    """
    is_missing_id = F.col("unique_id").isNull()
    sort_key = F.struct("publish_time", "message_id", "team", "window_start", "score")
    aggregated_df = (
        messages_df.withColumn("batch", batch_col)
        .groupBy(
            "unique_id",
            F.when(is_missing_id, F.struct("team", "window_start", "batch")),
        )
        .agg(
            F.min(sort_key).alias("first"),
            checked_sum_if(is_missing_id, "score").alias("anonymous_score"),
            (F.min("batch") == F.max("batch")).alias("one_batch"),
        )
    )
    score = F.when(is_missing_id, F.col("anonymous_score")).otherwise(
        F.col("first.score")
    )
    return aggregated_df.select(
        "unique_id", "first.*", score.alias("total_score"), "one_batch"
    )


def _deduplicate_with_state(messages_df: DataFrame) -> DataFrame:
    """Emit the first message for each id not seen in an earlier batch. Requires update mode.

    In a stream, ``current_timestamp`` is the batch timestamp, which is stable across replays.
    """
    return deduplicate_messages(messages_df, F.current_timestamp()).filter("one_batch")


def _make_ledger_dedup_handler(
    job: LiveJob, table: RunningTotals, retry_horizon: timedelta
) -> Callable[[DataFrame, Commit], None]:
    ledger = FolderTable(
        job.spark,
        job.checkpoint,
        f"{table.name}_ledger",
        COUNTED_EVENTS,
        ("publish_hour", "batch"),
    )

    def process_batch(batch_df: DataFrame, base_commit: Commit) -> None:
        batch_id = base_commit.notes["batch"]
        earliest_hour = _earliest_lookback_hour(batch_df, retry_horizon)

        def read_lookback_partitions() -> DataFrame:
            hours = ledger.partition_values()
            return ledger.read_partitions(
                hour for hour in hours if hour >= earliest_hour
            )

        # Exclude ledger rows from a failed attempt at this batch, since they were never counted.
        seen_df = read_lookback_partitions().filter(F.col("batch") < batch_id)
        with cached(deduplicate_messages(batch_df, F.lit(batch_id))) as deduplicated_df:
            unseen_df = deduplicated_df.filter(F.isnotnull("unique_id")).join(
                seen_df, "unique_id", "anti"
            )
            new_events_df = with_publish_period(
                unseen_df.union(deduplicated_df.filter(F.isnull("unique_id")))
            )
            ledger.replace_partitions(
                new_events_df.withColumn("batch", F.lit(batch_id))
            )
        table.add(
            read_lookback_partitions().filter(F.col("batch") == batch_id), base_commit
        )

    return process_batch


def _earliest_lookback_hour(batch_df: DataFrame, retry_horizon: timedelta) -> str:
    """Return the earliest hour in which an event in this batch could first have been published."""
    lookback_start = F.timestamp_millis(
        F.unix_millis(F.min("publish_time")) - duration_to_millis(retry_horizon)
    )
    return batch_df.agg(format_hour_partition(lookback_start)).first()[0]
