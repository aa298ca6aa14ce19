"""Shared ingestion for streaming jobs: parsing, metrics and dead-letter routing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoremill.functions.time import duration_to_millis
from scoremill.operators.parsing import (
    BAD_ATTRIBUTE,
    accepted,
    is_accepted,
    outcome_counts,
    parse_score_messages,
    publish_delay_ms,
    reject_where,
    filter_rejected,
)
from scoremill.schemas import BIGINT, REJECTED_MESSAGES, extend_schema, make_schema
from scoremill.sources.topics import Topic
from scoremill.storage.scratch import cached
from scoremill.storage.snapshots import SnapshotTable
from scoremill.storage.tables import Table, open_table
from scoremill.streaming.job import BatchAction, LiveJob

REJECTED_BY_BATCH = extend_schema(REJECTED_MESSAGES, batch=BIGINT)
PARSE_COUNTERS = make_schema(
    parsed_records=BIGINT, parse_errors=BIGINT, untimed_records=BIGINT
)


def add_dead_letters(
    job: LiveJob, parsed_df: DataFrame, dataset: str, table_name: str
) -> Table:
    """Append rejected messages to a dead-letter table and count outcomes in ``job.counters``."""
    observed_df = parsed_df.observe("outcomes", *outcome_counts())
    table = open_table(job.spark, dataset, table_name, REJECTED_MESSAGES)
    return job.append(filter_rejected(observed_df), table)


def add_parse_counters(
    job: LiveJob, parsed_df: DataFrame, dataset: str, table_name: str
) -> None:
    """Maintain a single-row table of score message counts since the job first started.

    ``parsed_records`` and ``parse_errors`` depend only on the payload. ``untimed_records`` counts
    parsed records without a valid time attribute. The counts are kept in streaming state, so they
    survive restarts and replayed batches are not double-counted.
    """
    has_invalid_time = F.col("reason").eqNullSafe(BAD_ATTRIBUTE)
    counts_df = parsed_df.agg(
        F.count_if(is_accepted() | has_invalid_time).alias("parsed_records"),
        F.count_if(~is_accepted() & ~has_invalid_time).alias("parse_errors"),
        F.count_if(has_invalid_time).alias("untimed_records"),
    )
    table = SnapshotTable(job.spark, dataset, table_name, PARSE_COUNTERS)
    job.for_each_batch(
        table_name,
        counts_df,
        lambda batch_df, _: table.commit(batch_df),
        mode="complete",
    )


def route_rejected_messages(
    job: LiveJob, parsed_df: DataFrame, dataset: str, table_name: str
) -> DataFrame:
    """Route rejected messages to ``<table_name>_rejected`` and return the valid ones."""
    add_dead_letters(job, parsed_df, dataset, f"{table_name}_rejected")
    return accepted(parsed_df)


def read_score_events(
    job: LiveJob, topic: str | Topic, dataset: str, table_name: str
) -> DataFrame:
    """Read valid events from a score topic, using the time attribute as event time."""
    return route_rejected_messages(
        job, _parsed_scores(job, topic, dataset, table_name), dataset, table_name
    )


def for_each_score_batch(
    job: LiveJob,
    topic: str | Topic,
    dataset: str,
    table_name: str,
    columns: Sequence[Column | str],
    action: BatchAction,
) -> None:
    """Call ``action`` with ``columns`` of each batch's valid events, reading the topic only once.

    Rejected messages are written to ``<table_name>_rejected``, partitioned by batch id, so a
    replayed batch overwrites its own partition.
    """
    dead_letter_name = f"{table_name}_rejected"
    dead_letter_table = open_table(
        job.spark, dataset, dead_letter_name, REJECTED_BY_BATCH, partition_by=("batch",)
    )
    parsed_df = _parsed_scores(job, topic, dataset, table_name).observe(
        "outcomes", *outcome_counts()
    )
    projected_df = parsed_df.select(
        "message_id",
        "reason",
        F.when(~is_accepted(), F.col("payload")).alias("payload"),
        F.when(is_accepted(), F.struct(*columns)).alias("event"),
    )

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            dead_letter_table.replace_partitions(
                filter_rejected(batch_df).withColumn("batch", F.lit(batch_id))
            )
            action(accepted(batch_df).select("event.*"), batch_id)

    job.for_each_batch(table_name, projected_df, route_batch)


def _parsed_scores(
    job: LiveJob, topic: str | Topic, dataset: str, table_name: str
) -> DataFrame:
    parsed_df = parse_score_messages(job.subscribe(topic), job.time_attribute)
    if job.stores_counters:
        add_parse_counters(job, parsed_df, dataset, f"{table_name}_counters")
    if job.max_ahead is not None:
        is_future_event = -publish_delay_ms() > duration_to_millis(
            job.max_ahead, allow_zero=True
        )
        parsed_df = reject_where(parsed_df, is_future_event, "from_the_future")
    return parsed_df
