"""Streaming jobs that monitor the health and data quality of the score topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoremill.functions.sums import checked_sum_if
from scoremill.functions.time import MINUTE, duration_to_millis, window_index
from scoremill.operators.parsing import (
    is_accepted,
    parse_score_messages,
    publish_delay_ms,
)
from scoremill.operators.rosters import RosterIndex
from scoremill.schemas import BIGINT, STRING, TIMESTAMP, make_schema
from scoremill.sources.topics import Topic
from scoremill.storage.running_totals import by_hour
from scoremill.storage.scratch import cached
from scoremill.storage.snapshots import SnapshotTable
from scoremill.storage.tables import FolderTable, Table, open_table
from scoremill.streaming.intake import read_score_events
from scoremill.streaming.job import LiveJob
from scoremill.streaming.redelivery import PublishSpan, with_publish_period

RECEIPTS = make_schema(
    message_id=BIGINT,
    copies=BIGINT,
    delay_ms=BIGINT,
    publish_minute=BIGINT,
    publish_hour=STRING,
    batch=BIGINT,
)
FEED_HEALTH = make_schema(
    minute_start=TIMESTAMP,
    received=BIGINT,
    accepted=BIGINT,
    rejected=BIGINT,
    redelivered=BIGINT,
    max_delay_ms=BIGINT,
)
ROSTER_FLAGS = make_schema(
    message_id=BIGINT, team=STRING, score=BIGINT, event_time=TIMESTAMP, reason=STRING
)


def add_feed_health(
    job: LiveJob, topic: str | Topic, dataset: str, table_name: str = "feed_health"
) -> SnapshotTable:
    """Track message volume, rejections, redeliveries and maximum delay per publish minute.

    A redelivery counts toward its original publish minute, which can be arbitrarily old, so a
    watermark cannot be used. Each batch stores a compact receipt per message and recomputes the
    metrics for its publish time range.
    """
    table = SnapshotTable(
        job.spark, dataset, table_name, FEED_HEALTH, by_hour("minute_start")
    )
    receipts = FolderTable(
        job.spark,
        job.checkpoint,
        f"{table_name}_receipts",
        RECEIPTS,
        ("publish_hour", "batch"),
    )

    def update_metrics(batch: DataFrame, batch_id: int) -> None:
        with cached(
            batch.groupBy(*batch.columns).agg(F.count("*").alias("copies"))
        ) as new_receipts:
            receipts.replace_partitions(
                new_receipts.withColumn("batch", F.lit(batch_id))
            )
            span = PublishSpan.of(new_receipts)
        is_before_span = window_index("minute_start", MINUTE) < span.first_minute
        unchanged_metrics = table.rows_of(table.current(), span.hours).filter(
            is_before_span
        )
        updated_metrics = _health_by_minute(span.rows_in(receipts))
        table.commit(
            unchanged_metrics.unionByName(updated_metrics), replacing=span.hours
        )

    parsed = parse_score_messages(job.subscribe(topic), job.time_attribute)
    received = with_publish_period(parsed).select(
        "message_id",
        F.when(is_accepted(), publish_delay_ms()).alias("delay_ms"),
        "publish_minute",
        "publish_hour",
    )
    job.for_each_batch(table_name, received, update_metrics)
    return table


def _health_by_minute(receipts: DataFrame) -> DataFrame:
    """Aggregate receipts into per-minute metrics. A null ``delay_ms`` marks a rejected message."""
    minute_start = F.timestamp_millis(
        F.col("publish_minute") * duration_to_millis(MINUTE)
    )
    return receipts.groupBy(minute_start.alias("minute_start")).agg(
        F.sum("copies").alias("received"),
        checked_sum_if(F.col("delay_ms").isNotNull(), "copies").alias("accepted"),
        checked_sum_if(F.col("delay_ms").isNull(), "copies").alias("rejected"),
        (F.sum("copies") - F.count_distinct("message_id")).alias("redelivered"),
        F.max("delay_ms").alias("max_delay_ms"),
    )


def add_roster_check(
    job: LiveJob,
    topic: str | Topic,
    rosters: DataFrame,
    dataset: str,
    table_name: str = "scores_for_review",
) -> Table:
    """Append messages whose team is unknown or was inactive at the event time.

    The rosters are indexed once during job setup to avoid reindexing them in every batch.
    """
    events = read_score_events(job, topic, dataset, table_name)
    table = open_table(job.spark, dataset, table_name, ROSTER_FLAGS)
    index = RosterIndex(rosters, f"{job.checkpoint}/{table_name}_rosters")
    return job.append(index.uncovered(events), table)
