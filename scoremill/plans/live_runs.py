"""Helpers for replaying a full capture through streaming jobs."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import Column, SparkSession

from scoremill.functions.time import ZERO_DURATION
from scoremill.sources.capture import Capture
from scoremill.sources.replay import Replay, publish_periods, replayed_topic
from scoremill.storage.scratch import create_scratch_folder
from scoremill.streaming.job import LiveJob

DELIVERIES = 3

# Config key for the number of state partitions in these runs. Defaults to one per core.
STATE_PARTITIONS = "spark.scoremill.statePartitions"


def create_job(spark: SparkSession, **options) -> LiveJob:
    """Create a ``LiveJob`` with ``options`` and a new checkpoint in the shared scratch folder."""
    num_partitions = int(
        spark.conf.get(STATE_PARTITIONS, str(spark.sparkContext.defaultParallelism))
    )
    return LiveJob(
        spark, create_scratch_folder(spark, "checkpoint"), num_partitions, **options
    )


@contextmanager
def score_topic_in_deliveries(
    spark: SparkSession, data_dir: str, delivery_col: Column
) -> Iterator[tuple[LiveJob, Replay]]:
    """Yield a new job and a replay of the score topic, split into deliveries by ``delivery_col``."""
    with replayed_topic(
        Capture(spark, data_dir).table("score_messages"), delivery_col
    ) as replay:
        yield create_job(spark), replay


@contextmanager
def score_topic_in_periods(
    spark: SparkSession, data_dir: str
) -> Iterator[tuple[LiveJob, Replay]]:
    """Yield a new job and a replay of the score topic, split into deliveries by publish time."""
    delivery_col = publish_periods(
        Capture(spark, data_dir).table("score_messages"), DELIVERIES
    )
    with score_topic_in_deliveries(spark, data_dir, delivery_col) as job_and_replay:
        yield job_and_replay


def run_with_restarts(job: LiveJob, *replays: Replay, drain: bool = False) -> None:
    """Start and stop the job once per delivery. With ``drain``, the last run closes all windows."""
    delivery_ids = sorted(
        {delivery_id for replay in replays for delivery_id in replay.pending()}
    )
    for delivery_id in delivery_ids:
        for replay in replays:
            replay.deliver(delivery_id)
        if drain and delivery_id == delivery_ids[-1]:
            job.drain()
        else:
            job.run_available()


def run_without_restarts(
    job: LiveJob,
    *replays: Replay,
    drain: bool = False,
    trigger: timedelta = ZERO_DURATION
) -> None:
    """Like ``run_with_restarts``, but keep the job running so that its state stays loaded."""
    with job.running(trigger):
        run_with_restarts(job, *replays, drain=drain)
