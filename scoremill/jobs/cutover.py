"""Cutover of a team score table from log files to a streaming topic, without gaps or overlap."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoremill.functions.time import (
    ZERO_DURATION,
    SHORT_WINDOW,
    TimestampLike,
    to_epoch_millis,
    timestamp_literal,
    duration_to_millis,
)
from scoremill.jobs.intake import tallied
from scoremill.operators.parsing import is_accepted, parse_timed_lines
from scoremill.operators.totals import team_window_keys, windowed_totals
from scoremill.schemas import TEAM_SCORES
from scoremill.sources.topics import Topic
from scoremill.storage.tables import FolderTable, Table, open_table
from scoremill.streaming.intake import read_score_events
from scoremill.streaming.job import LiveJob


def add_team_scores_after_logs(
    job: LiveJob,
    lines: DataFrame,
    topic: str | Topic,
    dataset: str,
    table_name: str = "streaming_team_scores",
    *,
    cutover: TimestampLike,
    window: timedelta = SHORT_WINDOW,
    lateness: timedelta = ZERO_DURATION,
) -> Table:
    """Backfill a table from log lines before the cutover, then stream from the topic.

    The logs are aggregated eagerly as a batch and written to the checkpoint folder, so a restart
    skips this step. The backfilled windows are then appended in the stream's first micro-batch,
    because a streaming sink table exposes only the data written by its own stream.
    """
    if to_epoch_millis(cutover) % duration_to_millis(window):
        raise ValueError(f"the cutover {cutover} does not lie on a window boundary")
    job.pin(
        f"{table_name}_cutover",
        f"{to_epoch_millis(cutover)} and windows of {duration_to_millis(window)} ms",
    )
    before_cutover = F.col("event_time") < timestamp_literal(cutover)

    backfill_table = FolderTable(
        job.spark, job.checkpoint, f"{table_name}_from_logs", TEAM_SCORES
    )
    if not backfill_table.is_complete():
        pre_cutover_df = parse_timed_lines(lines).filter(
            before_cutover | ~is_accepted()
        )
        keys = team_window_keys(window)
        with tallied(
            pre_cutover_df, keys, dataset, backfill_table.name, replace=True
        ) as (totals_df, counters):
            backfill_table.write_complete(totals_df)
        job.counters.update(counters)

    post_cutover_df = read_score_events(job, topic, dataset, table_name).filter(
        ~before_cutover
    )
    with_progress_df = job.with_progress(post_cutover_df, "event_time")
    topic_totals_df = windowed_totals(
        with_progress_df, "team", window, job.allowance(lateness)
    )
    log_totals_df = job.spark.readStream.schema(TEAM_SCORES).parquet(
        backfill_table.path
    )
    table = open_table(job.spark, dataset, table_name, TEAM_SCORES)
    return job.append(log_totals_df.unionByName(topic_totals_df), table)
