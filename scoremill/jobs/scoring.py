"""Core jobs: import events and aggregate scores by user, by hour and by short window.

Each job creates its table if needed and appends to it unless ``replace`` is set. Malformed input
never fails a job; it is counted and quarantined in ``<table_name>_rejected``. The output table is
written last, so a failed run adds nothing to it.
"""

from collections.abc import Callable, Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from scoremill.functions.time import HOUR, ZERO_DURATION, SHORT_WINDOW
from scoremill.jobs.intake import JobResult, log_counters, tallied, write_rejects
from scoremill.operators.parsing import (
    is_accepted,
    outcome_counts,
    parse_scores,
    parse_timed_lines,
)
from scoremill.operators.totals import team_window_keys
from scoremill.schemas import EVENTS, TEAM_SCORES, USER_SCORES
from scoremill.sources.events import require_one_source
from scoremill.sources.logs import Paths, read_lines
from scoremill.sources.topics import Topic
from scoremill.storage.tables import Table, open_table
from scoremill.streaming.job import LiveJob
from scoremill.streaming.windows import add_team_scores

# In staging, rejected lines reuse the event schema's string columns for their own fields.
_STAGING_COLUMN_MAP = {
    "user": "file_name",
    "team": "reason",
    "timestamp_string": "raw_line",
}


def import_events(
    spark: SparkSession,
    input_path: Paths,
    dataset: str,
    table_name: str = "events",
    *,
    replace: bool = False,
) -> JobResult:
    """Load log files into the typed event table.

    The input is scanned once and staged without a shuffle, partitioned into valid and rejected
    rows. The valid partition's files are then moved into the table without being rewritten.
    """
    table = open_table(spark, dataset, table_name, EVENTS)
    observation = Observation()
    parsed = parse_scores(read_lines(spark, input_path)).observe(
        observation, *outcome_counts()
    )
    staging_cols = {
        event_col: F.when(is_accepted(), F.col(event_col)).otherwise(F.col(reject_col))
        for event_col, reject_col in _STAGING_COLUMN_MAP.items()
    }
    rows = parsed.withColumns(staging_cols).select(
        *EVENTS.names, is_accepted().cast("int").alias("good")
    )
    with table.staging_folder() as staging_path:
        rows.write.parquet(staging_path, "append", partitionBy="good")
        rejects = (
            spark.read.schema(rows.schema)
            .parquet(staging_path)
            .filter(F.col("good") == 0)
        )
        grouped_rejects = rejects.withColumnsRenamed(_STAGING_COLUMN_MAP).groupBy(
            *_STAGING_COLUMN_MAP.values()
        )
        write_rejects(
            grouped_rejects.agg(F.count("*").alias("lines")),
            dataset,
            table_name,
            replace,
        )
        table.take_files(f"{staging_path}/good=1", replace=replace)
    return JobResult(table, log_counters(observation.get, table_name))


def score_users(
    spark: SparkSession,
    input_path: Paths,
    dataset: str,
    table_name: str = "user_scores",
    *,
    replace: bool = False,
) -> JobResult:
    """Sum each user's scores from log files, across all teams and event times."""
    table = open_table(spark, dataset, table_name, USER_SCORES)
    return write_user_totals(read_lines(spark, input_path), table, replace=replace)


def score_team_hours(
    spark: SparkSession,
    input_path: Paths,
    dataset: str,
    table_name: str = "hourly_team_scores",
    *,
    replace: bool = False,
) -> JobResult:
    """Sum each team's scores from log files per UTC hour of event time."""
    return score_teams(
        spark, dataset, table_name, input_path=input_path, window=HOUR, replace=replace
    )


def score_teams(
    spark: SparkSession,
    dataset: str,
    table_name: str = "streaming_team_scores",
    *,
    input_path: Paths | None = None,
    topic: str | Topic | None = None,
    window: timedelta = SHORT_WINDOW,
    replace: bool = False,
    lateness: timedelta = ZERO_DURATION,
    live: LiveJob | None = None,
    run: Callable[[LiveJob], None] = LiveJob.run_until_cancelled,
) -> JobResult:
    """Sum each team's scores per window, from log files or from a topic.

    Files are read as a batch. A topic is consumed by the streaming job ``live``, which owns the
    checkpoint. ``run`` controls how long it runs: ``LiveJob.run_until_cancelled``,
    ``run_available`` or ``drain``.
    """
    require_one_source(input_path, topic)
    if input_path:
        table = open_table(spark, dataset, table_name, TEAM_SCORES)
        return write_team_totals(
            read_lines(spark, input_path), table, window, replace=replace
        )

    if live is None:
        raise ValueError("reading a topic needs a live job with a checkpoint folder")
    if replace:
        raise ValueError("a live job only appends; it cannot replace its table")
    table = add_team_scores(
        live, topic, dataset, table_name, window=window, lateness=lateness
    )
    run(live)
    return JobResult(table, live.counters)


def write_user_totals(
    lines: DataFrame, table: Table, *, replace: bool = False
) -> JobResult:
    """Write user totals like ``score_users``, from a DataFrame of ``file_name, raw_line``."""
    return _write_totals(parse_scores(lines), {"user": F.col("user")}, table, replace)


def write_team_totals(
    lines: DataFrame, table: Table, window: timedelta, *, replace: bool = False
) -> JobResult:
    """Write team totals like ``score_teams``, from a DataFrame of ``file_name, raw_line``."""
    return _write_totals(
        parse_timed_lines(lines), team_window_keys(window), table, replace
    )


def _write_totals(
    parsed: DataFrame, keys: Mapping[str, Column], table: Table, replace: bool
) -> JobResult:
    with tallied(parsed, keys, table.dataset, table.name, replace) as (
        totals,
        counters,
    ):
        table.write(totals, replace=replace)
    return JobResult(table, counters)
