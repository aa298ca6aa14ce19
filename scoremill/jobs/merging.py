"""Idempotent jobs that merge a batch of log lines into a stored table.

Jobs that merge totals commit the applied file names atomically with the totals, so the two stay
consistent. Files are identified by name, so a corrected file needs a new name. A file's rejected
lines are quarantined only once, even if the file is resubmitted.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoremill.functions.sums import total
from scoremill.functions.time import HOUR
from scoremill.jobs.intake import JobResult, log_counters, quarantine_new_rejects
from scoremill.operators.parsing import (
    accepted,
    is_accepted,
    parse_scores,
    parse_timed_lines,
    reject_where,
)
from scoremill.operators.totals import (
    group_by_outcome,
    aggregate_lines,
    team_window_keys,
)
from scoremill.schemas import (
    BIGINT,
    EVENTS,
    STRING,
    TEAM_SCORES,
    make_schema,
    drop_nulls,
)
from scoremill.sources.logs import Paths, list_logs, read_listed_logs
from scoremill.storage.running_totals import RunningTotals
from scoremill.storage.scratch import cached
from scoremill.storage.snapshots import Commit, SnapshotTable
from scoremill.storage.tables import Table

MERGED_USER_SCORES = make_schema(user=STRING, total_score=BIGINT, change=STRING)
APPLIED_FILES = make_schema(file_name=STRING)

# Log file paths, or a DataFrame of ``file_name, raw_line``.
LogSource = Paths | DataFrame


def open_merged_user_scores(
    spark: SparkSession, dataset: str, name: str
) -> SnapshotTable:
    """Open a table with one row per user, where ``change`` records the last merge's action."""
    return SnapshotTable(spark, dataset, name, MERGED_USER_SCORES)


def bootstrap_user_scores(appended_scores: DataFrame, table: SnapshotTable) -> None:
    """Initialise merged user scores from append-mode output. No-op if the table exists."""
    if table.current().version == 0:
        rows = drop_nulls(appended_scores, "user", "total_score").withColumn(
            "is_new", F.lit(False)
        )
        table.commit(_aggregate_by_user(rows))


def bootstrap_team_scores(appended_scores: DataFrame, table: RunningTotals) -> None:
    """Initialise merged team scores from append-mode output. No-op if the table exists."""
    if table.current().version == 0:
        table.commit(table.combined(drop_nulls(appended_scores, *TEAM_SCORES.names)))


def merge_user_scores(logs: LogSource, table: SnapshotTable) -> JobResult:
    """Add the scores from new log files to each user's stored total."""

    def upsert_totals(totals: DataFrame, base_commit: Commit) -> None:
        existing = table.read().select(
            "user", "total_score", F.lit(False).alias("is_new")
        )
        incoming = totals.select("user", "total_score", F.lit(True).alias("is_new"))
        table.commit(_aggregate_by_user(existing.union(incoming)), base_commit)

    return _merge_new_files(
        logs, parse_scores, {"user": F.col("user")}, table, upsert_totals
    )


def merge_team_hours(logs: LogSource, table: RunningTotals) -> JobResult:
    """Merge new log files into the hourly totals, rewriting only the affected day partitions."""
    return _merge_new_files(
        logs, parse_timed_lines, team_window_keys(HOUR), table, table.add
    )


def insert_new_events(
    lines: DataFrame, table: Table, *, order: str = "line_no"
) -> DataFrame:
    """Append and return the events whose ``event_id`` is not yet in the table.

    Lines are deduplicated by id, keeping the first by ``file_name`` and then ``order``. Malformed
    lines and lines without an id go to ``<table>_rejected``. Ids are checked against the target
    table itself, so a rerun, even after a crash, inserts only the missing events.
    """
    parsed = reject_where(
        parse_scores(lines), F.col("event_id").isNull(), "no_event_id"
    )
    first_line = F.min(
        F.when(is_accepted(), F.struct("file_name", order, *EVENTS.names))
    )
    grouped = group_by_outcome(parsed, event_id=F.col("event_id"))
    with cached(
        grouped.agg(first_line.alias("first"), F.count("*").alias("lines"))
    ) as agg_df:
        quarantine_new_rejects(agg_df, table.dataset, table.name)
        existing_ids = (
            drop_nulls(table.read(), "event_id").select("event_id").distinct()
        )
        new_events = accepted(agg_df).join(existing_ids, "event_id", "left_anti")
        return table.insert(new_events.select("event_id", "first.*"))


def _merge_new_files(
    logs: LogSource,
    parse: Callable[[DataFrame], DataFrame],
    keys: Mapping[str, Column],
    table: SnapshotTable,
    commit: Callable[[DataFrame, Commit], None],
) -> JobResult:
    """Aggregate files not yet applied to the table, and commit their totals and names together.

    Previously applied files are never parsed and, when given by path, are not even opened.
    """
    spark = table.spark
    current_commit = table.current()
    applied_files = table.read_attachment(
        current_commit.notes.get("applied_files"), APPLIED_FILES
    )
    is_dataframe = isinstance(logs, DataFrame)
    input_files = (
        logs.select("file_name").distinct() if is_dataframe else list_logs(spark, logs)
    )
    new_files = input_files.join(applied_files, "file_name", "left_anti")
    # Safe to collect: at most one batch of file names, which Spark already listed on the driver.
    file_names = [name for (name,) in new_files.collect()]
    if not file_names:
        return JobResult(table, log_counters({}, table.name))

    if is_dataframe:
        lines = logs.filter(F.col("file_name").isin(file_names))
    else:
        lines = read_listed_logs(spark, file_names)
    with cached(aggregate_lines(parse(lines), **keys)) as agg_df:
        counters = quarantine_new_rejects(agg_df, table.dataset, table.name)
        files_attachment = table.attach(applied_files.union(new_files))
        commit(accepted(agg_df), current_commit.noting(applied_files=files_attachment))
    return JobResult(table, counters)


def _aggregate_by_user(rows: DataFrame) -> DataFrame:
    change_type = F.when(F.bool_and("is_new"), "inserted").when(
        F.bool_or("is_new"), "updated"
    )
    return rows.groupBy("user").agg(
        total("total_score").alias("total_score"),
        change_type.otherwise("kept").alias("change"),
    )
