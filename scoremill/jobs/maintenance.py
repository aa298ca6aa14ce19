"""Jobs that repair and reorganise stored data."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoremill.functions.sums import total
from scoremill.functions.time import (
    DAY,
    HOUR,
    format_day_partition,
    to_epoch_millis,
    duration_to_millis,
    to_event_time,
)
from scoremill.operators.parsing import (
    is_accepted,
    get_malformed_lines,
    parse_scores,
    with_event_time,
)
from scoremill.operators.sketches import DAILY_SKETCHES, build_daily_sketches
from scoremill.operators.totals import windowed_totals
from scoremill.schemas import REJECTED_LINES, STRING, extend_schema
from scoremill.sources.logs import number_lines
from scoremill.storage.snapshots import SnapshotTable
from scoremill.storage.tables import FolderTable, Table, open_table


def find_malformed_lines(lines_with_positions: DataFrame) -> DataFrame:
    """Return malformed log lines with their line numbers as shown in an editor."""
    return get_malformed_lines(
        number_lines(parse_scores(lines_with_positions), ~is_accepted())
    )


def quarantine_malformed_lines(
    malformed: DataFrame,
    dataset: str,
    table_name: str = "rejected_lines",
    *,
    replace: bool = False,
) -> Table:
    """Write malformed lines, untruncated, to a quarantine table for later repair."""
    table = open_table(malformed.sparkSession, dataset, table_name, REJECTED_LINES)
    table.write(malformed, replace=replace)
    return table


def backfill_day(events: DataFrame, hourly_scores: SnapshotTable, day: date) -> None:
    """Recompute hourly team totals for one UTC day and overwrite that day's partition.

    The existing partition is removed even if the day has no events. Other partitions are not
    touched, and the commit is atomic, so an interrupted run changes nothing.
    """
    start_ms = to_epoch_millis(day)
    day_events = events.filter(
        F.col("timestamp").between(start_ms, start_ms + duration_to_millis(DAY) - 1)
    )
    totals = windowed_totals(with_event_time(day_events), "team", HOUR)
    hourly_scores.commit(totals, replacing=[day.isoformat()])


def archive_by_day(
    events: DataFrame,
    dataset: str,
    table_name: str = "events_by_day",
    *,
    time: str = "timestamp",
) -> Table:
    """Archive events unchanged, partitioned by UTC day. A rerun overwrites the archive.

    ``time`` names the epoch-milliseconds column. Rows without a valid timestamp go to the
    ``unknown`` partition. Skewed partitions are written by multiple tasks.

    For a ``FolderTable``, a rerun rewrites only the changed partitions, so the others need no
    extra storage. This also repairs any partitions left incomplete by an interrupted run.
    """
    schema = extend_schema(events.schema, event_day=STRING)
    table = open_table(events.sparkSession, dataset, table_name, schema, ("event_day",))
    events_with_day = events.withColumn(
        "event_day", format_day_partition(to_event_time(F.col(time)))
    )
    if not isinstance(table, FolderTable) or not table.partition_values():
        table.write(events_with_day, replace=True)
    elif days := _find_changed_days(table.conformed(events_with_day), table.read()):
        table.swap_partitions(
            events_with_day.filter(F.col("event_day").isin(days)), days
        )
    return table


def _find_changed_days(current: DataFrame, archived: DataFrame) -> list[str]:
    """Return the days whose row count or checksum (sum of row hashes) differs from the archive."""
    # xxhash64 skips nulls, so also hash each column's null flag.
    row_hash = F.xxhash64(*current.columns, *map(F.isnull, current.columns)).cast(
        "decimal(20,0)"
    )
    deltas = current.select(
        "event_day", F.lit(1).alias("rows"), row_hash.alias("digest")
    ).union(archived.select("event_day", F.lit(-1), -row_hash))
    has_changed = ((F.sum("rows") != 0) | (F.sum("digest") != 0)).alias("differs")
    return [
        day
        for day, _ in deltas.groupBy("event_day")
        .agg(has_changed)
        .filter("differs")
        .collect()
    ]


def build_archive_manifest(archive: DataFrame, *, time: str = "timestamp") -> DataFrame:
    """Return the row count, score sum and time range for each day in an archive."""
    return archive.groupBy("event_day").agg(
        F.count("*").alias("row_count"),
        total("score").alias("score_sum"),
        F.min(time).alias("first_ms"),
        F.max(time).alias("last_ms"),
    )


def store_daily_sketches(
    events: DataFrame, dataset: str, table_name: str = "daily_sketches"
) -> Table:
    """Build sketches from complete days of events and overwrite only those days' partitions."""
    table = open_table(
        events.sparkSession, dataset, table_name, DAILY_SKETCHES, ("event_day",)
    )
    table.replace_partitions(build_daily_sketches(events))
    return table
