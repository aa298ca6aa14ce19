"""Shared ingestion step for log jobs: count parsed and rejected lines, and quarantine rejects."""

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation

from scoremill.functions.sums import checked_sum_if
from scoremill.operators.parsing import accepted, is_accepted, filter_rejected
from scoremill.operators.totals import aggregate_lines
from scoremill.schemas import BIGINT, STRING, make_schema
from scoremill.sources.logs import log_name
from scoremill.storage.scratch import cached
from scoremill.storage.snapshots import SnapshotTable
from scoremill.storage.tables import Table, open_table

logger = logging.getLogger(__name__)

# Identical rejected lines from the same file are stored as one row, with their count in ``lines``.
REJECTS_SCHEMA = make_schema(
    file_name=STRING, raw_line=STRING, reason=STRING, lines=BIGINT
)

Counters = Mapping[str, int]


@dataclass(frozen=True)
class JobResult:
    """A job's output table and counters, such as ``parsed_records`` and ``parse_errors``."""

    table: Table | SnapshotTable
    counters: Counters


def quarantine_rejects(
    agg_df: DataFrame, dataset: str, table_name: str, replace: bool = False
) -> Counters:
    """Write rejected lines to ``<table_name>_rejected`` and return the parsed and error counts."""
    observation = Observation()
    write_rejects(
        agg_df.observe(observation, *_line_count_aggregates()),
        dataset,
        table_name,
        replace,
    )
    return log_counters(observation.get, table_name)


def quarantine_new_rejects(
    agg_df: DataFrame, dataset: str, table_name: str
) -> Counters:
    """Like ``quarantine_rejects``, but write nothing for files already in the rejects table."""
    table = _open_rejects_table(agg_df, dataset, table_name)
    if table.location() is None:
        return quarantine_rejects(agg_df, dataset, table_name)
    quarantined_files = table.read().select("file_name").distinct()
    table.write(
        _get_rejected_lines(agg_df).join(quarantined_files, "file_name", "left_anti")
    )
    # Aggregate separately: metrics observed below this join are lost if AQE prunes an empty side.
    return log_counters(
        agg_df.agg(*_line_count_aggregates()).first().asDict(), table_name
    )


def write_rejects(
    agg_df: DataFrame, dataset: str, table_name: str, replace: bool = False
) -> None:
    """Write the rejected lines in an aggregated DataFrame to ``<table_name>_rejected``."""
    _open_rejects_table(agg_df, dataset, table_name).write(
        _get_rejected_lines(agg_df), replace=replace
    )


def log_counters(counts: Counters, table_name: str) -> Counters:
    """Log and return a job's parsed and error counts, defaulting to zero for empty input."""
    counters = {"parsed_records": 0, "parse_errors": 0} | dict(counts)
    logger.info("%s: %s", table_name, counters)
    return counters


@contextmanager
def tallied(
    parsed: DataFrame,
    keys: Mapping[str, Column],
    dataset: str,
    table_name: str,
    replace: bool = False,
) -> Iterator[tuple[DataFrame, Counters]]:
    """Aggregate lines in one scan, quarantine rejects, and yield per-key totals and counters."""
    with cached(aggregate_lines(parsed, **keys)) as agg_df:
        counters = quarantine_rejects(agg_df, dataset, table_name, replace)
        yield accepted(agg_df).select(*keys, "total_score"), counters


def _open_rejects_table(agg_df: DataFrame, dataset: str, table_name: str) -> Table:
    return open_table(
        agg_df.sparkSession, dataset, f"{table_name}_rejected", REJECTS_SCHEMA
    )


def _get_rejected_lines(agg_df: DataFrame) -> DataFrame:
    return filter_rejected(agg_df).withColumn("file_name", log_name())


def _line_count_aggregates() -> list[Column]:
    return [
        checked_sum_if(is_accepted(), "lines").alias("parsed_records"),
        checked_sum_if(~is_accepted(), "lines").alias("parse_errors"),
    ]
