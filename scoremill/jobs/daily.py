"""Restartable job that builds all result tables and control totals from a batch of log files."""

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from scoremill.functions.sums import total
from scoremill.functions.time import HOUR, SHORT_WINDOW
from scoremill.operators.parsing import (
    accepted,
    is_accepted,
    get_malformed_lines,
    parse_scores,
    with_event_time,
)
from scoremill.operators.totals import totals_by, windowed_totals
from scoremill.schemas import (
    BIGINT,
    EVENTS,
    REJECTED_LINES,
    STRING,
    TEAM_SCORES,
    USER_SCORES,
    make_schema,
)
from scoremill.sources.logs import Paths, number_lines, read_lines_with_position
from scoremill.storage import files
from scoremill.storage.scratch import materialize, temporary_folder
from scoremill.storage.tables import FolderTable, TableInUseError

CONTROL_TOTALS = make_schema(table_name=STRING, row_count=BIGINT, score_sum=BIGINT)

# Listed in write order.
_TABLE_SCHEMAS = {
    "events": EVENTS,
    "rejected_lines": REJECTED_LINES,
    "user_scores": USER_SCORES,
    "hourly_team_scores": TEAM_SCORES,
    "streaming_team_scores": TEAM_SCORES,
}

# Each pair holds the same scores at different granularities, so their sums must match.
_RECONCILIATION_PAIRS = [
    ("events", "user_scores"),
    ("hourly_team_scores", "streaming_team_scores"),
]


class ControlTotalError(RuntimeError):
    """Raised when the score sums of two output tables fail to reconcile."""


def run_daily_scoring(
    spark: SparkSession, input_path: Paths, dataset: str
) -> DataFrame:
    """Write five tables to a new dataset folder and return their validated control totals.

    The logs are read and parsed once. Aggregates are computed from the written event table, which
    is far cheaper to read. A restarted run skips completed tables and writes the rest.
    """
    lines = read_lines_with_position(spark, input_path)
    control_table = FolderTable(spark, dataset, "control_totals", CONTROL_TOTALS)
    _claim_dataset(spark, dataset, lines.inputFiles())
    tables = {
        name: FolderTable(spark, dataset, name, schema)
        for name, schema in _TABLE_SCHEMAS.items()
    }
    if not tables["rejected_lines"].is_complete():
        _ingest_lines(lines, tables["events"], tables["rejected_lines"])
    for name, table in tables.items():
        if not table.is_complete():
            table.write_complete(_totals(name, tables["events"]))

    control_table.write(
        reduce(DataFrame.union, map(_compute_control_total, tables.values())),
        replace=True,
    )
    check_control_totals(control_table.read().collect())
    return control_table.read()


def _ingest_lines(
    lines: DataFrame, events: FolderTable, quarantine: FolderTable
) -> None:
    """Stage the parsed lines, keeping raw text only for rejected rows, and write both tables."""
    rejected_text = F.when(~is_accepted(), F.col("raw_line")).alias("raw_line")
    parsed_df = parse_scores(lines).select(
        *EVENTS.names, "file_name", "place", "reason", rejected_text
    )
    with temporary_folder(lines.sparkSession, "parsed") as folder:
        parsed_df = materialize(parsed_df, folder)
        if not events.is_complete():
            events.write_complete(accepted(parsed_df))
        quarantine.write_complete(
            get_malformed_lines(number_lines(parsed_df, ~is_accepted(), folder))
        )


def _totals(name: str, events: FolderTable) -> DataFrame:
    if name == "user_scores":
        return totals_by(events.read(), "user")
    timestamped_df = with_event_time(events.read())
    return windowed_totals(
        timestamped_df, "team", HOUR if name == "hourly_team_scores" else SHORT_WINDOW
    )


def _compute_control_total(table: FolderTable) -> DataFrame:
    score_columns = [
        F.col(name) for name in ("score", "total_score") if name in table.schema.names
    ]
    return table.read().select(
        F.lit(table.name).alias("table_name"),
        F.count("*").alias("row_count"),
        total(F.coalesce(*score_columns, F.lit(0))).alias("score_sum"),
    )


def check_control_totals(control_totals: list[Row]) -> None:
    """Raise ``ControlTotalError`` if the score sums differ within any reconciliation pair."""
    sums = {row["table_name"]: row["score_sum"] for row in control_totals}
    for left, right in _RECONCILIATION_PAIRS:
        if sums[left] != sums[right]:
            raise ControlTotalError(
                f"{left} sums to {sums[left]}, but {right} to {sums[right]}"
            )


def _claim_dataset(spark: SparkSession, dataset: str, input_files: list[str]) -> None:
    """Bind the folder to a hash of the input paths, so a restart never resumes another batch."""
    marker_path = f"{dataset}/_delivery"
    if not files.exists(spark, marker_path) and files.children(spark, dataset):
        raise TableInUseError(
            f"{dataset} is not empty; a daily run needs a folder of its own"
        )
    input_hash = hashlib.sha256("\n".join(sorted(input_files)).encode()).hexdigest()
    if files.get_or_create_text_file(spark, marker_path, input_hash) != input_hash:
        raise TableInUseError(
            f"{dataset} holds the tables of another delivery of log files"
        )
