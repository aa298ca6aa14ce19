"""Subcommands for reporting on stored tables and running predefined queries."""

from scoremill.cli.options import (
    DATASET_OPTION,
    REPORT_OUTPUT_OPTIONS,
    Commands,
    deliver,
    option,
)
from scoremill.operators import reports
from scoremill.plans.catalog import get_queries
from scoremill.schemas import EVENTS, TEAM_SCORES, USER_SCORES, make_schema
from scoremill.storage.datasets import read_table, run_sql
from scoremill.storage.snapshots import SnapshotTable, is_snapshot_table
from scoremill.storage.tables import open_table

commands = Commands()

TEAM_OPTION = option("--team", required=True)


def _table_option(default: str):
    return option("--table", default=default, help="default: %(default)s")


@commands.add(DATASET_OPTION, _table_option("events"), *REPORT_OUTPUT_OPTIONS)
def distinct_teams(spark, args):
    """Count the distinct teams in the event table."""
    deliver(
        reports.count_distinct_teams(
            read_table(spark, args.dataset, args.table, EVENTS)
        ),
        args,
    )


@commands.add(
    DATASET_OPTION,
    _table_option("user_scores"),
    option("--user", required=True),
    *REPORT_OUTPUT_OPTIONS,
)
def user_score(spark, args):
    """Look up one user's total score."""
    scores_df = read_table(spark, args.dataset, args.table, USER_SCORES)
    deliver(reports.get_user_score(scores_df, args.user), args)


@commands.add(
    DATASET_OPTION,
    _table_option("hourly_team_scores"),
    TEAM_OPTION,
    option("--window-start", required=True, help="as '2025-03-17 10:00:00 UTC'"),
    *REPORT_OUTPUT_OPTIONS,
)
def team_score(spark, args):
    """Look up one team's total score in one window."""
    scores_df = read_table(spark, args.dataset, args.table, TEAM_SCORES)
    deliver(
        reports.get_team_window_score(scores_df, args.team, args.window_start), args
    )


@commands.add(
    DATASET_OPTION,
    _table_option("streaming_team_scores"),
    TEAM_OPTION,
    *REPORT_OUTPUT_OPTIONS,
)
def team_history(spark, args):
    """List all stored window totals for one team."""
    scores_df = read_table(spark, args.dataset, args.table, TEAM_SCORES)
    deliver(reports.get_team_history(scores_df, args.team), args)


@commands.add(
    DATASET_OPTION, _table_option("streaming_team_scores"), *REPORT_OUTPUT_OPTIONS
)
def score_history(spark, args):
    """List the stored team totals, newest window first."""
    deliver(
        reports.get_score_history(
            read_table(spark, args.dataset, args.table, TEAM_SCORES)
        ),
        args,
    )


@commands.add(DATASET_OPTION, option("--table", required=True), *REPORT_OUTPUT_OPTIONS)
def show_table(spark, args):
    """Show any job output table, or export a snapshot table as plain Parquet."""
    deliver(read_table(spark, args.dataset, args.table), args)


@commands.add(
    DATASET_OPTION,
    option("statement", help="SQL that calls the tables by name"),
    *REPORT_OUTPUT_OPTIONS,
)
def sql(spark, args):
    """Run a SQL statement against the current rows of any job output tables."""
    deliver(run_sql(spark, args.dataset, args.statement), args)


@commands.add(DATASET_OPTION, option("--table", required=True))
def superseded_folders(spark, args):
    """List a table's superseded snapshots or replaced versions without deleting them."""
    if is_snapshot_table(spark, args.dataset, args.table):
        superseded_paths = SnapshotTable.for_reading(
            spark, args.dataset, args.table
        ).superseded()
    else:
        superseded_paths = open_table(
            spark, args.dataset, args.table, make_schema()
        ).retired()
    for path in superseded_paths:
        print(path)


@commands.add(
    option(
        "name", choices=sorted(get_queries()), metavar="NAME", help="one of %(choices)s"
    ),
    option("--data-dir", required=True, help="a folder of captured tables"),
    *REPORT_OUTPUT_OPTIONS,
)
def query(spark, args):
    """Run a predefined query over a folder of captured tables."""
    deliver(get_queries()[args.name](spark, args.data_dir), args)
