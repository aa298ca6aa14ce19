"""Subcommands for the batch jobs."""

from datetime import date

from pyspark.sql import functions as F

from scoremill.cli.options import (
    DATASET_OPTION,
    EVENTS_TABLE_OPTION,
    INPUT_OPTION,
    OUTPUT_DATASET_OPTION,
    REPLACE_OPTION,
    TOPIC_OPTION,
    Commands,
    option,
    output_table_option,
    print_counters,
)
from scoremill.jobs import daily, maintenance, merging, publishing, scoring
from scoremill.schemas import EVENTS, EVENTS_WITH_ID, TEAM_SCORES, USER_SCORES
from scoremill.sources.logs import read_lines_with_position
from scoremill.storage.datasets import read_table
from scoremill.storage.running_totals import team_window_totals
from scoremill.storage.tables import open_table

commands = Commands()

START_FROM_OPTION = option(
    "--start-from", metavar="TABLE", help="appended table to begin a new one with"
)


@commands.add(
    INPUT_OPTION, OUTPUT_DATASET_OPTION, output_table_option("events"), REPLACE_OPTION
)
def import_events(spark, args):
    """Load log files into the typed event table."""
    result = scoring.import_events(
        spark, args.input, args.dataset, args.table, replace=args.replace
    )
    print_counters(result.counters)


@commands.add(
    INPUT_OPTION,
    OUTPUT_DATASET_OPTION,
    output_table_option("user_scores"),
    REPLACE_OPTION,
)
def user_scores(spark, args):
    """Compute each user's total score from log files."""
    result = scoring.score_users(
        spark, args.input, args.dataset, args.table, replace=args.replace
    )
    print_counters(result.counters)


@commands.add(
    INPUT_OPTION,
    OUTPUT_DATASET_OPTION,
    output_table_option("hourly_team_scores"),
    REPLACE_OPTION,
)
def hourly_team_scores(spark, args):
    """Compute each team's total score per hour from log files."""
    result = scoring.score_team_hours(
        spark, args.input, args.dataset, args.table, replace=args.replace
    )
    print_counters(result.counters)


@commands.add(INPUT_OPTION, OUTPUT_DATASET_OPTION)
def daily_run(spark, args):
    """Write all result tables for one batch of log files to a dedicated folder."""
    daily.run_daily_scoring(spark, args.input, args.dataset).show(truncate=False)


@commands.add(
    INPUT_OPTION,
    OUTPUT_DATASET_OPTION,
    output_table_option("rejected_lines"),
    REPLACE_OPTION,
)
def quarantine(spark, args):
    """Write malformed log lines and their line numbers to a quarantine table."""
    malformed_df = maintenance.find_malformed_lines(
        read_lines_with_position(spark, args.input)
    )
    maintenance.quarantine_malformed_lines(
        malformed_df, args.dataset, args.table, replace=args.replace
    )


@commands.add(
    INPUT_OPTION,
    OUTPUT_DATASET_OPTION,
    output_table_option("current_user_scores"),
    START_FROM_OPTION,
)
def merge_user_scores(spark, args):
    """Merge unprocessed log files into a table with one row per user."""
    table = merging.open_merged_user_scores(spark, args.dataset, args.table)
    if args.start_from:
        bootstrap_df = read_table(spark, args.dataset, args.start_from, USER_SCORES)
        merging.bootstrap_user_scores(bootstrap_df, table)
    print_counters(merging.merge_user_scores(args.input, table).counters)


@commands.add(
    INPUT_OPTION,
    OUTPUT_DATASET_OPTION,
    output_table_option("current_hourly_scores"),
    START_FROM_OPTION,
)
def merge_hourly_team_scores(spark, args):
    """Merge unprocessed log files into a table with one row per team and hour."""
    table = team_window_totals(spark, args.dataset, args.table)
    if args.start_from:
        bootstrap_df = read_table(spark, args.dataset, args.start_from, TEAM_SCORES)
        merging.bootstrap_team_scores(bootstrap_df, table)
    print_counters(merging.merge_team_hours(args.input, table).counters)


@commands.add(INPUT_OPTION, OUTPUT_DATASET_OPTION, output_table_option("unique_events"))
def merge_new_events(spark, args):
    """Insert log events whose ids are not already in the table."""
    table = open_table(spark, args.dataset, args.table, EVENTS_WITH_ID)
    inserted_df = merging.insert_new_events(
        read_lines_with_position(spark, args.input), table, order="place"
    )
    print_counters({"inserted": inserted_df.count()})


@commands.add(
    DATASET_OPTION,
    EVENTS_TABLE_OPTION,
    output_table_option("current_hourly_scores"),
    option(
        "--day",
        required=True,
        type=date.fromisoformat,
        help="a UTC date, as 2025-03-12",
    ),
)
def backfill_day(spark, args):
    """Recompute one day of a merged hourly table from the event table."""
    events_df = read_table(spark, args.dataset, args.events_table, EVENTS)
    maintenance.backfill_day(
        events_df, team_window_totals(spark, args.dataset, args.table), args.day
    )


@commands.add(DATASET_OPTION, EVENTS_TABLE_OPTION, output_table_option("events_by_day"))
def archive_events(spark, args):
    """Copy the event table to an archive partitioned by day."""
    if args.table == args.events_table:
        raise ValueError("the archive cannot replace the table that it is made from")
    events_df = read_table(spark, args.dataset, args.events_table, EVENTS)
    maintenance.archive_by_day(events_df, args.dataset, args.table)


@commands.add(
    DATASET_OPTION,
    EVENTS_TABLE_OPTION,
    option("--folder", required=True, help="where the files go"),
)
def export_lines(spark, args):
    """Export the event table as log files."""
    print_counters(
        publishing.export_lines(_read_events(spark, args), args.folder, args.dataset)
    )


@commands.add(DATASET_OPTION, EVENTS_TABLE_OPTION, TOPIC_OPTION)
def publish_events(spark, args):
    """Publish the event table to a topic."""
    print_counters(
        publishing.publish_events(_read_events(spark, args), args.topic, args.dataset)
    )


def _read_events(spark, args):
    """Read the event table, adding a null ``event_id`` column if it is missing."""
    events_df = read_table(spark, args.dataset, args.events_table, EVENTS)
    if "event_id" in events_df.columns:
        return events_df
    return events_df.withColumn("event_id", F.lit(None).cast("string"))
