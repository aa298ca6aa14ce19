"""Subcommands for the streaming jobs."""

import argparse
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from functools import partial

from pyspark.sql import SparkSession

from scoremill.cli.options import (
    OUTPUT_DATASET_OPTION,
    REPLACE_OPTION,
    TOPIC_OPTION,
    Commands,
    duration,
    option,
    output_table_option,
    print_counters,
)
from scoremill.jobs import scoring
from scoremill.jobs.cutover import add_team_scores_after_logs
from scoremill.schemas import TIME_ATTRIBUTE
from scoremill.sources.logs import read_lines
from scoremill.sources.progress import ProgressReports
from scoremill.streaming import (
    deduplication,
    imports,
    matching,
    monitoring,
    upserts,
    windows,
)
from scoremill.streaming.job import LiveJob

commands = Commands()


def _duration_option(name: str, default: str | None, description: str):
    return option(
        name,
        type=duration,
        default=default,
        help=f"{description}; default: %(default)s",
    )


CHECKPOINT_OPTION = option(
    "--checkpoint", required=True, help="shared folder for the job's progress"
)
RUN_OPTIONS = (
    option(
        "--until",
        choices=["cancelled", "caught-up", "drained"],
        default="cancelled",
        help="when to stop; 'drained' closes all windows for good; default: %(default)s",
    ),
    _duration_option("--trigger", "10 seconds", "time between batches"),
    option(
        "--backlog",
        action="store_true",
        help="keep windows open: nothing read now is late",
    ),
    option(
        "--progress",
        metavar="FOLDER",
        help="close windows by the broker's reports in it",
    ),
    option(
        "--partitions",
        type=int,
        help="how many partitions report; needed with --progress",
    ),
    option("--time-attribute", default=TIME_ATTRIBUTE, help="default: %(default)s"),
    option(
        "--store-counters",
        action="store_true",
        help="keep parse counts in <table>_counters",
    ),
    _duration_option(
        "--max-ahead", None, "reject scores dated this far after their publication"
    ),
    option(
        "--state-partitions", type=int, help="default: the session's shuffle partitions"
    ),
)
STREAMING_OPTIONS = (OUTPUT_DATASET_OPTION, CHECKPOINT_OPTION, *RUN_OPTIONS)
WINDOW_OPTION = _duration_option("--window", "30 seconds", "length of a window")
LATENESS_OPTION = _duration_option(
    "--lateness", "0 seconds", "how long windows wait for late messages"
)


def _create_job(spark: SparkSession, args: argparse.Namespace) -> LiveJob:
    if bool(args.progress) != bool(args.partitions):
        raise ValueError("give --progress and --partitions together")
    if args.backlog and args.until == "cancelled":
        raise ValueError(
            "--backlog needs --until caught-up; a later run without it goes on live"
        )
    return LiveJob(
        spark,
        args.checkpoint,
        args.state_partitions,
        args.max_ahead,
        backlog=args.backlog or args.until == "drained",
        progress=(
            ProgressReports(args.progress, args.partitions) if args.progress else None
        ),
        time_attribute=args.time_attribute,
        stores_counters=args.store_counters,
    )


def _run_job(job: LiveJob, args: argparse.Namespace) -> None:
    if args.until == "drained":
        job.drain()
    elif args.until == "caught-up":
        job.run_available()
    else:
        with suppress(KeyboardInterrupt):
            job.run_until_cancelled(args.trigger)


@contextmanager
def _job_context(spark: SparkSession, args: argparse.Namespace) -> Iterator[LiveJob]:
    """Yield a job to register sinks on, then run it when the ``with`` block completes."""
    job = _create_job(spark, args)
    yield job
    _run_job(job, args)
    print_counters(job.counters)


@commands.add(
    option(
        "--input", nargs="+", help="log files, folders or globs; give this or --topic"
    ),
    option("--topic", help="kafka://host:port/name, or a folder of messages"),
    OUTPUT_DATASET_OPTION,
    output_table_option("streaming_team_scores"),
    WINDOW_OPTION,
    LATENESS_OPTION,
    REPLACE_OPTION,
    option(
        "--checkpoint", help="shared folder for the job's progress; needed with --topic"
    ),
    *RUN_OPTIONS,
)
def team_scores(spark, args):
    """Sum each team's scores per tumbling window, from log files or streaming from a topic."""
    result = scoring.score_teams(
        spark,
        args.dataset,
        args.table,
        input_path=args.input,
        topic=args.topic,
        window=args.window,
        replace=args.replace,
        lateness=args.lateness,
        live=_create_job(spark, args) if args.checkpoint else None,
        run=partial(_run_job, args=args),
    )
    print_counters(result.counters)


@commands.add(
    option(
        "--input",
        nargs="+",
        required=True,
        help="the log files from before the cutover",
    ),
    TOPIC_OPTION,
    option(
        "--cutover",
        required=True,
        help="a window boundary, as '2025-03-17 19:00:00 UTC'",
    ),
    output_table_option("streaming_team_scores"),
    WINDOW_OPTION,
    LATENESS_OPTION,
    *STREAMING_OPTIONS,
)
def team_scores_cutover(spark, args):
    """Backfill a team score table from log files up to the cutover, then stream from the topic."""
    with _job_context(spark, args) as job:
        add_team_scores_after_logs(
            job,
            read_lines(spark, args.input),
            args.topic,
            args.dataset,
            args.table,
            cutover=args.cutover,
            window=args.window,
            lateness=args.lateness,
        )


@commands.add(
    TOPIC_OPTION,
    output_table_option("early_team_scores"),
    WINDOW_OPTION,
    LATENESS_OPTION,
    *STREAMING_OPTIONS,
)
def live_early_team_scores(spark, args):
    """Write provisional team totals at every trigger, and final ones as windows close."""
    with _job_context(spark, args) as job:
        windows.add_early_team_scores(
            job,
            args.topic,
            args.dataset,
            args.table,
            window=args.window,
            lateness=args.lateness,
        )


@commands.add(
    TOPIC_OPTION,
    output_table_option("sliding_team_scores"),
    _duration_option("--window", "5 minutes", "length of a window"),
    _duration_option("--slide", "1 minute", "time between window starts"),
    LATENESS_OPTION,
    *STREAMING_OPTIONS,
)
def live_sliding_team_scores(spark, args):
    """Sum each team's scores over sliding windows."""
    window_options = {
        "window": args.window,
        "slide": args.slide,
        "lateness": args.lateness,
    }
    with _job_context(spark, args) as job:
        windows.add_sliding_team_scores(
            job, args.topic, args.dataset, args.table, **window_options
        )


@commands.add(
    TOPIC_OPTION,
    output_table_option("team_sessions"),
    _duration_option("--gap", "5 minutes", "the longest pause within a burst"),
    LATENESS_OPTION,
    *STREAMING_OPTIONS,
)
def live_team_sessions(spark, args):
    """Group each team's activity into session windows."""
    with _job_context(spark, args) as job:
        windows.add_team_sessions(
            job,
            args.topic,
            args.dataset,
            args.table,
            gap=args.gap,
            lateness=args.lateness,
        )


@commands.add(
    TOPIC_OPTION,
    output_table_option("deduplicated_team_scores"),
    WINDOW_OPTION,
    _duration_option(
        "--retry-horizon", None, "how long publishers retry, if that is known"
    ),
    *STREAMING_OPTIONS,
)
def live_dedup_team_scores(spark, args):
    """Sum team scores per window, deduplicating messages by unique id."""
    window_options = {"window": args.window, "retry_horizon": args.retry_horizon}
    with _job_context(spark, args) as job:
        deduplication.add_deduplicated_team_scores(
            job, args.topic, args.dataset, args.table, **window_options
        )


@commands.add(TOPIC_OPTION, output_table_option("live_events"), *STREAMING_OPTIONS)
def live_import_events(spark, args):
    """Load the score topic into a typed table, writing each message only once."""
    with _job_context(spark, args) as job:
        imports.add_event_import(job, args.topic, args.dataset, args.table)


@commands.add(TOPIC_OPTION, output_table_option("play_events"), *STREAMING_OPTIONS)
def live_import_plays(spark, args):
    """Load the play topic into a typed table."""
    with _job_context(spark, args) as job:
        imports.add_play_import(job, args.topic, args.dataset, args.table)


@commands.add(TOPIC_OPTION, output_table_option("live_user_totals"), *STREAMING_OPTIONS)
def live_user_totals(spark, args):
    """Maintain a running total for each user."""
    with _job_context(spark, args) as job:
        upserts.add_user_totals(job, args.topic, args.dataset, args.table)


@commands.add(
    TOPIC_OPTION,
    output_table_option("team_leaderboard"),
    option("--places", type=int, default=10),
    *STREAMING_OPTIONS,
)
def live_team_leaderboard(spark, args):
    """Maintain a leaderboard of the teams with the highest running totals."""
    with _job_context(spark, args) as job:
        upserts.add_team_leaderboard(
            job, args.topic, args.dataset, args.table, places=args.places
        )


@commands.add(
    TOPIC_OPTION, output_table_option("corrected_team_scores"), *STREAMING_OPTIONS
)
def live_hourly_corrections(spark, args):
    """Maintain hourly team totals, updating them as late messages arrive."""
    with _job_context(spark, args) as job:
        upserts.add_hourly_corrections(job, args.topic, args.dataset, args.table)


@commands.add(TOPIC_OPTION, output_table_option("frequent_users"), *STREAMING_OPTIONS)
def live_frequent_users(spark, args):
    """Maintain a fixed-size heavy-hitters summary of users by message count."""
    with _job_context(spark, args) as job:
        upserts.add_frequent_users(job, args.topic, args.dataset, args.table)


@commands.add(
    option("--folder", required=True, help="where log files land"),
    output_table_option("current_team_scores"),
    *STREAMING_OPTIONS,
)
def watch_log_folder(spark, args):
    """Update hourly team totals as log files land in a folder."""
    with _job_context(spark, args) as job:
        upserts.add_log_folder_totals(job, args.folder, args.dataset, args.table)


@commands.add(TOPIC_OPTION, output_table_option("feed_health"), *STREAMING_OPTIONS)
def live_feed_health(spark, args):
    """Compute per-minute health metrics for the score topic."""
    with _job_context(spark, args) as job:
        monitoring.add_feed_health(job, args.topic, args.dataset, args.table)


@commands.add(
    TOPIC_OPTION,
    option("--rosters", required=True, help="Parquet path of the team rosters"),
    output_table_option("scores_for_review"),
    *STREAMING_OPTIONS,
)
def live_roster_check(spark, args):
    """Flag scores from teams that are unknown or were inactive at event time."""
    rosters_df = spark.read.parquet(args.rosters)
    with _job_context(spark, args) as job:
        monitoring.add_roster_check(
            job, args.topic, rosters_df, args.dataset, args.table
        )


@commands.add(
    TOPIC_OPTION,
    option("--play-topic", required=True, help="the topic of the moves"),
    output_table_option("matched_plays"),
    *STREAMING_OPTIONS,
)
def live_play_score_match(spark, args):
    """Join scores to their plays and identify unmatched scores."""
    with _job_context(spark, args) as job:
        matching.add_play_matching(
            job, args.topic, args.play_topic, args.dataset, args.table
        )
