"""Subcommands for building and using persisted sketches and models."""

from datetime import date

from scoremill.cli.options import (
    DATASET_OPTION,
    REPORT_OUTPUT_OPTIONS,
    EVENTS_TABLE_OPTION,
    Commands,
    deliver,
    option,
    output_table_option,
    print_counters,
)
from scoremill.jobs.maintenance import store_daily_sketches
from scoremill.models import robots
from scoremill.operators import sketches
from scoremill.operators.parsing import with_event_time
from scoremill.operators.robots import play_reactions
from scoremill.schemas import EVENTS
from scoremill.sources.topics import FolderTopic
from scoremill.storage.datasets import read_table

commands = Commands()

PLAYS_OPTION = option("--plays", required=True, help="a folder of play messages")
MODEL_FOLDER_OPTION = option(
    "--model-folder", required=True, help="where the model's runs are kept"
)


@commands.add(
    DATASET_OPTION, EVENTS_TABLE_OPTION, output_table_option("daily_sketches")
)
def summarise_days(spark, args):
    """Store daily sketches of the users and teams in the event table."""
    events_df = read_table(spark, args.dataset, args.events_table, EVENTS)
    store_daily_sketches(with_event_time(events_df), args.dataset, args.table)


@commands.add(
    DATASET_OPTION,
    option("--table", default="daily_sketches", help="default: %(default)s"),
    option("--first-day", required=True, type=date.fromisoformat),
    option("--last-day", required=True, type=date.fromisoformat),
    *REPORT_OUTPUT_OPTIONS,
)
def active_users(spark, args):
    """Estimate distinct users and teams over a date range from the stored sketches."""
    sketches_df = read_table(spark, args.dataset, args.table, sketches.DAILY_SKETCHES)
    deliver(
        sketches.estimate_active_between(sketches_df, args.first_day, args.last_day),
        args,
    )


@commands.add(
    PLAYS_OPTION,
    MODEL_FOLDER_OPTION,
    option("--cutoff", required=True, help="learn before it, test after it"),
)
def train_robot_model(spark, args):
    """Train and save the robot classifier, then print its evaluation metrics."""
    reactions_df = play_reactions(FolderTopic(args.plays).read(spark))
    run = robots.train_robot_classifier(reactions_df, args.cutoff).save(
        args.model_folder
    )
    print_counters(run.quality)


@commands.add(PLAYS_OPTION, MODEL_FOLDER_OPTION, *REPORT_OUTPUT_OPTIONS)
def rate_players(spark, args):
    """Predict each player's probability of being a robot using the latest saved model."""
    profiles_df = robots.build_play_profiles(
        play_reactions(FolderTopic(args.plays).read(spark))
    )
    deliver(
        robots.score_profiles(profiles_df, robots.load_model(spark, args.model_folder)),
        args,
    )
