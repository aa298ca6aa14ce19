"""Shared CLI options and helpers for registering functions as subcommands."""

import argparse
import json
import re
from collections.abc import Callable, Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

Option = Callable[[argparse.ArgumentParser], object]
Action = Callable[[SparkSession, argparse.Namespace], None]


def option(*names: str, **kwargs) -> Option:
    """Define an argparse argument that can be reused across subcommands."""
    return lambda parser: parser.add_argument(*names, **kwargs)


def duration(text: str) -> timedelta:
    """Parse a duration such as ``30 seconds`` or ``1 hour``."""
    match = re.fullmatch(r"(\d+) ?(millisecond|second|minute|hour|day)s?", text.strip())
    if match is None:
        raise argparse.ArgumentTypeError(
            f"expected a duration like '30 seconds', got {text!r}"
        )
    return timedelta(**{f"{match[2]}s": int(match[1])})


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def output_table_option(default: str) -> Option:
    """Define the output table name option with the given default."""
    names = ("--output-table-name", "--output_table_name")
    return option(*names, dest="table", default=default, help="default: %(default)s")


INPUT_OPTION = option(
    "--input", nargs="+", required=True, help="log files, folders or globs"
)
TOPIC_OPTION = option(
    "--topic", required=True, help="kafka://host:port/name, or a folder of messages"
)
OUTPUT_DATASET_OPTION = option(
    "--output-dataset",
    "--output_dataset",
    dest="dataset",
    required=True,
    help="a folder (with a slash in it) or a database of the catalog",
)
DATASET_OPTION = option(
    "--dataset", required=True, help="the folder or database that holds the tables"
)
REPLACE_OPTION = option(
    "--replace", action="store_true", help="replace the table instead of appending"
)
EVENTS_TABLE_OPTION = option(
    "--events-table", default="events", help="default: %(default)s"
)
REPORT_OUTPUT_OPTIONS = (
    option(
        "--rows",
        type=int,
        default=50,
        help="how many rows to print; default: %(default)s",
    ),
    option(
        "--save",
        metavar="FOLDER",
        help="write all rows to a new Parquet folder instead",
    ),
)


class Commands:
    """A group of subcommands, each named after its function and described by its docstring."""

    def __init__(self) -> None:
        self._commands: list[tuple[Action, tuple[Option, ...]]] = []

    def add(self, *options: Option) -> Callable[[Action], Action]:
        """Return a decorator that registers a ``(spark, args)`` function with the given options."""

        def register(action: Action) -> Action:
            self._commands.append((action, options))
            return action

        return register

    def add_to(self, subparsers) -> None:
        """Add this group's subcommands to the object returned by ``add_subparsers``."""
        for action, options in self._commands:
            name = action.__name__.replace("_", "-")
            parser = subparsers.add_parser(
                name, help=action.__doc__, description=action.__doc__
            )
            for add_option in options:
                add_option(parser)
            parser.add_argument(
                "--conf",
                action="append",
                default=[],
                type=_setting,
                help="a Spark KEY=VALUE",
            )
            parser.set_defaults(action=action)


def deliver(result_df: DataFrame, args: argparse.Namespace) -> None:
    """Print a result or save it as Parquet, according to ``REPORT_OUTPUT_OPTIONS``."""
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.rows, truncate=False)


def print_counters(counters: Mapping[str, float | None]) -> None:
    """Print a job's counters as one line of JSON."""
    print(json.dumps(dict(counters), sort_keys=True))
