"""Command-line interface with one subcommand per job and report."""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from scoremill.cli import batch, estimates, live, reports
from scoremill.cli.options import Commands
from scoremill.session import build_session
from scoremill.storage.tables import TableInUseError


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    groups = [module.commands for module in (batch, live, reports, estimates)]
    return run_command("scoremill", "Analytics for game scores.", groups, argv)


def run_command(
    program: str,
    description: str,
    groups: Sequence[Commands],
    argv: Sequence[str] | None,
) -> int:
    """Parse the arguments and run the subcommand. On an expected error, print it and return 2."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for group in groups:
        group.add_to(subparsers)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("scoremill").setLevel(logging.INFO)
    try:
        args.action(build_session(f"{program} {args.command}", dict(args.conf)), args)
    except (ValueError, FileNotFoundError, TableInUseError, AnalysisException) as error:
        print(f"{program} {args.command}: {error}", file=sys.stderr)
        return 2
    return 0
