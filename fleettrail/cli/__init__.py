"""Command-line interface with one subcommand per job. Reports are printed as single-line JSON."""

import argparse
import json
import logging
from collections.abc import Sequence

from fleettrail.cli import analysis, batch, live
from fleettrail.runtime.session import get_session


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        prog="fleettrail", description="Spark jobs for the GPS readings of a bus fleet."
    )
    subcommands = parser.add_subparsers(
        dest="command", required=True, metavar="COMMAND"
    )
    for command in (*batch.COMMANDS, *live.COMMANDS, *analysis.COMMANDS):
        command.add_to(subcommands)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job, exiting with a non-zero status on failure."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("fleettrail").setLevel(logging.INFO)
    report = args.run(get_session(f"fleettrail {args.command}"), args)
    if report is not None:
        print(json.dumps(report, default=str))
