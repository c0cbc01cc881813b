"""Run sensor-telemetry jobs on Spark. Options can be read from a file, one per line, with @path."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from gaugewell.commands import reports, streams, upkeep
from gaugewell.session import build_session


def build_parser() -> ArgumentParser:
    parser = ArgumentParser("gaugewell", description=__doc__, fromfile_prefix_chars="@")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command_module in (streams, reports, upkeep):
        command_module.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, in the given session or a new one, and return its exit status."""
    arguments = build_parser().parse_args(argv)
    return arguments.run(spark or build_session(), arguments) or 0
