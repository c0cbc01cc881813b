"""Commands for data quality reports, metrics export and predefined queries."""

from argparse import Namespace
from datetime import datetime

from pyspark.sql import SparkSession

from gaugewell.commands import options
from gaugewell.commands.options import LAKE_HELP, TOPIC_HELP, add_command
from gaugewell.jobs.reports import (
    export_gauges,
    build_health_gauges,
    build_monitoring_gauges,
    publish_quality_report,
)
from gaugewell.operators.quality import Thresholds
from gaugewell.plans.registry import discover_queries, writes_tables
from gaugewell.sources.table import Table, save_table
from gaugewell.streaming.health import summarize_health


def _quality_report(spark: SparkSession, arguments: Namespace) -> int:
    """Check a lake and write JSON and HTML reports. Exits with 1 if any check fails."""
    rows = options.read_lake_rows(spark, arguments)
    specs = options.specs(spark, arguments)
    thresholds = options.from_field_options(arguments, Thresholds)
    result = publish_quality_report(
        rows, specs, arguments.output, arguments.as_of, thresholds
    )
    print("passed" if result.passed else "failed")
    return 0 if result.passed else 1


def _export_metrics(spark: SparkSession, arguments: Namespace) -> None:
    """Write consumer lag, daily quality verdicts and job health as a Prometheus text file."""
    gauges = build_monitoring_gauges(
        options.topic(arguments, arguments.source).offset_bounds(spark),
        options.commits(spark, arguments),
        arguments.group,
        options.read_lake_rows(spark, arguments),
        options.specs(spark, arguments),
    )
    if arguments.health:
        gauges = gauges.union(
            build_health_gauges(summarize_health(Table(spark, arguments.health).read()))
        )
    export_gauges(gauges, arguments.output)


def _query(spark: SparkSession, arguments: Namespace) -> None:
    """Run a ready-made query on a dataset folder and save its result as a table."""
    query = discover_queries()[arguments.name]
    result = query(
        spark,
        arguments.data,
        **({"output": arguments.output} if writes_tables(query) else {}),
    )
    save_table(result, f"{arguments.output}/result").show()


def add_commands(subparsers) -> None:
    parser = add_command(
        subparsers,
        "quality-report",
        _quality_report,
        lake=LAKE_HELP,
        output="the reports' folder",
    )
    parser.add_argument(
        "--as-of", type=datetime.fromisoformat, required=True, help="a time in UTC"
    )
    options.add_day_options(parser)
    options.add_specs_option(parser)
    options.add_field_options(parser, Thresholds)

    parser = add_command(
        subparsers,
        "export-metrics",
        _export_metrics,
        source=TOPIC_HELP,
        commits="committed offsets: the --commits table of an ingest command, or other Parquet data",
        group="the consumer group whose lag is exported",
        lake=LAKE_HELP,
        output="the text file to write",
    )
    parser.add_argument(
        "--health",
        help="the health table of a stream, whose figures are then exported too",
    )
    options.add_topic_options(parser)
    options.add_specs_option(parser)
    options.add_day_options(parser)

    parser = add_command(
        subparsers,
        "query",
        _query,
        data="the dataset's folder",
        output="the folder for its tables",
    )
    parser.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="one of: %(choices)s"
    )
