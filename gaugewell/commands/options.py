"""Shared CLI options and helpers that load the inputs they refer to."""

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from dataclasses import fields
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from gaugewell import schemas
from gaugewell.sources.catalog import CATALOG
from gaugewell.sources.storage import create_small_df
from gaugewell.sources.table import Table, filter_by_day_range
from gaugewell.sources.topics import FolderTopic, KafkaTopic, Topic, load_writer_schemas
from gaugewell.streaming.runtime import StreamSettings

# A command handler returns an exit status, or None for success. Its docstring is used as the CLI help text.
Command = Callable[[SparkSession, Namespace], int | None]

TOPIC_HELP = "a folder of Parquet messages, or kafka://host:port[,host:port]"
LAKE_HELP = "catalog:NAME, the folder of a table, or any other Parquet data"
TABLE_HELP = "catalog:NAME, or the folder of a table"
ROSTER_HELP = "Parquet data with each device's site and retirement time"

_KAFKA = "kafka://"


def _non_empty_string(text: str) -> str:
    if not text.strip():
        raise ArgumentTypeError("must not be empty")
    return text


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def add_command(subparsers, name: str, run: Command, **required: str) -> ArgumentParser:
    """Register a subcommand. ``required`` maps each required option to its help text."""
    parser = subparsers.add_parser(name, help=run.__doc__, description=run.__doc__)
    for option, help_text in required.items():
        parser.add_argument(
            f"--{option.replace('_', '-')}",
            type=_non_empty_string,
            required=True,
            help=help_text,
        )
    parser.set_defaults(run=run)
    return parser


def add_field_options(parser: ArgumentParser, settings_cls: type) -> None:
    """Add an option for each field of a dataclass. Durations are given in seconds."""
    for field in fields(settings_cls):
        arg_type, metavar = (
            (_parse_seconds, "SECONDS")
            if field.type is timedelta
            else (field.type, "NUMBER")
        )
        option = f"--{field.name.replace('_', '-')}"
        parser.add_argument(
            option,
            type=arg_type,
            default=field.default,
            metavar=metavar,
            help="default: %(default)s",
        )


def from_field_options(arguments: Namespace, settings_cls: type):
    """Build a dataclass instance from the options added by ``add_field_options``."""
    return settings_cls(
        **{field.name: getattr(arguments, field.name) for field in fields(settings_cls)}
    )


def add_topic_options(parser: ArgumentParser) -> None:
    parser.add_argument("--topic-name", default=schemas.READINGS_TOPIC)
    parser.add_argument(
        "--kafka-option",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
    )


def topic(arguments: Namespace, location: str, name: str | None = None) -> Topic:
    """Return the topic at ``location``. ``name`` defaults to ``--topic-name``."""
    name = name or arguments.topic_name
    if location.startswith(_KAFKA):
        return KafkaTopic(
            location.removeprefix(_KAFKA), name, dict(arguments.kafka_option)
        )
    return FolderTopic(location, name, getattr(arguments, "files_per_batch", None))


def add_decoding_options(parser: ArgumentParser) -> None:
    add_topic_options(parser)
    parser.add_argument(
        "--schemas",
        help="a folder of <schema id>.avsc files to use instead of the built-in schemas",
    )


def resolve_writer_schemas(
    spark: SparkSession, arguments: Namespace
) -> schemas.WriterSchemas:
    return (
        load_writer_schemas(spark, arguments.schemas)
        if arguments.schemas
        else schemas.WRITER_SCHEMAS
    )


def add_stream_options(parser: ArgumentParser) -> None:
    add_decoding_options(parser)
    parser.add_argument(
        "--checkpoint",
        type=_non_empty_string,
        required=True,
        help="the folder for the stream's progress",
    )
    parser.add_argument(
        "--once", action="store_true", help="process what is available, then stop"
    )
    parser.add_argument(
        "--commit-seconds", type=_parse_seconds, default=schemas.COMMIT_INTERVAL
    )
    parser.add_argument(
        "--state-partitions", type=int, help="fixed by the first run on a checkpoint"
    )
    parser.add_argument(
        "--files-per-batch",
        type=int,
        help="for landing a topic that is kept in a folder",
    )
    parser.add_argument(
        "--batch-bytes",
        type=int,
        help="for jobs with a watermark or clock, which follow arrival time",
    )
    parser.add_argument(
        "--health",
        help="the table that logs batches and failures; by default inside --checkpoint",
    )
    parser.add_argument(
        "--max-restarts",
        type=int,
        default=3,
        help="how many restarts in a row may get no further",
    )


def build_stream_settings(arguments: Namespace) -> StreamSettings:
    return StreamSettings(
        arguments.checkpoint,
        live=not arguments.once,
        commit_interval=arguments.commit_seconds,
        state_partitions=arguments.state_partitions,
        batch_bytes=arguments.batch_bytes,
    )


def add_day_options(parser: ArgumentParser) -> None:
    parser.add_argument("--first-day", metavar="YYYY-MM-DD")
    parser.add_argument("--last-day", metavar="YYYY-MM-DD")


def _read_parquet_option(
    spark: SparkSession, arguments: Namespace, option: str, schema: str
) -> DataFrame:
    if not (location := getattr(arguments, option)):
        raise SystemExit(f"this job needs --{option}")
    if location.startswith(CATALOG) and spark.catalog.tableExists(
        name := location.removeprefix(CATALOG)
    ):
        spark.catalog.refreshTable(name)
        return spark.table(name)
    if location.startswith(CATALOG) or Table(spark, location).exists():
        return Table(spark, location).read()
    return spark.read.schema(schema).parquet(location)


def read_lake_rows(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Read the selected date range from ``--lake``, which can be any supported table type."""
    rows = _read_parquet_option(spark, arguments, "lake", schemas.RAW_READING)
    return filter_by_day_range(rows, arguments.first_day, arguments.last_day)


def add_specs_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--specs",
        help="Parquet data with each metric's unit, lo and hi; by default the standard four",
    )


def specs(spark: SparkSession, arguments: Namespace) -> DataFrame:
    if not arguments.specs:
        return create_small_df(spark, schemas.STANDARD_SPECS, schemas.METRIC_SPEC)
    return _read_parquet_option(spark, arguments, "specs", schemas.METRIC_SPEC)


def roster(spark: SparkSession, arguments: Namespace) -> DataFrame:
    return _read_parquet_option(spark, arguments, "roster", schemas.ROSTER_ENTRY)


def commits(spark: SparkSession, arguments: Namespace) -> DataFrame:
    return _read_parquet_option(spark, arguments, "commits", schemas.OFFSET_COMMIT)
