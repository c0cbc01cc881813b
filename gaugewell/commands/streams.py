"""Commands that read or write topics. Streams are restarted from their checkpoint when they fail."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gaugewell.commands import options
from gaugewell.commands.options import (
    LAKE_HELP,
    ROSTER_HELP,
    TABLE_HELP,
    TOPIC_HELP,
    add_command,
)
from gaugewell.jobs.drill import run_fault_drill
from gaugewell.jobs.producer import publish_faulty_readings
from gaugewell.operators.faults import FaultModel
from gaugewell.operators.lateness import filter_late_readings
from gaugewell.operators.messages import (
    decode_messages,
    select_delivered_readings,
    preview_messages,
)
from gaugewell.schemas import (
    DEAD_LETTER_TOPIC,
    DELIVERY_SCHEMA,
    DELIVERY_SCHEMA_ID,
    LAKE_WRITER_GROUP,
)
from gaugewell.sources.table import save_table
from gaugewell.streaming import alerts, ingest, upserts, windows
from gaugewell.streaming.arrivals import run_in_arrival_order
from gaugewell.streaming.health import supervise
from gaugewell.streaming.publish import start_migration
from gaugewell.streaming.redeliveries import start_deduplication
from gaugewell.streaming.runtime import Stages, append_stream
from gaugewell.streaming.shocks import start_shock_temperatures
from gaugewell.streaming.side_outputs import OffsetLog

# Maps each ``watch`` job to its start function and the inputs passed ahead of the table and settings arguments.
_STREAMING_JOBS = {
    "minute-aggregates": (windows.start_minute_aggregates, ["readings", "specs"]),
    "sliding-stats": (
        windows.start_sliding_statistics,
        ["readings", "specs", "roster"],
    ),
    "device-sessions": (windows.start_device_sessions, ["readings"]),
    "distinct-readings": (start_deduplication, ["readings"]),
    "late-readings": (append_stream, ["late"]),
    "silence-alerts": (alerts.start_silence_alerts, ["readings"]),
    "range-alerts": (alerts.start_range_alerts, ["readings", "specs"]),
    "shock-temperatures": (start_shock_temperatures, ["readings", "specs"]),
    "quality-windows": (upserts.start_quality_windows, ["decoded", "specs"]),
    "corrected-aggregates": (upserts.start_corrected_aggregates, ["readings", "specs"]),
    "latest-readings": (upserts.start_latest_readings, ["readings", "specs"]),
    "heavy-hitters": (upserts.start_heavy_hitters, ["readings"]),
}
# These jobs use neither a watermark nor a clock, so they can process a backlog in any order.
_ORDER_INSENSITIVE_JOBS = {
    "late-readings",
    "quality-windows",
    "latest-readings",
    "heavy-hitters",
}


def _add_offset_log_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--commits",
        help="a table for the job's positions, from which export-metrics takes its lag",
    )
    parser.add_argument(
        "--group",
        default=LAKE_WRITER_GROUP,
        help="the name under which positions are recorded",
    )


def _build_offset_log(spark: SparkSession, arguments: Namespace) -> OffsetLog | None:
    return (
        OffsetLog(spark, arguments.commits, arguments.group)
        if arguments.commits
        else None
    )


def _supervise(
    spark: SparkSession, arguments: Namespace, job: Callable[[], Stages]
) -> None:
    supervise(
        spark,
        job,
        arguments.health or f"{arguments.checkpoint}/health",
        arguments.max_restarts,
    )


def _ingest(spark: SparkSession, arguments: Namespace) -> None:
    """Decode a topic and append every reading to the raw lake."""
    messages = options.topic(arguments, arguments.source).read_messages(
        spark, in_portions=not arguments.replay
    )
    undecodable_location = (
        arguments.undecodable or f"{arguments.table.rstrip('/')}_undecodable"
    )
    settings = options.build_stream_settings(arguments)
    start_query = partial(
        ingest.start_ingest,
        messages,
        arguments.table,
        undecodable_location,
        replace(settings, live=False) if arguments.replay else settings,
        replaying=arguments.replay,
        writer_schemas=options.resolve_writer_schemas(spark, arguments),
        offset_log=_build_offset_log(spark, arguments),
    )
    _supervise(spark, arguments, lambda: [{"landing": start_query}])


def _ingest_catalog(spark: SparkSession, arguments: Namespace) -> None:
    """Decode a topic and append every reading to a table whose format has its own sink, such as Iceberg."""
    job = partial(
        ingest.feed_table_sink,
        options.topic(arguments, arguments.source).read_messages(
            spark, in_portions=True
        ),
        arguments.table,
        arguments.undecodable,
        options.build_stream_settings(arguments),
        provider=arguments.provider,
        location=arguments.location,
        writers_per_day=arguments.writers_per_day,
        strict=arguments.strict,
        writer_schemas=options.resolve_writer_schemas(spark, arguments),
    )
    _supervise(spark, arguments, job)


def _ingest_all(spark: SparkSession, arguments: Namespace) -> None:
    """Feed the raw lake, minute aggregates and dead letters from a topic."""
    topic = options.topic(arguments, arguments.source)
    specs = options.specs(spark, arguments)
    settings = options.build_stream_settings(arguments)
    writer_schemas = options.resolve_writer_schemas(spark, arguments)
    dlq_topic = arguments.dead_letters_to and options.topic(
        arguments, arguments.dead_letters_to, DEAD_LETTER_TOPIC
    )
    sinks = ingest.Sinks.under(
        arguments.output, dlq_topic, _build_offset_log(spark, arguments)
    )
    sinks = replace(sinks, raw=arguments.raw or sinks.raw)
    sinks = replace(
        sinks, minute_aggregates=arguments.aggregates or sinks.minute_aggregates
    )
    _supervise(
        spark,
        arguments,
        partial(ingest.feed_all_sinks, topic, specs, sinks, settings, writer_schemas),
    )


def _watch(spark: SparkSession, arguments: Namespace) -> None:
    """Keep a table of windows, alerts or current values up to date from a topic."""
    (job, input_names), settings = _STREAMING_JOBS[
        arguments.job
    ], options.build_stream_settings(arguments)
    source = options.topic(arguments, arguments.source)
    writer_schemas = options.resolve_writer_schemas(spark, arguments)
    lookups = {
        name: getattr(options, name)(spark, arguments)
        for name in ("specs", "roster")
        if name in input_names
    }

    def start_query(messages: DataFrame) -> StreamingQuery:
        decoded = decode_messages(messages, writer_schemas)
        readings = select_delivered_readings(decoded)
        inputs = {
            "decoded": decoded,
            "readings": readings,
            "late": filter_late_readings(readings),
            **lookups,
        }
        return job(*(inputs[name] for name in input_names), arguments.table, settings)

    def build_stages() -> Stages:
        if arguments.job in _ORDER_INSENSITIVE_JOBS:
            return [
                {
                    arguments.job: lambda: start_query(
                        source.read_messages(spark, in_portions=True)
                    )
                }
            ]
        return run_in_arrival_order(
            source.read_messages(spark), settings, arguments.job, start_query
        )

    _supervise(spark, arguments, build_stages)


def _migrate_topic(spark: SparkSession, arguments: Namespace) -> None:
    """Publish a topic's readings to another topic under one newer schema, keyed by device."""
    schemas = {
        arguments.target_id: DELIVERY_SCHEMA,
        **options.resolve_writer_schemas(spark, arguments),
    }
    topics = options.topic(arguments, arguments.source), options.topic(
        arguments, arguments.target, arguments.new_name
    )
    settings = options.build_stream_settings(arguments)
    start_query = partial(
        start_migration,
        spark,
        *topics,
        schemas,
        arguments.target_id,
        arguments.undecodable,
        settings,
    )
    _supervise(spark, arguments, lambda: [{"migration": start_query}])


def _fault_drill(spark: SparkSession, arguments: Namespace) -> None:
    """Publish a lake's readings with faults, ingest them again, and compare what was injected and caught."""
    rows = options.read_lake_rows(spark, arguments)
    fault_model = options.from_field_options(arguments, FaultModel)
    report = run_fault_drill(
        rows, options.specs(spark, arguments), arguments.output, fault_model
    )
    save_table(report, f"{arguments.output}/report").orderBy("day", "metric").show()


def _preview(spark: SparkSession, arguments: Namespace) -> None:
    """Show a topic's first decoded readings."""
    messages = options.topic(arguments, arguments.source).read_retained(spark)
    preview = preview_messages(
        messages, arguments.count, options.resolve_writer_schemas(spark, arguments)
    )
    preview.show(arguments.count, truncate=False)


def _publish_faulty(spark: SparkSession, arguments: Namespace) -> None:
    """Publish a lake's good readings to a topic with faults added."""
    publish_faulty_readings(
        options.read_lake_rows(spark, arguments),
        options.specs(spark, arguments),
        options.topic(arguments, arguments.target),
        arguments.fault_log,
        options.from_field_options(arguments, FaultModel),
    )


def add_commands(subparsers) -> None:
    parser = add_command(
        subparsers, "ingest", _ingest, source=TOPIC_HELP, table=TABLE_HELP
    )
    options.add_stream_options(parser)
    _add_offset_log_options(parser)
    parser.add_argument(
        "--undecodable",
        help="the table for undecodable messages; by default beside --table",
    )
    parser.add_argument(
        "--replay",
        action="store_true",
        help="after losing a checkpoint: add what is missing and stop",
    )

    parser = add_command(
        subparsers,
        "ingest-catalog",
        _ingest_catalog,
        source=TOPIC_HELP,
        table="its name",
        undecodable=TABLE_HELP,
    )
    options.add_stream_options(parser)
    parser.add_argument("--provider", default="iceberg")
    parser.add_argument("--location")
    parser.add_argument("--writers-per-day", type=int)
    parser.add_argument(
        "--strict", action="store_true", help="fail on an undecodable message"
    )

    parser = add_command(
        subparsers,
        "ingest-all",
        _ingest_all,
        source=TOPIC_HELP,
        output="the folder for the tables",
    )
    options.add_specs_option(parser)
    options.add_stream_options(parser)
    _add_offset_log_options(parser)
    parser.add_argument("--raw", help=f"{TABLE_HELP}; by default in --output")
    parser.add_argument("--aggregates", help=f"{TABLE_HELP}; by default in --output")
    parser.add_argument(
        "--dead-letters-to", help="a topic that also gets the dead letters"
    )

    parser = add_command(
        subparsers, "watch", _watch, source=TOPIC_HELP, table=TABLE_HELP
    )
    options.add_stream_options(parser)
    parser.add_argument("job", choices=_STREAMING_JOBS)
    options.add_specs_option(parser)
    parser.add_argument("--roster", help=ROSTER_HELP)

    parser = add_command(subparsers, "preview", _preview, source=TOPIC_HELP)
    options.add_decoding_options(parser)
    parser.add_argument("--count", type=int, default=20)

    parser = add_command(
        subparsers,
        "publish-faulty",
        _publish_faulty,
        lake=LAKE_HELP,
        target=TOPIC_HELP,
        fault_log="the table that records every injected fault",
    )
    options.add_topic_options(parser)
    options.add_day_options(parser)
    options.add_specs_option(parser)
    options.add_field_options(parser, FaultModel)

    parser = add_command(
        subparsers,
        "fault-drill",
        _fault_drill,
        lake=LAKE_HELP,
        output="the drill's own folder",
    )
    options.add_day_options(parser)
    options.add_specs_option(parser)
    options.add_field_options(parser, FaultModel)

    parser = add_command(
        subparsers,
        "migrate-topic",
        _migrate_topic,
        source=TOPIC_HELP,
        target=TOPIC_HELP,
        undecodable=TABLE_HELP,
    )
    options.add_stream_options(parser)
    parser.add_argument(
        "--new-name", help="the name of the target topic, if it differs"
    )
    parser.add_argument(
        "--target-id",
        type=int,
        default=DELIVERY_SCHEMA_ID,
        help="the id of the schema to write",
    )
