"""Publish readings to topics, consume them and ingest them into the lake."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if

from gaugewell.functions.clock import time_literal
from gaugewell.jobs import drill, producer
from gaugewell.jobs.evolution import load_evolving_messages
from gaugewell.jobs.recovery import BacklogReader
from gaugewell.operators import faults, messages, validation
from gaugewell.operators.copies import deduplicate
from gaugewell.plans.workspace import (
    LAST_LAKE_COMMIT,
    resolve_catalog_location,
    load_lake,
    resolve_output_folder,
)
from gaugewell.schemas import (
    DELIVERED_READING,
    DELIVERY_SCHEMA,
    DELIVERY_SCHEMA_ID,
    POSITION_COLUMNS,
    RAW_TABLE,
    READING_COLUMNS,
    UNDECODABLE,
    WRITER_SCHEMAS,
)
from gaugewell.sources.datasets import Dataset
from gaugewell.sources.storage import create_workspace
from gaugewell.sources.table import Table, ensure_lake, ensure_table
from gaugewell.sources.topics import FolderTopic, stream_parquet
from gaugewell.streaming import ingest
from gaugewell.streaming.runtime import StreamSettings, await_all, run_stages
from gaugewell.streaming.side_outputs import DeadLetterQueue


def stream_to_lake(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the main ingestion job: stream the topic into the day-partitioned raw lake and return the lake."""
    dataset = Dataset(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    settings = StreamSettings(f"{output_dir}/checkpoint")
    await_all(
        ingest.start_ingest(
            dataset.topic_stream,
            f"{output_dir}/lake",
            f"{output_dir}/undecodable",
            settings,
        )
    )
    return Table(spark, f"{output_dir}/lake").read()


def append_to_lake(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the main ingestion job on already decoded readings: append them all to the raw lake and return the lake."""
    dataset = Dataset(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    settings = StreamSettings(f"{output_dir}/checkpoint")
    await_all(
        ingest.append_to_lake(
            dataset.unordered_reading_stream, f"{output_dir}/lake", settings
        )
    )
    return Table(spark, f"{output_dir}/lake").read()


def stream_to_catalog_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table: str = RAW_TABLE,
) -> DataFrame:
    """Stream the topic into the catalog table ``table``. Undecodable messages go to ``<table>_undecodable``."""
    dataset = Dataset(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    lake_location = resolve_catalog_location(spark, output_dir, table)
    settings = StreamSettings(f"{output_dir}/checkpoint")
    await_all(
        ingest.start_ingest(
            dataset.topic_stream,
            lake_location,
            f"{lake_location}_undecodable",
            settings,
        )
    )
    return Table(spark, lake_location).read()


def stream_to_three_sinks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full pipeline into the raw lake, minute aggregate and dead-letter sinks, and return per-sink totals."""
    dataset = Dataset(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    sinks = ingest.Sinks.under(output_dir)
    run_stages(
        ingest.feed_all_sinks(
            dataset.topic,
            dataset.specs,
            sinks,
            StreamSettings(f"{output_dir}/checkpoint"),
        )
    )
    return ingest.compute_sink_totals(spark, sinks)


def route_dead_letters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the topic into accepted readings and dead letters, and return the dead letters."""
    dataset = Dataset(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    dead_letters = DeadLetterQueue(spark, f"{output_dir}/dead_letters")
    settings = StreamSettings(f"{output_dir}/checkpoint")
    await_all(
        ingest.start_routing(
            dataset.topic_stream,
            dataset.specs,
            f"{output_dir}/accepted",
            dead_letters,
            settings,
        )
    )
    return dead_letters.table.read()


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode messages from all topics into typed readings, reporting any decoding failure in ``status``."""
    decoded = messages.decode_messages(Dataset(spark, data_dir).messages)
    return decoded.select(
        "topic", *POSITION_COLUMNS, "schema_id", "status", *READING_COLUMNS
    )


def preview_messages(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return the topic's first decoded readings and their message keys as a smoke test."""
    return messages.preview_messages(Dataset(spark, data_dir).topic_messages, count)


def strict_decode_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where a fail-fast consumer would stop on an undecodable message in each partition."""
    return messages.strict_decode_stops(Dataset(spark, data_dir).messages)


def with_metric_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each delivered reading with its metric's expected unit and range."""
    dataset = Dataset(spark, data_dir)
    enriched = validation.with_metric_specs(dataset.readings, dataset.specs)
    return enriched.select(
        *POSITION_COLUMNS, *READING_COLUMNS, "expected_unit", "lo", "hi", "in_range"
    )


def publish_faulty_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the lake's valid readings to a new topic with injected faults, and return the decoded messages."""
    dataset = Dataset(spark, data_dir)
    output_dir = resolve_output_folder(spark, None)
    topic = FolderTopic(f"{output_dir}/topic")
    producer.publish_faulty_readings(
        dataset.lake, dataset.specs, topic, f"{output_dir}/fault_log"
    )
    return producer.decode_published_readings(topic.read_retained(spark)).select(
        messages.key_text(), *READING_COLUMNS
    )


def run_fault_drill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: faults.FaultModel = faults.FaultModel(),
) -> DataFrame:
    """Publish faulty readings, ingest them into all three sinks, and compare injected faults with detected faults."""
    dataset = Dataset(spark, data_dir)
    return drill.run_fault_drill(
        dataset.lake, dataset.specs, resolve_output_folder(spark, output), model
    )


def inject_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lake's valid readings with labelled faults injected into a small fraction of them."""
    dataset = Dataset(spark, data_dir)
    return faults.inject_faults(
        deduplicate(validation.filter_in_range_readings(dataset.lake, dataset.specs))
    ).drop("lo", "hi")


def inject_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lake's rows with 1% of them duplicated."""
    return faults.inject_duplicates(Dataset(spark, data_dir).lake)


def restart_from_checkpoint(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: datetime = LAST_LAKE_COMMIT,
    stop_at: datetime = datetime(2024, 3, 7),
) -> DataFrame:
    """Append readings arriving from ``since`` to the existing lake in three runs, and count rows per day and device.

    The runs share a checkpoint. The first ingests readings that arrived before ``stop_at``, the second ingests
    the rest, and the third finds no new data.
    """
    dataset = Dataset(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    lake = load_lake(dataset.lake, output_dir)
    settings = StreamSettings(f"{output_dir}/checkpoint")
    new_readings = dataset.readings.filter(col("arrival_time") >= time_literal(since))
    is_before_stop = col("arrival_time") < time_literal(stop_at)

    def run_until_caught_up() -> None:
        input_stream = stream_parquet(spark, f"{output_dir}/inbox/*", DELIVERED_READING)
        await_all(ingest.append_to_lake(input_stream, lake.location, settings))

    for batch_name, predicate in (
        ("before_stop", is_before_stop),
        ("after_stop", ~is_before_stop),
    ):
        new_readings.filter(predicate).write.parquet(
            f"{output_dir}/inbox/{batch_name}", mode="ignore"
        )
        run_until_caught_up()
    run_until_caught_up()
    return (
        lake.read()
        .groupBy("day", "device_id")
        .agg(
            F.count("*").alias("row_count"),
            count_distinct("reading_id").alias("distinct_ids"),
            count_if(col("value").isNull()).alias("null_values"),
            F.max("event_time").alias("last_event_time"),
        )
    )


def replay_without_checkpoint(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the whole stream into the existing lake from a new checkpoint, inserting only missing rows."""
    dataset = Dataset(spark, data_dir)
    lake = load_lake(dataset.lake, resolve_output_folder(spark, output))
    await_all(
        ingest.start_replay(
            dataset.reading_stream,
            lake.location,
            StreamSettings(create_workspace(spark, "replay")),
        )
    )
    return lake.read()


def resume_from_committed_offsets(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    group: str = "minute-rollup",
) -> DataFrame:
    """Resume from a stopped consumer group's committed offsets and return the readings in its backlog."""
    dataset = Dataset(spark, data_dir)
    reader = BacklogReader.under(spark, resolve_output_folder(spark, output))
    reader.take_over(dataset.commits, group)
    reader.catch_up(dataset.topic_messages)
    return reader.readings().drop("topic")


def ingest_evolved_schema(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load messages with old and new writer schemas into one lake, evolving its schema to add ``firmware``."""
    dataset = Dataset(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    lake = ensure_lake(spark, f"{output_dir}/lake")
    load_evolving_messages(
        dataset.topic_messages,
        lake,
        ensure_table(spark, f"{output_dir}/undecodable", UNDECODABLE),
    )
    lake_rows = lake.read()
    return lake_rows.select(*lake_rows.drop("firmware").columns, "firmware")
