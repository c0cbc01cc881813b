"""End-to-end fault injection drill: publish faulty readings, ingest them, and compare injected and detected faults."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from gaugewell.functions.clock import day_of
from gaugewell.jobs.producer import publish_faulty_readings, decode_published_readings
from gaugewell.operators.faults import (
    DUPLICATE,
    LATE_EVENT,
    NULL_VALUE,
    SPIKE,
    FaultModel,
)
from gaugewell.sources.batch_folder import BatchId
from gaugewell.sources.table import Table
from gaugewell.sources.topics import FolderTopic
from gaugewell.streaming.ingest import Sinks, feed_all_sinks
from gaugewell.streaming.runtime import StreamSettings, run_stages

_INJECTED_FAULT_TYPES = {
    "nulls": NULL_VALUE,
    "spikes": SPIKE,
    "late": LATE_EVENT,
    "duplicates": DUPLICATE,
}
# A decoded batch takes three times its on-disk size when cached. The drill's files are small enough to be
# distributed across cores within this limit.
_PORTION_BYTES_PER_CORE = 32 * 1024 * 1024


def _select_count_increments(rows: DataFrame, **increments: Column) -> DataFrame:
    """Select each row's day, metric and increments to the named counts. A boolean counts as 1 when true."""
    with_day = (
        rows if "day" in rows.columns else rows.withColumn("day", day_of("timestamp"))
    )
    return with_day.select(
        "day",
        "metric",
        *(expr.cast("bigint").alias(name) for name, expr in increments.items()),
    )


def _build_drill_report(
    messages: DataFrame,
    fault_log: DataFrame,
    raw: DataFrame,
    dead_letters: DataFrame,
    aggregates: DataFrame,
) -> DataFrame:
    """Sum the counts from all five inputs in one aggregation, keeping only days and metrics that have messages."""
    one, row_count = lit(1), count("*")
    fault_flags = {
        f"injected_{name}": col("fault") == fault
        for name, fault in _INJECTED_FAULT_TYPES.items()
    }
    raw_counts = raw.groupBy("day", "metric").agg(
        row_count.alias("raw_rows"),
        (row_count - count("value")).alias("null_rows"),
        (row_count - count_distinct("reading_id")).alias("surplus_rows"),
    )
    count_dfs = (
        _select_count_increments(
            decode_published_readings(messages), sent_messages=one
        ),
        _select_count_increments(fault_log, **fault_flags),
        raw_counts,
        _select_count_increments(
            decode_published_readings(dead_letters), dead_letters=one
        ),
        _select_count_increments(
            aggregates, window_count=one, aggregated_messages=col("reading_count")
        ),
    )
    increments = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), count_dfs
    )
    sums = (
        F.sum(name).alias(name) for name in increments.drop("day", "metric").columns
    )
    return (
        increments.groupBy("day", "metric")
        .agg(*sums)
        .filter(col("sent_messages") > 0)
        .fillna(0)
    )


def run_fault_drill(
    lake_rows: DataFrame,
    specs: DataFrame,
    output_dir: str,
    fault_model: FaultModel = FaultModel(),
    partitions: int = FolderTopic.partitions,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Run the drill in ``output_dir`` and return sent, injected-fault, stored and rejected counts per day and metric.

    The drill uses the regular ingestion pipeline, which reads only the topic. Reruns in the same directory are
    idempotent.
    """
    spark = lake_rows.sparkSession
    sinks = Sinks.under(output_dir)
    topic = FolderTopic(
        f"{output_dir}/topic",
        partitions=partitions,
        bytes_per_core=_PORTION_BYTES_PER_CORE,
    )
    publish_faulty_readings(
        lake_rows,
        specs,
        topic,
        f"{output_dir}/fault_log",
        fault_model,
        BatchId("drill", 0),
    )
    run_stages(
        feed_all_sinks(
            topic,
            specs,
            sinks,
            StreamSettings(f"{output_dir}/checkpoint", batch_bytes=batch_bytes),
        )
    )

    fault_log, raw, dead_letters, aggregates = (
        Table(spark, location).read()
        for location in (
            f"{output_dir}/fault_log",
            sinks.raw,
            sinks.dead_letters,
            sinks.minute_aggregates,
        )
    )
    return _build_drill_report(
        topic.read_retained(spark), fault_log, raw, dead_letters, aggregates
    )
