"""Ingestion monitoring: consumer lag, partition profiles, lateness, producers and job health."""

from pyspark.sql import DataFrame, SparkSession

from gaugewell.jobs.reports import export_gauges, build_monitoring_gauges
from gaugewell.operators import lateness, offsets, producers
from gaugewell.operators.messages import decode_messages
from gaugewell.operators.validation import with_rejection_reason
from gaugewell.plans.workspace import resolve_output_folder
from gaugewell.schemas import LAKE_WRITER_GROUP
from gaugewell.sources.datasets import Dataset
from gaugewell.streaming.health import summarize_health, supervise
from gaugewell.streaming.ingest import Sinks, feed_all_sinks
from gaugewell.streaming.runtime import StreamSettings


def export_monitoring_metrics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    group: str = LAKE_WRITER_GROUP,
) -> DataFrame:
    """Ingestion lag and daily quality verdicts as gauges, also written to ``metrics.prom`` for a collector."""
    data = Dataset(spark, data_dir)
    gauges = build_monitoring_gauges(
        data.topic.offset_bounds(spark), data.commits, group, data.lake, data.specs
    )
    return export_gauges(gauges, f"{resolve_output_folder(spark, output)}/metrics.prom")


def stream_job_health(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full streaming job under supervision and summarise the health log for each query."""
    data = Dataset(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    sinks = Sinks.under(output_dir)
    settings = StreamSettings(f"{output_dir}/checkpoint")
    log = supervise(
        spark,
        lambda: feed_all_sinks(data.topic, data.specs, sinks, settings),
        f"{output_dir}/health",
    )
    return summarize_health(log)


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lag per consumer group and partition."""
    data = Dataset(spark, data_dir)
    return offsets.consumer_lag(data.messages, data.commits)


def consumer_lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag at every offset commit."""
    data = Dataset(spark, data_dir)
    return offsets.compute_lag_history(data.messages, data.commits)


def commit_latency(
    spark: SparkSession, data_dir: str, group: str = LAKE_WRITER_GROUP
) -> DataFrame:
    """Compute latency from broker arrival to offset commit, by partition and hour."""
    data = Dataset(spark, data_dir)
    return offsets.commit_latency(data.topic_messages, data.commits, group).drop(
        "topic"
    )


def consumer_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report restarts that rewound a consumer's offset and the messages it would reprocess."""
    data = Dataset(spark, data_dir)
    return offsets.consumer_rewinds(data.messages, data.commits)


def topic_partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each partition's message volume, offset gaps and hottest key."""
    return offsets.profile_partitions(Dataset(spark, data_dir).messages)


def watermark_dropped_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that arrived after the 30-second watermark had closed their one-minute window."""
    return lateness.find_watermark_drops(Dataset(spark, data_dir).readings)


def watermark_delay_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings that one-minute windows would drop for each candidate watermark delay."""
    return lateness.evaluate_watermark_delays(Dataset(spark, data_dir).readings)


def device_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each device for clock skew large enough to affect event-time windows."""
    return lateness.device_clock_skew(Dataset(spark, data_dir).readings)


def partition_disorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far out of event-time order each partition is, relative to the 30-second tolerance."""
    return lateness.partition_disorder(Dataset(spark, data_dir).readings)


def redelivery_horizon_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the redeliveries that deduplication would detect and miss for each candidate state retention period."""
    return lateness.evaluate_deduplication_horizons(Dataset(spark, data_dir).readings)


def firmware_rollout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise daily adoption and data quality by writer schema and firmware version."""
    data = Dataset(spark, data_dir)
    return producers.firmware_rollout(
        with_rejection_reason(decode_messages(data.topic_messages), data.specs)
    )


def dead_letter_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise rejected messages by cause to help prioritise producer fixes."""
    data = Dataset(spark, data_dir)
    return producers.dead_letter_causes(
        with_rejection_reason(decode_messages(data.topic_messages), data.specs)
    )
