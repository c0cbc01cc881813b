"""Streaming queries over the readings. Each processes all available input and returns its output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gaugewell.operators import lateness
from gaugewell.operators.messages import decode_messages
from gaugewell.operators.sketches import get_frequent_keys
from gaugewell.plans.workspace import resolve_output_folder
from gaugewell.schemas import SERIES_KEY
from gaugewell.sources.datasets import Dataset
from gaugewell.sources.table import Table
from gaugewell.streaming import alerts, upserts, windows
from gaugewell.streaming.arrivals import run_in_arrival_order
from gaugewell.streaming.redeliveries import start_deduplication
from gaugewell.streaming.runtime import (
    StreamSettings,
    append_stream,
    await_all,
    run_stages,
)
from gaugewell.streaming.shocks import start_shock_temperatures


def _set_up_stream(
    spark: SparkSession, data_dir: str, output: str | None
) -> tuple[Dataset, str, StreamSettings]:
    output_dir = resolve_output_folder(spark, output)
    return (
        Dataset(spark, data_dir),
        f"{output_dir}/table",
        StreamSettings(f"{output_dir}/checkpoint"),
    )


def _run_in_arrival_order(
    readings: DataFrame,
    output: str | None,
    job: Callable[..., StreamingQuery],
    *inputs: DataFrame,
) -> DataFrame:
    """Run a job that uses a watermark or clock on bounded, arrival-ordered batches and return its output table."""
    output_dir = resolve_output_folder(readings.sparkSession, output)
    path = f"{output_dir}/table"
    settings = StreamSettings(f"{output_dir}/checkpoint")
    run_stages(
        run_in_arrival_order(
            readings,
            settings,
            "job",
            lambda ordered: job(ordered, *inputs, path, settings),
        )
    )
    return Table(readings.sparkSession, path).read()


def _read_stream_without_ids(data: Dataset) -> DataFrame:
    """Stream the readings without ``reading_id`` and ``unit``, which would make up most of the data to sort."""
    return data.reading_stream.drop("reading_id", "unit")


def stream_minute_aggregates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate each series into one-minute windows and return the finalized windows."""
    data = Dataset(spark, data_dir)
    return _run_in_arrival_order(
        _read_stream_without_ids(data),
        output,
        windows.start_minute_aggregates,
        data.specs,
    )


def stream_sliding_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return statistics per site and metric for finalized five-minute windows that slide by one minute."""
    data = Dataset(spark, data_dir)
    return _run_in_arrival_order(
        _read_stream_without_ids(data),
        output,
        windows.start_sliding_statistics,
        data.specs,
        data.roster,
    )


def stream_device_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Summarise each completed device wake session."""
    return _run_in_arrival_order(
        _read_stream_without_ids(Dataset(spark, data_dir)),
        output,
        windows.start_device_sessions,
    )


def stream_deduplicate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate readings redelivered within two hours of their event time."""
    return _run_in_arrival_order(
        Dataset(spark, data_dir).reading_stream, output, start_deduplication
    )


def late_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write readings that arrived more than 30 seconds after their event time to a side output."""
    data, path, settings = _set_up_stream(spark, data_dir, output)
    await_all(
        append_stream(
            lateness.filter_late_readings(data.unordered_reading_stream), path, settings
        )
    )
    return Table(spark, path).read()


def stream_silence_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit an alert when a series has no readings for more than 10 seconds, and another when it recovers."""
    return _run_in_arrival_order(
        _read_stream_without_ids(Dataset(spark, data_dir)),
        output,
        alerts.start_silence_alerts,
    )


def stream_range_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return open and closed alerts for sustained out-of-range values, ignoring isolated spikes."""
    data = Dataset(spark, data_dir)
    return _run_in_arrival_order(
        _read_stream_without_ids(data), output, alerts.start_range_alerts, data.specs
    ).drop("day")


def stream_join_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join each excessive vibration reading to the same device's temperature readings in the next 30 seconds."""
    data = Dataset(spark, data_dir)
    return _run_in_arrival_order(
        data.reading_stream, output, start_shock_temperatures, data.specs
    ).drop("day")


def stream_quality_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count rejected, null and late messages per one-minute arrival-time window."""
    data, path, settings = _set_up_stream(spark, data_dir, output)
    await_all(
        upserts.start_quality_windows(
            decode_messages(data.topic_stream), data.specs, path, settings
        )
    )
    return Table(spark, path).read().drop("day")


def stream_corrected_aggregates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute one-minute aggregates over deduplicated readings, including those up to two hours late."""
    data = Dataset(spark, data_dir)
    return _run_in_arrival_order(
        data.reading_stream, output, upserts.start_corrected_aggregates, data.specs
    )


def upsert_latest_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest good reading for each series and return the current fleet state."""
    data, path, settings = _set_up_stream(spark, data_dir, output)
    await_all(
        upserts.start_latest_readings(
            data.unordered_reading_stream, data.specs, path, settings
        )
    )
    return (
        Table(spark, path)
        .read()
        .select(*SERIES_KEY, "reading_id", "value", "unit", "timestamp", "arrival_time")
    )


def heavy_hitter_devices(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    min_share: float = 0.01,
) -> DataFrame:
    """Find devices that send at least ``min_share`` of the stream, with an error bound of a tenth of that share."""
    data, path, settings = _set_up_stream(spark, data_dir, output)
    num_counters = round(10 / min_share)
    await_all(
        upserts.start_heavy_hitters(
            data.unordered_reading_stream, path, settings, capacity=num_counters
        )
    )
    return get_frequent_keys(Table(spark, path).read(), "device_id", min_share)
