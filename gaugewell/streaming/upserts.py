"""Streaming upserts that merge each micro-batch into the affected day partitions of a table."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from gaugewell.functions.clock import MINUTE, day_of, window_start
from gaugewell.operators.aggregates import (
    WINDOW_KEY,
    combine_windows,
    minute_aggregates,
)
from gaugewell.operators.readings import (
    arrival_delay,
    arrived_within,
    get_latest_per_series,
)
from gaugewell.operators.sketches import FREQUENT_KEYS, update_frequent_keys
from gaugewell.operators.validation import (
    MALFORMED,
    OUT_OF_RANGE,
    UNKNOWN_METRIC,
    filter_accepted_readings,
    filter_in_range_readings,
    with_rejection_reason,
)
from gaugewell.schemas import (
    ALLOWED_DISORDER,
    MINUTE_AGGREGATE,
    REDELIVERY_HORIZON,
    SERIES_KEY,
)
from gaugewell.sources.batch_folder import BatchId
from gaugewell.sources.table import ensure_table
from gaugewell.streaming.redeliveries import deduplicate_reading_stream
from gaugewell.streaming.runtime import StreamSettings, checkpointed_write


def start_latest_readings(
    readings: DataFrame,
    specs: DataFrame,
    path: str,
    settings: StreamSettings,
    max_ahead: timedelta = ALLOWED_DISORDER,
) -> StreamingQuery:
    """Upsert the latest in-range reading for each series.

    Readings timestamped more than ``max_ahead`` in the future are ignored, since they would block later valid updates.
    """
    valid_df = filter_in_range_readings(
        readings.filter(arrival_delay() >= lit(-max_ahead)), specs
    ).select(readings.columns)
    latest_table = ensure_table(readings.sparkSession, path, valid_df.schema)

    def merge_latest(stored: DataFrame, added: DataFrame) -> DataFrame:
        return get_latest_per_series(stored.unionByName(added))

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        latest_table.merge(
            get_latest_per_series(batch_df), SERIES_KEY, batch_id, merge_latest
        )

    return checkpointed_write(valid_df, write_batch, [latest_table], settings)


def start_corrected_aggregates(
    readings: DataFrame,
    specs: DataFrame,
    path: str,
    settings: StreamSettings,
    horizon: timedelta = REDELIVERY_HORIZON,
) -> StreamingQuery:
    """Write one-minute aggregates immediately and update them with readings that arrive up to ``horizon`` late.

    Streaming state holds only the reading IDs within the horizon. The window aggregates are stored in the table.
    """
    accepted_df = filter_accepted_readings(
        readings.filter(arrived_within(horizon)).drop("unit"), specs
    )
    aggregates_table = ensure_table(
        readings.sparkSession, path, MINUTE_AGGREGATE, "day"
    )

    def merge_aggregates(stored: DataFrame, added: DataFrame) -> DataFrame:
        return combine_windows(stored, added).drop("outcome")

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        aggregates_table.merge(
            minute_aggregates(batch_df, "timestamp"),
            WINDOW_KEY,
            batch_id,
            merge_aggregates,
        )

    return checkpointed_write(
        deduplicate_reading_stream(accepted_df, horizon),
        write_batch,
        [aggregates_table],
        settings,
        "update",
    )


def _compute_quality_counts(
    validated_df: DataFrame, late_after: timedelta
) -> DataFrame:
    reason = col("reason")
    arrival_minute = window_start("arrival_time", MINUTE).alias("window_start")
    return validated_df.groupBy(
        arrival_minute, day_of("arrival_time").alias("day")
    ).agg(
        count("*").alias("message_count"),
        *(
            count_if(reason == name).alias(f"{name}_count")
            for name in (MALFORMED, UNKNOWN_METRIC, OUT_OF_RANGE)
        ),
        count_if(reason.isNull()).alias("accepted_count"),
        count_if(reason.isNull() & col("value").isNull()).alias("null_count"),
        count_if(reason.isNull() & (arrival_delay() > lit(late_after))).alias(
            "late_count"
        ),
    )


def _merge_quality_counts(stored: DataFrame, added: DataFrame) -> DataFrame:
    sum_exprs = [
        F.sum(name).alias(name)
        for name in added.columns
        if name not in ("window_start", "day")
    ]
    totals_df = (
        stored.select(added.columns)
        .union(added)
        .groupBy("window_start", "day")
        .agg(*sum_exprs)
    )
    return totals_df.withColumn(
        "reject_rate",
        (col("message_count") - col("accepted_count")) / col("message_count"),
    )


def start_quality_windows(
    decoded: DataFrame,
    specs: DataFrame,
    path: str,
    settings: StreamSettings,
    late_after: timedelta = ALLOWED_DISORDER,
) -> StreamingQuery:
    """Maintain counts of rejected, null and late messages per arrival minute from the output of ``decode_messages``.

    Counts are added to the stored totals, so no watermark is needed and rows from lagging partitions are not dropped.
    """
    validated_df = with_rejection_reason(decoded, specs).select(
        "arrival_time", "timestamp", "value", "reason"
    )
    counts_df = _compute_quality_counts(validated_df, late_after)
    schema = _merge_quality_counts(counts_df, counts_df).schema
    quality_table = ensure_table(decoded.sparkSession, path, schema, "day")

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        quality_table.merge(
            _compute_quality_counts(batch_df, late_after),
            ["window_start"],
            batch_id,
            _merge_quality_counts,
        )

    return checkpointed_write(validated_df, write_batch, [quality_table], settings)


def start_heavy_hitters(
    readings: DataFrame,
    path: str,
    settings: StreamSettings,
    key: str = "device_id",
    capacity: int = 1000,
) -> StreamingQuery:
    """Maintain a one-row heavy-hitters sketch table of at most ``capacity`` counters, read by ``get_frequent_keys``."""
    sketch_table = ensure_table(readings.sparkSession, path, FREQUENT_KEYS)

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        sketch_table.rewrite(
            lambda sketch_df: update_frequent_keys(sketch_df, batch_df, key, capacity),
            stamp=batch_id,
        )

    return checkpointed_write(
        readings.select(key), write_batch, [sketch_table], settings
    )
