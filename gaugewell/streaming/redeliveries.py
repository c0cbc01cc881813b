"""Deduplicate readings from a topic with at-least-once delivery."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.streaming import StreamingQuery

from gaugewell.functions.values import first_by
from gaugewell.operators.readings import arrived_within
from gaugewell.schemas import DELIVERY_ORDER, READING_COLUMNS, REDELIVERY_HORIZON
from gaugewell.streaming.runtime import (
    EVENT_INSTANT,
    StreamSettings,
    append_stream,
    with_event_time,
)

# A row exactly on the watermark counts as late, so the watermark delay needs this extra margin.
_WATERMARK_RESOLUTION = timedelta(milliseconds=1)


def deduplicate_reading_stream(readings: DataFrame, retention: timedelta) -> DataFrame:
    """Return an update-mode stream of each reading's first delivery. Duplicates share ``reading_id`` and ``timestamp``.

    A reading's state is evicted once the latest timestamp is ``retention`` past its own. ``dropDuplicates`` would
    keep an arbitrary duplicate within a batch. This keeps the earliest and emits it only in the batch where it
    first appears. The batch timestamp is checkpointed, so a retried batch emits the same rows.
    """
    watermarked_df = with_event_time(
        readings, retention + _WATERMARK_RESOLUTION
    ).withColumn("_batch", current_timestamp())
    value_cols = [name for name in readings.columns if name != "reading_id"]
    return (
        watermarked_df.groupBy("reading_id", EVENT_INSTANT)
        .agg(
            first_by(DELIVERY_ORDER, value_cols).alias("first"),
            F.min("_batch").alias("_batch"),
        )
        .filter(col("_batch") == current_timestamp())
        .select("reading_id", "first.*")
    )


def start_deduplication(
    readings: DataFrame,
    path: str,
    settings: StreamSettings,
    horizon: timedelta = REDELIVERY_HORIZON,
) -> StreamingQuery:
    """Append deduplicated readings, dropping rows that arrive more than ``horizon`` before or after their timestamp.

    Clock skew can go either way, so one accepted timestamp can be up to two horizons behind another.
    """
    deduplicated_df = deduplicate_reading_stream(
        readings.filter(arrived_within(horizon, ahead=horizon)), 2 * horizon
    )
    return append_stream(
        deduplicated_df.select(*READING_COLUMNS), path, settings, output_mode="update"
    )
