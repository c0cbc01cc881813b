"""Projection, lateness filtering and deduplication of delivered readings."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from gaugewell.functions.clock import day_of
from gaugewell.functions.values import first_by, last_by
from gaugewell.schemas import ALLOWED_DISORDER, DELIVERY_ORDER, SERIES_KEY


def to_raw_readings(readings_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Project batch or streaming readings to the lake schema without filtering. ``day`` is the event date."""
    return readings_df.select(
        "reading_id",
        "device_id",
        "metric",
        "value",
        "unit",
        col("timestamp").alias("event_time"),
        day_of("timestamp").alias("day"),
        *extra_cols,
    )


def arrival_delay() -> Column:
    """Return the delay from event time to arrival time, which is negative if the device's clock is ahead."""
    return col("arrival_time") - col("timestamp")


def arrived_within(
    max_delay: timedelta = ALLOWED_DISORDER, ahead: timedelta = timedelta(0)
) -> Column:
    """Return whether a reading arrived at most ``max_delay`` after its timestamp and at most ``ahead`` before it.

    Streams apply this filter before their watermark. Otherwise, a single reading dated years ahead would close
    every window, and whether a late reading is included would depend on micro-batch boundaries.
    """
    return arrival_delay().between(lit(-ahead), lit(max_delay))


def get_first_deliveries(
    readings_df: DataFrame, keys: Sequence[str] = ("reading_id",)
) -> DataFrame:
    """Deduplicate readings on ``keys``, keeping the first delivery by arrival time and then log position."""
    non_key_cols = [name for name in readings_df.columns if name not in keys]
    first_df = readings_df.groupBy(*keys).agg(
        first_by(DELIVERY_ORDER, non_key_cols).alias("first")
    )
    return first_df.select(*keys, "first.*").select(readings_df.columns)


def get_latest_per_series(readings_df: DataFrame) -> DataFrame:
    """Return the latest reading of each series by timestamp, breaking ties by latest delivery."""
    non_key_cols = [name for name in readings_df.columns if name not in SERIES_KEY]
    latest_df = readings_df.groupBy(*SERIES_KEY).agg(
        last_by(["timestamp", *DELIVERY_ORDER], non_key_cols).alias("newest")
    )
    return latest_df.select(*SERIES_KEY, "newest.*").select(readings_df.columns)
