"""Device activity analysis: reporting gaps, availability and site outages."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lag,
    least,
    lit,
    sequence,
    when,
)

from gaugewell.functions.clock import (
    DAY,
    MICROS_PER_SECOND,
    day_of,
    from_epoch_micros,
    to_micros,
    round_down,
)
from gaugewell.operators.aggregates import filter_known_sites
from gaugewell.operators.ordering import TIME, Order, with_running_totals, with_time
from gaugewell.schemas import MAX_PAUSE
from gaugewell.sources.storage import materialize

_BURSTS_PER_SLICE = 10_000


def aggregate_bursts(
    df: DataFrame, keys: Sequence[str], time_column: str, max_gap: timedelta
) -> DataFrame:
    """Return the ``first`` and ``last`` time per key in each tumbling window of length ``max_gap``.

    No longer gap can fall inside one window. This bounds the number of rows per key and day, regardless of volume.
    """
    return (
        with_time(df, time_column)
        .groupBy(*keys, round_down(TIME, to_micros(max_gap)).alias("_interval"))
        .agg(F.min(TIME).alias("first"), F.max(TIME).alias("last"))
        .drop("_interval")
    )


def find_gaps_between_bursts(
    bursts: DataFrame, keys: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Return the keys, ``start`` and ``end`` of each interval longer than ``max_gap`` that no burst covers."""
    order = Order(keys, "first", to_micros(max_gap) * _BURSTS_PER_SLICE)
    return (
        with_running_totals(bursts, order, {"start": (F.max, col("last"))}, strict=True)
        .select(*keys, "start", col("first").alias("end"))
        .filter(col("end") - col("start") > to_micros(max_gap))
    )


def find_gaps(
    df: DataFrame, keys: Sequence[str], time_column: str, max_gap: timedelta = MAX_PAUSE
) -> DataFrame:
    """Return each gap longer than ``max_gap`` between consecutive rows of a key, in epoch microseconds."""
    return find_gaps_between_bursts(
        aggregate_bursts(df, keys, time_column, max_gap), keys, max_gap
    )


def split_spans(spans: DataFrame, period: timedelta) -> DataFrame:
    """Split ``[start, end)`` spans (epoch microseconds) at multiples of ``period``, adding a ``period`` column."""
    period_micros = to_micros(period)
    period_starts = sequence(
        round_down("start", period_micros),
        round_down(col("end") - 1, period_micros),
        lit(period_micros),
    )
    return spans.withColumn("period", explode(period_starts)).withColumns(
        {
            "start": greatest("start", "period"),
            "end": least("end", col("period") + period_micros),
        }
    )


def device_availability(
    lake_rows: DataFrame, online_timeout: timedelta = MAX_PAUSE
) -> DataFrame:
    """Compute daily uptime per device, treating it as online for ``online_timeout`` after each reading."""
    spans = aggregate_bursts(
        lake_rows, ["device_id"], "event_time", online_timeout
    ).select(
        "device_id",
        col("first").alias("start"),
        (col("last") + to_micros(online_timeout)).alias("end"),
    )
    day_window = Window.partitionBy("device_id", "period").orderBy("start", "end")
    return (
        split_spans(spans, DAY)
        .withColumn("_detached", col("start") > lag("end").over(day_window))
        .withColumn("_stretch", count_if("_detached").over(day_window))
        .groupBy("device_id", "period", "_stretch")
        .agg((F.max("end") - F.min("start")).alias("length"))
        .groupBy("device_id", "period")
        .agg(
            count("*").alias("stretch_count"),
            F.sum("length").alias("online"),
            F.max("length").alias("longest"),
        )
        .select(
            "device_id",
            day_of(from_epoch_micros("period")).alias("day"),
            "stretch_count",
            (col("online") / MICROS_PER_SECOND).alias("online_seconds"),
            (col("longest") / MICROS_PER_SECOND).alias("longest_seconds"),
            (col("online") / to_micros(DAY)).alias("availability"),
        )
    )


def site_outage_incidents(
    readings: DataFrame,
    roster: DataFrame,
    max_gap: timedelta = MAX_PAUSE,
    sleep_threshold: timedelta = timedelta(minutes=5),
    min_devices: int = 2,
) -> DataFrame:
    """Merge overlapping reporting gaps at a site into incidents, and keep those affecting at least ``min_devices``.

    Gaps are measured by arrival time, so device clock skew has no effect. Gaps longer than ``sleep_threshold``
    are treated as device sleep and excluded.
    """
    gaps = find_gaps(readings, ["device_id"], "arrival_time", max_gap)
    outages = materialize(
        filter_known_sites(
            gaps.filter(col("end") - col("start") <= to_micros(sleep_threshold)), roster
        )
    )
    order = Order(["site"], "start")
    with_prior_end = with_running_totals(
        outages, order, {"covered_until": (F.max, col("end"))}, strict=True
    )
    starts_incident = coalesce(col("covered_until") <= col("start"), lit(True))
    return (
        with_running_totals(
            with_prior_end,
            order,
            {"opened": (F.max, when(starts_incident, col("start")))},
        )
        .groupBy("site", from_epoch_micros("opened").alias("incident_start"))
        .agg(
            from_epoch_micros(F.max("end")).alias("incident_end"),
            count_distinct("device_id").alias("device_count"),
            count("*").alias("silence_count"),
        )
        .filter(col("device_count") >= min_devices)
    )
