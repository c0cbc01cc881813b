"""Analysis of late and out-of-order readings and their effect on a watermarked stream."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    some,
    struct,
    try_divide,
    when,
    window,
)

from gaugewell.functions.clock import MINUTE, format_duration, seconds_between
from gaugewell.functions.values import first_by
from gaugewell.operators.joins import FEW_SALTS, salted_join
from gaugewell.operators.medians import compute_exact_medians
from gaugewell.operators.offsets import OFFSETS_PER_SLICE
from gaugewell.operators.ordering import Order, with_running_totals, with_time
from gaugewell.operators.readings import arrival_delay
from gaugewell.schemas import (
    ALLOWED_DISORDER,
    DELIVERY_ORDER,
    POSITION_COLUMNS,
    SERIES_KEY,
)

CANDIDATE_DELAY_SECONDS = (0, 5, 30, 60, 300, 1800, 7200)
CANDIDATE_HORIZON_SECONDS = (1, 30, 600, 3600, 7200, 21600, 86400)


def filter_late_readings(
    readings: DataFrame, allowed_lateness: timedelta = ALLOWED_DISORDER
) -> DataFrame:
    """Return the rows of a table or stream that arrived more than ``allowed_lateness`` after their timestamp."""
    return readings.filter(arrival_delay() > lit(allowed_lateness)).select(
        *POSITION_COLUMNS,
        "reading_id",
        *SERIES_KEY,
        "timestamp",
        "arrival_time",
        seconds_between("timestamp", "arrival_time").alias("delay_seconds"),
        (col("timestamp").cast("date") < col("arrival_time").cast("date")).alias(
            "earlier_day"
        ),
    )


def _trusted_timestamp() -> Column:
    """Return the timestamp, or null if it is later than the reading's arrival time."""
    return when(col("timestamp") <= col("arrival_time"), col("timestamp"))


def _find_drop_candidates(
    readings: DataFrame,
    columns: Sequence[str],
    delay: timedelta,
    window_duration: timedelta,
) -> DataFrame:
    """Return the rows that arrived more than ``delay`` after their ``window_end``, with the ``stream_time`` at arrival.

    Stream time is the maximum timestamp among earlier arrivals, ignoring future-dated readings. It always
    trails the arrival time, so no other row can be dropped. It is computed once per distinct arrival time,
    in slices, to avoid sorting the whole stream in one task.
    """
    windowed = readings.withColumn(
        "window_end", window("timestamp", format_duration(window_duration))["end"]
    )
    is_candidate = col("arrival_time") - col("window_end") > lit(delay)
    trusted_time = _trusted_timestamp()
    arrivals = windowed.groupBy("arrival_time").agg(
        F.max(trusted_time).alias("newest"), some(is_candidate).alias("needed")
    )
    stream_times = with_running_totals(
        with_time(arrivals, "arrival_time"),
        Order([]),
        {"stream_time": (F.max, col("newest"))},
        strict=True,
    )
    return salted_join(
        windowed.filter(is_candidate).select(*columns, "arrival_time", "window_end"),
        stream_times.filter("needed").select("arrival_time", "stream_time"),
        ["arrival_time"],
        salts=FEW_SALTS,
    )


def find_watermark_drops(
    readings: DataFrame,
    delay: timedelta = ALLOWED_DISORDER,
    window_duration: timedelta = MINUTE,
) -> DataFrame:
    """Return the readings that arrived after a watermark with the given ``delay`` had closed their window."""
    columns = [*POSITION_COLUMNS, "reading_id", "device_id", "timestamp"]
    return (
        _find_drop_candidates(readings, columns, delay, window_duration)
        .select(
            *columns,
            "arrival_time",
            "window_end",
            (col("stream_time") - lit(delay)).alias("watermark"),
        )
        .filter(col("window_end") <= col("watermark"))
    )


def evaluate_watermark_delays(
    readings: DataFrame,
    delay_seconds: Sequence[int] = CANDIDATE_DELAY_SECONDS,
    window_duration: timedelta = MINUTE,
) -> DataFrame:
    """Count the dropped readings and affected windows for each candidate watermark delay, in one pass."""
    lateness_seconds = seconds_between("window_end", "stream_time")
    drops_per_window = (
        _find_drop_candidates(
            readings, SERIES_KEY, timedelta(seconds=min(delay_seconds)), window_duration
        )
        .groupBy(*SERIES_KEY, "window_end")
        .agg(
            *(
                count_if(lateness_seconds >= delay).alias(f"dropped_{delay}")
                for delay in delay_seconds
            )
        )
    )
    totals = (
        struct(
            lit(delay).alias("delay_seconds"),
            coalesce(F.sum(f"dropped_{delay}"), lit(0)).alias("dropped_rows"),
            count_if(col(f"dropped_{delay}") > 0).alias("affected_windows"),
        )
        for delay in delay_seconds
    )
    drop_rate = try_divide("dropped_rows", readings.agg(count("*")).scalar())
    return (
        drops_per_window.agg(array(*totals).alias("totals"))
        .select(inline("totals"))
        .select(
            "delay_seconds",
            "dropped_rows",
            drop_rate.alias("dropped_rate"),
            "affected_windows",
        )
    )


def device_clock_skew(
    readings: DataFrame, allowed_lateness: timedelta = ALLOWED_DISORDER
) -> DataFrame:
    """Classify each device's clock by its median skew, which is robust to occasional late readings and outliers."""
    skews = readings.select(
        "device_id", seconds_between("arrival_time", "timestamp").alias("skew")
    )
    slow_threshold = -allowed_lateness.total_seconds()
    counts = skews.groupBy("device_id").agg(
        count_if(col("skew") > 0).alias("ahead_count"),
        count_if(col("skew") < slow_threshold).alias("late_count"),
    )
    median = col("lower_median")
    return (
        compute_exact_medians(skews, ["device_id"], "skew")
        .join(counts, "device_id")
        .select(
            "device_id",
            col("size").alias("row_count"),
            median.alias("median_skew_seconds"),
            "ahead_count",
            "late_count",
            when(median > 0, "fast")
            .when(median < slow_threshold, "slow")
            .otherwise("ok")
            .alias("verdict"),
        )
    )


def partition_disorder(
    readings: DataFrame, allowed_lateness: timedelta = ALLOWED_DISORDER
) -> DataFrame:
    """Measure, per partition, how far timestamps lag the maximum trusted timestamp at earlier offsets.

    This captures the out-of-order data written by producers, regardless of how fast each partition is consumed.
    """
    by_offset = Order(["partition_id"], "msg_offset", OFFSETS_PER_SLICE)
    timestamps = readings.select(*POSITION_COLUMNS, "timestamp", "arrival_time")
    lag_seconds = col("behind")
    return (
        with_running_totals(
            timestamps, by_offset, {"newest": (F.max, _trusted_timestamp())}
        )
        .withColumn(
            "behind", greatest(seconds_between("timestamp", "newest"), lit(0.0))
        )
        .groupBy("partition_id")
        .agg(
            count("*").alias("row_count"),
            count_if(lag_seconds > 0).alias("out_of_order_count"),
            count_if(lag_seconds > allowed_lateness.total_seconds()).alias(
                "beyond_allowed_count"
            ),
            F.max(lag_seconds).alias("max_disorder_seconds"),
        )
    )


def evaluate_deduplication_horizons(
    readings: DataFrame, horizon_seconds: Sequence[int] = CANDIDATE_HORIZON_SECONDS
) -> DataFrame:
    """Count the redeliveries caught and missed if ids are retained for each horizon after their first delivery."""
    first_if_duplicated = when(count("*") > 1, first_by(DELIVERY_ORDER, []))
    duplicate_ids = (
        readings.groupBy("reading_id").agg(first_if_duplicated.alias("first")).dropna()
    )
    deliveries = salted_join(
        readings.select("reading_id", *DELIVERY_ORDER), duplicate_ids, ["reading_id"]
    )
    redelivery_delay = seconds_between("first.arrival_time", "arrival_time")
    totals = (
        struct(
            lit(horizon).alias("horizon_seconds"),
            count_if(redelivery_delay <= horizon).alias("caught_rows"),
            count_if(redelivery_delay > horizon).alias("missed_rows"),
            try_divide(count_if(redelivery_delay <= horizon), count("*")).alias(
                "caught_rate"
            ),
        )
        for horizon in horizon_seconds
    )
    redeliveries = deliveries.filter(struct(*DELIVERY_ORDER) != col("first"))
    return redeliveries.agg(array(*totals).alias("totals")).select(inline("totals"))
