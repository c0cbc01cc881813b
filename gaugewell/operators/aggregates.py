"""Aggregations per series: minute windows, hourly and daily rollups, and site subtotals."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    every,
    grouping,
    lit,
    max_by,
    min_by,
    some,
    sqrt,
    stddev_samp,
    try_divide,
    when,
    window,
)
from pyspark.sql.types import TimestampType

from gaugewell.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    day_of,
    format_duration,
    from_instant,
    window_start,
)
from gaugewell.functions.values import first_by, last_by
from gaugewell.operators.joins import lookup_join
from gaugewell.operators.validation import with_metric_specs
from gaugewell.schemas import METRICS, SERIES_KEY

WINDOW_KEY = (*SERIES_KEY, "window_start")
UNKNOWN_SITE = "(unknown)"
ALL = "(all)"


def value_statistics(value: Column | str = "value") -> list[Column]:
    """Return count, min, max and mean aggregate expressions over the non-null values."""
    return [
        F.count(value).alias("value_count"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        avg(value).alias("avg_value"),
    ]


def combined_statistics() -> list[Column]:
    """Return aggregate expressions that merge partial ``value_statistics``, weighting each mean by its count."""
    return [
        F.sum("value_count").alias("value_count"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        try_divide(
            F.sum(col("avg_value") * col("value_count")), F.sum("value_count")
        ).alias("avg_value"),
    ]


def minute_aggregates(
    readings: DataFrame, time_col: str = "event_time", width: timedelta = MINUTE
) -> DataFrame:
    """Compute count, min, max and mean per series and tumbling window, for a batch or a watermarked stream."""
    is_tz_aware = isinstance(readings.schema[time_col].dataType, TimestampType)
    start, end = (
        from_instant(bound) if is_tz_aware else col(bound)
        for bound in ("window.start", "window.end")
    )
    stat_cols = ["reading_count", "value_count", "min_value", "max_value", "avg_value"]
    return (
        readings.groupBy(window(time_col, format_duration(width)), *SERIES_KEY)
        .agg(F.count("*").alias("reading_count"), *value_statistics())
        .select(
            start.alias("window_start"),
            end.alias("window_end"),
            *SERIES_KEY,
            *stat_cols,
            day_of(start).alias("day"),
        )
    )


def combine_windows(stored: DataFrame, added: DataFrame) -> DataFrame:
    """Merge new window aggregates into the stored ones; ``outcome`` is inserted, updated or unchanged."""
    unioned = (
        stored.select(added.columns)
        .withColumn("_new", lit(False))
        .union(added.withColumn("_new", lit(True)))
    )
    outcome = (
        when(every("_new"), "inserted")
        .when(some("_new"), "updated")
        .otherwise("unchanged")
    )
    return (
        unioned.groupBy(*WINDOW_KEY, "window_end", "day")
        .agg(
            F.sum("reading_count").alias("reading_count"),
            *combined_statistics(),
            outcome.alias("outcome"),
        )
        .select(*added.columns, "outcome")
    )


def compute_hourly_summaries(lake_rows: DataFrame, specs: DataFrame) -> DataFrame:
    """Compute the total row count and the statistics of in-range values per series and hour."""
    return (
        with_metric_specs(lake_rows.select(*SERIES_KEY, "event_time", "value"), specs)
        .groupBy(*SERIES_KEY, window_start("event_time", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("reading_count"),
            *value_statistics(when(col("in_range"), col("value"))),
        )
    )


def compute_hourly_rollup(readings: DataFrame) -> DataFrame:
    """Roll up good readings per series and hour: value statistics, sample standard deviation, open and close."""
    order_cols = ["event_time", "reading_id"]
    is_constant = (F.count("value") > 1) & (F.min("value") == F.max("value"))
    return readings.groupBy(
        *SERIES_KEY, window_start("event_time", HOUR).alias("period_start")
    ).agg(
        *value_statistics(),
        when(is_constant, 0.0).otherwise(stddev_samp("value")).alias("stddev_value"),
        first_by(order_cols, ["value"])["value"].alias("open_value"),
        last_by(order_cols, ["value"])["value"].alias("close_value"),
    )


def compute_daily_rollup(hourly: DataFrame) -> DataFrame:
    """Roll up the output of ``compute_hourly_rollup`` by day, weighting each hour by its value count."""
    count = col("value_count")
    mean = col("avg_value")
    day_window = Window.partitionBy(*SERIES_KEY, "period_start")
    within_hour_sum_sq = coalesce(col("stddev_value") ** 2 * (count - 1), lit(0.0))
    sum_sq = F.sum(within_hour_sum_sq + count * (mean - col("_day_mean")) ** 2)
    is_constant = F.min("min_value") == F.max("max_value")
    return (
        hourly.withColumnRenamed("period_start", "_hour")
        .withColumn("period_start", window_start("_hour", DAY))
        .withColumn(
            "_day_mean",
            F.sum(count * mean).over(day_window) / F.sum(count).over(day_window),
        )
        .groupBy(*SERIES_KEY, "period_start")
        .agg(
            *combined_statistics(),
            sqrt(
                try_divide(when(is_constant, 0.0).otherwise(sum_sq), F.sum(count) - 1)
            ).alias("stddev_value"),
            min_by("open_value", "_hour").alias("open_value"),
            max_by("close_value", "_hour").alias("close_value"),
        )
    )


def metric_means(
    metrics: Sequence[str] = METRICS, value: Column | None = None
) -> list[Column]:
    """Return one mean aggregate expression per metric, aliased to the lowercase metric name."""
    value = col("value") if value is None else value
    return [
        avg(when(col("metric") == metric, value)).alias(metric.lower())
        for metric in metrics
    ]


def pivot_metrics_by_window(
    readings: DataFrame, width: timedelta = MINUTE, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Pivot to one row per device and window, with a mean column per metric and the total reading count."""
    return (
        readings.filter(col("metric").isin(list(metrics)))
        .groupBy("device_id", window_start("event_time", width).alias("window_start"))
        .agg(*metric_means(metrics), F.count("*").alias("value_count"))
    )


def with_site(df: DataFrame, roster: DataFrame) -> DataFrame:
    """Add ``site`` to a batch or stream, defaulting to ``UNKNOWN_SITE`` for unmatched devices and null sites."""
    joined = lookup_join(df, roster.select("device_id", "site"), ["device_id"], "left")
    return joined.withColumn("site", coalesce("site", lit(UNKNOWN_SITE)))


def filter_known_sites(df: DataFrame, roster: DataFrame) -> DataFrame:
    """Keep rows whose device has a site in the roster, and add the ``site`` column."""
    return lookup_join(df, roster.select("device_id", "site").dropna(), ["device_id"])


def site_metric_cube(readings: DataFrame, roster: DataFrame) -> DataFrame:
    """Compute each metric's statistics by site and day, with subtotals per site, per day and for the fleet.

    Readings are pre-aggregated per series and day, so the roster join and the four grouping sets
    process only a small fraction of the rows.
    """
    daily = with_site(
        readings.groupBy(*SERIES_KEY, "day").agg(*value_statistics()), roster
    )
    by_site = grouping("site") == 0
    by_day = grouping("day") == 0
    level = (
        when(by_site & by_day, "site_day")
        .when(by_site, "site")
        .when(by_day, "day")
        .otherwise("fleet")
    )
    grouping_sets = [
        ["metric", "site", "day"],
        ["metric", "site"],
        ["metric", "day"],
        ["metric"],
    ]
    return (
        daily.groupingSets(grouping_sets, "metric", "site", "day")
        .agg(
            level.alias("level"),
            count_distinct("device_id").alias("device_count"),
            *combined_statistics(),
        )
        .fillna(ALL, ["site", "day"])
        .select(
            "metric",
            "level",
            "site",
            "day",
            "value_count",
            "device_count",
            "min_value",
            "max_value",
            "avg_value",
        )
    )
