"""Rollups, summaries and reshaped series from the lake, for dashboards and long-term storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gaugewell.operators import aggregates, presence, series, sketches
from gaugewell.operators.validation import good_readings, filter_in_range_readings
from gaugewell.plans.workspace import resolve_output_folder
from gaugewell.sources.datasets import Dataset
from gaugewell.sources.table import ensure_table, save_table


def rollup_hours_days(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write hourly statistics per series, roll them up into a daily table, and return the union of both."""
    data = Dataset(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    hourly = save_table(
        aggregates.compute_hourly_rollup(good_readings(data.lake, data.specs)),
        f"{output_dir}/hours",
    )
    daily = save_table(aggregates.compute_daily_rollup(hourly), f"{output_dir}/days")
    return hourly.select(lit("hour").alias("grain"), "*").unionByName(
        daily.withColumn("grain", lit("day"))
    )


def wide_minute_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot metrics into columns, with one row per device and minute."""
    data = Dataset(spark, data_dir)
    return aggregates.pivot_metrics_by_window(good_readings(data.lake, data.specs))


def site_metric_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each metric by site and day, with site subtotals, daily subtotals and a fleet-wide total."""
    data = Dataset(spark, data_dir)
    return aggregates.site_metric_cube(
        good_readings(data.lake, data.specs, "day"), data.roster
    )


def resample_to_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to a regular two-second grid without filling across outages."""
    data = Dataset(spark, data_dir)
    return series.resample_to_grid(filter_in_range_readings(data.lake, data.specs))


def fill_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill nulls and spikes with the series' last good value, if it is recent enough."""
    data = Dataset(spark, data_dir)
    return series.fill_missing_values(data.lake, data.specs)


def align_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each temperature reading to the device's humidity, vibration and battery values nearest in time."""
    data = Dataset(spark, data_dir)
    return series.align_metrics(filter_in_range_readings(data.lake, data.specs))


def time_weighted_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly averages weighted by the duration of each value."""
    data = Dataset(spark, data_dir)
    return series.time_weighted_averages(
        filter_in_range_readings(data.lake, data.specs)
    )


def device_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily uptime for each device."""
    return presence.device_availability(Dataset(spark, data_dir).lake)


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each series to its first, last, minimum and maximum reading per minute for plotting."""
    data = Dataset(spark, data_dir)
    return series.chart_downsample(filter_in_range_readings(data.lake, data.specs))


def smooth_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each series with an exponential moving average that accounts for irregular sampling intervals."""
    data = Dataset(spark, data_dir)
    return series.smooth_series(filter_in_range_readings(data.lake, data.specs))


def deadband_compress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only readings outside the deadband around the last retained value, plus one per minute."""
    data = Dataset(spark, data_dir)
    return series.deadband_compress(filter_in_range_readings(data.lake, data.specs))


def battery_discharge_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each device's battery history at recharges and compute the discharge rate of each cycle."""
    return series.battery_discharge_cycles(Dataset(spark, data_dir).lake)


def battery_runout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the hours until each device's battery is low, for recharge planning."""
    return series.battery_runout(battery_discharge_cycles(spark, data_dir))


def approx_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and overall percentiles for each metric."""
    return sketches.estimate_value_percentiles(Dataset(spark, data_dir).lake)


def approx_distinct_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store daily sketches and use them to estimate daily and cumulative distinct reading and device counts."""
    daily_sketches = sketches.build_daily_distinct_sketches(
        Dataset(spark, data_dir).lake
    )
    table = ensure_table(
        spark,
        f"{resolve_output_folder(spark, output)}/sketches",
        daily_sketches.schema,
        "day",
    )
    table.replace(daily_sketches, partitions=())
    return sketches.estimate_cumulative_distinct_counts(table.read())
