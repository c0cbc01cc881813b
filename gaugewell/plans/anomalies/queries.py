"""Detect anomalous sensor behaviour within the allowed value range."""

from pyspark.sql import DataFrame, SparkSession

from gaugewell.operators import anomalies, correlation, presence
from gaugewell.operators.validation import good_readings, filter_in_range_readings
from gaugewell.sources.datasets import Dataset


def rolling_zscore_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalous readings using a rolling z-score over the series' previous minute."""
    dataset = Dataset(spark, data_dir)
    return anomalies.rolling_zscore_anomalies(
        filter_in_range_readings(dataset.lake, dataset.specs)
    )


def robust_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers relative to each series' daily median. No configured range is required."""
    return anomalies.robust_outliers(Dataset(spark, data_dir).lake)


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect runs in which a sensor repeatedly reported the same in-range value."""
    dataset = Dataset(spark, data_dir)
    return anomalies.stuck_sensor_runs(
        filter_in_range_readings(dataset.lake, dataset.specs)
    )


def cusum_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect small, sustained level shifts using cumulative sums (CUSUM)."""
    dataset = Dataset(spark, data_dir)
    return anomalies.cusum_level_shifts(
        filter_in_range_readings(dataset.lake, dataset.specs)
    )


def daily_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure day-over-day drift in each metric's fleet-wide distribution."""
    dataset = Dataset(spark, data_dir)
    return anomalies.daily_distribution_drift(
        good_readings(dataset.lake, dataset.specs)
    )


def peer_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each temperature and humidity sensor with its peers at the same site, per hour."""
    dataset = Dataset(spark, data_dir)
    return anomalies.peer_deviation(
        good_readings(dataset.lake, dataset.specs), dataset.roster
    )


def metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between each device's metrics."""
    dataset = Dataset(spark, data_dir)
    return correlation.metric_correlations(good_readings(dataset.lake, dataset.specs))


def correlated_device_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of devices at the same site with correlated temperatures."""
    dataset = Dataset(spark, data_dir)
    return correlation.find_correlated_device_groups(
        good_readings(dataset.lake, dataset.specs), dataset.roster
    )


def site_outage_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping reporting gaps from multiple devices at a site into outage incidents."""
    dataset = Dataset(spark, data_dir)
    return presence.site_outage_incidents(dataset.readings, dataset.roster)
