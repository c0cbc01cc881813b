"""Estimate a device's humidity from its temperature, as a cross-check or fallback for the humidity sensor."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, regr_intercept, regr_slope

from gaugewell.functions.values import MIN_SPAN, span
from gaugewell.operators.joins import lookup_join


def fit_humidity_lines(windows: DataFrame, min_windows: int = 10) -> DataFrame:
    """Fit a least-squares regression per device on the ``pivot_metrics_by_window`` rows that have both metrics.

    All devices are fitted in a single aggregation. Devices with too few windows or a constant temperature are skipped.
    """
    return (
        windows.dropna(subset=["temperature", "humidity"])
        .groupBy("device_id")
        .agg(
            regr_intercept("humidity", "temperature").alias("intercept"),
            regr_slope("humidity", "temperature").alias("slope"),
            count("*").alias("training_windows"),
            span("temperature").alias("temperature_span"),
        )
        .filter(
            (col("training_windows") >= min_windows)
            & (col("temperature_span") >= MIN_SPAN)
        )
    )


def estimate_humidity(windows: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Estimate humidity from stored coefficients for each window with a temperature, keeping any measured humidity."""
    estimate = col("intercept") + col("slope") * col("temperature")
    return lookup_join(
        windows.dropna(subset="temperature"), coefficients, ["device_id"]
    ).select(
        "device_id",
        "window_start",
        "temperature",
        "humidity",
        estimate.alias("estimated_humidity"),
        "training_windows",
    )
