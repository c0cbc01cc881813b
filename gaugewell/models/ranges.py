"""Learn a tight normal range for each series from historical data that still contains spikes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    array_min,
    col,
    count,
    greatest,
    least,
    percentile_approx,
)

from gaugewell.operators.joins import lookup_join, salted_join
from gaugewell.operators.quality import Thresholds, check_bounds
from gaugewell.schemas import SERIES_KEY

# Every half percentile from the 1st to the 99th.
_QUANTILES = [step / 200 for step in range(2, 199)]
_ACCURACY = 2000


def learn_ranges(
    history: DataFrame,
    min_values: int = 20,
    iqr_factor: float = 3.0,
    margin: float = 0.1,
) -> DataFrame:
    """Compute ``lo``, ``hi`` and ``history_count`` for each series with at least ``min_values`` finite values.

    A series' bounds are its outermost percentiles within ``iqr_factor`` fleet-wide interquartile ranges (IQRs) of
    its centre, widened by ``margin``. The centre is the fleet median clipped to the series' first and third quartiles.
    The fleet-wide IQR is used because a faulty sensor's own spread is inflated by the spikes to be excluded.
    Percentiles come from quantile sketches, so a high-volume series costs no more than any other.
    """
    lower, median, upper = (
        percentile_approx("value", [0.25, 0.5, 0.75], _ACCURACY)[index]
        for index in range(3)
    )
    fleet_stats = history.groupBy("metric").agg(
        median.alias("typical"), (iqr_factor * (upper - lower)).alias("reach")
    )
    series_stats = history.groupBy(*SERIES_KEY).agg(
        count("*").alias("history_count"),
        percentile_approx("value", _QUANTILES, _ACCURACY).alias("points"),
    )
    first_quartile, third_quartile = (
        col("points")[_QUANTILES.index(quantile)] for quantile in (0.25, 0.75)
    )
    centre = greatest(first_quartile, least(third_quartile, "typical"))
    inliers = array_append(
        F.filter("points", lambda point: F.abs(point - centre) <= col("reach")), centre
    )
    min_inlier = array_min("points")
    max_inlier = array_max("points")
    padding = margin * (max_inlier - min_inlier)
    return (
        salted_join(
            series_stats.filter(col("history_count") >= min_values),
            fleet_stats,
            ["metric"],
        )
        .withColumn("points", inliers)
        .select(
            *SERIES_KEY,
            "history_count",
            (min_inlier - padding).alias("lo"),
            (max_inlier + padding).alias("hi")
        )
    )


def check_learned_ranges(
    df: DataFrame, ranges: DataFrame, max_rate: float = Thresholds.violation_rate
) -> DataFrame:
    """Run the range check against each series' stored bounds, skipping series that have none."""
    with_bounds = lookup_join(
        df.select(*SERIES_KEY, "value"),
        ranges.select(*SERIES_KEY, "lo", "hi"),
        SERIES_KEY,
    )
    return check_bounds(with_bounds, SERIES_KEY, max_rate)
