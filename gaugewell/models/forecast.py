"""Forecast each series' mean for the next minute.

One linear model per metric predicts the change from the previous minute's mean, using that minute's recency-weighted
means and the mean of the minute before it. The model has no device-specific parameters, so it also works for new
devices.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    coalesce,
    col,
    count,
    greatest,
    lag,
    least,
    lit,
    second,
    transform,
    try_divide,
    when,
)

from gaugewell.functions.clock import DAY, MINUTE, to_micros, window_start
from gaugewell.operators.joins import lookup_join
from gaugewell.operators.ordering import (
    IS_SLICE_OWNER,
    TIME,
    Order,
    with_overlap,
    with_time,
)
from gaugewell.schemas import SERIES_KEY
from gaugewell.sources.storage import create_small_df

FORECAST_MODEL = "metric string, weights array<double>"

# Weight doubling times for the exponentially weighted means within a minute, which favour later readings.
_DOUBLING_SECONDS = (0.5, 4, 12)
_FEATURES = range(len(_DOUBLING_SECONDS) + 1)
_RIDGE_PENALTY = 1e-3
# Errors below this fraction of the range all get the same sample weight during fitting.
_NEGLIGIBLE_ERROR = 0.002


def build_minute_examples(readings: DataFrame) -> DataFrame:
    """Build one example per series and minute of valid readings, provided the previous minute also has data.

    ``features`` are computed from earlier minutes only.
    """

    def exp_weighted_mean(doubling_seconds: float) -> Column:
        weight = F.pow(2.0, second("event_time") / doubling_seconds)
        return F.sum(col("value") * weight) / F.sum(weight)

    minutes = readings.groupBy(
        *SERIES_KEY,
        "lo",
        "hi",
        window_start("event_time", MINUTE).alias("window_start")
    ).agg(
        avg("value").alias("actual"),
        array(*map(exp_weighted_mean, _DOUBLING_SECONDS)).alias("late_means"),
    )
    order = Order(SERIES_KEY, slice_width=to_micros(DAY))

    def lagged(name: str, lag_minutes: int) -> Column:
        is_contiguous = col(TIME) - lag(TIME, lag_minutes).over(
            order.in_slice()
        ) == lag_minutes * to_micros(MINUTE)
        return when(is_contiguous, lag(name, lag_minutes).over(order.in_slice()))

    levels = array_append(
        lagged("late_means", 1), coalesce(lagged("actual", 2), lagged("actual", 1))
    )
    features = transform("levels", lambda level: level - col("previous_avg"))
    return (
        with_overlap(
            with_time(minutes, "window_start"), order, behind=2 * to_micros(MINUTE)
        )
        .withColumns({"previous_avg": lagged("actual", 1), "levels": levels})
        .filter(col(IS_SLICE_OWNER) & col("previous_avg").isNotNull())
        .select(
            *SERIES_KEY,
            "window_start",
            "lo",
            "hi",
            "previous_avg",
            "actual",
            features.alias("features")
        )
    )


def _forecast_expr() -> Column:
    """Compute the forecast from the metric's joined ``weights``, falling back to the previous mean if they are null."""
    change = sum(col("features")[index] * col("weights")[index] for index in _FEATURES)
    return least("hi", greatest("lo", col("previous_avg") + coalesce(change, lit(0.0))))


def with_forecast(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``forecast`` from a stored model, clipped to the metric's range."""
    return lookup_join(examples, model, ["metric"], "left").select(
        *examples.columns, _forecast_expr().alias("forecast")
    )


def _normalised_error(estimate: Column) -> Column:
    return try_divide(F.abs(estimate - col("actual")), col("hi") - col("lo"))


def _solve_normal_equations(sums: list[float]) -> list[float]:
    """Solve one metric's ridge normal equations, given as a row-major augmented matrix (right-hand side last)."""
    augmented = np.reshape(sums, (len(_FEATURES), -1))
    return np.linalg.solve(
        augmented[:, :-1] + _RIDGE_PENALTY * np.eye(len(_FEATURES)), augmented[:, -1]
    ).tolist()


def fit_forecast(examples: DataFrame, num_iterations: int = 4) -> DataFrame:
    """Fit weights that minimise absolute error, using iteratively reweighted least squares (IRLS).

    Each iteration aggregates all examples into one small linear system for each metric that has a spec.
    """
    spark = examples.sparkSession
    features = col("features")
    error = greatest(_normalised_error(_forecast_expr()), lit(_NEGLIGIBLE_ERROR))
    sample_weight = 1 / (error * (col("hi") - col("lo")) ** 2)
    terms = [
        *(features[index] for index in _FEATURES),
        col("actual") - col("previous_avg"),
    ]
    sums = array(
        *(
            F.sum(col("importance") * features[index] * term)
            for index in _FEATURES
            for term in terms
        )
    )
    examples = examples.filter(col("hi") > col("lo"))
    model = create_small_df(spark, [], FORECAST_MODEL)
    for _ in range(num_iterations):
        weighted = examples.join(model, "metric", "left").withColumn(
            "importance", sample_weight
        )
        metric_sums = weighted.groupBy("metric").agg(sums.alias("sums")).collect()
        fitted = [
            {"metric": row.metric, "weights": _solve_normal_equations(row.sums)}
            for row in metric_sums
        ]
        model = create_small_df(spark, fitted, FORECAST_MODEL)
    return model


def backtest_errors(forecasts: DataFrame) -> DataFrame:
    """Compute each metric's range-normalised mean absolute error for the forecast and a previous-minute baseline."""
    return forecasts.groupBy("metric").agg(
        count("*").alias("minutes"),
        avg(_normalised_error(col("forecast"))).alias("forecast_error"),
        avg(_normalised_error(col("previous_avg"))).alias("repeat_error"),
    )
