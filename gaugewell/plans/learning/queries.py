"""Train, save and apply models. Models built from the lake are trained on data before the ``split`` timestamp."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from gaugewell.functions.clock import time_literal
from gaugewell.functions.values import is_finite
from gaugewell.models import (
    fault_classifier,
    forecast,
    multivariate,
    profiles,
    ranges,
    rule_baseline,
    virtual_sensor,
)
from gaugewell.models.fault_classifier import FaultClassifier
from gaugewell.operators.aggregates import pivot_metrics_by_window
from gaugewell.operators.copies import deduplicate
from gaugewell.operators.correlation import WINDOW
from gaugewell.operators.validation import (
    good_readings,
    has_known_metric,
    with_metric_specs,
)
from gaugewell.plans.workspace import resolve_output_folder
from gaugewell.schemas import SERIES_KEY
from gaugewell.sources.datasets import Dataset
from gaugewell.sources.storage import materialize
from gaugewell.sources.table import save_table

TRAINING_END = datetime(2024, 3, 5)


def _is_before(time_col: str, split: datetime) -> Column:
    return col(time_col) < time_literal(split)


def classify_faults(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each reading's fault type and write holdout precision and recall to a ``scores`` table."""
    dataset = Dataset(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    features = fault_classifier.build_fault_features(dataset.readings, dataset.specs)
    examples = materialize(fault_classifier.with_known_faults(features, dataset.labels))
    FaultClassifier.fit(examples).save(spark, f"{output_dir}/model")
    predictions = FaultClassifier.load(spark, f"{output_dir}/model").predict(examples)
    save_table(fault_classifier.evaluate_holdout(predictions), f"{output_dir}/scores")
    return predictions


def score_validation_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a confusion matrix for the static null, range and lateness rules against the fault labels."""
    dataset = Dataset(spark, data_dir)
    return rule_baseline.compute_rule_confusion_matrix(
        dataset.readings, dataset.labels, dataset.specs
    )


def forecast_next_minute(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    split: datetime = TRAINING_END,
) -> DataFrame:
    """Backtest the next-minute forecast on the test period and write per-metric errors to an ``errors`` table."""
    dataset = Dataset(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    examples = materialize(
        forecast.build_minute_examples(good_readings(dataset.lake, dataset.specs))
    )
    model = save_table(
        forecast.fit_forecast(examples.filter(_is_before("window_start", split))),
        f"{output_dir}/model",
    )
    backtest = forecast.with_forecast(
        examples.filter(~_is_before("window_start", split)), model
    )
    save_table(forecast.backtest_errors(backtest), f"{output_dir}/errors")
    return backtest.select(
        *SERIES_KEY, "window_start", "previous_avg", "actual", "forecast"
    )


def learn_normal_ranges(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    split: datetime = TRAINING_END,
) -> DataFrame:
    """Learn each series' normal range and count the test-period values outside it."""
    dataset = Dataset(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    finite_readings = with_metric_specs(
        dataset.lake.filter(is_finite("value")), dataset.specs
    ).filter(has_known_metric())
    train_df, test_df = (
        deduplicate(
            finite_readings.filter(predicate).select("reading_id", *SERIES_KEY, "value")
        )
        for predicate in (
            _is_before("event_time", split),
            ~_is_before("event_time", split),
        )
    )
    learned_ranges = save_table(ranges.learn_ranges(train_df), f"{output_dir}/ranges")
    return learned_ranges.join(
        ranges.check_learned_ranges(test_df, learned_ranges), list(SERIES_KEY), "left"
    ).select(
        *SERIES_KEY,
        "history_count",
        col("lo").alias("learned_lo"),
        col("hi").alias("learned_hi"),
        coalesce("value_count", lit(0)).alias("later_count"),
        coalesce(col("below_count") + col("above_count"), lit(0)).alias(
            "later_outside"
        ),
    )


def _split_good_readings(data: Dataset, split: datetime) -> tuple[DataFrame, DataFrame]:
    """Split valid readings into train (before ``split``) and test sets. Each scans only its own part of the lake."""
    is_train = _is_before("event_time", split)
    return good_readings(data.lake.filter(is_train), data.specs), good_readings(
        data.lake.filter(~is_train), data.specs
    )


def multivariate_anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    split: datetime = TRAINING_END,
) -> DataFrame:
    """Compute an anomaly score for each test-period device-minute using a fleet-wide model of the four metrics."""
    train_df, test_df = (
        pivot_metrics_by_window(df).dropna()
        for df in _split_good_readings(Dataset(spark, data_dir), split)
    )
    model = save_table(
        multivariate.fit_fleet_model(train_df),
        f"{resolve_output_folder(spark, output)}/model",
    )
    return multivariate.score_vectors(test_df, model).select(
        "device_id", "window_start", "score", "anomalous"
    )


def virtual_humidity_sensor(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    split: datetime = TRAINING_END,
) -> DataFrame:
    """Estimate each device's test-period humidity from its temperature, in 10-second windows."""
    split_dfs = _split_good_readings(Dataset(spark, data_dir), split)
    train_df, test_df = (
        pivot_metrics_by_window(df, WINDOW, ["TEMPERATURE", "HUMIDITY"])
        for df in split_dfs
    )
    linear_models = save_table(
        virtual_sensor.fit_humidity_lines(train_df),
        f"{resolve_output_folder(spark, output)}/lines",
    )
    return virtual_sensor.estimate_humidity(test_df, linear_models)


def cluster_devices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each device's typical metric values, its cluster (one of four) and its distance to the cluster centre."""
    dataset = Dataset(spark, data_dir)
    assignments = profiles.assign_clusters(
        materialize(
            profiles.build_device_profiles(good_readings(dataset.lake, dataset.specs))
        )
    )
    centres = save_table(
        profiles.compute_cluster_centres(assignments),
        f"{resolve_output_folder(spark, output)}/centres",
    )
    return profiles.with_centre_distance(assignments, centres)
