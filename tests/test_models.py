"""Tests that evaluate models on held-out data or against a NumPy reference implementation."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from gaugewell.models import multivariate, ranges
from gaugewell.models.fault_classifier import (
    FaultClassifier,
    build_fault_features,
    with_known_faults,
)
from gaugewell.models.forecast import build_minute_examples
from gaugewell.operators.validation import good_readings
from gaugewell.plans.learning import queries as learning
from gaugewell.sources.datasets import Dataset
from gaugewell.sources.storage import materialize
from tests.builders import SPECS, make_lake_df, make_reading
from tests.compare import assert_same_rows, run_sql, run_concurrently

SPLIT_TIME = datetime(2024, 3, 5)
FEATURE_COLUMNS = ["temperature", "humidity", "vibration", "battery"]
SERIES_KEY = ["device_id", "metric"]


@pytest.fixture(scope="module")
def fitted(spark, data_root, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("models")
    query_names = [
        "classify_faults",
        "forecast_next_minute",
        "learn_normal_ranges",
        "multivariate_anomaly_scores",
        "cluster_devices",
    ]

    def fit(name: str) -> pd.DataFrame:
        return getattr(learning, name)(
            spark, f"{data_root}/sf0.1", f"{output_dir}/{name}"
        ).toPandas()

    futures = run_concurrently(fit, query_names)
    return lambda name: (futures[name].result(), f"{output_dir}/{name}")


@pytest.fixture(scope="module")
def finite(data_root) -> pd.DataFrame:
    sql = """
        SELECT DISTINCT r.*, lo, hi FROM sensor_readings_raw r JOIN metric_specs USING (metric) WHERE isfinite(value)
    """
    readings = run_sql(f"{data_root}/sf0.1", sql).to_pandas()
    return readings.assign(
        good=readings.value.between(readings.lo, readings.hi),
        window_start=readings.event_time.dt.floor("min"),
    )


def test_classifier_predicts_held_out_faults(spark, fitted):
    predictions, output_dir = fitted("classify_faults")
    test_set = predictions[predictions.held_out & predictions.known_fault.notna()]
    is_correct = test_set.known_fault == test_set.predicted_fault
    recall = is_correct.groupby(test_set.known_fault).mean()
    assert (
        predictions.reading_id.is_unique and predictions.predicted_fault.notna().all()
    )
    assert is_correct.mean() >= 0.95 and recall.min() >= 0.8
    reported_scores = spark.read.parquet(f"{output_dir}/scores").collect()
    assert {row.verdict: row.recall for row in reported_scores} == pytest.approx(
        dict(recall)
    )


def test_held_out_labels_do_not_influence_predictions(spark, data_root, specs):
    dataset = Dataset(spark, f"{data_root}/sf0.01")
    features_df = materialize(build_fault_features(dataset.readings, specs))
    corrupted_label = when(col("reading_id").rlike("[0-3]$"), "invented").otherwise(
        col("fault")
    )
    label_sets = [
        dataset.labels,
        dataset.labels.withColumn("fault", corrupted_label).repartition(3),
    ]
    models = [
        FaultClassifier.fit(with_known_faults(features_df, labels_df))
        for labels_df in label_sets
    ]
    assert_same_rows(*(model.predict(features_df) for model in models))


def test_forecast_outperforms_persistence_baseline(fitted, finite):
    forecasts = fitted("forecast_next_minute")[0].merge(pd.DataFrame(SPECS))
    minute_avgs = (
        finite[finite.good]
        .groupby([*SERIES_KEY, "window_start"], as_index=False)
        .value.mean()
    )
    lagged_avgs = minute_avgs.assign(
        window_start=minute_avgs.window_start + pd.Timedelta(minutes=1)
    )
    expected = minute_avgs[minute_avgs.window_start >= SPLIT_TIME].merge(
        lagged_avgs, on=[*SERIES_KEY, "window_start"]
    )
    joined = expected.merge(forecasts, validate="1:1")
    assert len(joined) == len(expected) == len(forecasts)
    assert np.allclose(
        joined[["actual", "previous_avg"]], joined[["value_x", "value_y"]]
    )
    assert joined.forecast.between(joined.lo, joined.hi).all()
    errors = (
        joined[["forecast", "previous_avg"]]
        .sub(joined.actual, axis=0)
        .abs()
        .div(joined.hi - joined.lo, axis=0)
    )
    forecast_error, baseline_error = errors.mean()
    assert forecast_error <= 0.9 * baseline_error


def test_forecast_features_do_not_leak_target_minute(spark, specs):
    def collect_features(target_value: float) -> list:
        history_rows = [
            make_reading(-70, 18.0),
            make_reading(-50, 19.0),
            make_reading(-0.001, 21.0),
        ]
        lake_df = make_lake_df(spark, [*history_rows, make_reading(0, target_value)])
        return (
            build_minute_examples(good_readings(lake_df, specs))
            .orderBy("window_start")
            .select("features")
            .collect()
        )

    assert collect_features(16.0) == collect_features(29.0)


def test_learned_ranges_are_tight_and_exclude_spikes(fitted, finite):
    learned_ranges = fitted("learn_normal_ranges")[0].set_index(SERIES_KEY).sort_index()
    readings = finite.join(learned_ranges, on=SERIES_KEY, how="inner")
    readings["outside"] = ~readings.value.between(
        readings.learned_lo, readings.learned_hi
    )
    train_set = readings[readings.event_time < SPLIT_TIME]
    test_set = readings[readings.event_time >= SPLIT_TIME]
    train_counts = finite[finite.event_time < SPLIT_TIME].groupby(SERIES_KEY).size()
    assert dict(learned_ranges.history_count) == dict(train_counts[train_counts >= 20])
    assert train_set[train_set.good].outside.mean() <= 0.02
    assert train_set[train_set.value >= 3 * train_set.hi].outside.mean() >= 0.99
    series_bounds = readings.drop_duplicates(SERIES_KEY)
    assert (
        series_bounds.learned_hi - series_bounds.learned_lo
        < series_bounds.hi - series_bounds.lo
    ).mean() >= 0.7
    test_counts = (
        test_set.groupby(SERIES_KEY)
        .outside.agg(["size", "sum"])
        .reindex(learned_ranges.index, fill_value=0)
    )
    assert (
        learned_ranges[["later_count", "later_outside"]].values == test_counts.values
    ).all()


def test_range_is_learned_when_series_is_mostly_spikes(spark):
    healthy_rows = [
        make_reading(n, 20 + n % 5 / 2, device_id=f"d{n % 9}") for n in range(900)
    ]
    faulty_rows = [
        make_reading(n, 22.0 if n % 5 < 2 else 100.0 + n, device_id="failing")
        for n in range(100)
    ]
    learned_range = (
        ranges.learn_ranges(make_lake_df(spark, healthy_rows + faulty_rows))
        .where("device_id = 'failing'")
        .first()
    )
    assert learned_range.lo <= 22 <= learned_range.hi < 30


def test_scores_are_squared_mahalanobis_distances_from_training_data(fitted, finite):
    scores = (
        fitted("multivariate_anomaly_scores")[0]
        .set_index(["device_id", "window_start"])
        .sort_index()
    )
    vectors = (
        finite[finite.good]
        .pivot_table("value", ["device_id", "window_start"], "metric")
        .dropna()
        .sort_index()
    )
    is_train = vectors.index.get_level_values("window_start") < SPLIT_TIME
    centred = (vectors[~is_train] - vectors[is_train].mean()).values
    expected = (centred @ np.linalg.inv(vectors[is_train].cov()) * centred).sum(axis=1)
    assert list(scores.index) == list(vectors[~is_train].index)
    assert (
        np.allclose(scores.score, expected, rtol=1e-9)
        and (scores.anomalous == (expected > 18.47)).all()
    )


@pytest.mark.parametrize(
    ("count", "battery"),
    [(4, "sin(5 * id)"), (50, "80.1d"), (50, "2 * sin(id) - cos(id)")],
)
def test_scores_are_null_for_too_few_or_degenerate_vectors(spark, count, battery):
    vectors_df = (
        spark.range(count)
        .selectExpr("sin(id)", "cos(id)", "sin(3 * id)", battery)
        .toDF(*FEATURE_COLUMNS)
    )
    scored_df = multivariate.score_vectors(
        vectors_df, multivariate.fit_fleet_model(vectors_df)
    )
    assert {(row.score, row.anomalous) for row in scored_df.collect()} == {(None, None)}


def compute_converged_cost(points: np.ndarray, seed: int) -> float:
    centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
    for _ in range(100):
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        centroids = np.array(
            [
                points[squared_distances.argmin(axis=1) == cluster].mean(axis=0)
                for cluster in range(4)
            ]
        )
    return squared_distances.min(axis=1).sum()


def test_clustering_cost_is_close_to_best_of_ten_kmeans_runs(fitted, finite):
    devices = fitted("cluster_devices")[0].set_index("device_id").sort_index()
    valid = finite[finite.good]
    scaled = valid.assign(
        share=(valid.value - valid.lo) / (valid.hi - valid.lo),
        metric=valid.metric.str.lower(),
    )
    points = (
        scaled.pivot_table("share", "device_id", "metric")[FEATURE_COLUMNS]
        .dropna()
        .sort_index()
        .values
    )
    distances = np.linalg.norm(
        points[:, None] - devices.groupby("cluster_id")[FEATURE_COLUMNS].mean().values,
        axis=2,
    )
    assert np.allclose(devices[FEATURE_COLUMNS], points)
    assert np.allclose(
        devices.distance, distances[np.arange(len(points)), devices.cluster_id]
    )
    assert (distances.argmin(axis=1) == devices.cluster_id).mean() >= 0.98
    assert (devices.distance**2).sum() <= 1.15 * min(
        compute_converged_cost(points, seed) for seed in range(10)
    )
