"""Grouping the fleet into operating profiles with k-means."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit, sqrt

from gaugewell.functions.values import min_max_scaled_value
from gaugewell.operators.aggregates import metric_means
from gaugewell.operators.joins import lookup_join
from gaugewell.schemas import METRICS

_METRIC_COLUMNS = [metric.lower() for metric in METRICS]


def build_device_profiles(readings: DataFrame) -> DataFrame:
    """For each device with good readings of all metrics, its mean of each as a share of the metric's range."""
    return (
        readings.groupBy("device_id")
        .agg(*metric_means(value=min_max_scaled_value()))
        .dropna()
    )


def assign_clusters(
    profiles: DataFrame, clusters: int = 4, restarts: int = 4
) -> DataFrame:
    """Add ``cluster_id`` from the best of several k-means runs, which share the cluster side by side."""
    if profiles.isEmpty():
        return profiles.withColumn("cluster_id", lit(0))
    vectors = profiles.withColumn("features", array_to_vector(array(*_METRIC_COLUMNS)))

    @inheritable_thread_target(profiles.sparkSession)
    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=clusters, seed=seed, maxIter=100, tol=1e-3, predictionCol="cluster_id"
        ).fit(vectors)

    with ThreadPoolExecutor(restarts) as runs:
        best = min(
            runs.map(fit, range(restarts)), key=lambda model: model.summary.trainingCost
        )
    return best.transform(vectors).drop("features")


def compute_cluster_centres(assigned: DataFrame) -> DataFrame:
    """Each cluster's size and the mean profile of its devices."""
    means = (avg(name).alias(f"centre_{name}") for name in _METRIC_COLUMNS)
    return assigned.groupBy("cluster_id").agg(count("*").alias("devices"), *means)


def with_centre_distance(assigned: DataFrame, centres: DataFrame) -> DataFrame:
    """Add each device's Euclidean ``distance`` to the stored centre of its cluster."""
    distance = sqrt(
        sum((col(name) - col(f"centre_{name}")) ** 2 for name in _METRIC_COLUMNS)
    )
    return lookup_join(assigned, centres, ["cluster_id"]).select(
        *assigned.columns, distance.alias("distance")
    )
