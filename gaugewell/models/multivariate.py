"""Multivariate anomaly scoring of device metrics, using Mahalanobis distance from the fleet distribution."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, covar_samp, lit

from gaugewell.schemas import METRICS
from gaugewell.sources.storage import create_small_df

FLEET_MODEL = "vectors bigint, mean array<double>, covariance array<array<double>>"
# The 99.9th percentile of the chi-squared distribution with four degrees of freedom.
ANOMALY_THRESHOLD = 18.47

_METRIC_COLUMNS = [metric.lower() for metric in METRICS]
_SINGULARITY_THRESHOLD = 1e-12


def fit_fleet_model(vectors: DataFrame) -> DataFrame:
    """Compute the mean and sample covariance of complete ``pivot_metrics_by_window`` rows.

    Uses a single aggregation and returns one row.
    """
    num_metrics = len(_METRIC_COLUMNS)
    pairs = combinations_with_replacement(_METRIC_COLUMNS, 2)
    count, mean, upper_triangle = vectors.agg(
        F.count("*"),
        array(*map(avg, _METRIC_COLUMNS)),
        array(*(covar_samp(*pair) for pair in pairs)),
    ).collect()[0]
    model = {"vectors": count}
    if count > num_metrics:
        covariance = np.zeros((num_metrics, num_metrics))
        covariance[np.triu_indices(num_metrics)] = upper_triangle
        model |= {
            "mean": mean,
            "covariance": (covariance + np.triu(covariance, 1).T).tolist(),
        }
    return create_small_df(vectors.sparkSession, [model], FLEET_MODEL)


def score_vectors(
    vectors: DataFrame, model: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Add ``score`` (squared Mahalanobis distance) and ``anomalous``. Both are null if the covariance is singular."""
    fitted = model.first()
    score = lit(None).cast("double")
    if fitted.covariance is not None:
        eigenvalues, eigenvectors = np.linalg.eigh(np.array(fitted.covariance))
        if eigenvalues[0] > _SINGULARITY_THRESHOLD * eigenvalues[-1]:
            centred = [
                col(name) - mean for name, mean in zip(_METRIC_COLUMNS, fitted.mean)
            ]
            whitening = (eigenvectors / np.sqrt(eigenvalues)).T.tolist()
            score = sum(
                sum(weight * column for weight, column in zip(row, centred)) ** 2
                for row in whitening
            )
    return vectors.withColumn("score", score).withColumn(
        "anomalous", col("score") > threshold
    )
