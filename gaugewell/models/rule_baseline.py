"""Evaluate rule-based fault classification as a baseline for the trained classifier."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from gaugewell.models.fault_classifier import NORMAL, resolve_fault_labels
from gaugewell.operators.faults import LATE_EVENT, NULL_VALUE, SPIKE
from gaugewell.operators.readings import arrival_delay, get_first_deliveries
from gaugewell.operators.validation import with_metric_specs
from gaugewell.schemas import ALLOWED_DISORDER, DELIVERY_ORDER


def compute_rule_confusion_matrix(
    readings: DataFrame,
    labels: DataFrame,
    specs: DataFrame,
    late_after: timedelta = ALLOWED_DISORDER,
) -> DataFrame:
    """Count labelled readings by ``known_fault`` and the class predicted by the null, range and lateness rules.

    Only each reading's first delivery is counted. ``share`` is normalised per known fault, so on the diagonal of
    the confusion matrix it is the rules' recall.
    """
    prediction = (
        when(col("value").isNull(), NULL_VALUE)
        .when(~col("in_range"), SPIKE)
        .when(arrival_delay() > lit(late_after), LATE_EVENT)
        .otherwise(NORMAL)
    )
    scored = with_metric_specs(readings, specs).select(
        "reading_id", *DELIVERY_ORDER, prediction.alias("rule_verdict")
    )
    return (
        get_first_deliveries(scored)
        .join(resolve_fault_labels(labels), "reading_id")
        .groupBy("known_fault", "rule_verdict")
        .agg(count("*").alias("reading_count"))
        .withColumn(
            "share",
            col("reading_count")
            / F.sum("reading_count").over(Window.partitionBy("known_fault")),
        )
    )
