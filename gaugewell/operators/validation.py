"""Validate readings against their metric specs. All functions support both batch and streaming DataFrames."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, coalesce, col, lit, translate, when

from gaugewell.functions.values import is_finite
from gaugewell.operators.copies import distinct_readings
from gaugewell.operators.joins import lookup_join
from gaugewell.schemas import MEASUREMENT_COLUMNS

MALFORMED = "malformed"
UNKNOWN_METRIC = "unknown_metric"
OUT_OF_RANGE = "out_of_range"
RECOVERED = "recovered"


def with_metric_specs(readings: DataFrame, specs: DataFrame) -> DataFrame:
    """Add ``expected_unit``, ``lo``, ``hi`` and ``in_range``, which is null for an unknown metric or null value."""
    spec_lookup = specs.select("metric", col("unit").alias("expected_unit"), "lo", "hi")
    joined = lookup_join(readings, spec_lookup, ["metric"], "left")
    return joined.withColumn("in_range", col("value").between(col("lo"), col("hi")))


def has_known_metric() -> Column:
    """Return a predicate for rows whose metric has a spec. Apply ``with_metric_specs`` first."""
    return col("expected_unit").isNotNull()


def with_rejection_reason(readings: DataFrame, specs: DataFrame) -> DataFrame:
    """Add ``reason``, the rejection reason, which is null for accepted rows. Null values are accepted.

    Rows from ``decode_messages`` with a ``decode_error`` are rejected as malformed.
    """
    has_decode_error = (
        col("decode_error").isNotNull()
        if "decode_error" in readings.columns
        else lit(False)
    )
    reason = (
        when(has_decode_error, MALFORMED)
        .when(~has_known_metric(), UNKNOWN_METRIC)
        .when(~col("in_range"), OUT_OF_RANGE)
    )
    return with_metric_specs(readings, specs).select(
        *readings.columns, reason.alias("reason")
    )


def split_accepted_rejected(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``with_rejection_reason`` into ``(accepted, rejected)``. Every row is in exactly one."""
    return validated.filter(col("reason").isNull()).drop("reason"), validated.filter(
        col("reason").isNotNull()
    )


def filter_accepted_readings(readings: DataFrame, specs: DataFrame) -> DataFrame:
    """Return rows with a known metric and a null or in-range value."""
    is_accepted = has_known_metric() & (col("value").isNull() | col("in_range"))
    return (
        with_metric_specs(readings, specs).filter(is_accepted).select(readings.columns)
    )


def filter_in_range_readings(readings: DataFrame, specs: DataFrame) -> DataFrame:
    """Return rows with an in-range value, adding the metric's ``lo`` and ``hi`` bounds."""
    return (
        with_metric_specs(readings, specs)
        .filter("in_range")
        .select(*readings.columns, "lo", "hi")
    )


def good_readings(
    lake_rows: DataFrame, specs: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return deduplicated, in-range lake readings for aggregation, including ``lo``, ``hi`` and ``extra_cols``."""
    return distinct_readings(
        filter_in_range_readings(
            lake_rows.select(*MEASUREMENT_COLUMNS, *extra_cols), specs
        )
    )


def repair_readings(readings: DataFrame) -> DataFrame:
    """Fix two common producer errors: normalize metric name case and padding, and convert Fahrenheit to Celsius."""
    normalized_metric = translate(
        btrim("metric", lit(" \t")), ascii_lowercase, ascii_uppercase
    )
    is_fahrenheit = (col("metric") == "TEMPERATURE") & (col("unit") == "fahrenheit")
    celsius_value = F.round((col("value") - 32) * 5 / 9, 2)
    return readings.withColumn("metric", normalized_metric).withColumns(
        {
            "value": when(is_fahrenheit & is_finite("value"), celsius_value).otherwise(
                col("value")
            ),
            "unit": when(is_fahrenheit, "celsius").otherwise(col("unit")),
        }
    )


def retry_rejected(rejected: DataFrame, specs: DataFrame) -> DataFrame:
    """Repair and revalidate rejected rows. ``reason`` keeps its original value; ``outcome`` holds the new result."""
    revalidated = with_rejection_reason(
        repair_readings(rejected).withColumnRenamed("reason", "_first_reason"), specs
    )
    result_cols = {
        "reason": col("_first_reason"),
        "outcome": coalesce("reason", lit(RECOVERED)),
    }
    return revalidated.withColumns(result_cols).drop("_first_reason")
