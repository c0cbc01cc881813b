"""Producer diagnostics from the message log: message keys, firmware rollout and dead-letter causes.

``decoded_df`` is the output of ``decode_messages``; ``validated_df`` also has ``with_rejection_reason`` applied.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    when,
)

from gaugewell.functions.clock import day_of
from gaugewell.operators.messages import is_decoded
from gaugewell.operators.validation import MALFORMED


def check_message_keys(decoded_df: DataFrame) -> DataFrame:
    """Check that each device's messages are keyed by its id and stay in one partition, which preserves ordering.

    If a device has correct keys but spans multiple partitions, either several physical devices share its id
    or the topic was repartitioned.
    """
    key = col("msg_key")
    return (
        decoded_df.filter(is_decoded())
        .groupBy("device_id")
        .agg(
            count("*").alias("message_count"),
            count_if(key.isNull()).alias("missing_keys"),
            count_if(key != col("device_id").cast("binary")).alias("wrong_keys"),
            count_distinct("partition_id").alias("partition_count"),
        )
        .withColumn(
            "passed",
            (col("missing_keys") + col("wrong_keys") == 0)
            & (col("partition_count") == 1),
        )
    )


def firmware_rollout(validated_df: DataFrame) -> DataFrame:
    """Return device and message counts, null rate and reject rate per arrival day, writer schema and firmware."""
    return (
        validated_df.filter(is_decoded())
        .groupBy(day_of("arrival_time").alias("day"), "schema_id", "firmware")
        .agg(
            count_distinct("device_id").alias("device_count"),
            count("*").alias("message_count"),
            (count_if(col("value").isNull()) / count("*")).alias("null_rate"),
            (count("reason") / count("*")).alias("reject_rate"),
        )
    )


def dead_letter_causes(validated_df: DataFrame) -> DataFrame:
    """Aggregate rejected messages by reason and ``cause`` (the decoding status if malformed, otherwise the metric)."""
    cause = when(col("reason") == MALFORMED, col("status")).otherwise(col("metric"))
    return (
        validated_df.filter(col("reason").isNotNull())
        .groupBy("reason", cause.alias("cause"))
        .agg(
            count("*").alias("message_count"),
            count_distinct("msg_key").alias("key_count"),
            coalesce(F.sum(length("payload")), lit(0)).alias("payload_bytes"),
            F.min("arrival_time").alias("first_arrival"),
            F.max("arrival_time").alias("last_arrival"),
        )
    )
