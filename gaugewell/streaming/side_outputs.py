"""Side outputs of an ingestion stream: the dead-letter queue and the consumer offset log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit, struct, to_json

from gaugewell.functions.clock import from_instant
from gaugewell.operators.offsets import get_partition_bounds
from gaugewell.operators.validation import split_accepted_rejected
from gaugewell.schemas import (
    DEAD_LETTER,
    DELIVERY_ORDER,
    LAKE_WRITER_GROUP,
    OFFSET_COMMIT,
    TOPIC_PARTITION,
)
from gaugewell.sources.batch_folder import BatchId
from gaugewell.sources.table import ensure_table, rebalance_for_write
from gaugewell.sources.topics import Topic, write_messages


class DeadLetterQueue:
    """Stores rejected messages as JSON Lines at ``path``, with their original payloads encoded in Base64.

    Each message is stored exactly once. If a ``topic`` is given, it is also published there at least once.
    """

    def __init__(self, spark: SparkSession, path: str, topic: Topic | None = None):
        self.table = ensure_table(spark, path, DEAD_LETTER, file_format="json")
        self._topic = topic

    def append(self, validated_df: DataFrame, batch_id: BatchId) -> None:
        """Append the rejected rows from the output of ``with_rejection_reason``."""
        _, rejected_df = split_accepted_rejected(validated_df)
        columns = self.table.schema.names
        if self._topic:
            key = col("device_id").cast("binary")
            payload = to_json(struct(*columns)).cast("binary")
            messages = rejected_df.select(
                key.alias("msg_key"), payload.alias("payload"), *DELIVERY_ORDER
            )
            write_messages(messages, self._topic, batch_id)
        self.table.append(rebalance_for_write(rejected_df.select(columns)), batch_id)


class OffsetLog:
    """Records a stream's offsets after each batch as commits for a consumer ``group``.

    Spark keeps its offsets in the checkpoint and never commits them to Kafka, so this is needed to measure lag.
    """

    def __init__(self, spark: SparkSession, path: str, group: str = LAKE_WRITER_GROUP):
        self.table = ensure_table(spark, path, OFFSET_COMMIT)
        self._group = group

    def append(self, messages: DataFrame, batch_id: BatchId) -> None:
        """Commit the next offset to read for each topic partition in ``messages``."""
        commits_df = get_partition_bounds(messages).select(
            lit(self._group).alias("consumer_group"),
            *TOPIC_PARTITION,
            col("end_offset").alias("committed_offset"),
            from_instant(current_timestamp()).alias("commit_time"),
        )
        self.table.append(commits_df, batch_id)
