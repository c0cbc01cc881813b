"""Topics of keyed messages, backed by Kafka or by a folder of Parquet files.

Both backends read and write the ``schemas.MESSAGE`` schema, so jobs can use them interchangeably.

A stream reads its entire backlog in one batch unless ``in_portions`` enables rate limiting. Rate-limited batches bound
the work lost on failure, but may not be in arrival-time order. Batch size limits are therefore opt-in; jobs that use
a watermark or a clock get their bounded batches from ``streaming.arrivals`` instead.
"""

import json
import re
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    greatest,
    isnull,
    lit,
    pmod,
    raise_error,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from gaugewell.functions.clock import from_instant
from gaugewell.operators.numbering import with_row_numbers
from gaugewell.operators.offsets import get_partition_bounds
from gaugewell.schemas import DELIVERY_ORDER, MESSAGE, READINGS_TOPIC
from gaugewell.sources.batch_folder import BatchFolder, BatchId
from gaugewell.sources.storage import Storage, create_small_df

_PORTION_BYTES_PER_CORE = 256 * 1024 * 1024
_BATCH_MESSAGES_PER_CORE = 4_000_000
_OFFSET_BOUNDS_SCHEMA = (
    "topic string, partition_id bigint, first_offset bigint, end_offset bigint"
)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str,
    in_portions: bool = False,
    files_per_batch: int | None = None,
    bytes_per_core: int = _PORTION_BYTES_PER_CORE,
) -> DataFrame:
    """Stream a single Parquet file or a folder of incoming files, oldest first."""
    reader = spark.readStream.schema(schema)
    if in_portions and files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    elif in_portions:
        reader = reader.option(
            "maxBytesPerTrigger", bytes_per_core * spark.sparkContext.defaultParallelism
        )
    # The file source rejects a single-file path but accepts a glob that matches only that file.
    return reader.parquet(re.sub(r"\.parquet$", "{.parquet}", path))


class FolderPublisher(BatchFolder):
    """Appends messages to a ``FolderTopic``, once per batch ID. Concurrent publishers are not supported."""

    def __init__(self, spark: SparkSession, topic: "FolderTopic"):
        super().__init__(spark, topic.path)
        self.storage.make_folder(self.path)
        self.folders = [self]
        self._topic = topic

    def _with_positions(self, messages: DataFrame, count: int) -> DataFrame:
        """Hash-partition messages by key and assign offsets in arrival order from each partition's end offset."""
        end_offsets_df = (
            self._topic.read_retained(self.spark)
            .groupBy("partition_id")
            .agg(F.max("msg_offset") + 1)
        )
        end_offsets = (
            dict(end_offsets_df.collect())
            if self.storage.visible_names(self.path)
            else {}
        )
        partitioned = messages.withColumn(
            "partition_id", pmod(xxhash64("msg_key"), lit(self._topic.partitions))
        )
        order_cols = ["arrival_time", "payload", "msg_key"]
        numbered = with_row_numbers(
            partitioned, ["partition_id"], order_cols, "msg_offset", count
        )
        base_offsets = array(
            *(
                lit(end_offsets.get(partition, 0))
                for partition in range(self._topic.partitions)
            )
        )
        return numbered.withColumn(
            "msg_offset", col("msg_offset") + base_offsets[col("partition_id")]
        )

    def publish(
        self, messages: DataFrame, stamp: BatchId | None = None, count: int = 0
    ) -> None:
        """Append messages, assigning ``arrival_time``, partition and offset unless they are already provided."""
        if self.has(stamp):
            return
        if "arrival_time" not in messages.columns:
            messages = messages.withColumn(
                "arrival_time", from_instant(current_timestamp())
            )
        if "msg_offset" not in messages.columns:
            messages = self._with_positions(messages, count)
        self.add(
            messages.withColumn("topic", lit(self._topic.name)).to(
                StructType.fromDDL(MESSAGE)
            ),
            stamp,
        )


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet message log, possibly shared with other topics. ``bytes_per_core`` sizes rate-limited batches."""

    path: str
    name: str = READINGS_TOPIC
    files_per_batch: int | None = None
    partitions: int = 16
    bytes_per_core: int = _PORTION_BYTES_PER_CORE

    def read_messages(
        self, spark: SparkSession, in_portions: bool = False
    ) -> DataFrame:
        """Stream the topic from its earliest message, failing on a null partition, offset or arrival time."""
        messages = stream_parquet(
            spark,
            self.path,
            MESSAGE,
            in_portions,
            self.files_per_batch,
            self.bytes_per_core,
        )
        in_topic = col("topic") == self.name
        is_incomplete = in_topic & greatest(*map(isnull, DELIVERY_ORDER))
        error = raise_error(
            f"a message in {self.path} lacks its partition, offset or arrival time"
        )
        return messages.filter(in_topic & when(is_incomplete, error).otherwise(True))

    def read_retained(self, spark: SparkSession) -> DataFrame:
        """Read the currently retained messages as a batch DataFrame."""
        return (
            spark.read.schema(MESSAGE)
            .parquet(self.path)
            .filter(col("topic") == self.name)
        )

    def offset_bounds(self, spark: SparkSession) -> DataFrame:
        """Return each partition's offset range, reading only the topic, partition and offset columns."""
        return get_partition_bounds(self.read_retained(spark))

    def publisher(self, spark: SparkSession) -> FolderPublisher:
        return FolderPublisher(spark, self)


def _kafka_library(spark: SparkSession):
    """Return the Kafka Java client package that ships with the connector."""
    return spark._jvm.org.apache.kafka


@dataclass(frozen=True)
class KafkaPublisher:
    """Publishes messages with at-least-once delivery. Kafka assigns the partition, offset and arrival time."""

    options: Mapping[str, str]
    folders: tuple[BatchFolder, ...] = ()

    def publish(
        self, messages: DataFrame, stamp: BatchId | None = None, count: int = 0
    ) -> None:
        records = messages.select(
            col("msg_key").alias("key"), col("payload").alias("value")
        )
        records.write.save(format="kafka", **self.options)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic accessed through ``spark-sql-kafka``. ``options`` are passed to the connector."""

    servers: str
    name: str = READINGS_TOPIC
    options: Mapping[str, str] = field(default_factory=dict)

    def source_options(
        self, num_cores: int, in_portions: bool = False
    ) -> dict[str, str]:
        """Build the source options. ``minPartitions`` splits a partition skewed by one device across tasks."""
        defaults = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "minPartitions": str(num_cores),
        }
        rate_limit = {"maxOffsetsPerTrigger": str(_BATCH_MESSAGES_PER_CORE * num_cores)}
        options = {
            "kafka.bootstrap.servers": self.servers,
            **defaults,
            **rate_limit,
            **self.options,
        }
        return {
            key: value
            for key, value in options.items()
            if in_portions or key.lower() != "maxoffsetspertrigger"
        }

    def read_messages(
        self, spark: SparkSession, in_portions: bool = False
    ) -> DataFrame:
        options = self.source_options(
            spark.sparkContext.defaultParallelism, in_portions
        )
        return rename_kafka_columns(spark.readStream.load(format="kafka", **options))

    def read_retained(self, spark: SparkSession) -> DataFrame:
        options = self.source_options(spark.sparkContext.defaultParallelism)
        return rename_kafka_columns(spark.read.load(format="kafka", **options))

    def offset_bounds(self, spark: SparkSession) -> DataFrame:
        """Fetch offset ranges from the brokers for all partitions, including empty ones, without reading messages."""
        kafka = _kafka_library(spark)
        options = {"kafka.bootstrap.servers": self.servers, **self.options}
        config = {
            key.removeprefix("kafka."): value
            for key, value in options.items()
            if key.startswith("kafka.")
        }
        deserializer = kafka.common.serialization.ByteArrayDeserializer()
        with closing(
            kafka.clients.consumer.KafkaConsumer(config, deserializer, deserializer)
        ) as consumer:
            partition_ids = [
                info.partition() for info in consumer.partitionsFor(self.name)
            ]
            partitions = [
                kafka.common.TopicPartition(self.name, partition_id)
                for partition_id in partition_ids
            ]
            first_offsets = consumer.beginningOffsets(partitions)
            end_offsets = consumer.endOffsets(partitions)
        bounds = [
            {
                "topic": self.name,
                "partition_id": partition_id,
                "first_offset": first_offsets[tp],
                "end_offset": end_offsets[tp],
            }
            for partition_id, tp in zip(partition_ids, partitions)
        ]
        return create_small_df(spark, bounds, _OFFSET_BOUNDS_SCHEMA)

    def publisher(self, spark: SparkSession) -> KafkaPublisher:
        return KafkaPublisher(
            {
                "kafka.bootstrap.servers": self.servers,
                "topic": self.name,
                **self.options,
            }
        )


Topic = FolderTopic | KafkaTopic


def rename_kafka_columns(records: DataFrame) -> DataFrame:
    """Rename the connector's columns so ``value`` and ``timestamp`` do not collide with the readings schema."""
    return records.select(
        "topic",
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("msg_offset"),
        col("key").alias("msg_key"),
        col("value").alias("payload"),
        from_instant("timestamp").alias("arrival_time"),
    )


def load_writer_schemas(spark: SparkSession, folder: str) -> dict[int, Mapping]:
    """Load Avro schemas by ID from a folder of ``<schema id>.avsc`` files, such as a schema registry export."""
    storage = Storage(spark, folder)
    ids = [
        name.removesuffix(".avsc")
        for name in storage.names(folder)
        if re.fullmatch(r"\d+\.avsc", name)
    ]
    if not ids:
        raise FileNotFoundError(f"{folder} holds no file named <schema id>.avsc")
    return {
        int(schema_id): json.loads(storage.read_text(f"{folder}/{schema_id}.avsc"))
        for schema_id in ids
    }


def write_messages(
    messages: DataFrame, topic: Topic, stamp: BatchId | None = None, count: int = 0
) -> None:
    """Publish a DataFrame with ``msg_key`` and ``payload`` columns. Raises if the write fails.

    An approximate message ``count`` lets a folder topic bound task size when assigning offsets.
    """
    topic.publisher(messages.sparkSession).publish(messages, stamp, count)
