"""Feed a backlog to a watermarked or time-dependent job in bounded micro-batches ordered by arrival time.

Processing the backlog as one batch would load all of it into the job's state. Reading it in file or offset order would
let one topic partition run ahead and advance the watermark past the others. Instead, a stateless stream first sorts
the backlog into a file queue, which the job reads a few files at a time.
"""

import re
import time
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gaugewell.schemas import DELIVERY_ORDER
from gaugewell.sources.batch_folder import BatchFolder, BatchId
from gaugewell.streaming.runtime import Stages, StreamSettings, checkpointed_write

ORDERING = "ordering"

_BATCH_BYTES_PER_CORE = 32 * 1024 * 1024
# Approximate size of one reading or message in a Parquet file.
_ROW_BYTES = 40
# Writes to a live queue per commit interval of its reader, to keep the added latency low.
_FILLS_PER_COMMIT = 3


def _parse_part_file_name(file_name: str) -> list[int]:
    return [
        int(number)
        for number in re.match(r"part-(\d+)-.*[-.]c(\d+)\.", file_name).groups()
    ]


class ArrivalQueue(BatchFolder):
    """A queue of Parquet files in a job's checkpoint, which Spark's file source reads in modification time order."""

    def __init__(
        self, spark: SparkSession, settings: StreamSettings, schema: StructType
    ):
        super().__init__(spark, f"{settings.checkpoint}/arrivals")
        self.storage.make_folder(self.path)
        num_cores = spark.sparkContext.defaultParallelism
        self._settings, self._schema = settings, schema
        self._batch_bytes = settings.batch_bytes or _BATCH_BYTES_PER_CORE * num_cores
        self._file_rows = max(self._batch_bytes // num_cores // _ROW_BYTES, 1)

    def put(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        """Sort and enqueue a batch. It must contain every row that has arrived since the previous batch."""
        if self.has(batch_id):
            return
        sorted_df = batch_df.repartitionByRange(*DELIVERY_ORDER).sortWithinPartitions(
            *DELIVERY_ORDER
        )
        with self.incoming(
            sorted_df.write.format("parquet").option(
                "maxRecordsPerFile", self._file_rows
            ),
            batch_id,
        ) as staging_dir:
            for file_name in sorted(
                self.storage.visible_names(staging_dir), key=_parse_part_file_name
            ):
                # Spark orders files by modification time at millisecond resolution.
                time.sleep(0.001)
                self.storage.touch(f"{staging_dir}/{file_name}")
                self.storage.move(
                    f"{staging_dir}/{file_name}", f"{self.path}/{file_name}"
                )

    def start_filling(self, source_df: DataFrame, live: bool) -> StreamingQuery:
        """Start a query that enqueues each batch of a stream. The source must not be rate-limited."""
        interval = self._settings.commit_interval / _FILLS_PER_COMMIT
        settings = replace(
            self._settings.branch(ORDERING), live=live, commit_interval=interval
        )
        return checkpointed_write(source_df, self.put, [], settings)

    def stream(self) -> DataFrame:
        """Stream the queued rows in arrival order, in batches limited by the ``batch_bytes`` setting."""
        reader = self.spark.readStream.schema(self._schema)
        return reader.option("maxBytesPerTrigger", self._batch_bytes).parquet(self.path)


def run_in_arrival_order(
    source_df: DataFrame,
    settings: StreamSettings,
    query_name: str,
    start_fn: Callable[[DataFrame], StreamingQuery],
) -> Stages:
    """Yield stages that sort messages or readings by arrival time and run the ``start_fn`` query on the result."""
    queue = ArrivalQueue(source_df.sparkSession, settings, source_df.schema)
    yield {ORDERING: lambda: queue.start_filling(source_df, live=False)}
    live_stage = (
        {ORDERING: lambda: queue.start_filling(source_df, live=True)}
        if settings.live
        else {}
    )
    yield live_stage | {query_name: lambda: start_fn(queue.stream())}
