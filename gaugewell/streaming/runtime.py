"""Run streaming queries that write each micro-batch to their tables exactly once."""

import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gaugewell.functions.clock import format_duration, to_instant
from gaugewell.schemas import ALLOWED_DISORDER, COMMIT_INTERVAL
from gaugewell.session import configured
from gaugewell.sources.batch_folder import BatchFolder, BatchId
from gaugewell.sources.storage import Storage, cached
from gaugewell.sources.table import ensure_table, rebalance_for_write

EVENT_INSTANT = "event_instant"

BatchWriter = Callable[[DataFrame, BatchId], None]
# A multi-query job is a sequence of stages. A stage's named queries run concurrently, after the previous stage ends.
Stage = Mapping[str, Callable[[], StreamingQuery]]
Stages = Iterable[Stage]

_STREAM_WRITER_PREFIX = "stream-"
_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
_ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_FS_CHECKPOINT_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
_POLL_SECONDS = 0.2
_QUERY_START_LOCK = threading.Lock()


class CheckpointMismatch(RuntimeError):
    """Raised when the output contains streaming writes that are not recorded in the checkpoint."""


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint location and execution settings for a stream.

    A ``live`` stream commits every ``commit_interval`` until stopped; otherwise it processes the available data
    and terminates. ``state_partitions`` is fixed by the first run on a checkpoint. ``batch_bytes`` limits the batch
    size of jobs that read in arrival order; by default it scales with the cluster size.
    """

    checkpoint: str
    live: bool = False
    commit_interval: timedelta = COMMIT_INTERVAL
    state_partitions: int | None = None
    batch_bytes: int | None = None

    def __post_init__(self):
        if not self.checkpoint:
            raise ValueError("a stream needs a checkpoint folder")

    def branch(self, name: str) -> "StreamSettings":
        """Return settings for one query of a multi-query job, with its own checkpoint subdirectory."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")


def with_event_time(
    readings: DataFrame,
    delay: timedelta = ALLOWED_DISORDER,
    time_col: str = "timestamp",
) -> DataFrame:
    """Add the ``EVENT_INSTANT`` column and watermark it with the given ``delay``. This alone drops no rows."""
    return readings.withColumn(EVENT_INSTANT, to_instant(time_col)).withWatermark(
        EVENT_INSTANT, format_duration(delay)
    )


def _build_query_config(
    spark: SparkSession, settings: StreamSettings
) -> dict[str, str | int | bool]:
    """Build a query's Spark config, with defaults for keys unset in the session. The query copies it at startup."""
    prefix = "spark.sql.streaming"
    defaults = {
        "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism,
        # A cached batch is read only two or three times, so compression is not worth the cost.
        "spark.sql.inMemoryColumnarStorage.compressed": False,
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": True,
        f"{prefix}.stateStore.providerClass": _ROCKSDB_STATE_STORE,
        f"{prefix}.stateStore.rocksdb.changelogCheckpointing.enabled": True,
        f"{prefix}.sessionWindow.merge.sessions.in.local.partition": True,
    }
    if Storage(spark, settings.checkpoint).is_local:
        # On a local or mounted disk, the default manager spawns several processes per checkpoint file rename.
        defaults[f"{prefix}.checkpointFileManagerClass"] = _FS_CHECKPOINT_FILE_MANAGER
    config = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    if settings.state_partitions:
        config["spark.sql.shuffle.partitions"] = settings.state_partitions
    return config


def start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    settings: StreamSettings,
    catalog_table: str | None = None,
) -> StreamingQuery:
    """Start a configured writer with the checkpoint and trigger from ``settings``."""
    trigger = (
        {"processingTime": format_duration(settings.commit_interval)}
        if settings.live
        else {"availableNow": True}
    )
    writer = writer.option("checkpointLocation", settings.checkpoint).trigger(**trigger)
    with _QUERY_START_LOCK, configured(spark, _build_query_config(spark, settings)):
        return writer.toTable(catalog_table) if catalog_table else writer.start()


def get_last_started_batch(spark: SparkSession, settings: StreamSettings) -> int:
    """Return the latest batch number in the checkpoint's offset log, or -1 if there is none."""
    file_names = Storage(spark, settings.checkpoint).names(
        f"{settings.checkpoint}/offsets"
    )
    return max((int(name) for name in file_names if name.isdigit()), default=-1)


def _get_writer_name(spark: SparkSession, settings: StreamSettings) -> str:
    """Get or create a writer name scoped to the checkpoint, since a new checkpoint restarts batch numbers at 0."""
    storage = Storage(spark, settings.checkpoint)
    path = f"{settings.checkpoint}/writer"
    if not storage.exists(path):
        storage.publish_text(path, [f"{_STREAM_WRITER_PREFIX}{uuid.uuid4().hex}"])
    return storage.read_text(path).strip()


def _validate_checkpoint(
    table: BatchFolder, writer_name: str, settings: StreamSettings
) -> None:
    table_writers = table.writers()
    if any(name.startswith(_STREAM_WRITER_PREFIX) for name in table_writers):
        if writer_name not in table_writers or table.last_batch(
            writer_name
        ) > get_last_started_batch(table.spark, settings):
            raise CheckpointMismatch(
                f"{table.path} has stream commits that {settings.checkpoint} does not know of. Starting would "
                "write the retained stream again; restore the checkpoint or replay into the table instead."
            )


def checkpointed_write(
    stream: DataFrame,
    write_batch: BatchWriter,
    tables: Sequence[BatchFolder],
    settings: StreamSettings,
    output_mode: str = "append",
    replaying: bool = False,
) -> StreamingQuery:
    """Start a stream whose ``write_batch`` commits to each of ``tables`` under the batch ID it receives.

    Writes are idempotent: when Spark retries a batch after a failure, tables that already committed it skip it.
    Raises ``CheckpointMismatch`` if a table is ahead of the checkpoint, unless ``replaying`` is set.
    """
    spark = stream.sparkSession
    writer_name = _get_writer_name(spark, settings)
    aqe_config = {_AQE_ENABLED_KEY: spark.conf.get(_AQE_ENABLED_KEY)}
    if not replaying:
        for table in tables:
            _validate_checkpoint(table, writer_name, settings)

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        batch_id = BatchId(writer_name, batch_number)
        if tables and all(table.has(batch_id) for table in tables):
            # Stateful operators only save their state when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        # Spark disables adaptive query execution for stateful streams, but the writes need it to size output files.
        with configured(batch_df.sparkSession, aqe_config):
            write_batch(batch_df, batch_id)

    return start_query(
        spark,
        stream.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        settings,
    )


def append_stream(
    stream: DataFrame,
    path: str,
    settings: StreamSettings,
    partition_by: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Append every row that a stream emits to the table at ``path``, creating the table if needed."""
    table = ensure_table(stream.sparkSession, path, stream.schema, partition_by)

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        table.append(
            (
                rebalance_for_write(batch_df)
                if settings.live and not partition_by
                else batch_df
            ),
            batch_id,
        )

    return checkpointed_write(stream, write_batch, [table], settings, output_mode)


def fan_out(
    stream: DataFrame,
    writers: Mapping[BatchFolder, BatchWriter],
    settings: StreamSettings,
    replaying: bool = False,
) -> StreamingQuery:
    """Cache each batch so it is computed once, and pass it to each table's writer in order."""

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(batch_df):
            for table, write_fn in writers.items():
                if not table.has(batch_id):
                    write_fn(batch_df, batch_id)

    return checkpointed_write(
        stream, write_batch, list(writers), settings, replaying=replaying
    )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()


@contextmanager
def running(stage: Stage) -> Iterator[dict[str, StreamingQuery]]:
    """Start a stage's queries, and stop them all on exit or if one fails to start."""
    queries = {}
    try:
        for name, start_fn in stage.items():
            queries[name] = start_fn()
        yield queries
    finally:
        for query in queries.values():
            query.stop()


def run_stages(stages: Stages) -> None:
    """Run a job's stages in order, waiting for each stage's queries to terminate."""
    for stage in stages:
        with running(stage) as queries:
            await_all(*queries.values())
