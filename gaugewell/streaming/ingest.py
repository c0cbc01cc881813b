"""Ingest a topic into the raw lake, the minute aggregates and the dead-letter queue.

Live batches are repartitioned by day; otherwise every task would write a small file on every commit. In a catch-up
run, each task reads a long offset range that spans few days, so it writes without a shuffle.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gaugewell.functions.values import is_finite
from gaugewell.operators.messages import (
    decode_messages,
    select_delivered_readings,
    is_decoded,
    select_undecodable_messages,
)
from gaugewell.operators.readings import (
    arrived_within,
    get_first_deliveries,
    to_raw_readings,
)
from gaugewell.operators.validation import (
    split_accepted_rejected,
    with_rejection_reason,
)
from gaugewell.schemas import (
    ACCEPTED_READING,
    POSITION_COLUMNS,
    READING_COLUMNS,
    UNDECODABLE,
    WRITER_SCHEMAS,
    WriterSchemas,
)
from gaugewell.sources.batch_folder import BatchFolder, BatchId
from gaugewell.sources.catalog import (
    has_been_written,
    build_raw_table_ddl,
    repartition_by_day,
)
from gaugewell.sources.table import (
    Table,
    ensure_lake,
    ensure_table,
    rebalance_for_write,
)
from gaugewell.sources.topics import Topic, stream_parquet
from gaugewell.streaming.arrivals import ORDERING, ArrivalQueue
from gaugewell.streaming.runtime import (
    BatchWriter,
    CheckpointMismatch,
    Stages,
    StreamSettings,
    append_stream,
    checkpointed_write,
    fan_out,
    get_last_started_batch,
    start_query,
)
from gaugewell.streaming.side_outputs import DeadLetterQueue, OffsetLog
from gaugewell.streaming.windows import start_minute_aggregates

# Reading columns required by the minute aggregates.
_SINK_TOTALS_INPUT_SCHEMA = (
    "device_id string, metric string, value double, timestamp timestamp_ntz, arrival_time timestamp_ntz, "
    "partition_id bigint, msg_offset bigint"
)


def _prune_payloads(df: DataFrame, error_col: str) -> DataFrame:
    """Shrink a batch before caching: drop the message key and keep the payload only where ``error_col`` is not null."""
    payload = when(col(error_col).isNotNull(), col("payload"))
    return df.withColumn("payload", payload).drop("msg_key")


def _make_append_writer(lake: Table, settings: StreamSettings) -> BatchWriter:
    return lambda readings, batch_id: lake.append(
        to_raw_readings(readings), batch_id, arranged=not settings.live
    )


def _make_backfill_writer(lake: Table) -> BatchWriter:
    """Return a writer that appends the first delivery of each reading ID missing from the lake."""

    def append_missing(readings: DataFrame, batch_id: BatchId) -> None:
        existing_ids = lake.read().select("reading_id").distinct()
        lake.append(
            to_raw_readings(
                get_first_deliveries(readings).join(
                    existing_ids, "reading_id", "left_anti"
                )
            ),
            batch_id,
        )

    return append_missing


def append_to_lake(
    readings: DataFrame, lake_path: str, settings: StreamSettings
) -> StreamingQuery:
    """Append a stream of typed readings to the raw lake, unfiltered."""
    lake = ensure_lake(readings.sparkSession, lake_path)
    return checkpointed_write(
        readings.select(*READING_COLUMNS),
        _make_append_writer(lake, settings),
        [lake],
        settings,
    )


def start_replay(
    readings: DataFrame, lake_path: str, settings: StreamSettings
) -> StreamingQuery:
    """Recover from a lost checkpoint by replaying all typed readings and appending only IDs missing from the lake.

    Once the replay has caught up, ``append_to_lake`` can resume from the replay's checkpoint.
    """
    lake = ensure_lake(readings.sparkSession, lake_path)
    return checkpointed_write(
        readings, _make_backfill_writer(lake), [lake], settings, replaying=True
    )


def start_ingest(
    messages: DataFrame,
    lake_path: str,
    undecodable_path: str,
    settings: StreamSettings,
    replaying: bool = False,
    writer_schemas: WriterSchemas = WRITER_SCHEMAS,
    offset_log: OffsetLog | None = None,
) -> StreamingQuery:
    """Decode a message stream once, append every reading to the lake and quarantine undecodable messages.

    When ``replaying`` after a lost checkpoint, only rows missing from the two tables are appended.
    """
    spark = messages.sparkSession
    lake = ensure_lake(spark, lake_path)
    quarantine_table = ensure_table(spark, undecodable_path, UNDECODABLE)
    write_readings = (
        _make_backfill_writer(lake)
        if replaying
        else _make_append_writer(lake, settings)
    )

    def write_undecodable(batch_df: DataFrame, batch_id: BatchId) -> None:
        undecodable_df = select_undecodable_messages(batch_df)
        if replaying:
            undecodable_df = undecodable_df.join(
                quarantine_table.read(), ["topic", *POSITION_COLUMNS], "left_anti"
            )
        quarantine_table.append(rebalance_for_write(undecodable_df), batch_id)

    writers = {
        lake: lambda batch_df, batch_id: write_readings(
            select_delivered_readings(batch_df), batch_id
        ),
        quarantine_table: write_undecodable,
    }
    if offset_log:
        writers[offset_log.table] = offset_log.append
    decoded_df = _prune_payloads(
        decode_messages(messages, writer_schemas), "decode_error"
    )
    return fan_out(decoded_df, writers, settings, replaying)


def feed_table_sink(
    messages: DataFrame,
    table_name: str,
    undecodable_path: str,
    settings: StreamSettings,
    provider: str = "iceberg",
    location: str | None = None,
    writers_per_day: int | None = None,
    strict: bool = False,
    writer_schemas: WriterSchemas = WRITER_SCHEMAS,
) -> Stages:
    """Append every decodable message to a catalog table using the table format's native streaming sink.

    A native sink needs a dedicated query, so a second query quarantines undecodable messages. With ``strict``, the
    first undecodable message fails the job.
    """
    spark = messages.sparkSession
    spark.sql(build_raw_table_ddl(table_name, provider, location))
    if get_last_started_batch(spark, settings) < 0 and has_been_written(
        spark, table_name, provider
    ):
        raise CheckpointMismatch(
            f"{table_name} has been written to, but {settings.checkpoint} holds no progress"
        )
    readings = decode_messages(messages, writer_schemas, strict).filter(is_decoded())
    raw_df = repartition_by_day(
        to_raw_readings(readings, *POSITION_COLUMNS),
        writers_per_day or spark.sparkContext.defaultParallelism,
    )
    writer = (
        raw_df.drop(*POSITION_COLUMNS).writeStream.format(provider).partitionBy("day")
    )
    undecodable_df = select_undecodable_messages(
        decode_messages(messages, writer_schemas)
    )
    yield {
        "landing": lambda: start_query(spark, writer, settings, table_name),
        "undecodable": lambda: append_stream(
            undecodable_df, undecodable_path, settings.branch("undecodable")
        ),
    }


def start_routing(
    messages: DataFrame,
    specs: DataFrame,
    accepted_path: str,
    dlq: DeadLetterQueue,
    settings: StreamSettings,
    writer_schemas: WriterSchemas = WRITER_SCHEMAS,
) -> StreamingQuery:
    """Route each message to the accepted readings table or, with its rejection reason, to the dead-letter queue."""
    accepted_table = ensure_table(
        messages.sparkSession, accepted_path, ACCEPTED_READING
    )

    def write_accepted(batch_df: DataFrame, batch_id: BatchId) -> None:
        accepted_df, _ = split_accepted_rejected(batch_df)
        accepted_table.append(
            accepted_df.select("topic", *POSITION_COLUMNS, *READING_COLUMNS), batch_id
        )

    validated_df = _prune_payloads(
        with_rejection_reason(decode_messages(messages, writer_schemas), specs),
        "reason",
    )
    return fan_out(
        validated_df, {accepted_table: write_accepted, dlq.table: dlq.append}, settings
    )


@dataclass(frozen=True)
class Sinks:
    """Paths of the full job's three sinks, plus its optional outputs."""

    raw: str
    minute_aggregates: str
    dead_letters: str
    dead_letter_topic: Topic | None = None
    offset_log: OffsetLog | None = None

    @classmethod
    def under(
        cls,
        base_path: str,
        dead_letter_topic: Topic | None = None,
        offset_log: OffsetLog | None = None,
    ) -> "Sinks":
        table_paths = (
            f"{base_path}/{name}"
            for name in ("raw", "minute_aggregates", "dead_letters")
        )
        return cls(*table_paths, dead_letter_topic, offset_log)


def feed_all_sinks(
    topic: Topic,
    specs: DataFrame,
    sinks: Sinks,
    settings: StreamSettings,
    writer_schemas: WriterSchemas = WRITER_SCHEMAS,
) -> Stages:
    """Yield stages that decode once and write raw readings, minute aggregates of accepted readings and dead letters.

    The ``landing`` query first catches up in rate-limited batches, staging accepted, on-time readings as a backlog.
    The backlog is then sorted by arrival time for ``aggregates``. After that, a live job enqueues each batch directly.
    """
    spark = specs.sparkSession
    schema = StructType.fromDDL(_SINK_TOTALS_INPUT_SCHEMA)
    lake = ensure_lake(spark, sinks.raw)
    dlq = DeadLetterQueue(spark, sinks.dead_letters, sinks.dead_letter_topic)
    backlog = BatchFolder(spark, f"{settings.checkpoint}/backlog")
    queue = ArrivalQueue(spark, settings, schema)
    backlog.storage.make_folder(backlog.path)

    def start_landing(live: bool) -> StreamingQuery:
        def stage_for_aggregation(batch_df: DataFrame, batch_id: BatchId) -> None:
            on_time_df = (
                split_accepted_rejected(batch_df)[0]
                .filter(arrived_within())
                .select(schema.names)
            )
            # A failed live batch is retried during catch-up and must go to the same destination as its first attempt.
            if live or queue.has_begun(batch_id):
                queue.put(on_time_df, batch_id)
            else:
                backlog.add(on_time_df, batch_id)

        landing_settings = replace(settings.branch("landing"), live=live)
        write_readings = _make_append_writer(lake, landing_settings)
        writers = {
            lake: lambda batch_df, batch_id: write_readings(
                select_delivered_readings(batch_df), batch_id
            ),
            dlq.table: dlq.append,
            backlog: stage_for_aggregation,
        }
        if sinks.offset_log:
            writers[sinks.offset_log.table] = sinks.offset_log.append
        decoded_df = decode_messages(
            topic.read_messages(spark, in_portions=not live), writer_schemas
        )
        return fan_out(
            _prune_payloads(with_rejection_reason(decoded_df, specs), "reason"),
            writers,
            landing_settings,
        )

    def start_aggregates() -> StreamingQuery:
        return start_minute_aggregates(
            queue.stream(),
            specs,
            sinks.minute_aggregates,
            settings.branch("aggregates"),
        )

    yield {"landing": lambda: start_landing(live=False)}
    yield {
        ORDERING: lambda: queue.start_filling(
            stream_parquet(spark, backlog.path, _SINK_TOTALS_INPUT_SCHEMA), live=False
        )
    }
    live_stage = {"landing": lambda: start_landing(live=True)} if settings.live else {}
    yield live_stage | {"aggregates": start_aggregates}


def compute_sink_totals(spark: SparkSession, sinks: Sinks) -> DataFrame:
    """Return each sink's row count, source message count and maximum finite value, per day or rejection reason."""

    def summarize_sink(
        sink: str,
        path: str,
        bucket_col: str,
        value_col: str,
        count_col: str | None = None,
    ) -> DataFrame:
        sink_df = Table(spark, path).read()
        return sink_df.groupBy(
            lit(sink).alias("sink"), col(bucket_col).alias("bucket")
        ).agg(
            count("*").alias("row_count"),
            (F.sum(count_col) if count_col else count("*")).alias("message_count"),
            F.max(when(is_finite(value_col), col(value_col))).alias("max_value"),
        )

    return (
        summarize_sink("raw", sinks.raw, "day", "value")
        .union(
            summarize_sink(
                "minute_aggregates",
                sinks.minute_aggregates,
                "day",
                "max_value",
                "reading_count",
            )
        )
        .union(summarize_sink("dead_letters", sinks.dead_letters, "reason", "value"))
    )
