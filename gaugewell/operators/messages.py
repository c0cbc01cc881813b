"""Encoding and decoding of readings as framed Avro messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    format_string,
    get,
    lit,
    raise_error,
    try_validate_utf8,
    when,
)

from gaugewell.functions import avro
from gaugewell.operators.joins import lookup_join
from gaugewell.schemas import (
    DELIVERY_ORDER,
    POSITION_COLUMNS,
    READING_COLUMNS,
    TOPIC_PARTITION,
    WRITER_SCHEMAS,
    WriterSchemas,
)
from gaugewell.sources.storage import materialize

_PREVIEW_LOOKAHEADS = (4, 500)
_MAX_PREVIEW_CANDIDATES = 10_000


def is_decoded() -> Column:
    """Return whether a row from ``decode_messages`` was decoded successfully."""
    return col("status") == "ok"


def decode_messages(
    messages: DataFrame,
    writer_schemas: WriterSchemas = WRITER_SCHEMAS,
    strict: bool = False,
    first_year: int = 1970,
) -> DataFrame:
    """Decode each ``payload`` in a table or stream, using the writer schema identified by its header.

    Adds ``schema_id``, ``status`` (``ok``, ``no_header``, ``unknown_schema`` or ``bad_record``),
    ``decode_error`` and a column for every field of any writer schema. The fields are null unless the status
    is ``ok``. A timestamp before ``first_year`` or after 9999 makes a record invalid. With ``strict``, the first
    undecodable message fails the query with its topic, partition and offset.
    """
    decode_result = avro.decode_payloads(col("payload"), writer_schemas, first_year)
    error_code = col("_decoded.problem")
    status = (
        when(error_code == 0, "ok")
        .when(error_code == avro.NO_HEADER, "no_header")
        .when(error_code == avro.UNKNOWN_SCHEMA, "unknown_schema")
        .otherwise("bad_record")
    )
    decoded = messages.withColumn("_decoded", decode_result).select(
        *messages.columns,
        "_decoded.schema_id",
        status.alias("status"),
        get(lit(list(avro.PROBLEMS)), error_code - 1).alias("decode_error"),
        "_decoded.record.*",
    )
    if not strict:
        return decoded
    error_message = format_string(
        "cannot decode %s partition %d offset %d: %s",
        "topic",
        *POSITION_COLUMNS,
        "decode_error",
    )
    return decoded.filter(
        when(is_decoded(), True).otherwise(raise_error(error_message))
    )


def select_delivered_readings(decoded: DataFrame) -> DataFrame:
    """Return the successfully decoded readings from ``decode_messages``, with arrival time, partition and offset."""
    return decoded.filter(is_decoded()).select(*READING_COLUMNS, *DELIVERY_ORDER)


def select_undecodable_messages(decoded: DataFrame) -> DataFrame:
    """Return the messages that ``decode_messages`` failed to decode, with partition, offset, error and raw payload."""
    return decoded.filter(~is_decoded()).select(
        "topic", *POSITION_COLUMNS, "status", "decode_error", "payload"
    )


def encode_messages(
    readings: DataFrame,
    schema_id: int = 1,
    writer_schemas: WriterSchemas = WRITER_SCHEMAS,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Encode a table or stream of readings as ``msg_key`` (the device id) and ``payload``.

    Timestamps are rounded down to milliseconds. A null in a required field fails the query. Arrival time,
    partition and offset are passed through if present, along with the ``extra`` columns.
    """
    payload = avro.encode_payloads(schema_id, writer_schemas[schema_id])
    delivery_columns = [name for name in DELIVERY_ORDER if name in readings.columns]
    key = col("device_id").cast("binary")
    return readings.select(
        key.alias("msg_key"), payload.alias("payload"), *delivery_columns, *extra
    )


def key_text() -> Column:
    """Return the message key as a string, or null if it is missing or not valid UTF-8."""
    return try_validate_utf8(col("msg_key").cast("string")).alias("key_text")


def get_first_messages(messages: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` messages by partition and offset, using a filter that can be pushed down."""
    positions = (
        messages.select(*POSITION_COLUMNS).orderBy(*POSITION_COLUMNS).take(limit)
    )
    last_partition, last_offset = positions[-1] if positions else (0, 0)
    partition, offset = map(col, POSITION_COLUMNS)
    return messages.filter(
        (partition < last_partition)
        | ((partition == last_partition) & (offset <= last_offset))
    )


def preview_messages(
    messages: DataFrame, count: int = 20, writer_schemas: WriterSchemas = WRITER_SCHEMAS
) -> DataFrame:
    """Return the first ``count`` decodable messages by partition and offset.

    The start of the log is located from partitions and offsets alone, and only its payloads are read. Falls back to
    a full scan if that yields too few decodable messages.
    """

    def build_preview(candidates: DataFrame) -> DataFrame:
        readings = decode_messages(candidates, writer_schemas).filter(is_decoded())
        return (
            readings.select(*POSITION_COLUMNS, key_text(), *READING_COLUMNS)
            .orderBy(*POSITION_COLUMNS)
            .limit(count)
        )

    messages = messages.select(*POSITION_COLUMNS, "msg_key", "payload")
    for candidate_count in (count * lookahead for lookahead in _PREVIEW_LOOKAHEADS):
        if 0 < candidate_count <= _MAX_PREVIEW_CANDIDATES:
            preview = materialize(
                build_preview(get_first_messages(messages, candidate_count))
            )
            if preview.count() == count:
                return preview
    return build_preview(messages)


def strict_decode_stops(messages: DataFrame) -> DataFrame:
    """Return, per partition, the offset where a strict consumer would fail, with readable and blocked counts."""
    partition_keys = list(TOPIC_PARTITION)
    stop_offsets = (
        decode_messages(messages)
        .filter(~is_decoded())
        .groupBy(partition_keys)
        .agg(F.min("msg_offset").alias("stop_offset"), F.count("*").alias("bad_count"))
    )
    blocked_count = count_if(col("msg_offset") >= col("stop_offset"))
    return (
        lookup_join(
            messages.select(*partition_keys, "msg_offset"),
            materialize(stop_offsets),
            partition_keys,
            "left",
        )
        .groupBy(*partition_keys, "stop_offset")
        .agg(
            (F.count("*") - blocked_count).alias("readable_count"),
            blocked_count.alias("blocked_count"),
            coalesce(F.max("bad_count"), lit(0)).alias("bad_count"),
        )
    )
