"""Publish stored readings with injected faults as test traffic for downstream jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from gaugewell.operators.copies import count_and_deduplicate
from gaugewell.operators.faults import (
    DUPLICATE,
    FaultModel,
    inject_duplicates,
    inject_faults,
)
from gaugewell.operators.messages import decode_messages, encode_messages
from gaugewell.operators.validation import filter_in_range_readings
from gaugewell.schemas import POSITION_COLUMNS
from gaugewell.sources.batch_folder import BatchId
from gaugewell.sources.storage import cached_on_disk
from gaugewell.sources.table import ensure_table
from gaugewell.sources.topics import Topic, write_messages

FAULT_LOG_SCHEMA = "reading_id string, device_id string, metric string, timestamp timestamp_ntz, fault string, seed bigint"


def publish_faulty_readings(
    lake_rows: DataFrame,
    specs: DataFrame,
    topic: Topic,
    fault_log_location: str,
    model: FaultModel = FaultModel(),
    stamp: BatchId | None = None,
) -> None:
    """Publish valid readings, injecting faults and duplicates at the model's rates.

    Each reading's arrival time is its true event time. Messages are unlabelled; every fault is appended to the log
    at ``fault_log_location`` as ground truth. The messages and their log entries are computed once and cached,
    because ordering them takes two passes.
    """
    fault_log = ensure_table(
        lake_rows.sparkSession, fault_log_location, FAULT_LOG_SCHEMA
    )
    row_count, valid = count_and_deduplicate(
        lake_rows.drop("day"), lambda rows: filter_in_range_readings(rows, specs)
    )
    with_arrival_time = valid.withColumn("arrival_time", col("event_time"))
    readings = inject_faults(with_arrival_time, model).withColumnRenamed(
        "event_time", "timestamp"
    )
    fault = when(col("is_copy"), DUPLICATE).otherwise(col("fault"))
    log_entry = when(
        fault.isNotNull(),
        struct("reading_id", "device_id", "metric", "timestamp", fault.alias("fault")),
    )
    with_duplicates = inject_duplicates(readings, model, mark="is_copy").withColumn(
        "log_entry", log_entry
    )
    with cached_on_disk(
        encode_messages(with_duplicates, extra=["log_entry"])
    ) as messages:
        write_messages(messages.drop("log_entry"), topic, stamp, row_count)
        log_entries = messages.filter(col("log_entry").isNotNull()).select(
            "log_entry.*"
        )
        fault_log.append(log_entries.withColumn("seed", lit(model.seed)), stamp)


def decode_published_readings(messages: DataFrame) -> DataFrame:
    """Decode messages from ``publish_faulty_readings``.

    Years before 1970 are accepted, because backdating a timestamp that was reset to the epoch moves it into 1969.
    """
    envelope = [
        name
        for name in ("topic", *POSITION_COLUMNS, "msg_key", "payload")
        if name in messages.columns
    ]
    return decode_messages(messages.select(envelope), strict=True, first_year=1)
