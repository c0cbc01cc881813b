"""Schemas and fleet-wide defaults shared across jobs.

All timestamps are ``timestamp_ntz`` values in UTC, and ``day`` is a UTC date string in ``yyyy-MM-dd`` format.
"""

from collections.abc import Mapping
from datetime import timedelta

# Default names for the topics, the main tables, and the consumer group that writes to the lake.
READINGS_TOPIC = "sensor-readings"
DEAD_LETTER_TOPIC = "sensor_readings_dlq"
RAW_TABLE = "sensor_readings_raw"
AGGREGATE_TABLE = "sensor_readings_1m_agg"
LAKE_WRITER_GROUP = "lake-writer"

# Streaming defaults: commit interval, watermark delay and deduplication state retention.
COMMIT_INTERVAL = timedelta(seconds=30)
ALLOWED_DISORDER = timedelta(seconds=30)
REDELIVERY_HORIZON = timedelta(hours=2)
# How often an active device sends each metric. Five missed samples count as a gap.
SAMPLING_INTERVAL = timedelta(seconds=2)
MAX_PAUSE = 5 * SAMPLING_INTERVAL

# The metrics that every device sends, with their units and normal ranges.
STANDARD_SPECS = (
    {"metric": "TEMPERATURE", "unit": "celsius", "lo": 15.0, "hi": 30.0},
    {"metric": "HUMIDITY", "unit": "percent", "lo": 30.0, "hi": 70.0},
    {"metric": "VIBRATION", "unit": "mm/s", "lo": 0.0, "hi": 5.0},
    {"metric": "BATTERY", "unit": "percent", "lo": 20.0, "hi": 100.0},
)
METRICS = tuple(spec["metric"] for spec in STANDARD_SPECS)

SERIES_KEY = ("device_id", "metric")
READING_COLUMNS = ("reading_id", "device_id", "metric", "value", "unit", "timestamp")
MEASUREMENT_COLUMNS = ("reading_id", "device_id", "metric", "value", "event_time")
POSITION_COLUMNS = ("partition_id", "msg_offset")
TOPIC_PARTITION = ("topic", "partition_id")
DELIVERY_ORDER = ("arrival_time", *POSITION_COLUMNS)

READING = "reading_id string, device_id string, metric string, value double, unit string, timestamp timestamp_ntz"
DELIVERED_READING = (
    f"{READING}, arrival_time timestamp_ntz, partition_id bigint, msg_offset bigint"
)
RAW_READING = (
    "reading_id string, device_id string, metric string, value double, unit string, "
    "event_time timestamp_ntz, day string"
)
MESSAGE_POSITION = "topic string, partition_id bigint, msg_offset bigint"
MESSAGE = (
    f"{MESSAGE_POSITION}, msg_key binary, payload binary, arrival_time timestamp_ntz"
)
ACCEPTED_READING = f"{MESSAGE_POSITION}, {READING}"
UNDECODABLE = f"{MESSAGE_POSITION}, status string, decode_error string, payload binary"
DEAD_LETTER = (
    f"{MESSAGE_POSITION}, reason string, decode_error string, payload binary, {READING}"
)
METRIC_SPEC = "metric string, unit string, lo double, hi double"
OFFSET_COMMIT = "consumer_group string, topic string, partition_id bigint, committed_offset bigint, commit_time timestamp_ntz"
ROSTER_ENTRY = "device_id string, site string, retired_at timestamp_ntz"
FAULT_LABEL = "reading_id string, fault string"
MINUTE_AGGREGATE = (
    "window_start timestamp_ntz, window_end timestamp_ntz, device_id string, metric string, reading_count bigint, "
    "value_count bigint, min_value double, max_value double, avg_value double, day string"
)
LAKE_SNAPSHOT = "snapshot_id bigint, table_name string, committed_at timestamp_ntz, operation string"
LAKE_FILE_CHANGE = "snapshot_id bigint, file_id bigint, change_type string"
LAKE_FILE = "file_id bigint, table_name string, day string, file_path string, size_bytes bigint, modified_at timestamp_ntz"

# Avro record schemas as parsed JSON, keyed by the schema ID in the message header.
WriterSchemas = Mapping[int, Mapping]

# Writer schemas used by producers.
WRITER_SCHEMAS: WriterSchemas = {
    1: {
        "type": "record",
        "name": "SensorReading",
        "fields": [
            {"name": "reading_id", "type": "string"},
            {"name": "device_id", "type": "string"},
            {"name": "metric", "type": "string"},
            {"name": "value", "type": ["null", "double"]},
            {"name": "unit", "type": "string"},
            {
                "name": "timestamp",
                "type": {"type": "long", "logicalType": "timestamp-millis"},
            },
        ],
    },
    2: {
        "type": "record",
        "name": "SensorReading",
        "fields": [
            {"name": "reading_id", "type": "string"},
            {"name": "device_id", "type": "string"},
            {"name": "firmware", "type": ["null", "string"]},
            {"name": "metric", "type": "string"},
            {"name": "value", "type": ["null", "double"]},
            {"name": "unit", "type": "string"},
            {
                "name": "timestamp",
                "type": {"type": "long", "logicalType": "timestamp-millis"},
            },
        ],
    },
}

# Target schema for migrations: the latest reading schema plus source and delivery metadata.
DELIVERY_SCHEMA_ID = 3
DELIVERY_SCHEMA = {
    "type": "record",
    "name": "SensorReading",
    "fields": [
        {"name": "source_schema", "type": "int"},
        {"name": "source_key", "type": ["null", "bytes"]},
        *WRITER_SCHEMAS[2]["fields"],
        {"name": "delay_ms", "type": "float"},
        {"name": "late", "type": "boolean"},
        {
            "name": "value_kind",
            "type": {
                "type": "enum",
                "name": "ValueKind",
                "symbols": ["FINITE", "MISSING", "NOT_FINITE"],
            },
        },
    ],
}
