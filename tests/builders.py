"""Test data builders. All devices, readings and corrupted payloads are synthetic."""

import random
import struct
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gaugewell import schemas
from gaugewell.sources.storage import create_small_df

NAN, INF = float("nan"), float("inf")
EPOCH = datetime(1970, 1, 1)
NOON = datetime(2024, 3, 6, 12)
SPECS = [
    {"metric": "TEMPERATURE", "unit": "celsius", "lo": 15.0, "hi": 30.0},
    {"metric": "HUMIDITY", "unit": "percent", "lo": 30.0, "hi": 70.0},
    {"metric": "VIBRATION", "unit": "mm/s", "lo": 0.0, "hi": 5.0},
    {"metric": "BATTERY", "unit": "percent", "lo": 20.0, "hi": 100.0},
]
TABLE_SCHEMAS = {
    "sensor_messages": schemas.MESSAGE,
    "sensor_readings": schemas.DELIVERED_READING,
    "sensor_readings_raw": schemas.RAW_READING,
    "metric_specs": schemas.METRIC_SPEC,
    "offset_commits": schemas.OFFSET_COMMIT,
    "device_roster": schemas.ROSTER_ENTRY,
    "fault_labels": schemas.FAULT_LABEL,
    "lake_snapshots": schemas.LAKE_SNAPSHOT,
    "lake_file_changes": schemas.LAKE_FILE_CHANGE,
    "lake_files": schemas.LAKE_FILE,
}

_ARROW_TYPE_NAMES = {"bigint": "int64", "timestamp_ntz": "timestamp[us]"}
_id_counter = count()


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def inject_crash(target, method_name: str, after: int = 0):
    """Return a patch that makes the method raise ``SimulatedCrash`` once it has been called ``after`` times."""
    original_method = getattr(target, method_name)
    call_counter = count()

    def call_or_crash(*args, **kwargs):
        if next(call_counter) >= after:
            raise SimulatedCrash
        return original_method(*args, **kwargs)

    return patch.object(target, method_name, call_or_crash)


def timestamp_at(seconds: float, start: datetime = NOON) -> datetime:
    return start + timedelta(seconds=seconds)


def make_reading(
    seconds: float = 0, value: float | None = 20.0, delay: float = 0, **fields
) -> dict:
    """Build a delivered temperature reading with an event time ``seconds`` after noon."""
    sequence_number = next(_id_counter)
    defaults = {
        "reading_id": f"r{sequence_number:06}",
        "device_id": "d1",
        "metric": "TEMPERATURE",
        "unit": "celsius",
    }
    timestamps = {
        "timestamp": timestamp_at(seconds),
        "arrival_time": timestamp_at(seconds + delay),
    }
    return {
        **defaults,
        **timestamps,
        "value": value,
        "partition_id": 0,
        "msg_offset": sequence_number,
        **fields,
    }


def make_lake_row(reading: dict) -> dict:
    return {
        **reading,
        "event_time": reading["timestamp"],
        "day": reading["timestamp"].date().isoformat(),
    }


def make_lake_df(spark: SparkSession, readings: list[dict]) -> DataFrame:
    return create_small_df(
        spark, [make_lake_row(row) for row in readings], schemas.RAW_READING
    )


def make_readings_df(spark: SparkSession, readings: list[dict]) -> DataFrame:
    return create_small_df(spark, readings, schemas.DELIVERED_READING)


def make_messages_df(spark: SparkSession, payloads: list[bytes | None]) -> DataFrame:
    return create_small_df(
        spark,
        [make_message(payload, offset) for offset, payload in enumerate(payloads)],
        schemas.MESSAGE,
    )


def make_message(payload: bytes | None, offset: int, **fields) -> dict:
    position = {
        "topic": schemas.READINGS_TOPIC,
        "partition_id": 0,
        "msg_offset": offset,
    }
    return {
        **position,
        "msg_key": b"d1",
        "payload": payload,
        "arrival_time": NOON,
        **fields,
    }


def encode_avro_long(number: int) -> bytes:
    remaining = (number << 1) ^ (number >> 63)
    encoded = b""
    while remaining > 0x7F:
        remaining, encoded = remaining >> 7, encoded + bytes([remaining & 0x7F | 0x80])
    return encoded + bytes([remaining])


def encode_avro_string(text: str) -> bytes:
    return encode_avro_long(len(text.encode())) + text.encode()


def payload_of(row: dict, schema_id: int = 1) -> bytes:
    """Serialize a reading to the wire format field by field, independently of the library."""
    firmware = (
        b"\x00"
        if row.get("firmware") is None
        else b"\x02" + encode_avro_string(row["firmware"])
    )
    return b"".join(
        [
            b"\x00" + schema_id.to_bytes(4, "big"),
            encode_avro_string(row["reading_id"]),
            encode_avro_string(row["device_id"]),
            firmware if schema_id == 2 else b"",
            encode_avro_string(row["metric"]),
            (
                b"\x00"
                if row["value"] is None
                else b"\x02" + struct.pack("<d", row["value"])
            ),
            encode_avro_string(row["unit"]),
            encode_avro_long((row["timestamp"] - EPOCH) // timedelta(milliseconds=1)),
        ]
    )


def add_file(dataset_dir: Path, table: str, rows: list[dict]) -> None:
    """Add one Parquet file to a table in ``dataset_dir``."""
    columns = (column.split() for column in TABLE_SCHEMAS[table].split(", "))
    schema = pa.schema(
        [
            (name, pa.type_for_alias(_ARROW_TYPE_NAMES.get(dtype, dtype)))
            for name, dtype in columns
        ]
    )
    (dataset_dir / f"{table}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, schema),
        dataset_dir / f"{table}.parquet" / f"part-{next(_id_counter):06}.parquet",
    )


def write_dataset(dataset_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write a dataset and return its path. Tables missing from ``tables`` are written empty."""
    for table in TABLE_SCHEMAS:
        add_file(dataset_dir, table, tables.get(table, []))
    return str(dataset_dir)


# Bursts start just before the jobs' time boundaries: midnight, whole hours, as-of times and a daylight-saving gap.
_BURST_START_TIMES = [
    datetime(2024, 3, 2, 9, 59),
    datetime(2024, 3, 3, 23, 59),
    datetime(2024, 3, 4, 23, 58, 30),
    datetime(2024, 3, 5, 0, 9, 30),
    datetime(2024, 3, 6, 11, 59),
    datetime(2024, 3, 6, 23, 59),
    datetime(2024, 3, 10, 1, 59),
]
_DEVICES = ["shared", "shared", "shared", "d1", "D1", "d1 ", "gerät-𝟚", ""]
_DELAYS = [0] * 40 + [
    0.004,
    29.999,
    30,
    30.001,
    90,
    300,
    7200,
    7200.001,
    -0.001,
    -30,
    -30.001,
    -7200,
    -7200.001,
]


def _generate_edge_case_series(rng: random.Random, start: datetime, spec: dict):
    """Yield (timestamp, value) pairs covering normal, faulty and invalid values.

    Timestamps fall on a coarse grid so that ties and exact threshold matches are common.
    """
    timestamp = start
    state = "normal"
    range_width = spec["hi"] - spec["lo"]
    while timestamp < start + timedelta(seconds=170):
        if rng.random() < 0.08:
            state = rng.choice(["normal", "normal", "stuck", "shifted", "excursion"])
        trend = 0.2 + (timestamp - start).total_seconds() / 900 + rng.gauss(0, 0.008)
        fraction = {
            "normal": trend,
            "stuck": 0.3,
            "shifted": trend + 0.25,
            "excursion": trend + 1,
        }[state]
        edge_values = [
            None,
            None,
            NAN,
            INF,
            -INF,
            -999.0,
            0.0,
            -0.0,
            spec["lo"],
            spec["hi"],
            spec["hi"] + 0.01,
            spec["hi"] * 4,
        ]
        yield timestamp, (
            rng.choice(edge_values)
            if rng.random() < 0.1
            else round(spec["lo"] + fraction * range_width, rng.choice([2, 2, 5]))
        )
        timestamp += timedelta(
            seconds=rng.choice(
                [2] * 30 + [0, 1, 1, 4, 10, 10, 11, 9.999, 10.001, 60, 61]
            )
        )


def _generate_edge_case_deliveries(rng: random.Random) -> list[dict]:
    rows = []
    for start in _BURST_START_TIMES:
        for device_index, device_id in enumerate(_DEVICES):
            source_fields = {"device_id": device_id, "partition_id": device_index % 3}
            outage_start = start + timedelta(seconds=100 + 6 * device_index)
            for spec in SPECS[: 3 if device_id == "D1" else 4]:
                for timestamp, value in _generate_edge_case_series(rng, start, spec):
                    if (
                        not outage_start
                        < timestamp
                        < outage_start + timedelta(seconds=12)
                    ):
                        arrival_time = timestamp + timedelta(
                            seconds=rng.choice(_DELAYS)
                        )
                        id_fields = {
                            "reading_id": f"{rng.getrandbits(64):016x}",
                            **source_fields,
                        }
                        rows.append(
                            {
                                **spec,
                                **id_fields,
                                "value": value,
                                "timestamp": timestamp,
                                "arrival_time": arrival_time,
                            }
                        )
    rows_to_clone = [
        row
        for row in rows
        if (row["device_id"], row["metric"]) == ("d1", "TEMPERATURE")
    ]
    rows += [
        {**row, "device_id": "twin", "reading_id": f"twin-{row['reading_id']}"}
        for row in rows_to_clone
    ]
    overrides = [
        *(
            {"metric": name}
            for name in (
                "PRESSURE",
                " temperature\t",
                "vibratıon",
                "",
                "湿度",
                "HUMIDITY\n",
                "x" * 2000,
            )
        ),
        *(
            {"metric": "TEMPERATURE", "unit": "fahrenheit", "value": value}
            for value in (71.3, 20.0, 500.0, NAN)
        ),
        {"metric": "Temperature", "unit": "fahrenheit", "value": None},
        {"unit": ""},
        *(
            {"timestamp": timestamp}
            for timestamp in (
                EPOCH,
                datetime(1970, 1, 20, 18),
                datetime(2036, 2, 7, 23, 59, 55),
            )
        ),
        {"timestamp": timestamp_at(-4.999999, EPOCH)},
    ]
    for row, override in zip(rng.sample(rows, 6 * len(overrides)), 6 * overrides):
        row.update(override)
    for row in rng.sample(rows, 200) + [rows[-1]] * 40:
        redelivery_delay = timedelta(seconds=rng.choice([0, 1, 30, 3600, 9000]))
        rows.append({**row, "arrival_time": row["arrival_time"] + redelivery_delay})
    return rows


def _corrupt_payload(rng: random.Random, payload: bytes) -> bytes | None:
    truncate_at = rng.randrange(len(payload))
    unknown_schema = b"\x00\xff\xff\xff\xff" + payload[5:]
    unterminated_varint = payload[:5] + b"\x80" * 11
    preset_corruption = rng.choice(
        [
            None,
            b"",
            b'{"value": 1}',
            unknown_schema,
            unterminated_varint,
            payload + b"tail",
        ]
    )
    wrong_length = payload[:5] + rng.randbytes(1) + payload[6:]
    invalid_utf8 = payload[:8] + b"\xc0" + payload[9:]
    return rng.choice(
        [preset_corruption, payload[:truncate_at], wrong_length, invalid_utf8]
    )


def _generate_edge_case_commits(rng: random.Random, messages: list[dict]) -> list[dict]:
    commits = []
    for message in rng.sample(messages, 150):
        group = rng.choice(["lake-writer", "minute-rollup", "Lake-Writer"])
        if (group, message["partition_id"]) != ("minute-rollup", 1):
            offset = message["msg_offset"] + rng.choice([1, 1, 1, 0, 9, -500, -(10**6)])
            commit_time = message["arrival_time"] + timedelta(
                seconds=rng.choice([0, 30, 31, -5])
            )
            commits.append(
                {
                    **message,
                    "consumer_group": group,
                    "committed_offset": offset,
                    "commit_time": commit_time,
                }
            )
    same_time_commits = [
        {**commit, "committed_offset": commit["committed_offset"] + offset_delta}
        for commit in commits[:9]
        for offset_delta in (0, -3)
    ]
    return [
        *commits,
        *same_time_commits,
        {**commits[0], "partition_id": 77},
        {**commits[1], "topic": "retired-topic"},
    ]


def _generate_edge_case_export(rng: random.Random) -> dict[str, list[dict]]:
    """Generate lake metadata tables whose snapshots share commit times and files.

    The file changes include duplicates, conflicts and references to unknown snapshots.
    """
    midnights = [datetime(2024, 3, day) for day in range(3, 9)]
    snapshots = [
        {
            "snapshot_id": snapshot_id,
            "table_name": rng.choice(["a", "A"]),
            "committed_at": rng.choice(midnights),
        }
        for snapshot_id in range(30)
    ]
    snapshots += [
        {
            "snapshot_id": snapshot_id,
            "table_name": "stale",
            "committed_at": midnights[0],
        }
        for snapshot_id in (30, 31)
    ]
    changes = [
        {
            "snapshot_id": rng.randrange(35),
            "file_id": rng.randrange(60),
            "change_type": change_type,
        }
        for change_type in ["added"] * 120 + ["removed"] * 400
    ]
    changes += [{**change, "change_type": "removed"} for change in changes[:40]]
    file_defaults = {"table_name": "a", "file_path": "a/file", "size_bytes": 7}
    files = [
        {**file_defaults, "file_id": file_id, "modified_at": rng.choice(midnights)}
        for file_id in range(3, 80)
    ]
    return {
        "lake_snapshots": snapshots,
        "lake_file_changes": changes,
        "lake_files": files,
    }


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate a dataset with many edge cases. Readings and messages are sorted by arrival time."""
    rng = random.Random(seed)
    deliveries = sorted(
        _generate_edge_case_deliveries(rng), key=lambda row: row["arrival_time"]
    )
    for position, row in enumerate(deliveries):
        row["msg_offset"] = 2**31 + 97 * (position ^ 3)
    ingested_rows = [
        row for row in deliveries if row["arrival_time"] < timestamp_at(40)
    ]
    lake_rows = [
        make_lake_row(row)
        for row in ingested_rows
        for _ in range(rng.choice([1] * 30 + [0, 2]))
    ]
    lake_rows += [
        make_lake_row(
            make_reading(
                value=None, timestamp=timestamp_at(second, _BURST_START_TIMES[0])
            )
        )
        for second in range(150)
    ]
    readings = [
        dict(row) for row in deliveries if row["arrival_time"] > datetime(2024, 3, 6)
    ]
    seen_ids = set()
    for row in readings:
        if row["reading_id"] in seen_ids and rng.random() < 0.5:
            row["value"] = 21.0
        seen_ids.add(row["reading_id"])
    messages = []
    for row in readings:
        payload = payload_of(
            {**row, "firmware": rng.choice([None, "", "1.2-β"])}, rng.choice([1, 2])
        )
        messages.append(
            {
                **row,
                "topic": rng.choice([schemas.READINGS_TOPIC] * 20 + ["other"]),
                "msg_key": rng.choice(
                    [row["device_id"].encode()] * 5 + [None, b"\xff\xfe"]
                ),
                "payload": (
                    _corrupt_payload(rng, payload) if rng.random() < 0.05 else payload
                ),
            }
        )
    last_reading = readings[-1]
    messages.append(
        make_message(
            payload_of(last_reading),
            0,
            partition_id=9,
            msg_key=None,
            arrival_time=last_reading["arrival_time"],
        )
    )
    sites = dict.fromkeys(["shared", "d1", "D1", "twin", "gerät-𝟚"], "north")
    sites |= {"": None, "mute": "east", "gone": "east"}
    retired_at = {"d1": datetime(2024, 3, 5), "gone": datetime(2024, 1, 1)}
    fault_labels = ["normal", "normal", "stuck", None]
    return {
        "sensor_messages": messages,
        "sensor_readings": readings,
        "sensor_readings_raw": lake_rows,
        "metric_specs": SPECS,
        "offset_commits": _generate_edge_case_commits(rng, messages),
        "device_roster": [
            {
                "device_id": device_id,
                "site": sites[device_id],
                "retired_at": retired_at.get(device_id),
            }
            for device_id in sites
        ],
        "fault_labels": [
            {**row, "fault": rng.choice(fault_labels)}
            for row in rng.choices(deliveries, k=900)
        ],
        **_generate_edge_case_export(rng),
    }
