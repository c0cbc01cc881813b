"""Test queries against hand-computed cases at and just beyond each threshold."""

import pytest

from gaugewell.plans.registry import discover_queries
from gaugewell.schemas import LAKE_WRITER_GROUP, READINGS_TOPIC
from tests.builders import (
    SPECS,
    timestamp_at,
    make_lake_row,
    make_message,
    payload_of,
    make_reading,
    write_dataset,
)
from tests.compare import run_concurrently

QUERIES = discover_queries()
GOOD, BAD = 30.0, 30.01
DAY = "2024-03-06"


def commits(*offsets_and_seconds: tuple[int, float]) -> list[dict]:
    base_fields = {
        "consumer_group": LAKE_WRITER_GROUP,
        "topic": READINGS_TOPIC,
        "partition_id": 0,
    }
    return [
        {
            **base_fields,
            "committed_offset": offset,
            "commit_time": timestamp_at(seconds),
        }
        for offset, seconds in offsets_and_seconds
    ]


def make_device_readings(device_id: str, *seconds: float) -> list[dict]:
    return [make_reading(second, device_id=device_id) for second in seconds]


STREAKS = [
    BAD,
    BAD,
    GOOD,
    BAD,
    BAD,
    BAD,
    GOOD,
    GOOD,
    BAD,
    GOOD,
    GOOD,
    GOOD,
    BAD,
    BAD,
    BAD,
    BAD,
]
SPIKE_PAYLOAD = payload_of(make_reading(value=99.0))

# Query name -> (input tables, expected rows).
CASES = {
    "stream_range_alerts": (
        {
            "sensor_readings": [
                *(
                    make_reading(*time_and_value)
                    for time_and_value in enumerate(STREAKS)
                ),
                make_reading(4, GOOD),
                *make_device_readings("d2", 45),
            ]
        },
        [
            ("d1", "TEMPERATURE", timestamp_at(5), timestamp_at(11), 4),
            ("d1", "TEMPERATURE", timestamp_at(14), None, 3),
        ],
    ),
    "commit_latency": (
        {
            "sensor_messages": [make_message(b"", offset) for offset in range(4)],
            "offset_commits": commits((1, -5), (2, 30), (0, 31), (3, 33), (3, 90)),
        },
        [(0, timestamp_at(0), 4, 1, 1, 21.0, 33.0)],
    ),
    "consumer_rewinds": (
        {
            "sensor_messages": [make_message(b"", offset) for offset in (2, 3, 5, 8)],
            "offset_commits": commits((8, 0), (1, 0), (8, 30), (3, 60), (4, 90)),
        },
        [
            (
                LAKE_WRITER_GROUP,
                READINGS_TOPIC,
                0,
                timestamp_at(60),
                3,
                timestamp_at(30),
                8,
                2,
            )
        ],
    ),
    "watermark_dropped_readings": (
        {
            "sensor_readings": [
                make_reading(9000, delay=-9000),
                make_reading(90),
                make_reading(59, delay=31),
                make_reading(60, delay=31),
                make_reading(59, delay=32, reading_id="dropped", msg_offset=-1),
            ]
        },
        [
            (
                0,
                -1,
                "dropped",
                "d1",
                timestamp_at(59),
                timestamp_at(91),
                timestamp_at(60),
                timestamp_at(60),
            )
        ],
    ),
    "site_outage_incidents": (
        {
            "sensor_readings": make_device_readings("a", 0, 20, 1000, 1300, 2000, 2301)
            + make_device_readings("b", 20, 40, 1299, 1310, 2010, 2030),
            "device_roster": [
                {"device_id": device_id, "site": "north"} for device_id in "ab"
            ],
        },
        [("north", timestamp_at(1000), timestamp_at(1310), 2, 2)],
    ),
    "check_sampling_rate": (
        {
            "sensor_readings_raw": [
                make_lake_row(row)
                for row in make_device_readings("d1", 0, 0, 1, 1.5, 4.5, 14.5, 24.6)
            ]
        },
        [(DAY, "d1", "TEMPERATURE", 4, 5, 1, 14.5 / 4, 0.75, False)],
    ),
    "check_message_keys": (
        {
            "sensor_messages": [
                make_message(SPIKE_PAYLOAD, n, msg_key=key)
                for n, key in enumerate([b"d1", b"D1", b"", None])
            ]
        },
        [("d1", 4, 1, 2, 1, False)],
    ),
    "partition_disorder": (
        {
            "sensor_readings": [
                make_reading(500, delay=-1),
                *make_device_readings("d1", 100, 100, 70, 69.5),
            ]
        },
        [(0, 5, 2, 1, 30.5)],
    ),
    "firmware_rollout": (
        {
            "sensor_messages": [
                make_message(
                    payload_of(make_reading(value=value, firmware="2.0"), 2), offset
                )
                for offset, value in enumerate([None, None, GOOD, BAD])
            ]
        },
        [(DAY, 2, "2.0", 1, 4, 0.5, 0.25)],
    ),
    "dead_letter_causes": (
        {
            "sensor_messages": [
                make_message(SPIKE_PAYLOAD, 0),
                make_message(SPIKE_PAYLOAD, 1, arrival_time=timestamp_at(5)),
                make_message(None, 2, msg_key=None),
            ]
        },
        [
            ("malformed", "no_header", 1, 0, 0, timestamp_at(0), timestamp_at(0)),
            (
                "out_of_range",
                "TEMPERATURE",
                2,
                1,
                2 * len(SPIKE_PAYLOAD),
                timestamp_at(0),
                timestamp_at(5),
            ),
        ],
    ),
    "redelivery_horizon_tradeoff": (
        {
            "sensor_readings": [
                make_reading(delay=delay, reading_id="again")
                for delay in (0, 30, 7200.001)
            ]
        },
        [
            (1, 0, 2, 0.0),
            *((seconds, 1, 1, 0.5) for seconds in (30, 600, 3600, 7200)),
            *((seconds, 2, 0, 1.0) for seconds in (21600, 86400)),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    def write_inputs(name: str) -> str:
        return write_dataset(
            tmp_path_factory.mktemp(name), {"metric_specs": SPECS, **CASES[name][0]}
        )

    data_dirs = {name: write_inputs(name) for name in CASES}
    return run_concurrently(
        lambda name: QUERIES[name](spark, data_dirs[name]).collect(), CASES
    )


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(results, name):
    assert sorted(map(tuple, results[name].result())) == CASES[name][1]
