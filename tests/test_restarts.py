"""Streaming results must match an uninterrupted run regardless of batch boundaries, restarts and reruns."""

from datetime import datetime
from functools import partial
from itertools import pairwise
from pathlib import Path

import pytest

from gaugewell.plans.ingestion import queries as ingestion
from gaugewell.plans.live import queries as live
from gaugewell.plans.registry import discover_queries
from gaugewell.plans.sql import expected_result_sql
from gaugewell.streaming.runtime import StreamSettings
from tests.builders import add_file, generate_edge_case_tables, write_dataset
from tests.compare import assert_same_rows, run_concurrently

QUERIES = discover_queries()
STREAMING_QUERIES = [
    *(
        name
        for name, query in QUERIES.items()
        if query.__module__ == live.__name__ and expected_result_sql(query)
    ),
    *(
        query.__name__
        for query in (ingestion.stream_to_lake, ingestion.stream_to_catalog_table)
    ),
    *(
        query.__name__
        for query in (ingestion.stream_to_three_sinks, ingestion.route_dead_letters)
    ),
]
ORDERED_QUERIES = [
    "stream_minute_aggregates",
    "stream_sliding_stats",
    "stream_device_sessions",
    "stream_deduplicate",
    "stream_silence_alerts",
    "stream_range_alerts",
    "stream_join_metrics",
    "stream_corrected_aggregates",
]
IDEMPOTENT_QUERIES = [
    "replay_without_checkpoint",
    "restart_from_checkpoint",
    "resume_from_committed_offsets",
    "ingest_evolved_schema",
    "publish_audited_days",
    "rebuild_minute_aggregates",
    "merge_late_into_aggregates",
    "expire_and_downsample",
    "lake_commit_history",
    "rollup_hours_days",
    "approx_distinct_counts",
    "quality_report",
    "run_fault_drill",
]
# The cutoffs fall inside bursts, so windows, sessions, streaks and redeliveries all span them.
CUTOFF_TIMES = [
    datetime(2024, 3, 6, 11, 59, 47),
    datetime(2024, 3, 6, 12, 0, 58),
    datetime(2024, 3, 7, 0, 0, 4),
]


def delete_last_commits(root_dir: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between writing and committing a batch."""
    for offsets_dir in root_dir.rglob("offsets"):
        latest_batch_id = max(
            int(path.name) for path in offsets_dir.iterdir() if path.name.isdigit()
        )
        for name in (str(latest_batch_id), f".{latest_batch_id}.crc"):
            (offsets_dir.parent / "commits" / name).unlink(missing_ok=True)


@pytest.fixture(scope="module")
def interrupted(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("growing")
    output_dir = tmp_path_factory.mktemp("outputs")
    tables = generate_edge_case_tables()
    streamed_tables = {
        name: tables.pop(name) for name in ("sensor_readings", "sensor_messages")
    }
    write_dataset(data_dir, tables)
    for start, end in pairwise([datetime.min, *CUTOFF_TIMES, datetime.max]):
        for table, rows in streamed_tables.items():
            add_file(
                data_dir,
                table,
                [row for row in reversed(rows) if start <= row["arrival_time"] < end],
            )
        futures = run_concurrently(
            lambda name: QUERIES[name](
                spark, str(data_dir), f"{output_dir}/{name}"
            ).toArrow(),
            STREAMING_QUERIES,
        )
        assert {
            name: future.exception()
            for name, future in futures.items()
            if future.exception()
        } == {}
        if end == CUTOFF_TIMES[1]:
            delete_last_commits(output_dir)
    return data_dir, futures


@pytest.fixture(scope="module")
def in_small_batches(spark, tmp_path_factory):
    """Run the queries on a backlog several times the batch size, stored as one file per topic partition."""
    data_dir = tmp_path_factory.mktemp("backlog")
    output_dir = tmp_path_factory.mktemp("sliced")
    tables = generate_edge_case_tables()
    readings = tables.pop("sensor_readings")
    write_dataset(data_dir, tables)
    for partition in {row["partition_id"] for row in readings}:
        add_file(
            data_dir,
            "sensor_readings",
            [row for row in readings if row["partition_id"] == partition],
        )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            live, "StreamSettings", partial(StreamSettings, batch_bytes=32_000)
        )
        futures = run_concurrently(
            lambda name: QUERIES[name](
                spark, str(data_dir), f"{output_dir}/{name}"
            ).toArrow(),
            ORDERED_QUERIES,
        )
    return data_dir, output_dir, futures


@pytest.fixture(scope="module")
def repeated(spark, awkward, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("repeated")

    def run_twice(name: str) -> list:
        return [
            QUERIES[name](spark, awkward, f"{output_dir}/{name}").toArrow()
            for _ in range(2)
        ]

    return run_concurrently(run_twice, IDEMPOTENT_QUERIES)


@pytest.mark.parametrize("name", IDEMPOTENT_QUERIES)
def test_query_is_idempotent(repeated, name):
    assert_same_rows(*repeated[name].result())
