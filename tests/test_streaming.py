"""Tests for checkpointing, state, failure recovery and connectors in the streaming jobs."""

import base64
import json
from dataclasses import replace
from datetime import UTC, timedelta
from unittest.mock import Mock, patch

import pytest
from pyspark.errors import StreamingQueryException

from gaugewell import schemas
from gaugewell.operators import faults
from gaugewell.operators.offsets import compute_group_lag
from gaugewell.operators.readings import to_raw_readings
from gaugewell.operators.validation import filter_in_range_readings
from gaugewell.plans.live import queries as live
from gaugewell.sources import catalog
from gaugewell.sources.datasets import Dataset
from gaugewell.sources.storage import create_small_df
from gaugewell.sources.table import Table, ensure_table
from gaugewell.sources.topics import FolderTopic, KafkaTopic, rename_kafka_columns
from gaugewell.streaming import ingest, windows
from gaugewell.streaming.arrivals import run_in_arrival_order
from gaugewell.streaming.health import START, summarize_health, supervise
from gaugewell.streaming.redeliveries import start_deduplication
from gaugewell.streaming.runtime import (
    CheckpointMismatch,
    StreamSettings,
    append_stream,
    await_all,
    checkpointed_write,
    run_stages,
    running,
)
from gaugewell.streaming.side_outputs import DeadLetterQueue
from tests.builders import (
    NOON,
    SPECS,
    add_file,
    make_message,
    make_messages_df,
    payload_of,
    make_reading,
    write_dataset,
)
from tests.compare import assert_same_rows

# Synthetic payload that cannot be decoded.
MALFORMED_PAYLOAD = b"\xffnot avro"


@pytest.fixture
def data(spark, tmp_path):
    messages = [
        make_message(payload_of(make_reading()), 0),
        make_message(MALFORMED_PAYLOAD, 1),
    ]
    return Dataset(
        spark,
        write_dataset(tmp_path, {"metric_specs": SPECS, "sensor_messages": messages}),
    )


@pytest.fixture
def settings(tmp_path):
    return StreamSettings(f"{tmp_path}/checkpoint", state_partitions=2)


@pytest.fixture
def deliver(tmp_path):
    return lambda *rows: add_file(tmp_path, "sensor_readings", list(rows))


def test_lost_checkpoint_raises_until_replaced_by_replay(
    spark, data, deliver, settings, tmp_path
):
    lake_path = f"{tmp_path}/lake"
    fresh_settings = StreamSettings(f"{tmp_path}/fresh")
    deliver(make_reading())
    await_all(ingest.append_to_lake(data.reading_stream, lake_path, settings))
    deliver(make_reading())
    with pytest.raises(CheckpointMismatch):
        ingest.append_to_lake(data.reading_stream, lake_path, fresh_settings)
    await_all(ingest.start_replay(data.reading_stream, lake_path, fresh_settings))
    deliver(make_reading())
    await_all(ingest.append_to_lake(data.reading_stream, lake_path, fresh_settings))
    assert_same_rows(Table(spark, lake_path).read(), to_raw_readings(data.readings))


def test_checkpoint_with_missing_offsets_is_rejected(data, deliver, settings, tmp_path):
    deliver(make_reading())
    await_all(ingest.append_to_lake(data.reading_stream, f"{tmp_path}/lake", settings))
    (tmp_path / "checkpoint/offsets/0").unlink()
    with pytest.raises(CheckpointMismatch):
        ingest.append_to_lake(data.reading_stream, f"{tmp_path}/lake", settings)


def test_message_replay_is_idempotent(spark, data, settings, tmp_path):
    lake_path = f"{tmp_path}/lake"
    dlq_path = f"{tmp_path}/aside"
    await_all(ingest.start_ingest(data.topic_stream, lake_path, dlq_path, settings))
    await_all(
        ingest.start_ingest(
            data.topic_stream,
            lake_path,
            dlq_path,
            StreamSettings(f"{tmp_path}/fresh"),
            replaying=True,
        )
    )
    assert Table(spark, lake_path).read().count() == 1
    assert [
        (row.msg_offset, row.payload) for row in Table(spark, dlq_path).read().collect()
    ] == [(1, MALFORMED_PAYLOAD)]


def test_live_stream_commits_at_configured_interval(spark, data, deliver, tmp_path):
    settings = StreamSettings(
        f"{tmp_path}/checkpoint", live=True, commit_interval=timedelta(milliseconds=200)
    )
    query = ingest.append_to_lake(data.reading_stream, f"{tmp_path}/lake", settings)
    try:
        for expected_count in (1, 2):
            deliver(make_reading())
            query.processAllAvailable()
            assert Table(spark, f"{tmp_path}/lake").read().count() == expected_count
    finally:
        query.stop()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


@pytest.mark.parametrize("job", ["minutes", "sessions", "distinct"])
def test_state_stores_evict_expired_state(data, deliver, settings, tmp_path, job):
    deliver(
        *(make_reading(100 * n) for n in range(20)),
        make_reading(20_000),
        make_reading(10**8, delay=20_000 - 10**8),
    )
    stream = data.reading_stream
    path = f"{tmp_path}/table"
    query = {
        "minutes": lambda: windows.start_minute_aggregates(
            stream, data.specs, path, settings
        ),
        "sessions": lambda: windows.start_device_sessions(stream, path, settings),
        "distinct": lambda: start_deduplication(stream, path, settings),
    }[job]()
    await_all(query)
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1


def test_stateful_stream_writes_one_file_per_day_and_commit(
    spark, data, deliver, tmp_path
):
    deliver(*(make_reading(device_id=f"d{n}") for n in range(20)), make_reading(100))
    settings = StreamSettings(f"{tmp_path}/checkpoint", state_partitions=4)
    await_all(
        windows.start_minute_aggregates(
            data.reading_stream, data.specs, f"{tmp_path}/table", settings
        )
    )
    closed_windows_df = Table(spark, f"{tmp_path}/table").read()
    assert (closed_windows_df.count(), len(closed_windows_df.inputFiles())) == (20, 1)


def test_interval_join_evicts_rows_that_can_no_longer_match(
    spark, data, deliver, tmp_path
):
    deliver(
        make_reading(0, 9.0, metric="VIBRATION"),
        *(make_reading(seconds) for seconds in (30, 31, 39, 40, 100)),
    )
    assert (
        live.stream_join_metrics(spark, data.folder, f"{tmp_path}/out")
        .first()
        .match_count
        == 1
    )
    assert (
        spark.read.parquet(f"{tmp_path}/out/checkpoint/carried/stream-*").count() == 2
    )


def test_silence_alert_is_emitted_before_series_resumes(spark, data, deliver, tmp_path):
    def deliver_and_get_alerts(*rows) -> list[str]:
        deliver(*rows)
        alerts_df = live.stream_silence_alerts(
            spark, data.folder, f"{tmp_path}/out"
        ).filter("device_id = 'd1'")
        return [row.alert for row in alerts_df.orderBy("alert_time").collect()]

    assert (
        deliver_and_get_alerts(make_reading(0), make_reading(10, device_id="other"))
        == []
    )
    assert deliver_and_get_alerts(make_reading(10.001, device_id="other")) == ["silent"]
    assert deliver_and_get_alerts(make_reading(-60), make_reading(50)) == [
        "silent",
        "recovered",
    ]


def test_heavy_hitter_counts_accumulate_across_restarts(spark, data, deliver, tmp_path):
    for batch in range(2):
        deliver(
            *(
                make_reading(device_id="busy" if n % 50 == 0 else f"{batch}-{n}")
                for n in range(1500)
            )
        )
        heavy_hitters = live.heavy_hitter_devices(
            spark, data.folder, f"{tmp_path}/out"
        ).collect()
    assert [(row.device_id, row.total_rows) for row in heavy_hitters] == [
        ("busy", 3000)
    ]
    assert 57 <= heavy_hitters[0].estimated_rows <= 60


def test_summary_remains_readable_after_next_batch_replaces_it(
    spark, data, deliver, tmp_path
):
    reports = []
    for _ in range(2):
        deliver(make_reading())
        reports.append(live.heavy_hitter_devices(spark, data.folder, f"{tmp_path}/out"))
    assert [report_df.first().total_rows for report_df in reports] == [1, 2]


def test_streaming_fault_injection_matches_batch(
    spark, data, deliver, settings, tmp_path
):
    deliver(*(make_reading(n) for n in range(300)))

    def inject_all_faults(readings_df):
        return faults.inject_duplicates(
            faults.inject_faults(
                filter_in_range_readings(to_raw_readings(readings_df), data.specs)
            )
        )

    await_all(
        append_stream(
            inject_all_faults(data.reading_stream), f"{tmp_path}/table", settings
        )
    )
    assert_same_rows(
        Table(spark, f"{tmp_path}/table").read(), inject_all_faults(data.readings)
    )


def test_job_failing_between_sink_writes_restarts_without_duplicates(
    spark, data, settings, tmp_path
):
    sinks = ingest.Sinks.under(
        str(tmp_path), FolderTopic(f"{tmp_path}/forwarded", schemas.DEAD_LETTER_TOPIC)
    )
    original_append = DeadLetterQueue.append
    failures = [OSError("made-up outage")]

    def fail_once(*args):
        if failures:
            raise failures.pop()
        original_append(*args)

    def build_stages():
        return ingest.feed_all_sinks(data.topic, data.specs, sinks, settings)

    with patch.object(DeadLetterQueue, "append", fail_once):
        log_df = supervise(
            spark, build_stages, f"{tmp_path}/health", backoff=timedelta(0)
        )
    landing_health = summarize_health(log_df).filter("branch = 'landing'").first()
    assert (
        landing_health.attempts,
        landing_health.failures,
        landing_health.input_rows,
    ) == (2, 1, 2)
    assert "made-up outage" in log_df.filter("error IS NOT NULL").first().error
    totals = ingest.compute_sink_totals(spark, sinks).collect()
    assert {(row.sink, row.row_count) for row in totals} == {
        ("raw", 1),
        ("dead_letters", 1),
    }
    (dead_letter,) = (
        json.loads(row.payload)
        for row in sinks.dead_letter_topic.read_retained(spark).collect()
    )
    assert (
        dead_letter["reason"],
        dead_letter["msg_offset"],
        base64.b64decode(dead_letter["payload"]),
    ) == ("malformed", 1, MALFORMED_PAYLOAD)


def test_supervise_raises_after_max_restarts(spark, data, settings, tmp_path):
    def build_stages():
        options = {
            "provider": "parquet",
            "location": f"{tmp_path}/lake",
            "strict": True,
        }
        return ingest.feed_table_sink(
            data.topic_stream, "strict_lake", f"{tmp_path}/aside", settings, **options
        )

    with pytest.raises(StreamingQueryException, match="partition 0 offset 1"):
        supervise(
            spark,
            build_stages,
            f"{tmp_path}/health",
            max_restarts=1,
            backoff=timedelta(0),
        )
    assert (
        summarize_health(Table(spark, f"{tmp_path}/health").read()).first().failures
        == 2
    )


def test_progress_between_failures_resets_restart_count(
    spark, data, settings, tmp_path
):
    for offset in (2, 3):
        add_file(tmp_path, "sensor_messages", [make_message(MALFORMED_PAYLOAD, offset)])
    table = ensure_table(spark, f"{tmp_path}/table", schemas.MESSAGE)
    failed_batch_ids = set()

    def fail_every_batch_once(batch_df, batch_id):
        if batch_id not in failed_batch_ids:
            failed_batch_ids.add(batch_id)
            raise OSError("made-up outage")
        table.append(batch_df, batch_id)

    def build_stages():
        messages_df = FolderTopic(data.topic.path, files_per_batch=1).read_messages(
            spark, in_portions=True
        )
        return [
            {
                "flaky": lambda: checkpointed_write(
                    messages_df, fail_every_batch_once, [table], settings
                )
            }
        ]

    log_df = supervise(
        spark, build_stages, f"{tmp_path}/health", max_restarts=1, backoff=timedelta(0)
    )
    assert (summarize_health(log_df).first().failures, table.read().count()) == (3, 4)


def test_startup_failure_is_logged_and_retried_unless_checkpoint_is_lost(
    spark, data, settings, tmp_path
):
    failures = [OSError("made-up outage")] * 2

    def start_query(settings: StreamSettings):
        if failures:
            raise failures.pop()
        return append_stream(data.topic_stream, f"{tmp_path}/table", settings)

    supervise(
        spark,
        lambda: [{"copy": lambda: start_query(settings)}],
        f"{tmp_path}/health",
        backoff=timedelta(0),
    )
    with pytest.raises(CheckpointMismatch):
        supervise(
            spark,
            lambda: [{"copy": lambda: start_query(settings.branch("fresh"))}],
            f"{tmp_path}/health",
        )
    summary = summarize_health(Table(spark, f"{tmp_path}/health").read()).collect()
    assert {row.branch: (row.failures, row.input_rows) for row in summary} == {
        START: (3, 0),
        "copy": (0, 2),
    }


def test_native_table_sink_loses_no_messages_and_requires_original_checkpoint(
    spark, data, settings, tmp_path
):
    def run_ingest(settings: StreamSettings) -> None:
        sink_args = (
            "guarded_lake",
            f"{tmp_path}/aside",
            settings,
            "parquet",
            f"{tmp_path}/lake",
        )
        run_stages(ingest.feed_table_sink(data.topic_stream, *sink_args))

    run_ingest(settings)
    assert (
        spark.table("guarded_lake").count(),
        Table(spark, f"{tmp_path}/aside").read().first().payload,
    ) == (1, MALFORMED_PAYLOAD)
    with pytest.raises(CheckpointMismatch):
        run_ingest(StreamSettings(f"{tmp_path}/fresh"))


def make_reading_message(seconds: float, partition: int = 0) -> dict:
    row = make_reading(seconds, device_id=f"d{partition}")
    return make_message(
        payload_of(row),
        row["msg_offset"],
        partition_id=partition,
        arrival_time=row["arrival_time"],
    )


def test_windows_are_independent_of_batch_size_with_one_file_per_partition(
    spark, specs, settings, tmp_path
):
    for partition in range(3):
        add_file(
            tmp_path,
            "sensor_messages",
            [
                make_reading_message(seconds, partition)
                for seconds in range(0, 1200, 20)
            ],
        )
    topic = FolderTopic(f"{tmp_path}/sensor_messages.parquet", files_per_batch=1)
    small_batch_settings = replace(settings, batch_bytes=10_000)
    sinks = ingest.Sinks.under(str(tmp_path))
    log_df = supervise(
        spark,
        lambda: ingest.feed_all_sinks(topic, specs, sinks, small_batch_settings),
        f"{tmp_path}/health",
    )
    assert [
        row.reading_count
        for row in Table(spark, sinks.minute_aggregates).read().collect()
    ] == [3] * 3 * 19
    health = summarize_health(log_df).filter("branch = 'aggregates'").first()
    assert health.batches > 2 and health.dropped_rows == 0


def test_full_job_switches_to_live_mode_after_catch_up(
    spark, specs, settings, tmp_path
):
    add_file(
        tmp_path, "sensor_messages", [make_reading_message(0), make_reading_message(50)]
    )
    topic = FolderTopic(f"{tmp_path}/sensor_messages.parquet")
    sinks = ingest.Sinks.under(str(tmp_path))
    live_settings = replace(
        settings, live=True, commit_interval=timedelta(milliseconds=200)
    )
    *catch_up_stages, live_stage = ingest.feed_all_sinks(
        topic, specs, sinks, live_settings
    )
    run_stages(catch_up_stages)
    with running(live_stage) as queries:
        add_file(
            tmp_path,
            "sensor_messages",
            [make_reading_message(59), make_reading_message(90)],
        )
        for name in ("landing", "aggregates"):
            queries[name].processAllAvailable()
    run_stages(ingest.feed_all_sinks(topic, specs, sinks, settings))
    totals = ingest.compute_sink_totals(spark, sinks).collect()
    assert {(row.sink, row.message_count) for row in totals} == {
        ("raw", 4),
        ("minute_aggregates", 3),
    }


def test_deduplication_state_is_bounded_by_watermark_not_backlog(
    spark, data, deliver, settings, tmp_path
):
    rows = [make_reading(600 * n) for n in range(2000)]
    deliver(*rows[::-1])
    deliver(
        *(
            {
                **row,
                "arrival_time": row["arrival_time"] + timedelta(hours=2),
                "value": 0.0,
            }
            for row in rows[::2]
        )
    )
    stream = data.reading_stream
    small_batch_settings = replace(settings, batch_bytes=25_000)
    path = f"{tmp_path}/table"
    ordering_stage, dedup_stage = run_in_arrival_order(
        stream,
        small_batch_settings,
        "job",
        lambda df: start_deduplication(df, path, small_batch_settings),
    )
    run_stages([ordering_stage])
    with running(dedup_stage) as queries:
        queries["job"].awaitTermination()
    state_metrics = [
        progress.stateOperators[0] for progress in queries["job"].recentProgress
    ]
    assert (
        max(state.numRowsTotal + state.numRowsRemoved for state in state_metrics)
        < len(rows) / 2
    )
    assert_same_rows(
        Table(spark, path).read(),
        data.readings.filter("value = 20").select(*schemas.READING_COLUMNS),
    )


def test_messages_without_offset_are_rejected(spark, data, settings, tmp_path):
    add_file(
        tmp_path, "sensor_messages", [make_message(payload_of(make_reading()), None)]
    )
    with pytest.raises(
        StreamingQueryException, match="lacks its partition, offset or arrival time"
    ):
        await_all(append_stream(data.topic_stream, f"{tmp_path}/table", settings))


def test_kafka_records_map_to_message_schema(spark):
    kafka_schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    kafka_df = spark.createDataFrame(
        [
            (
                b"d1",
                MALFORMED_PAYLOAD,
                "sensor-readings",
                0,
                0,
                NOON.replace(tzinfo=UTC),
                1,
            )
        ],
        kafka_schema,
    )
    assert_same_rows(
        rename_kafka_columns(kafka_df), make_messages_df(spark, [MALFORMED_PAYLOAD])
    )
    options = KafkaTopic("broker:9092", options={"minPartitions": "64"}).source_options(
        8
    )
    assert (
        options.items()
        >= {"subscribe": "sensor-readings", "startingOffsets": "earliest"}.items()
    )
    assert options["minPartitions"] == "64"
    limited_topic = KafkaTopic("broker:9092", options={"maxOffsetsPerTrigger": "10"})
    assert [
        limited_topic.source_options(8, rate_limited).get("maxOffsetsPerTrigger")
        for rate_limited in (True, False)
    ] == ["10", None]


def test_kafka_lag_uses_broker_reported_offsets(spark):
    topic = KafkaTopic(
        "broker:9092", options={"kafka.security.protocol": "SSL", "minPartitions": "64"}
    )
    with patch("gaugewell.sources.topics._kafka_library") as mock_kafka:
        mock_kafka().common.TopicPartition = (
            lambda topic_name, partition_id: partition_id
        )
        consumer_cls = mock_kafka().clients.consumer.KafkaConsumer
        consumer = consumer_cls.return_value
        consumer.partitionsFor.return_value = [
            Mock(partition=Mock(return_value=partition_id)) for partition_id in range(3)
        ]
        consumer.beginningOffsets.return_value = {0: 5, 1: 2**31, 2: 7}
        consumer.endOffsets.return_value = {0: 50, 1: 2**31 + 4, 2: 7}
        bounds_df = topic.offset_bounds(spark)
    assert consumer_cls.call_args.args[0] == {
        "bootstrap.servers": "broker:9092",
        "security.protocol": "SSL",
    }
    assert consumer.close.called and not consumer.poll.called
    commit = {
        "consumer_group": "g",
        "topic": topic.name,
        "partition_id": 0,
        "committed_offset": 40,
    }
    lag_df = compute_group_lag(
        bounds_df,
        create_small_df(spark, [commit | {"commit_time": NOON}], schemas.OFFSET_COMMIT),
        "g",
    )
    assert {row.partition_id: row.lag for row in lag_df.collect()} == {
        0: 10,
        1: 4,
        2: 0,
    }


def test_iceberg_catalog_config_and_table_ddl(spark):
    # The endpoints and username are placeholders.
    uri = "jdbc:postgresql://db/catalog"
    warehouse = "s3://warehouse"
    config = catalog.build_iceberg_catalog_config(
        "lake", uri, warehouse, {"jdbc.user": "etl"}
    )
    assert config["spark.sql.catalog.lake.jdbc.user"] == "etl"
    ddl = catalog.build_raw_table_ddl("lake.default.raw", "iceberg")
    table_spec = (
        spark._jsparkSession.sessionState().sqlParser().parsePlan(ddl).tableSpec()
    )
    assert (
        table_spec.provider().get(),
        table_spec.properties().apply("format-version"),
    ) == ("iceberg", "2")
