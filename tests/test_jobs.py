"""Tests for the persisted output of batch jobs, including crash recovery and idempotency."""

import json
import re
from datetime import datetime
from itertools import pairwise

import pytest
from pyspark.sql.functions import collect_list, sort_array

from gaugewell import schemas
from gaugewell.jobs import (
    audit,
    backfill,
    maintenance,
    nightly,
    producer,
    recovery,
    reports,
    snapshot_expiry,
)
from gaugewell.jobs.evolution import load_evolving_messages
from gaugewell.jobs.history import CommitHistory
from gaugewell.operators import task_sizes
from gaugewell.operators.faults import FaultModel
from gaugewell.operators.messages import decode_messages
from gaugewell.operators.validation import (
    split_accepted_rejected,
    with_rejection_reason,
)
from gaugewell.sources.batch_folder import BatchId
from gaugewell.sources.datasets import Dataset
from gaugewell.sources.storage import create_small_df
from gaugewell.sources.table import Table, ensure_lake, ensure_table
from gaugewell.sources.topics import FolderTopic
from tests.builders import (
    NOON,
    SimulatedCrash,
    timestamp_at,
    inject_crash,
    make_lake_df,
    make_messages_df,
    payload_of,
    make_reading,
    make_readings_df,
)
from tests.compare import assert_same_rows

SECONDS_PER_DAY = 86_400


@pytest.fixture
def lake(spark, tmp_path):
    return ensure_lake(spark, f"{tmp_path}/lake")


def test_compaction_merges_files_and_removes_duplicates(spark, lake):
    rows = [make_reading(n) for n in range(400)] + [make_reading(SECONDS_PER_DAY, None)]
    for _ in range(2):
        lake.append(make_lake_df(spark, rows).repartition(3), arranged=True)
    report = sorted(map(tuple, maintenance.compact(lake, deduplicating=True).collect()))
    assert report == [("2024-03-06", 6, 800, 1, 400), ("2024-03-07", 2, 2, 1, 1)]
    assert_same_rows(lake.read(), make_lake_df(spark, rows))


def test_compaction_uses_single_sort_and_no_hash_aggregate(
    spark, lake, monkeypatch, capsys
):
    rows = [make_reading(n // 4, device_id=f"d{n % 2}") for n in reversed(range(40))]
    lake.append(make_lake_df(spark, rows * 2))
    original_writer = lake._writer
    monkeypatch.setattr(
        lake,
        "_writer",
        lambda df, arranged: df.explain() or original_writer(df, arranged),
    )
    maintenance.compact(lake, deduplicating=True)
    assert re.findall(r"Sort |Aggregate|Exchange ", capsys.readouterr().out) == [
        "Sort ",
        "Exchange ",
    ]
    stored_rows = lake.read().select(*schemas.SERIES_KEY, "event_time").collect()
    assert stored_rows == sorted(stored_rows)
    assert_same_rows(lake.read(), make_lake_df(spark, rows))


@pytest.mark.parametrize("deduplicating", [False, True])
def test_compaction_sorts_large_file_in_parallel_before_write_stage(
    spark, lake, monkeypatch, deduplicating
):
    monkeypatch.setattr(task_sizes, "ROWS_PER_TASK", 100)
    rows = [make_reading(n // 4, device_id=f"d{n % 2}") for n in reversed(range(1000))]
    lake.append(make_lake_df(spark, rows * 2))
    original_writer = lake._writer
    plans = []
    original_conf = spark.conf.getAll

    def capture_write_plan(df, arranged):
        plans.append(
            spark.sql(
                f"EXPLAIN INSERT INTO {lake.name} BY NAME TABLE {{rows}}", rows=df
            )
            .first()
            .plan
        )
        return original_writer(df, arranged)

    monkeypatch.setattr(lake, "_writer", capture_write_plan)
    assert (
        maintenance.compact(lake, deduplicating=deduplicating).first().files_after == 1
    )
    assert re.findall(r"Sort |Aggregate|Exchange ", plans[0]) == [
        "Exchange ",
        "Sort ",
        "Exchange ",
    ]
    num_partitions = int(re.search(r"rangepartitioning\(.*?, (\d+)\)", plans[0])[1])
    stored_rows = lake.read().select(*schemas.SERIES_KEY, "event_time").collect()
    assert (
        num_partitions >= 20
        and sum(curr < prev for prev, curr in pairwise(stored_rows)) < num_partitions
    )
    assert_same_rows(
        lake.read(), make_lake_df(spark, rows if deduplicating else rows * 2)
    )
    assert spark.conf.getAll == original_conf


def test_range_partitioned_compaction_respects_target_size_and_keeps_small_partitions_sorted(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(task_sizes, "ROWS_PER_TASK", 50)
    same_timestamp_rows = [
        make_reading(0, None if n % 2 else 20.0, device_id="d1" if n % 3 else None)
        for n in range(900)
    ]
    rows = same_timestamp_rows + [make_reading(SECONDS_PER_DAY - n) for n in range(90)]
    lake.append(make_lake_df(spark, rows * 2).repartition(6), arranged=True)
    target_bytes = (
        max(day.bytes for day in maintenance.files_per_day(lake).collect()) // 3 + 1
    )
    report = sorted(
        map(
            tuple,
            maintenance.compact(
                lake, target_bytes=target_bytes, deduplicating=True
            ).collect(),
        )
    )
    assert report[0] == ("2024-03-06", 6, 1800, 3, 900)
    for file in (
        lake.read(["2024-03-07"]).select("_metadata.file_path").distinct().collect()
    ):
        event_times = spark.read.parquet(file.file_path).select("event_time").collect()
        assert event_times == sorted(event_times)
    assert_same_rows(lake.read(), make_lake_df(spark, rows))


def test_compaction_splits_large_partition_without_increasing_file_count(spark, lake):
    lake.append(
        make_lake_df(spark, [make_reading(n) for n in range(900)]).repartition(9),
        arranged=True,
    )
    target_bytes = maintenance.files_per_day(lake).first().bytes // 3 + 1
    assert maintenance.compact(lake, target_bytes=target_bytes).first().files_after == 3
    assert maintenance.compact(lake, target_bytes=1).first().files_after == 3
    assert lake.read().count() == 900


def test_only_partitions_with_new_rows_need_recompaction(spark, lake):
    lake.append(
        make_lake_df(spark, [make_reading(0), make_reading(SECONDS_PER_DAY)] * 2)
    )
    with inject_crash(lake, "_switch"), pytest.raises(SimulatedCrash):
        maintenance.compact(lake)
    assert (maintenance.find_uncompacted_days(lake), lake.read().count()) == (
        {"2024-03-06", "2024-03-07"},
        4,
    )
    maintenance.compact(lake, deduplicating=True)
    assert maintenance.compact(lake, maintenance.find_uncompacted_days(lake)).isEmpty()
    lake.append(make_lake_df(spark, [make_reading(1)]))
    assert (maintenance.find_uncompacted_days(lake), lake.read().count()) == (
        {"2024-03-06"},
        3,
    )


def test_purge_skips_unaffected_partitions_and_is_idempotent(spark, lake):
    lake.append(
        make_lake_df(
            spark,
            [
                make_reading(-SECONDS_PER_DAY),
                make_reading(-1),
                make_reading(0),
                make_reading(0, device_id="d2"),
                make_reading(SECONDS_PER_DAY),
            ],
        )
    )
    roster_df = create_small_df(
        spark, [{"device_id": "d1", "retired_at": NOON}], schemas.ROSTER_ENTRY
    )
    unaffected_files = lake.read(["2024-03-05"]).inputFiles()
    report = sorted(
        map(tuple, maintenance.purge_retired_devices(lake, roster_df).collect())
    )
    assert report == [
        ("2024-03-05", 1, 0, 1, 0),
        ("2024-03-06", 3, 1, 2, 1),
        ("2024-03-07", 1, 1, 0, 1),
    ]
    locations = lake.locations()
    assert {
        row.rows_deleted
        for row in maintenance.purge_retired_devices(lake, roster_df).collect()
    } == {0}
    assert (
        lake.locations() == locations
        and lake.read(["2024-03-05"]).inputFiles() == unaffected_files
    )


def test_interrupted_retention_does_not_lose_or_double_count_rows(
    spark, specs, lake, tmp_path
):
    summary_table = ensure_table(
        spark, f"{tmp_path}/summaries", maintenance.HOURLY_SUMMARY_SCHEMA, "day"
    )
    lake.append(
        make_lake_df(
            spark,
            [
                make_reading(0, 20.0),
                make_reading(1, 22.0),
                make_reading(2, None),
                make_reading(3600, 25.0),
            ],
        )
    )
    with inject_crash(lake, "_switch"), pytest.raises(SimulatedCrash):
        maintenance.apply_retention(lake, summary_table, specs, timestamp_at(3600))
    assert lake.read().count() == 4
    lake.append(make_lake_df(spark, [make_reading(3, 27.0)]))
    for _ in range(2):
        maintenance.apply_retention(lake, summary_table, specs, timestamp_at(3600))
    history_df = maintenance.hourly_history(lake, summary_table, specs).orderBy(
        "hour_start"
    )
    hourly_stats = history_df.select(
        "tier", "reading_count", "value_count", "avg_value"
    ).collect()
    assert list(map(tuple, hourly_stats)) == [
        ("summary", 4, 3, 23.0),
        ("raw", 1, 1, 25.0),
    ]


@pytest.mark.parametrize(
    ("partition_by", "file_format"), [("day", "parquet"), (None, "json")]
)
def test_compaction_of_generic_table_preserves_duplicates(
    spark, tmp_path, partition_by, file_format
):
    df = spark.range(0, 12, numPartitions=4).selectExpr(
        "id % 2 AS n", "X'00FF' AS payload", "'2024-03-06' AS day"
    )
    table = ensure_table(spark, str(tmp_path), df.schema, partition_by, file_format)
    table.append(df, arranged=True)
    assert maintenance.compact(table).first()[1:] == (4, 12, 1, 12)
    assert_same_rows(table.read(), df)


def test_large_unpartitioned_table_without_series_key_compacts_to_one_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(task_sizes, "ROWS_PER_TASK", 10)
    df = spark.range(0, 120, numPartitions=4).selectExpr("id % 2 AS n")
    table = ensure_table(spark, str(tmp_path), df.schema, None, "json")
    table.append(df, arranged=True)
    assert maintenance.compact(table).first()[1:] == (4, 120, 1, 120)
    assert_same_rows(table.read(), df)


def test_nightly_maintenance_recovers_from_crash_and_keeps_aggregates_of_expired_readings(
    spark, specs, lake, tmp_path
):
    unpurged_rows = [
        make_reading(-SECONDS_PER_DAY),
        make_reading(-1),
        make_reading(0),
        make_reading(SECONDS_PER_DAY, device_id="d2"),
    ]
    lake.append(
        make_lake_df(
            spark,
            unpurged_rows * 2 + [make_reading(60), make_reading(2 * SECONDS_PER_DAY)],
        )
    )
    minute_table = backfill.rebuild_minute_aggregates(
        lake.read(), specs, f"{tmp_path}/minutes"
    )
    roster_df = create_small_df(
        spark,
        [{"device_id": "d1", "retired_at": timestamp_at(60)}],
        schemas.ROSTER_ENTRY,
    )
    for table, commits_before_crash in ((minute_table, 1), (lake, 1)):
        with inject_crash(table, "_switch", after=commits_before_crash), pytest.raises(
            SimulatedCrash
        ):
            nightly.maintain_tables(lake, minute_table, roster_df, specs, NOON)
    lake.append(make_lake_df(spark, [make_reading(-SECONDS_PER_DAY, 25.0)]))
    nightly.maintain_tables(lake, minute_table, roster_df, specs, NOON)
    assert_same_rows(lake.read(), make_lake_df(spark, unpurged_rows[2:]))
    expected_table = backfill.rebuild_minute_aggregates(
        make_lake_df(spark, unpurged_rows), specs, f"{tmp_path}/expected"
    )
    assert_same_rows(minute_table.read(), expected_table.read())


def test_snapshot_expiry_is_idempotent(spark, awkward, tmp_path):
    as_of = datetime(2024, 3, 10)
    first_run = snapshot_expiry.expire_snapshots(
        *Dataset(spark, awkward).catalog_export, f"{tmp_path}/1", as_of
    )
    second_run = snapshot_expiry.expire_snapshots(
        *Dataset(spark, f"{tmp_path}/1").catalog_export, f"{tmp_path}/2", as_of
    )
    assert {row.status for row in first_run.report.collect()} == {
        "current",
        "history",
        "expired",
        "orphan",
        "recent",
    }
    assert_same_rows(
        second_run.file_statuses, first_run.file_statuses.where("NOT to_remove")
    )
    assert second_run.files_to_remove.isEmpty()


def test_snapshot_expiry_does_not_broadcast_file_metadata(
    spark, awkward, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(snapshot_expiry, "save_table", lambda df, path: df)
    catalog_export = Dataset(spark, awkward).catalog_export
    snapshot_expiry.expire_snapshots(
        *catalog_export, str(tmp_path), datetime(2024, 3, 10)
    ).file_statuses.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_rebuild_and_merge_rewrite_only_affected_partitions(spark, specs, tmp_path):
    initial_df = make_lake_df(
        spark,
        [
            make_reading(-SECONDS_PER_DAY),
            make_reading(0),
            make_reading(SECONDS_PER_DAY),
        ],
    )
    table = backfill.rebuild_minute_aggregates(initial_df, specs, str(tmp_path))
    unaffected_files = table.read(["2024-03-05"]).inputFiles()
    corrected_df = make_lake_df(spark, [make_reading(60, 20.0), make_reading(120)])
    backfill.rebuild_minute_aggregates(
        corrected_df, specs, table.path, first_day="2024-03-06"
    )
    late_df = make_readings_df(spark, [make_reading(61, 30.0), make_reading(180)])
    for _ in range(2):
        backfill.merge_late_readings(table, late_df, specs, BatchId("late", 0))
    windows = (
        table.read()
        .orderBy("window_start")
        .select("reading_count", "avg_value", "outcome")
        .collect()
    )
    assert list(map(tuple, windows)) == [
        (1, 20.0, None),
        (2, 25.0, "updated"),
        (1, 20.0, None),
        (1, 20.0, "inserted"),
    ]
    assert table.read(["2024-03-05"]).inputFiles() == unaffected_files


def test_audit_accounts_for_every_row_and_unpublishes_partitions_that_fail_later(
    spark, specs, awkward, tmp_path
):
    lake_df = Dataset(spark, awkward).lake
    tables = audit.AuditedTables.under(spark, str(tmp_path))
    audit.publish_audited_days(lake_df, specs, tables)
    unpublished_df = lake_df.join(tables.published.read(), "reading_id", "left_anti")
    assert_same_rows(tables.quarantine.read().drop("reason"), unpublished_df)
    assert {row.passed for row in tables.audits.read().collect()} == {True, False}
    audit.publish_audited_days(lake_df, specs, tables, max_null_rate=-1)
    assert (
        tables.published.read().isEmpty()
        and tables.quarantine.read().count() == lake_df.count()
    )


def test_quality_report_passes_clean_data_and_fails_empty_table(spark, tmp_path):
    specs = create_small_df(
        spark,
        [{"metric": "<T>", "unit": "celsius", "lo": 0.0, "hi": 50.0}],
        schemas.METRIC_SPEC,
    )
    for rows, should_pass in (
        ([make_reading(0, metric="<T>"), make_reading(10, metric="<T>")], True),
        ([], False),
    ):
        assert (
            reports.publish_quality_report(
                make_lake_df(spark, rows), specs, str(tmp_path), timestamp_at(20)
            ).passed
            is should_pass
        )
        report = json.loads((tmp_path / "report.json").read_text())
        assert (
            report["passed"] is should_pass
            and [check["passed"] for check in report["checks"]] == [should_pass] * 5
        )
        assert (tmp_path / "report.html").read_text().count("<td>&lt;T&gt;</td>") == 5


def test_gauge_export_overwrites_existing_file(spark, tmp_path):
    for gauge in (("consumer_lag", "3", 17), ("range_passed", 'a"b', 1)):
        gauges_df = spark.createDataFrame(
            [gauge], "gauge string, subject string, gauge_value bigint"
        )
        reports.export_gauges(gauges_df, f"{tmp_path}/metrics.prom")
    lines = (tmp_path / "metrics.prom").read_text().splitlines()
    assert lines[1:] == [
        "# TYPE sensor_range_passed gauge",
        'sensor_range_passed{day="a\\"b"} 1',
    ]


def test_fault_log_matches_published_messages(spark, specs, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic", "drill")
    model = FaultModel(7, 0.1, 0.2, 0.0, 0.3)
    lake_df = make_lake_df(spark, [make_reading(n) for n in range(200)])
    producer.publish_faulty_readings(lake_df, specs, topic, f"{tmp_path}/log", model)
    received_rows = (
        decode_messages(topic.read_retained(spark))
        .groupBy("reading_id", "value")
        .count()
        .collect()
    )
    observed_faults = {
        (row.reading_id, "duplicate") for row in received_rows if row["count"] == 2
    }
    changed_rows = [row for row in received_rows if row.value != 20]
    observed_faults |= {
        (row.reading_id, "out_of_range_spike" if row.value else "null_value")
        for row in changed_rows
    }
    assert len(received_rows) == 200
    assert observed_faults == {
        (row.reading_id, row.fault)
        for row in Table(spark, f"{tmp_path}/log").read().collect()
    }


def test_published_messages_are_partitioned_by_device_and_ordered_by_arrival(
    spark, specs, tmp_path
):
    topic = FolderTopic(f"{tmp_path}/topic", partitions=3)
    for start in (0, 1000):
        lake_df = make_lake_df(
            spark,
            [make_reading(start + 200 - n, device_id=f"d{n % 7}") for n in range(200)],
        )
        producer.publish_faulty_readings(
            lake_df, specs, topic, f"{tmp_path}/log", FaultModel(duplicate_rate=0.2)
        )
    published = topic.read_retained(spark).toPandas().sort_values("msg_offset")
    assert set(
        published.groupby(published["msg_key"].map(bytes))["partition_id"].nunique()
    ) == {1}
    for _, partition in published.groupby("partition_id"):
        assert list(partition["msg_offset"]) == list(range(len(partition)))
        assert partition["arrival_time"].is_monotonic_increasing


def test_backlog_is_ingested_exactly_once_when_offset_commit_fails(spark, tmp_path):
    payloads = [
        payload_of(make_reading()),
        payload_of(make_reading()),
        b"made-up junk",
        payload_of(make_reading()),
    ]
    commit = {
        "consumer_group": "g",
        "topic": schemas.READINGS_TOPIC,
        "partition_id": 0,
        "committed_offset": 1,
    }
    reader = recovery.BacklogReader.under(spark, str(tmp_path))
    reader.take_over(
        create_small_df(
            spark, [{**commit, "commit_time": NOON}], schemas.OFFSET_COMMIT
        ),
        "g",
    )
    with inject_crash(reader.positions, "_switch"), pytest.raises(SimulatedCrash):
        reader.catch_up(make_messages_df(spark, payloads[:3]))
    reader.catch_up(make_messages_df(spark, payloads))
    stored_rows = (
        reader.output.read()
        .orderBy("msg_offset")
        .select("msg_offset", "payload")
        .collect()
    )
    assert list(map(tuple, stored_rows)) == [(1, None), (2, payloads[2]), (3, None)]
    assert reader.positions.read().first().committed_offset == 4


def test_dead_letter_replay_is_idempotent(spark, specs, tmp_path):
    rows = [
        make_reading(),
        make_reading(metric=" temperature"),
        make_reading(value=68.0, unit="fahrenheit"),
        make_reading(value=99.0),
    ]
    split_dfs = split_accepted_rejected(
        with_rejection_reason(make_readings_df(spark, rows), specs)
    )
    accepted, dead_letters = (
        ensure_table(spark, f"{tmp_path}/{n}", df.schema)
        for n, df in enumerate(split_dfs)
    )
    accepted.append(split_dfs[0])
    dead_letters.append(split_dfs[1])
    with inject_crash(dead_letters, "rewrite"), pytest.raises(SimulatedCrash):
        recovery.replay_dead_letters(dead_letters, accepted, specs)
    for _ in range(2):
        retried_df = recovery.replay_dead_letters(dead_letters, accepted, specs)
    stored_rows = [
        (row.metric, row.value, row.unit) for row in accepted.read().collect()
    ]
    assert stored_rows == [("TEMPERATURE", 20.0, "celsius")] * 3
    assert (
        [row.value for row in dead_letters.read().collect()]
        == [row.value for row in retried_df.collect()]
        == [99.0]
    )


def test_schema_evolution_adds_columns_without_rewriting_files(spark, lake, tmp_path):
    lake.append(make_lake_df(spark, [make_reading()]))
    old_files = set(lake.read().inputFiles())
    undecodable_table = ensure_table(spark, f"{tmp_path}/aside", schemas.UNDECODABLE)
    load_evolving_messages(
        make_messages_df(spark, [payload_of(make_reading(firmware="2.1"), 2), None]),
        lake,
        undecodable_table,
    )
    assert [row.firmware for row in lake.read().orderBy("reading_id").collect()] == [
        None,
        "2.1",
    ]
    assert (
        old_files < set(lake.read().inputFiles())
        and undecodable_table.read().first().msg_offset == 1
    )


def test_commit_history_supports_time_travel_and_incremental_reads(spark, tmp_path):
    history = CommitHistory(spark, str(tmp_path))
    history.append(
        make_readings_df(
            spark,
            [make_reading(0, 1.0), make_reading(29.999, 2.0), make_reading(30, 3.0)],
        )
    )
    history.append(
        make_readings_df(
            spark,
            [
                make_reading(59, 4.0),
                make_reading(-SECONDS_PER_DAY, 5.0, delay=SECONDS_PER_DAY + 600),
            ],
        )
    )

    def collect_sorted_values(df) -> list[float]:
        return df.agg(sort_array(collect_list("value"))).first()[0]

    assert [
        row.total_rows for row in history.commits().orderBy("commit_number").collect()
    ] == [2, 4, 5]
    assert [collect_sorted_values(history.as_of(version)) for version in (0, 1, 3)] == [
        [],
        [1, 2],
        [1, 2, 3, 4, 5],
    ]
    assert collect_sorted_values(history.added_between(1, 2)) == [3, 4]
    assert all(
        "day=2024-03-05" in path for path in history.added_between(2, 3).inputFiles()
    )
