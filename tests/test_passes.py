"""Tests for the number of passes jobs make over their data, and for edge-case rows when passes are shared."""

import pytest
from pyspark import Accumulator, StorageLevel
from pyspark.errors import PythonException
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, udf

from gaugewell import schemas
from gaugewell.jobs import backfill, drill, maintenance, nightly, producer
from gaugewell.operators import group_sizes, joins, numbering, task_sizes
from gaugewell.operators.faults import FaultModel
from gaugewell.operators.messages import encode_messages
from gaugewell.sources.batch_folder import BatchId
from gaugewell.sources.storage import materialize, create_small_df
from gaugewell.sources.table import Table, ensure_lake
from gaugewell.sources.topics import FolderTopic
from tests.builders import (
    NAN,
    NOON,
    SimulatedCrash,
    timestamp_at,
    inject_crash,
    make_lake_df,
    make_messages_df,
    payload_of,
    make_reading,
)
from tests.compare import assert_same_rows

SECONDS_PER_DAY = 86_400
NULL_AND_DUPLICATE_FAULTS = FaultModel(
    null_rate=1, spike_rate=0, late_rate=0, duplicate_rate=1
)


def with_row_counter(df: DataFrame, counter: Accumulator) -> DataFrame:
    """Return the rows unchanged, incrementing ``counter`` each time a row is computed."""
    return df.filter(
        udf(lambda: counter.add(1) or True, "boolean").asNondeterministic()()
    )


@pytest.fixture
def seen(spark):
    return spark.sparkContext.accumulator(0)


@pytest.fixture
def topic(tmp_path):
    return FolderTopic(f"{tmp_path}/topic")


@pytest.fixture
def lake(spark, tmp_path):
    return ensure_lake(spark, f"{tmp_path}/lake")


@pytest.fixture
def roster(spark):
    entries = [
        {"device_id": "d1", "retired_at": NOON},
        {"device_id": "d2"},
        {"retired_at": NOON},
    ]
    return create_small_df(spark, entries, schemas.ROSTER_ENTRY)


def test_drill_builds_messages_and_fault_log_in_one_pass(
    spark, specs, seen, tmp_path, monkeypatch
):
    encode_counter = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        producer,
        "encode_messages",
        lambda df, **kwargs: with_row_counter(
            encode_messages(df, **kwargs), encode_counter
        ),
    )
    lake_df = with_row_counter(
        make_lake_df(spark, [make_reading(n) for n in range(100)]), seen
    )
    report = drill.run_fault_drill(
        lake_df, specs, str(tmp_path), NULL_AND_DUPLICATE_FAULTS
    ).first()
    assert (
        report.sent_messages,
        report.injected_nulls,
        report.injected_duplicates,
    ) == (200, 100, 100)
    # The other pass over the lake only counts its rows.
    assert (seen.value, encode_counter.value) == (2 * 100, 200)


def test_drill_report_uses_three_shuffles_and_no_joins(spark, specs, tmp_path):
    report_df = drill.run_fault_drill(make_lake_df(spark, []), specs, str(tmp_path))
    plan = report_df._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("Exchange"), plan.count("Join"), report_df.count()) == (3, 0, 0)


def test_drill_report_counts_duplicate_and_null_ids_and_skips_days_without_messages(
    spark,
):
    valid = make_reading(0)
    null_reading = make_reading(1, None)
    unsent = [
        make_reading(SECONDS_PER_DAY),
        make_reading(2, metric=None),
        make_reading(3, metric=""),
    ]
    messages_df = make_messages_df(
        spark,
        [
            payload_of(row)
            for row in (valid, valid, null_reading, make_reading(-SECONDS_PER_DAY))
        ],
    )
    raw_df = make_lake_df(
        spark,
        [valid] * 3
        + [null_reading] * 2
        + [make_reading(4, reading_id=None)] * 2
        + unsent,
    )
    faults = [
        (valid, "duplicate"),
        (null_reading, "null_value"),
        (valid, None),
        *((row, "late_event") for row in unsent),
    ]
    log_df = create_small_df(
        spark,
        [{**row, "fault": fault} for row, fault in faults],
        producer.FAULT_LOG_SCHEMA,
    )
    aggregate_rows = [
        {"day": "2024-03-06", "metric": "TEMPERATURE", "reading_count": count}
        for count in (3, None)
    ]
    aggregates_df = create_small_df(spark, aggregate_rows, schemas.MINUTE_AGGREGATE)
    report_df = drill._build_drill_report(
        messages_df,
        log_df,
        raw_df,
        make_messages_df(spark, [payload_of(valid)]),
        aggregates_df,
    )
    assert sorted(map(tuple, report_df.collect())) == [
        ("2024-03-05", "TEMPERATURE", 1, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0),
        ("2024-03-06", "TEMPERATURE", 3, 1, 0, 0, 1, 7, 2, 5, 1, 2, 3),
    ]


def test_producer_detects_hot_keys_and_sizes_sort_from_one_count(
    spark, specs, topic, seen, tmp_path, monkeypatch
):
    sizes = []
    original_write = producer.write_messages
    monkeypatch.setattr(
        producer,
        "write_messages",
        lambda *args: sizes.append(args[-1]) or original_write(*args),
    )
    lake_df = with_row_counter(
        make_lake_df(
            spark, [make_reading(n, value) for n in range(50) for value in (20.0, None)]
        ),
        seen,
    )
    producer.publish_faulty_readings(lake_df, specs, topic, f"{tmp_path}/log")
    assert (seen.value, sizes) == (2 * 100, [100])


def test_skew_from_invalid_or_duplicate_rows_does_not_change_published_readings(
    spark, specs, topic, tmp_path, monkeypatch
):
    monkeypatch.setattr(group_sizes, "SMALL_GROUP_ROWS", 5)
    valid_rows = [make_reading(0, device_id=device) for device in ("d1", "d2", "d3")]
    skewed_rows = [
        make_reading(1, None),
        valid_rows[1],
        make_reading(2, None, device_id=None, reading_id=None),
    ] * 20
    producer.publish_faulty_readings(
        make_lake_df(spark, valid_rows * 2 + skewed_rows),
        specs,
        topic,
        f"{tmp_path}/log",
        NULL_AND_DUPLICATE_FAULTS,
    )
    published = producer.decode_published_readings(topic.read_retained(spark)).collect()
    assert sorted(row.reading_id for row in published) == sorted(
        row["reading_id"] for row in valid_rows * 2
    )


def test_producer_skips_invalid_rows_and_logs_duplicate_reading_once(
    spark, specs, topic, tmp_path
):
    valid = make_reading(0.000_25)
    invalid_rows = [
        make_reading(1, None),
        make_reading(2, NAN),
        make_reading(3, metric=None),
        make_reading(4, metric=""),
    ]
    for rows in ([], invalid_rows, invalid_rows + [valid] * 3):
        producer.publish_faulty_readings(
            make_lake_df(spark, rows),
            specs,
            topic,
            f"{tmp_path}/log",
            NULL_AND_DUPLICATE_FAULTS,
        )
    published_df = producer.decode_published_readings(
        topic.read_retained(spark)
    ).select("msg_offset", "reading_id", "value")
    assert sorted(map(tuple, published_df.collect())) == [
        (offset, valid["reading_id"], None) for offset in (0, 1)
    ]
    assert sorted(map(tuple, Table(spark, f"{tmp_path}/log").read().collect())) == [
        (valid["reading_id"], "d1", "TEMPERATURE", timestamp_at(0.000_25), fault, 42)
        for fault in ("duplicate", "null_value")
    ]


@pytest.mark.parametrize("field", ["reading_id", "device_id"])
def test_in_range_reading_with_null_id_fails_before_any_write(
    spark, specs, topic, tmp_path, field
):
    lake_df = make_lake_df(spark, [make_reading(0), make_reading(1, **{field: None})])
    with pytest.raises(PythonException, match=f"required field '{field}' is null"):
        producer.publish_faulty_readings(
            lake_df, specs, topic, f"{tmp_path}/log", NULL_AND_DUPLICATE_FAULTS
        )
    assert (
        topic.read_retained(spark).isEmpty()
        and Table(spark, f"{tmp_path}/log").read().isEmpty()
    )


def test_messages_are_cached_on_disk_and_unpersisted_after_failed_write(
    spark, specs, topic, tmp_path, monkeypatch
):
    cached_dfs = []

    def fail_write(*_):
        assert cached_dfs[0].storageLevel == StorageLevel.DISK_ONLY
        raise SimulatedCrash

    original_cache = producer.cached_on_disk
    monkeypatch.setattr(
        producer,
        "cached_on_disk",
        lambda df: cached_dfs.append(df) or original_cache(df),
    )
    monkeypatch.setattr(producer, "write_messages", fail_write)
    with pytest.raises(SimulatedCrash):
        producer.publish_faulty_readings(
            make_lake_df(spark, [make_reading()]), specs, topic, f"{tmp_path}/log"
        )
    assert cached_dfs[0].storageLevel == StorageLevel.NONE


def test_restarted_producer_completes_fault_log_idempotently(
    spark, specs, topic, tmp_path
):
    job_args = (
        make_lake_df(spark, [make_reading()]),
        specs,
        topic,
        f"{tmp_path}/log",
        NULL_AND_DUPLICATE_FAULTS,
        BatchId("drill", 0),
    )
    with inject_crash(Table, "append"), pytest.raises(SimulatedCrash):
        producer.publish_faulty_readings(*job_args)
    for _ in range(2):
        producer.publish_faulty_readings(*job_args)
    assert (
        topic.read_retained(spark).count()
        == Table(spark, f"{tmp_path}/log").read().count()
        == 2
    )


def test_sorted_messages_are_read_once_to_count_and_once_to_publish(
    spark, specs, topic, seen, tmp_path, monkeypatch
):
    def materialize_with_counter(df: DataFrame) -> DataFrame:
        return (
            with_row_counter(materialize(df), seen)
            if "payload" in df.columns
            else materialize(df)
        )

    monkeypatch.setattr(numbering, "materialize", materialize_with_counter)
    # Use enough rows that file size alone does not imply that the aggregated counts are small.
    lake_df = make_lake_df(spark, [make_reading(n) for n in range(5000)])
    producer.publish_faulty_readings(lake_df, specs, topic, f"{tmp_path}/log")
    assert seen.value == 2 * topic.read_retained(spark).count()


@pytest.mark.parametrize("positions", [[], [None, None, 1, 1, 1, 2]])
def test_null_and_duplicate_positions_are_numbered_without_gaps(spark, positions):
    rows = [
        {"key": key, "position": position}
        for position in reversed(positions)
        for key in ("", "a")
    ]
    df = create_small_df(spark, rows, "key string, position bigint")
    numbered = (
        numbering.with_row_numbers(df, ["key"], ["position"], "n")
        .orderBy("key", "n")
        .collect()
    )
    assert list(map(tuple, numbered)) == [
        (key, position, n) for key in ("", "a") for n, position in enumerate(positions)
    ]


def test_nightly_purge_needs_no_extra_scan_or_rewrite(
    spark, specs, lake, roster, tmp_path, monkeypatch
):
    lake.append(make_lake_df(spark, [make_reading(-1), make_reading(0)] * 2))
    aggregates = backfill.rebuild_minute_aggregates(
        lake.read(), specs, f"{tmp_path}/minutes"
    )
    files_per_step = []
    original_files = set(lake.read().inputFiles())
    for module in (nightly, maintenance):
        monkeypatch.setattr(
            module,
            "materialize",
            lambda df: files_per_step.append(df.inputFiles()) or materialize(df),
        )
    nightly.maintain_tables(
        lake, aggregates, roster, specs, timestamp_at(-SECONDS_PER_DAY)
    )
    scan_count = sum(not original_files.isdisjoint(files) for files in files_per_step)
    assert (
        scan_count,
        len(list(tmp_path.glob("lake/_rewrites/*"))),
        lake.read().count(),
    ) == (1, 1, 1)


@pytest.mark.parametrize(
    "case",
    ["plain", "compacted before", "large days", "flooding device", "large roster"],
)
def test_nightly_maintenance_handles_null_keys_duplicates_and_emptied_partitions(
    spark, specs, lake, roster, tmp_path, monkeypatch, case
):
    expected_rows = [make_reading(-1) for _ in range(9)] + [
        make_reading(-SECONDS_PER_DAY, None),
        make_reading(-2, metric=None),
    ]
    expected_rows += [make_reading(5, device_id="d2"), make_reading(5, device_id=None)]
    lake.append(
        make_lake_df(
            spark,
            (expected_rows + [make_reading(0), make_reading(SECONDS_PER_DAY)]) * 2,
        )
    )
    aggregates = backfill.rebuild_minute_aggregates(
        lake.read(), specs, f"{tmp_path}/minutes"
    )
    num_copies = 2
    if case == "compacted before":
        maintenance.compact(lake, deduplicating=True)
        num_copies = 1
    elif case == "large days":
        monkeypatch.setattr(task_sizes, "ROWS_PER_TASK", 3)
    elif case == "flooding device":
        monkeypatch.setattr(group_sizes, "SMALL_GROUP_ROWS", 5)
    elif case == "large roster":
        for module in (joins, maintenance):
            monkeypatch.setattr(module, "fits_broadcast", lambda *_: False)
    report = nightly.maintain_tables(
        lake, aggregates, roster, specs, timestamp_at(-2 * SECONDS_PER_DAY)
    ).collect()
    assert {row[:3]: row[3:7] for row in report if row.raw_before} == {
        ("2024-03-05", "d1", "TEMPERATURE"): (num_copies, 1, 1, 1),
        ("2024-03-06", "d1", "TEMPERATURE"): (10 * num_copies, 9, 2, 1),
        ("2024-03-06", "d2", "TEMPERATURE"): (num_copies, 1, 1, 1),
        ("2024-03-07", "d1", "TEMPERATURE"): (num_copies, 0, 1, 0),
        # Rows with a null key stay in the lake, but do not match in the joins that add the report's other counts.
        ("2024-03-06", "d1", None): (num_copies, 0, 0, 0),
        ("2024-03-06", None, "TEMPERATURE"): (num_copies, 0, 0, 0),
    }
    assert_same_rows(lake.read(), make_lake_df(spark, expected_rows))
    assert not maintenance.find_uncompacted_days(lake, deduplicating=True)


def test_nightly_maintenance_plans_all_steps_from_one_count(
    spark, specs, lake, roster, seen, tmp_path, monkeypatch
):
    lake.append(make_lake_df(spark, [make_reading(-n) for n in range(1, 101)]))
    aggregates = backfill.rebuild_minute_aggregates(
        lake.read(), specs, f"{tmp_path}/minutes"
    )
    original_read = lake.read
    monkeypatch.setattr(
        lake, "read", lambda *days: with_row_counter(original_read(*days), seen)
    )
    nightly.maintain_tables(lake, aggregates, roster, specs, timestamp_at(-600))
    # The rows are counted, compacted, aggregated, and counted again for the report.
    assert seen.value == 4 * 100


def test_files_per_day_with_precomputed_counts_matches_scan(spark, lake, roster):
    df = make_lake_df(
        spark,
        [
            make_reading(-1),
            make_reading(0),
            make_reading(SECONDS_PER_DAY, device_id=None),
        ]
        * 2,
    )
    lake.append(df)
    maintenance.compact(lake, {"2024-03-06"})
    lake.append(df.union(df.withColumn("day", lit(None))))
    counts_df = maintenance.count_by_retirement(lake, roster)
    for days in (None, {"", "2024-03-06", "2024-03-09"}):
        assert_same_rows(
            maintenance.files_per_day(lake, days, counts_df),
            maintenance.files_per_day(lake, days),
        )


def test_fully_expired_partition_is_not_read(spark, lake, roster, tmp_path):
    expected_rows = [make_reading(-1)]
    lake.append(
        make_lake_df(
            spark, [make_reading(-SECONDS_PER_DAY), make_reading(-120), *expected_rows]
        )
    )
    counts_df = materialize(maintenance.count_by_retirement(lake, roster))
    # Deliberately corrupt the file so that any attempt to read it fails.
    next(tmp_path.glob("lake/day=2024-03-05/*.parquet")).write_bytes(
        b"not a Parquet file"
    )
    maintenance.expire_rows(lake, timestamp_at(-60), counts=counts_df)
    assert_same_rows(lake.read(), make_lake_df(spark, expected_rows))


def test_expiry_with_precomputed_counts_matches_scan_for_null_mispartitioned_and_new_rows(
    spark, roster, tmp_path
):
    times_by_day = {
        None: [timestamp_at(-SECONDS_PER_DAY), timestamp_at(0), None],
        "2024-03-02": [None],
        "2024-03-03": [timestamp_at(-3 * SECONDS_PER_DAY), None],
        "2024-03-04": [timestamp_at(-2 * SECONDS_PER_DAY), timestamp_at(0)],
        "2024-03-06": [timestamp_at(-1)],
        "2024-03-07": [timestamp_at(-1)],
    }
    rows = [
        {"day": day, "event_time": time}
        for day in times_by_day
        for time in times_by_day[day]
    ] * 2
    retained_dfs = []
    for use_counts in (False, True):
        lake = ensure_lake(spark, f"{tmp_path}/{use_counts}")
        lake.append(create_small_df(spark, rows, schemas.RAW_READING))
        counts_df = (
            materialize(maintenance.count_by_retirement(lake, roster))
            if use_counts
            else None
        )
        lake.append(make_lake_df(spark, [make_reading(1, reading_id="streamed")]))
        maintenance.expire_rows(lake, NOON, counts=counts_df)
        retained_dfs.append(lake.read())
    assert_same_rows(*retained_dfs)
    assert retained_dfs[1].count() == 9
