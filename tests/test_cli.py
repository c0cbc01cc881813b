"""End-to-end tests for the command-line interface."""

import json

import pytest

from gaugewell.cli import main
from gaugewell.schemas import DELIVERY_SCHEMA, WRITER_SCHEMAS
from gaugewell.sources.catalog import ensure_database
from gaugewell.sources.table import Table
from tests.builders import (
    SPECS,
    add_file,
    timestamp_at,
    make_lake_row,
    make_message,
    payload_of,
    make_reading,
    write_dataset,
)
from tests.compare import assert_same_rows, run_concurrently

INGEST_ARGS = {"--source": "topic", "--table": "lake", "--checkpoint": "progress"}


@pytest.mark.parametrize("missing", INGEST_ARGS)
def test_ingest_fails_on_missing_or_empty_option(missing, capsys):
    other_args = [
        arg
        for option, value in INGEST_ARGS.items()
        if option != missing
        for arg in (option, value)
    ]
    for args in (other_args, [*other_args, missing, ""]):
        with pytest.raises(SystemExit):
            main(["ingest", *args])
        assert missing in capsys.readouterr().err.splitlines()[-1]


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``~`` to a temporary directory containing a small dataset."""
    rows = [make_reading(seconds) for seconds in range(0, 100, 10)]
    rows += [rows[0], make_reading(metric="temperature")]
    tables = {
        "sensor_messages": [
            make_message(payload_of(row), n, arrival_time=row["timestamp"])
            for n, row in enumerate(rows)
        ],
        "metric_specs": SPECS[:1],
        "device_roster": [{"device_id": "d1", "retired_at": timestamp_at(80)}],
    }
    write_dataset(tmp_path, tables)
    arg_aliases = {
        "SOURCE": "--source=~/sensor_messages.parquet",
        "SPECS": "--specs=~/metric_specs.parquet",
        "ROSTER": "--roster=~/device_roster.parquet",
        "COMMITS": "--commits=~/offset_commits.parquet",
    }
    return lambda command: main(
        [
            arg_aliases.get(arg, arg).replace("~", str(tmp_path))
            for arg in command.split()
        ],
        spark,
    )


def test_lake_lifecycle_from_ingest_to_retention(spark, run, tmp_path):
    lake = Table(spark, f"{tmp_path}/lake")
    report_command = (
        "quality-report --lake ~/lake SPECS --output ~ --as-of 2024-03-06T12:01:35"
    )
    run("ingest SOURCE --table ~/lake --checkpoint ~/progress --once")
    assert lake.read().count() == 12
    assert (
        run(report_command) == 1 and run(f"{report_command} --duplicate-rate 0.1") == 0
    )
    run("compact --table ~/lake --first-day 2024-03-06 --deduplicate")
    assert (
        run(report_command) == 0
        and json.loads((tmp_path / "report.json").read_text())["passed"]
    )
    run(
        "export-metrics SOURCE COMMITS --group g --lake ~/lake SPECS --output ~/metrics.prom"
    )
    assert (
        'sensor_consumer_lag{partition="0"} 12'
        in (tmp_path / "metrics.prom").read_text()
    )
    run("rebuild-aggregates --lake ~/lake SPECS --table ~/minutes")
    assert Table(spark, f"{tmp_path}/minutes").read().count() == 2
    run("purge-retired --table ~/lake ROSTER")
    run(
        "apply-retention --table ~/lake --summaries ~/hours SPECS --cutoff 2024-03-06T12:01"
    )
    run("expire-snapshots --export ~ --as-of 2024-03-10 --output ~/files")
    assert lake.read().count() == 2


def test_ingest_all_and_dead_letter_replay(spark, run, tmp_path):
    run(
        "ingest-all SOURCE SPECS --output ~/out --checkpoint ~/progress --health ~/health --once --state-partitions 1"
    )
    run(
        "replay-dead-letters --dead-letters ~/out/dead_letters --accepted ~/out/recovered SPECS"
    )
    expected = {"raw": 12, "minute_aggregates": 1, "dead_letters": 0, "recovered": 1}
    assert {
        name: Table(spark, f"{tmp_path}/out/{name}").read().count() for name in expected
    } == expected
    run(
        "export-metrics SOURCE COMMITS --group g --lake ~/out/raw --health ~/health --output ~/metrics.prom"
    )
    assert (
        'sensor_stream_input_rows{branch="landing"} 12'
        in (tmp_path / "metrics.prom").read_text()
    )


def test_query_output_can_be_published_and_previewed(run, capsys):
    run("query stream_to_lake --data ~ --output ~/out")
    fault_args = "--null-rate 1 --spike-rate 0 --late-rate 0"
    run(
        f"publish-faulty --lake ~/out/result SPECS --target ~/drill --fault-log ~/log {fault_args}"
    )
    capsys.readouterr()
    run("preview --source ~/drill --count 3")
    assert capsys.readouterr().out.count("TEMPERATURE|NULL") == 3


def test_loads_writer_schemas_from_directory(spark, run, tmp_path):
    (tmp_path / "schemas").mkdir()
    with pytest.raises(FileNotFoundError, match="avsc"):
        run("preview SOURCE --schemas ~/schemas")
    (tmp_path / "schemas/417.avsc").write_text(json.dumps(WRITER_SCHEMAS[1]))
    add_file(
        tmp_path,
        "sensor_messages",
        [make_message(payload_of(make_reading(device_id="registered"), 417), 99)],
    )
    run(
        "ingest SOURCE --schemas ~/schemas --table ~/lake --checkpoint ~/progress --once"
    )
    assert [
        row.device_id for row in Table(spark, f"{tmp_path}/lake").read().collect()
    ] == ["registered"]
    assert {
        row.status
        for row in Table(spark, f"{tmp_path}/lake_undecodable").read().collect()
    } == {"unknown_schema"}


def test_every_streaming_job_runs_from_a_topic(spark, run, tmp_path):
    expected = {
        "minute-aggregates": 1,
        "sliding-stats": 1,
        "device-sessions": 0,
        "distinct-readings": 11,
        "late-readings": 0,
        "silence-alerts": 1,
        "range-alerts": 0,
        "shock-temperatures": 0,
        "quality-windows": 2,
        "corrected-aggregates": 2,
        "latest-readings": 1,
        "heavy-hitters": 1,
    }

    def run_and_count_rows(job: str) -> int:
        run(
            f"watch {job} SOURCE ROSTER --table ~/{job} --checkpoint ~/{job}-progress --once"
        )
        return Table(spark, f"{tmp_path}/{job}").read().count()

    assert {
        job: future.result()
        for job, future in run_concurrently(run_and_count_rows, expected).items()
    } == expected
    with pytest.raises(SystemExit, match="--roster"):
        run(
            "watch sliding-stats SOURCE --table ~/unused --checkpoint ~/unused-progress"
        )


def test_catalog_table_supports_ingest_and_audit(spark, run, tmp_path):
    sink_args = "--table audited_lake --provider parquet --location ~/lake"
    run(
        f"ingest-catalog SOURCE {sink_args} --undecodable ~/aside --checkpoint ~/progress --once"
    )
    run(
        "publish-audited --lake catalog:audited_lake SPECS --output ~/out --last-day 2024-03-06"
    )
    assert [
        Table(spark, f"{tmp_path}/out/{name}").read().count()
        for name in ("published", "quarantine")
    ] == [10, 1]
    with pytest.raises(ValueError, match="its own list of files"):
        run("purge-retired --table catalog:audited_lake ROSTER")


@pytest.mark.parametrize(
    "job",
    ["ingest --table ~/lake", "ingest-all SPECS --output ~/out --state-partitions 1"],
)
def test_consumer_lag_is_exported_from_offsets_committed_by_job(run, tmp_path, job):
    run(f"{job} SOURCE --checkpoint ~/progress --commits ~/positions --once")
    add_file(
        tmp_path,
        "sensor_messages",
        [make_message(payload_of(make_reading()), offset) for offset in (12, 13, 14)],
    )
    lake_args = "--lake ~/sensor_readings_raw.parquet"
    run(
        f"export-metrics SOURCE --commits ~/positions --group lake-writer {lake_args} SPECS --output ~/metrics.prom"
    )
    assert (
        'sensor_consumer_lag{partition="0"} 3'
        in (tmp_path / "metrics.prom").read_text()
    )


def test_ingest_all_reads_published_topic_and_dead_letter_replay_is_idempotent(
    spark, run, tmp_path
):
    add_file(
        tmp_path,
        "sensor_readings_raw",
        [make_lake_row(make_reading(seconds)) for seconds in range(0, 200, 5)],
    )
    add_file(
        tmp_path,
        "sensor_readings_raw",
        [make_lake_row(make_reading(n, 50.0, metric="HUMIDITY")) for n in range(7)],
    )
    fault_args = "--null-rate 0.2 --spike-rate 0 --late-rate 0 --duplicate-rate 0"
    run(
        f"publish-faulty --lake ~/sensor_readings_raw.parquet --target ~/drill --fault-log ~/log {fault_args}"
    )
    run(
        "ingest-all --source ~/drill SPECS --output ~/out --checkpoint ~/progress --once --files-per-batch 1"
    )
    for _ in range(2):
        run(
            "replay-dead-letters --dead-letters ~/out/dead_letters --accepted ~/out/recovered"
        )
    expected = {"raw": 47, "minute_aggregates": 2, "dead_letters": 0, "recovered": 7}
    assert {
        name: Table(spark, f"{tmp_path}/out/{name}").read().count() for name in expected
    } == expected


def test_streams_append_to_catalog_tables_before_and_after_nightly_job(
    spark, run, tmp_path
):
    raw_table, aggregates_table = (
        f"{ensure_database(spark, f'{tmp_path}/tables')}.{name}"
        for name in ("raw", "minutes")
    )
    table_args = f"--raw catalog:{raw_table} --aggregates catalog:{aggregates_table}"
    ingest_command = f"ingest-all SOURCE SPECS {table_args} --output ~/out --checkpoint ~/progress --once --state-partitions 1"
    run(ingest_command)
    run(f"nightly {table_args} ROSTER SPECS --cutoff 2024-03-06T12:01")
    new_readings = [make_reading(seconds, device_id="d2") for seconds in (600, 900)]
    add_file(
        tmp_path,
        "sensor_messages",
        [make_message(payload_of(row), 0, **row) for row in new_readings],
    )
    run(ingest_command)
    assert spark.sql(f"SELECT count(*) FROM {raw_table}").first()[0] == 4
    counts = spark.sql(
        f"SELECT minute(window_start), reading_count FROM {aggregates_table} ORDER BY 1"
    ).collect()
    assert list(map(tuple, counts)) == [(0, 6), (1, 2), (10, 1)]


def test_migrated_topic_produces_same_lake_rows(spark, run, tmp_path):
    (tmp_path / "schemas").mkdir()
    (tmp_path / "schemas/3.avsc").write_text(json.dumps(DELIVERY_SCHEMA))
    run(
        "migrate-topic SOURCE --target ~/migrated --undecodable ~/aside --checkpoint ~/migration --once"
    )
    run(
        "ingest --source ~/migrated --schemas ~/schemas --table ~/new --checkpoint ~/new-progress --once"
    )
    run("ingest SOURCE --table ~/old --checkpoint ~/old-progress --once")
    assert_same_rows(
        *(Table(spark, f"{tmp_path}/{name}").read() for name in ("new", "old"))
    )
