"""Maintenance of the lake and its aggregate tables. Jobs that modify rows work on their own copy of the lake."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from gaugewell.functions.clock import time_literal
from gaugewell.jobs import backfill, maintenance, nightly, recovery, snapshot_expiry
from gaugewell.jobs.history import CommitHistory
from gaugewell.operators.aggregates import minute_aggregates
from gaugewell.operators.validation import (
    filter_accepted_readings,
    split_accepted_rejected,
    with_rejection_reason,
)
from gaugewell.plans.workspace import (
    INITIAL_LOAD,
    LAST_LAKE_COMMIT,
    resolve_catalog_location,
    load_lake,
    resolve_output_folder,
)
from gaugewell.schemas import (
    AGGREGATE_TABLE,
    POSITION_COLUMNS,
    RAW_TABLE,
    READING_COLUMNS,
)
from gaugewell.sources.batch_folder import BatchId
from gaugewell.sources.datasets import Dataset
from gaugewell.sources.table import Table, ensure_table, scan_lake


def _load_table(rows: DataFrame, path: str, partition_by: str | None = None) -> Table:
    table = ensure_table(rows.sparkSession, path, rows.schema, partition_by)
    table.append(rows, INITIAL_LOAD)
    return table


def scan_lake_days(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_day: str = "2024-03-02",
    last_day: str = "2024-03-04",
) -> DataFrame:
    """Write the lake partitioned by day and read back an inclusive date range."""
    return scan_lake(
        load_lake(Dataset(spark, data_dir).lake, resolve_output_folder(spark, output)),
        first_day,
        last_day,
    )


def rebuild_minute_aggregates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the one-minute aggregate table from the raw lake, including late readings."""
    data = Dataset(spark, data_dir)
    return backfill.rebuild_minute_aggregates(
        data.lake, data.specs, f"{resolve_output_folder(spark, output)}/minutes"
    ).read()


def merge_late_into_aggregates(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: datetime = LAST_LAKE_COMMIT,
) -> DataFrame:
    """Merge readings that arrived at or after ``since`` into the lake's one-minute aggregates and return the table."""
    data = Dataset(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    table = _load_table(
        minute_aggregates(filter_accepted_readings(data.lake, data.specs)),
        f"{output_dir}/minutes",
        "day",
    )
    new_readings = data.readings.filter(col("arrival_time") >= time_literal(since))
    backfill.merge_late_readings(
        table,
        new_readings,
        data.specs,
        BatchId(f"arrivals-since:{since.isoformat()}", 0),
    )
    merged = table.read()
    return merged.select(
        *merged.drop("outcome").columns,
        coalesce("outcome", lit("unchanged")).alias("outcome"),
    )


def expire_and_downsample(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = datetime(2024, 3, 4),
) -> DataFrame:
    """Replace raw rows before ``cutoff`` with hourly summaries, and return the history from both tables."""
    data = Dataset(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    lake = load_lake(data.lake, output_dir)
    summaries = ensure_table(
        spark, f"{output_dir}/summaries", maintenance.HOURLY_SUMMARY_SCHEMA, "day"
    )
    maintenance.apply_retention(lake, summaries, data.specs, cutoff)
    return maintenance.hourly_history(lake, summaries, data.specs)


def purge_retired_devices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Delete readings sent after their device was retired, and report the changes per day."""
    data = Dataset(spark, data_dir)
    return maintenance.purge_retired_devices(
        load_lake(data.lake, resolve_output_folder(spark, output)), data.roster
    )


def replay_dead_letters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate the readings, then repair the rejected ones and report which were recovered."""
    data = Dataset(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    accepted, rejected = split_accepted_rejected(
        with_rejection_reason(
            data.readings.select(*POSITION_COLUMNS, *READING_COLUMNS), data.specs
        )
    )
    dead_letters = _load_table(rejected, f"{output_dir}/dead_letters")
    return recovery.replay_dead_letters(
        dead_letters, _load_table(accepted, f"{output_dir}/accepted"), data.specs
    )


def lake_commit_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the readings into a lake that tracks its 30-second commits, and return the commit history."""
    history = CommitHistory(spark, resolve_output_folder(spark, output))
    history.append(Dataset(spark, data_dir).readings, INITIAL_LOAD)
    return history.commits()


def maintain_catalog_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = datetime(2024, 3, 4),
    raw_table: str = RAW_TABLE,
    aggregate_table: str = AGGREGATE_TABLE,
) -> DataFrame:
    """Run nightly maintenance on the raw and aggregate catalog tables, and report the changes per day and series."""
    data = Dataset(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    raw = _load_table(
        data.lake, resolve_catalog_location(spark, output_dir, raw_table), "day"
    )
    windows = minute_aggregates(filter_accepted_readings(data.lake, data.specs))
    aggregates = _load_table(
        windows, resolve_catalog_location(spark, output_dir, aggregate_table), "day"
    )
    return nightly.maintain_tables(raw, aggregates, data.roster, data.specs, cutoff)


def expire_lake_snapshots(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = datetime(2024, 3, 10),
) -> DataFrame:
    """List each file in a catalog's tables, the snapshots that still reference it, and whether it can be deleted."""
    export = Dataset(spark, data_dir).catalog_export
    return snapshot_expiry.expire_snapshots(
        *export, resolve_output_folder(spark, output), as_of
    ).file_statuses
