"""Table maintenance commands."""

from argparse import Namespace
from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql.functions import desc

from gaugewell.commands import options
from gaugewell.commands.options import LAKE_HELP, ROSTER_HELP, TABLE_HELP, add_command
from gaugewell.jobs import (
    audit,
    backfill,
    maintenance,
    nightly,
    recovery,
    snapshot_expiry,
)
from gaugewell.schemas import (
    ACCEPTED_READING,
    AGGREGATE_TABLE,
    MINUTE_AGGREGATE,
    RAW_TABLE,
)
from gaugewell.sources.catalog import CATALOG
from gaugewell.sources.datasets import Dataset
from gaugewell.sources.table import Table, list_days_between, ensure_lake, ensure_table

_MAX_DAYS_SHOWN = 1000


def _rebuild_aggregates(spark: SparkSession, arguments: Namespace) -> None:
    """Recompute days of the one-minute aggregate table from a lake."""
    rows = options.read_lake_rows(spark, arguments)
    specs = options.specs(spark, arguments)
    backfill.rebuild_minute_aggregates(
        rows, specs, arguments.table, arguments.first_day, arguments.last_day
    )


def _publish_audited(spark: SparkSession, arguments: Namespace) -> None:
    """Publish the clean readings of the days that pass the null-rate check, and quarantine the rest."""
    tables = audit.AuditedTables.under(spark, arguments.output)
    audit.publish_audited_days(
        options.read_lake_rows(spark, arguments),
        options.specs(spark, arguments),
        tables,
    )
    tables.audits.read().orderBy(desc("day")).show(_MAX_DAYS_SHOWN)


def _replay_dead_letters(spark: SparkSession, arguments: Namespace) -> None:
    """Repair dead letters and move those that now pass to the accepted readings."""
    dead_letters = Table(spark, arguments.dead_letters)
    specs = options.specs(spark, arguments)
    accepted = ensure_table(spark, arguments.accepted, ACCEPTED_READING)
    recovery.replay_dead_letters(dead_letters, accepted, specs).groupBy(
        "reason", "outcome"
    ).count().show()


def _compact(spark: SparkSession, arguments: Namespace) -> None:
    """Rewrite a table's small files into large ones."""
    table = Table(spark, arguments.table)
    days = list_days_between(table, arguments.first_day, arguments.last_day)
    if not arguments.again:
        days &= maintenance.find_uncompacted_days(table, arguments.deduplicate)
    report = maintenance.compact(
        table, days, arguments.target_bytes, arguments.deduplicate
    )
    report.orderBy(desc("day")).show(_MAX_DAYS_SHOWN)


def _nightly(spark: SparkSession, arguments: Namespace) -> None:
    """Purge, deduplicate, compact and expire the raw lake, and keep its one-minute aggregates in line."""
    tables = ensure_lake(spark, arguments.raw), ensure_table(
        spark, arguments.aggregates, MINUTE_AGGREGATE, "day"
    )
    roster = options.roster(spark, arguments)
    specs = options.specs(spark, arguments)
    report = nightly.maintain_tables(*tables, roster, specs, arguments.cutoff).groupBy(
        "day"
    )
    report.sum("raw_before", "raw_after", "windows_before", "windows_after").orderBy(
        desc("day")
    ).show(_MAX_DAYS_SHOWN)


def _purge_retired(spark: SparkSession, arguments: Namespace) -> None:
    """Delete what devices sent after they were taken out of service."""
    report = maintenance.purge_retired_devices(
        Table(spark, arguments.table), options.roster(spark, arguments)
    )
    report.orderBy(desc("day")).show(_MAX_DAYS_SHOWN)


def _apply_retention(spark: SparkSession, arguments: Namespace) -> None:
    """Replace a lake table's old rows by hourly summaries."""
    lake = Table(spark, arguments.table)
    specs = options.specs(spark, arguments)
    summaries = ensure_table(
        spark, arguments.summaries, maintenance.HOURLY_SUMMARY_SCHEMA, "day"
    )
    maintenance.apply_retention(lake, summaries, specs, arguments.cutoff)


def _expire_snapshots(spark: SparkSession, arguments: Namespace) -> None:
    """From an export of a catalog, write the history to keep and the list of files that can be deleted."""
    retention_periods = options.from_field_options(
        arguments, snapshot_expiry.RetentionPeriods
    )
    catalog_export = Dataset(spark, arguments.export).catalog_export
    result = snapshot_expiry.expire_snapshots(
        *catalog_export, arguments.output, arguments.as_of, retention_periods
    )
    result.report.orderBy(desc("day"), "status").show(_MAX_DAYS_SHOWN)


def add_commands(subparsers) -> None:
    parser = add_command(
        subparsers,
        "rebuild-aggregates",
        _rebuild_aggregates,
        lake=LAKE_HELP,
        table=TABLE_HELP,
    )
    options.add_day_options(parser)
    options.add_specs_option(parser)

    parser = add_command(
        subparsers,
        "publish-audited",
        _publish_audited,
        lake=LAKE_HELP,
        output="the tables' folder",
    )
    options.add_day_options(parser)
    options.add_specs_option(parser)

    parser = add_command(
        subparsers,
        "replay-dead-letters",
        _replay_dead_letters,
        dead_letters="the table of dead letters",
        accepted="the table that gets the recovered readings",
    )
    options.add_specs_option(parser)

    parser = add_command(subparsers, "compact", _compact, table=TABLE_HELP)
    parser.add_argument(
        "--target-bytes", type=int, default=maintenance.TARGET_FILE_BYTES
    )
    parser.add_argument(
        "--deduplicate",
        action="store_true",
        help="for a raw lake: keep one row per reading",
    )
    parser.add_argument(
        "--again",
        action="store_true",
        help="also rewrite days unchanged since their last compaction",
    )
    options.add_day_options(parser)

    add_command(
        subparsers,
        "purge-retired",
        _purge_retired,
        table=TABLE_HELP,
        roster=ROSTER_HELP,
    )

    parser = add_command(
        subparsers,
        "apply-retention",
        _apply_retention,
        table=TABLE_HELP,
        summaries=TABLE_HELP,
    )
    options.add_specs_option(parser)
    parser.add_argument(
        "--cutoff", type=datetime.fromisoformat, required=True, help="a time in UTC"
    )

    parser = add_command(subparsers, "nightly", _nightly, roster=ROSTER_HELP)
    parser.add_argument(
        "--raw", default=CATALOG + RAW_TABLE, help="default: %(default)s"
    )
    parser.add_argument(
        "--aggregates", default=CATALOG + AGGREGATE_TABLE, help="default: %(default)s"
    )
    parser.add_argument(
        "--cutoff", type=datetime.fromisoformat, required=True, help="a time in UTC"
    )
    options.add_specs_option(parser)

    parser = add_command(
        subparsers,
        "expire-snapshots",
        _expire_snapshots,
        export="the folder with lake_snapshots, lake_file_changes and lake_files",
        output="the folder for the results, which is such an export too",
    )
    parser.add_argument(
        "--as-of", type=datetime.fromisoformat, required=True, help="a time in UTC"
    )
    options.add_field_options(parser, snapshot_expiry.RetentionPeriods)
