"""Plan snapshot expiry from an export of a catalog's snapshots and a listing of its files."""

from dataclasses import dataclass, fields
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    some,
    struct,
    when,
)

from gaugewell.functions.clock import time_literal
from gaugewell.operators.joins import FEW_SALTS, lookup_join
from gaugewell.operators.numbering import with_row_numbers
from gaugewell.operators.ordering import Order, with_previous
from gaugewell.sources.storage import materialize
from gaugewell.sources.table import save_table

_SNAPSHOTS_PER_SLICE = 100_000


@dataclass(frozen=True)
class RetentionPeriods:
    """Snapshot retention, and the grace period for unreferenced files that may belong to an in-progress write."""

    snapshot_age: timedelta = timedelta(days=5)
    orphan_age: timedelta = timedelta(days=3)


@dataclass(frozen=True)
class ExpiryPlan:
    """The status of every file, the retained history and file listing, the files to remove, and a summary by day."""

    file_statuses: DataFrame
    lake_snapshots: DataFrame
    lake_file_changes: DataFrame
    lake_files: DataFrame
    files_to_remove: DataFrame
    report: DataFrame


def _number_snapshots(snapshots: DataFrame, cutoff: datetime) -> DataFrame:
    """Add each snapshot's sequence ``number``, and its table's snapshot count (``end``) and ``first_retained`` snapshot."""
    numbered = with_row_numbers(
        snapshots, ["table_name"], ["committed_at", "snapshot_id"], "number"
    )
    snapshot_ref = struct("number", "snapshot_id")
    oldest_unexpired = F.min(
        when(col("committed_at") >= time_literal(cutoff), snapshot_ref)
    )
    table_stats = numbered.groupBy("table_name").agg(
        count("*").alias("end"),
        coalesce(oldest_unexpired, F.max(snapshot_ref)).alias("first_retained"),
    )
    return materialize(lookup_join(numbered, table_stats, ["table_name"]))


def _file_reference_ranges(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row for each range [``number``, ``until``) of a table's snapshots that reference a file."""
    net_changes = changes.groupBy("snapshot_id", "file_id").agg(
        some(col("change_type") == "added").alias("added")
    )
    numbered = lookup_join(
        net_changes,
        history.drop("committed_at", "operation"),
        ["snapshot_id"],
        salts=FEW_SALTS,
    )
    newest_first = Order(["table_name", "file_id"], "age", _SNAPSHOTS_PER_SLICE)
    with_next_change = with_previous(
        numbered.withColumn("age", -col("number")), newest_first, ["number"]
    )
    until = coalesce("previous.number", "end").alias("until")
    return materialize(
        with_next_change.filter("added").select(
            "file_id", "number", until, "end", "first_retained"
        )
    )


def _classify_files(
    files: DataFrame, references: DataFrame, orphan_cutoff: datetime
) -> DataFrame:
    retained_count = greatest(
        col("until") - greatest("number", "first_retained.number"), lit(0)
    )
    reference_counts = references.groupBy("file_id").agg(
        F.sum(retained_count).alias("retained"),
        some(col("until") == col("end")).alias("current"),
    )
    status = (
        when(col("current"), "current")
        .when(col("retained") > 0, "history")
        .when(col("retained") == 0, "expired")
        .when(col("modified_at") < time_literal(orphan_cutoff), "orphan")
        .otherwise("recent")
    )
    # Force a sort-merge join: there is one row per file, but the rows compress so well that Spark would broadcast them.
    return files.join(reference_counts.hint("merge"), "file_id", "left").select(
        *files.columns,
        coalesce("retained", lit(0)).alias("retained_snapshots"),
        status.alias("status"),
        status.isin("expired", "orphan").alias("to_remove"),
    )


def expire_snapshots(
    snapshots: DataFrame,
    changes: DataFrame,
    files: DataFrame,
    folder: str,
    as_of: datetime,
    retention: RetentionPeriods = RetentionPeriods(),
) -> ExpiryPlan:
    """Build the expiry plan for ``as_of`` and write each of its fields to ``<folder>/<field>.parquet``.

    Each table retains its latest snapshot and all snapshots within ``snapshot_age``. A file is marked for removal if
    only expired snapshots reference it, or if it is unreferenced and older than ``orphan_age``. Files inherited by
    the oldest retained snapshot are recorded as added by it. Nothing is deleted here: pass ``files_to_remove`` to
    the storage system's bulk delete.
    """
    history = _number_snapshots(snapshots, as_of - retention.snapshot_age)
    references = _file_reference_ranges(history, changes)
    statuses = save_table(
        _classify_files(files, references, as_of - retention.orphan_age),
        f"{folder}/file_statuses.parquet",
    )
    first_retained = col("first_retained.number")
    retained = history.filter(col("number") >= first_retained).select(snapshots.columns)
    inherited = references.filter(
        (col("number") < first_retained) & (first_retained < col("until"))
    ).select("first_retained.snapshot_id", "file_id", lit("added").alias("change_type"))
    outputs = (
        retained,
        lookup_join(
            changes, retained.select("snapshot_id"), ["snapshot_id"], salts=FEW_SALTS
        ).unionByName(inherited),
        statuses.filter(~col("to_remove")).select(files.columns),
        statuses.filter("to_remove").select(
            "file_id", "file_path", "size_bytes", "status"
        ),
        statuses.groupBy("day", "status").agg(
            count("*").alias("files"), F.sum("size_bytes").alias("bytes")
        ),
    )
    names = (field.name for field in fields(ExpiryPlan)[1:])
    return ExpiryPlan(
        statuses,
        *(
            save_table(rows, f"{folder}/{name}.parquet")
            for name, rows in zip(names, outputs)
        ),
    )
