"""Table maintenance: compaction, deletion and retention.

Each day partition is rewritten atomically, so an interrupted run never leaves one partially updated.
"""

import math
from collections.abc import Callable, Collection, Mapping
from datetime import datetime
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count_distinct,
    every,
    input_file_block_length,
    input_file_block_start,
    input_file_name,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    some,
    when,
)

from gaugewell.functions.clock import day_of, to_naive_utc, time_literal
from gaugewell.operators import task_sizes
from gaugewell.operators.aggregates import combined_statistics, compute_hourly_summaries
from gaugewell.operators.copies import transform_by_device_skew, deduplicate
from gaugewell.operators.joins import fits_broadcast, lookup_join
from gaugewell.schemas import SERIES_KEY
from gaugewell.session import configured
from gaugewell.sources.storage import materialize, create_small_df
from gaugewell.sources.table import (
    Transform,
    Table,
    get_partition_values,
    scan_lake,
    filter_by_day_range,
)

TARGET_FILE_BYTES = 128 * 1024 * 1024
# ``source`` is the folder of raw rows that a summary was computed from.
HOURLY_SUMMARY_SCHEMA = (
    "device_id string, metric string, hour_start timestamp_ntz, reading_count bigint, value_count bigint, "
    "min_value double, max_value double, avg_value double, source string, day string"
)

# Compaction labels, keyed by whether the run deduplicates. The deduplicated label also matches the plain prefix.
_COMPACTED_PREFIXES = {False: "compacted-", True: "compacted-distinct-"}
_FILES_PER_DAY_SCHEMA = "day string, files bigint, bytes bigint, rows bigint"
_COMPACTION_REPORT_SCHEMA = "day string, files_before bigint, rows_before bigint, files_after bigint, rows_after bigint"
# Compacted files are sorted by whichever of these columns exist in the table.
_FILE_SORT_COLUMNS = (*SERIES_KEY, "event_time", "window_start")
# A file with up to this many ranges can be sorted by one task in a few hundred MB, which saves a shuffle.
_MAX_RANGES_PER_SORT = 4


def _day_partition_column(table: Table) -> Column:
    return col(table.partition_by) if table.partition_by else lit("")


def _keep_all_rows(rows: DataFrame) -> DataFrame:
    return rows


def _lookup_by_day(values: Mapping[str, object], day: Column) -> Column:
    return lit(list(values.values()))[array_position(lit(list(values)), day) - 1]


def files_per_day(
    table: Table, days: Collection[str] | None = None, counts: DataFrame | None = None
) -> DataFrame:
    """Return ``files``, ``bytes`` and ``rows`` per day. For an unpartitioned table, ``day`` is the empty string.

    If ``counts`` provides row counts by ``day``, the files of those days are listed instead of scanned.
    """
    if counts is not None:
        rows = dict(counts.groupBy(_day_partition_column(table)).sum("count").collect())
        day_stats = [
            {"day": day, "files": file_count, "bytes": size_bytes, "rows": rows[day]}
            for day, (file_count, size_bytes) in table.file_sizes(days).items()
            if day in rows
        ]
        return create_small_df(table.spark, day_stats, _FILES_PER_DAY_SCHEMA)
    split_columns = {
        "file": input_file_name(),
        "start": input_file_block_start(),
        "bytes": input_file_block_length(),
    }
    return (
        table.read(days)
        .withColumns({**split_columns, "day": _day_partition_column(table)})
        .groupBy("day", *split_columns)
        .count()
        .groupBy("day")
        .agg(
            count_distinct("file").alias("files"),
            F.sum("bytes").alias("bytes"),
            F.sum("count").alias("rows"),
        )
    )


def _assign_output_files(
    rows: DataFrame,
    day: Column,
    file_counts: Mapping[str, int],
    deduplicating: bool,
    counts: DataFrame | None,
) -> DataFrame:
    """Hash each row to an output ``_file``, numbered across all days. Duplicates go to the same file.

    Only skewed devices, whose rows may all be duplicates, are deduplicated beforehand.
    """
    first_file_ids = dict(zip(file_counts, accumulate(file_counts.values(), initial=0)))
    file_id = _lookup_by_day(first_file_ids, day) + pmod(
        F.hash(*rows.columns), _lookup_by_day(file_counts, day)
    )
    device_counts = (
        None
        if counts is None
        else _filter_retained_counts(counts).filter(day.isin(list(file_counts)))
    )
    prepared = (
        transform_by_device_skew(rows, lambda df: df, deduplicate, device_counts)
        if deduplicating
        else rows
    )
    return prepared.withColumn("_file", file_id)


def _sort_key(rows: DataFrame, deduplicating: bool = False) -> list[str]:
    """Return a file's sort columns. ``deduplicating`` adds the other string columns, which distinguish readings."""
    string_columns = [
        name
        for name, dtype in rows.dtypes
        if deduplicating and dtype == "string" and name not in _FILE_SORT_COLUMNS
    ]
    return [
        name for name in _FILE_SORT_COLUMNS if name in rows.columns
    ] + string_columns


def _sort_within_partitions(
    rows: DataFrame, day: Column, deduplicating: bool
) -> DataFrame:
    """Sort each partition by series. Deduplication reuses that sort, so a task buffers its rows only once."""
    if deduplicating:
        dedup_window = Window.partitionBy(
            day, *_sort_key(rows, deduplicating), "_file"
        ).orderBy("_file")
        rows = (
            rows.withColumn("_copy", row_number().over(dedup_window))
            .filter(col("_copy") == 1)
            .drop("_copy")
        )
    return rows.sortWithinPartitions(day, *_sort_key(rows))


def _rewrite_sorted(
    table: Table,
    file_counts: Mapping[str, int],
    deduplicating: bool,
    keep: Transform,
    counts: DataFrame | None,
) -> None:
    """Rewrite the given days, using one task to sort and write each output file."""

    def compact_rows(rows: DataFrame) -> DataFrame:
        assigned = _assign_output_files(
            keep(rows), _day_partition_column(table), file_counts, deduplicating, counts
        )
        partitioned = assigned.repartitionById(sum(file_counts.values()), "_file")
        return _sort_within_partitions(
            partitioned, _day_partition_column(table), deduplicating
        ).drop("_file")

    table.rewrite(
        compact_rows,
        file_counts,
        arranged=True,
        label=_COMPACTED_PREFIXES[deduplicating],
    )


def _rewrite_range_partitioned(
    table: Table,
    file_counts: Mapping[str, int],
    deduplicating: bool,
    keep: Transform,
    counts: DataFrame | None,
    row_count: int,
) -> None:
    """Sort the ranges of each output file in parallel, then stream them to a single writer in arrival order.

    No task buffers a whole file, regardless of the compression ratio or the day's file limit.
    """

    def compact_rows(rows: DataFrame) -> DataFrame:
        assigned = _assign_output_files(
            keep(rows), _day_partition_column(table), file_counts, deduplicating, counts
        )
        range_keys = ["_file", *_sort_key(rows, deduplicating)]
        if not deduplicating:
            # Duplicates need not be co-located, so add a tiebreaker that lets them span ranges.
            assigned = assigned.withColumn("_row", monotonically_increasing_id())
            range_keys = [*range_keys, "_row"]
        ranges = _sort_within_partitions(
            task_sizes.repartition_by_range(assigned, range_keys, row_count),
            _day_partition_column(table),
            deduplicating,
        )
        return ranges.repartitionById(sum(file_counts.values()), "_file").drop(
            "_file", "_row"
        )

    # Without concurrent writers, Spark sorts all of a task's rows by day, even if it writes only one day.
    with configured(table.spark, {"spark.sql.maxConcurrentOutputFileWriters": 2}):
        table.rewrite(
            compact_rows,
            file_counts,
            arranged=True,
            label=_COMPACTED_PREFIXES[deduplicating],
        )


def find_uncompacted_days(table: Table, deduplicating: bool = False) -> set[str]:
    """Return the days modified since their last compaction. A regular run only needs to rewrite these."""
    return table.changed_since(_COMPACTED_PREFIXES[deduplicating])


def compact(
    table: Table,
    days: Collection[str] | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
    deduplicating: bool = False,
    keep: Transform = _keep_all_rows,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Compact days of any table into files of about ``target_bytes``; ``deduplicating`` drops duplicate lake readings.

    Each output file has its own writer, so large days are written in parallel. A day's file count never increases.
    Files are sorted by series; a file with too many rows for a single sort consists of sorted ranges.
    ``keep`` filters the rows first. Returns file and row counts, before and after, for each day that still has rows.
    Pass a purge's per-device ``counts`` from ``count_by_retirement`` to skip the scans that size the files and tasks.
    """
    stats_before = (
        files_per_day(table, days, counts).collect() if days is None or days else []
    )
    if not stats_before:
        return create_small_df(table.spark, [], _COMPACTION_REPORT_SCHEMA)
    file_counts = {
        row.day: min(row.files, math.ceil(row.bytes / target_bytes))
        for row in stats_before
    }
    max_rows_per_sort = _MAX_RANGES_PER_SORT * task_sizes.ROWS_PER_TASK
    large_day_rows = {
        row.day: row.rows
        for row in stats_before
        if row.rows > max_rows_per_sort * file_counts[row.day]
    }
    if small_day_files := {
        day: count for day, count in file_counts.items() if day not in large_day_rows
    }:
        _rewrite_sorted(table, small_day_files, deduplicating, keep, counts)
    if large_day_rows:
        large_day_files = {day: file_counts[day] for day in large_day_rows}
        _rewrite_range_partitioned(
            table,
            large_day_files,
            deduplicating,
            keep,
            counts,
            sum(large_day_rows.values()),
        )
    before = [
        {"day": row.day, "files_before": row.files, "rows_before": row.rows}
        for row in stats_before
    ]
    after = files_per_day(table, file_counts).selectExpr(
        "day", "files AS files_after", "rows AS rows_after"
    )
    return (
        create_small_df(table.spark, before, _COMPACTION_REPORT_SCHEMA)
        .drop("files_after", "rows_after")
        .join(after, "day")
    )


def _retirement_times(roster: DataFrame) -> DataFrame:
    return roster.select("device_id", "retired_at").dropna()


def _is_after_retirement() -> Column:
    return coalesce(col("event_time") >= col("retired_at"), lit(False))


def _filter_retained_counts(counts: DataFrame) -> DataFrame:
    return counts.filter(isnull("retired_device"))


def count_by_retirement(lake: Table, roster: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the row ``count`` by day, ``extra_keys`` and ``retired_device``, which is null for retained rows.

    ``first_time`` and ``last_time`` are the minimum and maximum event time of each group.
    """
    readings = lake.read().select(
        *dict.fromkeys(["day", "device_id", "event_time", *extra_keys])
    )
    return (
        lookup_join(readings, _retirement_times(roster), ["device_id"], "left")
        .groupBy(
            "day",
            *extra_keys,
            when(_is_after_retirement(), col("device_id")).alias("retired_device"),
        )
        .agg(
            F.count("*").alias("count"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
    )


def purge_retired_devices(
    lake: Table,
    roster: DataFrame,
    counts: DataFrame | None = None,
    compacting: bool = False,
) -> DataFrame:
    """Delete readings taken at or after their device's retirement, rewriting only the affected days.

    Pass materialized per-device ``counts`` from ``count_by_retirement`` to skip the scan for those days. With
    ``compacting``, the affected days and all uncompacted days are also deduplicated and compacted, in the same
    rewrite as the deletion where possible.
    Returns, per day, the number of rows before, deleted and after, and the number of devices affected.
    """
    retirements = _retirement_times(roster)
    retirement_counts = (
        materialize(count_by_retirement(lake, roster)) if counts is None else counts
    )
    purge_stats = retirement_counts.groupBy("day").agg(
        F.sum("count").alias("rows_before"),
        F.sum(when(isnotnull("retired_device"), col("count")).otherwise(0)).alias(
            "rows_deleted"
        ),
        count_distinct("retired_device").alias("devices_affected"),
    )

    def drop_retired(rows: DataFrame) -> DataFrame:
        return (
            lookup_join(rows, retirements, ["device_id"], "left")
            .filter(~_is_after_retirement())
            .select(rows.columns)
        )

    days = get_partition_values(purge_stats.filter(col("rows_deleted") > 0))
    use_broadcast = bool(days) and fits_broadcast(retirements)
    # Compaction reads its input more than once, so it only applies the deletion if that needs no shuffle.
    if days and not (compacting and use_broadcast):
        lake.rewrite(drop_retired, days, arranged=use_broadcast)
    if compacting:
        days_to_compact = days | find_uncompacted_days(lake, deduplicating=True)
        compact(
            lake,
            days_to_compact,
            deduplicating=True,
            keep=drop_retired if use_broadcast else _keep_all_rows,
            counts=counts,
        )
    remaining = lake.read().groupBy("day").agg(F.count("*").alias("rows_after"))
    report = purge_stats.join(remaining, "day", "left").fillna(0, ["rows_after"])
    return report.select(
        "day", "rows_before", "rows_deleted", "rows_after", "devices_affected"
    )


def _days_with_rows_before(
    lake: Table, cutoff: datetime, counts: DataFrame | None
) -> tuple[set[str], set[str]]:
    """Return the days with rows before ``cutoff``, and the subset that ``counts`` shows to be fully expired.

    The cutoff day never counts as fully expired, because a stream may have appended later rows since the count.
    """
    last_day = to_naive_utc(cutoff).date().isoformat()
    cutoff_time = time_literal(cutoff)
    if counts is None:
        return (
            get_partition_values(
                scan_lake(lake, last_day=last_day).filter(
                    col("event_time") < cutoff_time
                )
            ),
            set(),
        )
    expiry_flags = (
        filter_by_day_range(_filter_retained_counts(counts), None, last_day)
        .groupBy("day")
        .agg(
            (F.min("first_time") < cutoff_time).alias("begun"),
            (F.max("last_time") < cutoff_time).alias("ended"),
        )
    )
    affected = expiry_flags.filter("begun").collect()
    return {row.day for row in affected}, {
        row.day for row in affected if row.ended and row.day != last_day
    }


def expire_rows(
    lake: Table,
    cutoff: datetime,
    before_delete: Callable[[DataFrame, set[str]], None] | None = None,
    counts: DataFrame | None = None,
) -> None:
    """Delete the raw rows before ``cutoff``. ``before_delete`` is called with exactly those rows and their days.

    After a purge, its ``counts`` from ``count_by_retirement`` identify those days, and fully expired days are not read.
    """
    days, fully_expired_days = _days_with_rows_before(lake, cutoff, counts)
    is_expired = col("event_time") < time_literal(cutoff)

    def drop_expired(rows: DataFrame) -> DataFrame:
        if before_delete:
            before_delete(rows.filter(is_expired), days)
        return rows.filter(
            ~is_expired
            & ~coalesce(col("day").isin(list(fully_expired_days)), lit(False))
        )

    if days:
        lake.rewrite(drop_expired, days, arranged=True)


def apply_retention(
    lake: Table, summaries: Table, specs: DataFrame, cutoff: datetime
) -> None:
    """Replace the raw rows before ``cutoff`` with hourly summaries in a table with ``HOURLY_SUMMARY_SCHEMA``.

    The summaries are written first. If the run stops there, the day's raw rows are still in the same folder, so
    the next run overwrites the summaries from that folder instead of duplicating them.
    """

    def write_summaries(expired: DataFrame, days: set[str]) -> None:
        folders = {
            day: folder for day, folder in lake.locations().items() if day in days
        }
        hourly = compute_hourly_summaries(expired, specs).withColumn(
            "day", day_of("hour_start")
        )
        hourly = hourly.withColumn("source", _lookup_by_day(folders, col("day")))
        is_superseded = col("source").isin(*folders.values())
        summaries.rewrite(
            lambda existing: existing.filter(~is_superseded).unionByName(hourly), days
        )

    expire_rows(lake, cutoff, write_summaries)


def hourly_history(lake: Table, summaries: Table, specs: DataFrame) -> DataFrame:
    """Return the full history by series and hour, with each hour's storage ``tier`` and stored row count.

    An hour is ``mixed`` if late readings reached the lake after it was summarised.
    """
    summarised = summaries.read().drop("day", "source")
    summarised = summarised.withColumns({"tier": lit("summary"), "stored_rows": lit(1)})
    raw = compute_hourly_summaries(lake.read(), specs)
    raw = raw.withColumns({"tier": lit("raw"), "stored_rows": col("reading_count")})
    is_raw = col("tier") == "raw"
    return (
        summarised.unionByName(raw)
        .groupBy(*SERIES_KEY, "hour_start")
        .agg(
            when(every(is_raw), "raw")
            .when(some(is_raw), "mixed")
            .otherwise("summary")
            .alias("tier"),
            F.sum("stored_rows").alias("stored_rows"),
            F.sum("reading_count").alias("reading_count"),
            *combined_statistics(),
        )
    )
