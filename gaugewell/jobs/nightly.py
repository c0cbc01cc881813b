"""Nightly maintenance of the raw lake and its one-minute aggregates.

Every step rewrites whole day partitions and is idempotent, so rerunning the job completes an interrupted run.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from gaugewell.functions.clock import MINUTE, to_naive_utc, time_literal
from gaugewell.jobs.maintenance import (
    compact,
    count_by_retirement,
    expire_rows,
    purge_retired_devices,
    find_uncompacted_days,
)
from gaugewell.operators.aggregates import minute_aggregates
from gaugewell.operators.validation import filter_accepted_readings
from gaugewell.schemas import SERIES_KEY
from gaugewell.sources.batch_folder import BatchId
from gaugewell.sources.storage import materialize
from gaugewell.sources.table import Table, list_days_between, scan_lake

# Key under which the aggregate table records its expiry watermark: raw rows before that minute may be deleted.
_EXPIRED_BEFORE_KEY = "raw-expired-before"
_SERIES_DAY_KEYS = ("day", *SERIES_KEY)


def _reconcile_aggregates(raw: Table, aggregates: Table, specs: DataFrame) -> None:
    """Recompute the windows from the raw rows, except those whose raw rows may have expired."""
    watermark = (
        datetime.min + max(aggregates.last_batch(_EXPIRED_BEFORE_KEY), 0) * MINUTE
    )
    first_day = watermark.date().isoformat()
    rows = scan_lake(raw, first_day).filter(
        col("event_time") >= time_literal(watermark)
    )
    windows = minute_aggregates(filter_accepted_readings(rows, specs))

    def replace_windows(existing: DataFrame) -> DataFrame:
        return existing.filter(
            col("window_start") < time_literal(watermark)
        ).unionByName(windows, allowMissingColumns=True)

    aggregates.rewrite(replace_windows, list_days_between(aggregates, first_day, None))
    compact(
        aggregates,
        {day for day in find_uncompacted_days(aggregates) if day < first_day},
    )


def _reconciliation_counts(
    raw_rows: DataFrame, count_expr: Column, aggregates: Table, suffix: str
) -> DataFrame:
    raw_counts = raw_rows.groupBy(*_SERIES_DAY_KEYS).agg(
        count_expr.alias(f"raw_{suffix}")
    )
    window_totals = (
        aggregates.read()
        .groupBy(*_SERIES_DAY_KEYS)
        .agg(
            count("*").alias(f"windows_{suffix}"),
            *(F.sum(name).alias(name) for name in ("reading_count", "value_count")),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
        )
    )
    return raw_counts.join(window_totals, list(_SERIES_DAY_KEYS), "full")


def maintain_tables(
    raw: Table, aggregates: Table, roster: DataFrame, specs: DataFrame, cutoff: datetime
) -> DataFrame:
    """Purge retired devices, deduplicate readings, reconcile the aggregates, and expire rows before ``cutoff``.

    Aggregates for expired minutes are final; late readings for those minutes are expired without being counted.
    Returns raw row and window counts per day and series, before and after, with totals over the final windows.
    """
    cutoff_minutes, remainder = divmod(to_naive_utc(cutoff) - datetime.min, MINUTE)
    if remainder:
        raise ValueError(
            "the cutoff must be a whole minute, so that no window loses only some of its rows"
        )
    raw_counts = materialize(count_by_retirement(raw, roster, *SERIES_KEY))
    before = _reconciliation_counts(raw_counts, F.sum("count"), aggregates, "before")
    before = materialize(
        before.select(*_SERIES_DAY_KEYS, "raw_before", "windows_before")
    )
    purge_retired_devices(raw, roster, raw_counts, compacting=True)
    _reconcile_aggregates(raw, aggregates, specs)
    if not aggregates.has(watermark := BatchId(_EXPIRED_BEFORE_KEY, cutoff_minutes)):
        aggregates.record(watermark)
    expire_rows(raw, cutoff, counts=raw_counts)
    count_columns = [
        "raw_before",
        "raw_after",
        "windows_before",
        "windows_after",
        "reading_count",
        "value_count",
    ]
    after = _reconciliation_counts(raw.read(), count("*"), aggregates, "after")
    report = before.join(after, list(_SERIES_DAY_KEYS), "left").fillna(0, count_columns)
    return materialize(
        report.select(*_SERIES_DAY_KEYS, *count_columns, "min_value", "max_value")
    )
