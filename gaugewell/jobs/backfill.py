"""Backfill the stored one-minute aggregates with readings that the streaming job missed."""

from pyspark.sql import DataFrame

from gaugewell.operators.aggregates import (
    WINDOW_KEY,
    combine_windows,
    minute_aggregates,
)
from gaugewell.operators.validation import filter_accepted_readings
from gaugewell.schemas import MINUTE_AGGREGATE
from gaugewell.sources.batch_folder import BatchId
from gaugewell.sources.table import (
    Table,
    list_days_between,
    ensure_table,
    filter_by_day_range,
)


def rebuild_minute_aggregates(
    lake_rows: DataFrame,
    specs: DataFrame,
    location: str,
    first_day: str | None = None,
    last_day: str | None = None,
) -> Table:
    """Recompute a date range of the table at ``location`` from the lake. An omitted bound is open-ended.

    Windows are deleted for days in the range that no longer have raw rows. Days outside the range are unchanged.
    """
    table = ensure_table(lake_rows.sparkSession, location, MINUTE_AGGREGATE, "day")
    aggregates = minute_aggregates(
        filter_accepted_readings(
            filter_by_day_range(lake_rows, first_day, last_day), specs
        )
    )
    table.replace(aggregates, list_days_between(table, first_day, last_day))
    return table


def merge_late_readings(
    table: Table, readings: DataFrame, specs: DataFrame, batch_id: BatchId
) -> None:
    """Upsert late readings into the stored window aggregates. ``batch_id`` makes the merge idempotent.

    Only days with new readings are rewritten, and only the affected windows are recomputed. Their ``outcome``
    is set to ``inserted`` or ``updated``; it is null for windows that no merge has modified.
    """
    table.add_columns("outcome string")
    table.merge(
        minute_aggregates(filter_accepted_readings(readings, specs), "timestamp"),
        WINDOW_KEY,
        batch_id,
        combine_windows,
    )
