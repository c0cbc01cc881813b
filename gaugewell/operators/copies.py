"""Deduplication of lake rows. Rows with the same ``reading_id`` are duplicates, identical in every column."""

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lag

from gaugewell.functions.clock import round_down, window_start
from gaugewell.operators import group_sizes
from gaugewell.operators.group_sizes import (
    LargeGroups,
    Transformation,
    find_large_groups,
)
from gaugewell.operators.joins import FEW_SALTS, salted_join
from gaugewell.operators.numbering import with_row_numbers
from gaugewell.operators.ordering import (
    SLICE,
    SLICE_WIDTH,
    Order,
    with_overlap,
    with_time,
)
from gaugewell.operators.task_sizes import repartition_by_key
from gaugewell.schemas import SERIES_KEY
from gaugewell.sources.storage import materialize

# A skewed device's time slices are narrowed in proportion to its load, and by at least this factor.
_MIN_SLICE_SPLIT_FACTOR = 20


def deduplicate(lake_rows: DataFrame, *also: str) -> DataFrame:
    """Drop duplicate readings, treating the columns in ``also`` as additional keys.

    All string columns are included in the key. This keeps the aggregation hash-based, so any number of
    duplicates is combined map-side before the shuffle.
    """
    return lake_rows.dropDuplicates(
        [name for name, dtype in lake_rows.dtypes if dtype == "string" or name in also]
    )


def _find_skewed_devices(lake_rows: DataFrame) -> LargeGroups:
    return find_large_groups(lake_rows, ["device_id"], per=_time_slice())


def transform_by_device_skew(
    lake_rows: DataFrame,
    regular_fn: Transformation,
    skewed_fn: Transformation,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Apply ``skewed_fn`` to devices with a time slice too large for one task, and ``regular_fn`` to the rest.

    Pass row ``counts`` by ``day`` and ``device_id`` to skip the skew scan when no daily total exceeds that limit.
    """
    skew = (
        None
        if counts is None
        else find_large_groups(counts, ["device_id"], per=col("day"), weight="count")
    )
    if skew is None or skew.hashes:
        skew = _find_skewed_devices(lake_rows)
    return skew.route(lake_rows, regular_fn, skewed_fn)


def _time_slice() -> Column:
    return window_start("event_time", SLICE_WIDTH)


def distinct_readings(
    lake_rows: DataFrame, skew: LargeGroups | None = None
) -> DataFrame:
    """Deduplicate readings, keeping those of non-skewed devices partitioned by device and time slice.

    Partitioning by reading id would force a downstream aggregation to shuffle nearly every row again.
    Unless ``skew`` is given, rows are first counted by device to detect it.
    """
    skew = skew or _find_skewed_devices(lake_rows)

    def deduplicate_per_slice(rows: DataFrame) -> DataFrame:
        partitioned = repartition_by_key(
            rows.withColumn(SLICE, _time_slice()), ["device_id", SLICE], skew.total_rows
        )
        return deduplicate(partitioned, SLICE).drop(SLICE)

    return skew.route(lake_rows, deduplicate_per_slice, deduplicate)


def count_and_deduplicate(
    lake_rows: DataFrame, keep: Transformation
) -> tuple[int, DataFrame]:
    """Return the total row count and the ``distinct_readings`` of the rows that pass the ``keep`` filter.

    A single scan of the device and time columns yields both the row count and the skewed devices.
    """
    skew = _find_skewed_devices(lake_rows)
    return skew.total_rows, distinct_readings(keep(lake_rows), skew)


def _slice_skewed_rows(
    rows: DataFrame, skew: LargeGroups, order: Order, behind: int, ahead: int
) -> DataFrame:
    target_width = order.slice_width // max(
        math.ceil(skew.overload), _MIN_SLICE_SPLIT_FACTOR
    )
    width = min(order.slice_width, max(target_width, behind + ahead, 1))
    return with_overlap(
        with_time(rows), replace(order, slice_width=width), behind, ahead
    )


def _with_duplicate_flag(sliced: DataFrame, order: Order, row_count: int) -> DataFrame:
    partitioned = repartition_by_key(sliced, [*order.keys, SLICE], row_count)
    previous_id = lag("reading_id").over(replace(order, ties=["reading_id"]).in_slice())
    return partitioned.withColumn("is_copy", previous_id.eqNullSafe(col("reading_id")))


def drop_flagged_duplicates(flagged: DataFrame) -> DataFrame:
    """Drop the rows flagged by ``flag_duplicates``, leaving one row per reading in each slice that contains it."""
    return flagged.filter(~col("is_copy")).drop("is_copy")


def flag_duplicates(
    lake_rows: DataFrame,
    order: Order,
    collapse: Transformation,
    behind: int = 0,
    ahead: int = 0,
) -> DataFrame:
    """Slice lake rows by event time like ``with_overlap``, and flag duplicates within each slice as ``is_copy``.

    Duplicates are adjacent in a sorted slice, so flagging them shares a shuffle and sort with downstream window
    functions. Skewed devices get narrower slices, and ``collapse`` first reduces them to one row per timestamp.
    """
    skew = _find_skewed_devices(lake_rows)
    sliced = skew.route(
        lake_rows,
        lambda rows: with_overlap(with_time(rows), order, behind, ahead),
        lambda rows: _slice_skewed_rows(collapse(rows), skew, order, behind, ahead),
    )
    return _with_duplicate_flag(sliced, order, skew.total_rows)


def deduplicate_in_slices(lake_rows: DataFrame, order: Order) -> DataFrame:
    """Deduplicate readings and assign them to slices ordered by time, then ``reading_id``.

    Skewed devices are sliced by row count, so readings with the same timestamp may span several slices.
    """
    skew = _find_skewed_devices(lake_rows)

    def slice_by_time(rows: DataFrame) -> DataFrame:
        return drop_flagged_duplicates(
            _with_duplicate_flag(order.sliced(with_time(rows)), order, skew.total_rows)
        )

    def slice_by_row_count(rows: DataFrame) -> DataFrame:
        numbered = with_row_numbers(
            with_time(deduplicate(rows)),
            order.keys,
            [order.position, "reading_id"],
            SLICE,
        )
        return numbered.withColumn(
            SLICE, round_down(SLICE, group_sizes.SMALL_GROUP_ROWS)
        )

    return skew.route(lake_rows, slice_by_time, slice_by_row_count)


def analyse_per_timestamp(
    lake_rows: DataFrame,
    order: Order,
    analyse: Transformation,
    result_cols: Sequence[str],
    summarise: Transformation,
    behind: int = 0,
    ahead: int = 0,
) -> DataFrame:
    """Deduplicate and add the ``result_cols`` that ``analyse`` computes for the rows each overlapping slice owns.

    Results must be identical for all readings with the same series and timestamp. A stuck device clock can produce
    any number of these, so for skewed devices ``summarise`` pre-aggregates them and the results are joined back.
    """
    join_keys = [*SERIES_KEY, "event_time"]
    skew = _find_skewed_devices(lake_rows)

    def analyse_regular(rows: DataFrame) -> DataFrame:
        flagged = _with_duplicate_flag(
            with_overlap(with_time(rows), order, behind, ahead), order, skew.total_rows
        )
        return analyse(drop_flagged_duplicates(flagged)).select(
            *rows.columns, *result_cols
        )

    def analyse_skewed(rows: DataFrame) -> DataFrame:
        readings = materialize(deduplicate(rows))
        sliced = _slice_skewed_rows(summarise(readings), skew, order, behind, ahead)
        results = analyse(
            repartition_by_key(sliced, [*order.keys, SLICE], readings.count())
        )
        return salted_join(
            readings,
            results.select(*join_keys, *result_cols),
            join_keys,
            salts=FEW_SALTS,
        )

    return skew.route(lake_rows, analyse_regular, analyse_skewed)
