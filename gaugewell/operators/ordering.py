"""Skew-resistant window functions that never put a whole ordered sequence in one task.

``Window.partitionBy(key)`` sends all rows of a key to one task, and a factory-default device id can account for
a third of the data lake. These helpers split every sequence into slices by position, evaluate the window in
each slice, and pass across slice boundaries only what the calculation needs: one summary row per slice,
or the few rows near the boundary. The results equal those of the unsliced window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    inline,
    lag,
    lead,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
)

from gaugewell.functions.clock import epoch_micros, to_micros, round_down

SLICE = "_slice"
IS_SLICE_OWNER = "_own"
TIME = "_time"
SLICE_WIDTH = timedelta(minutes=10)

# Maps each output column name to an aggregate function and its input expression.
AggregateSpecs = Mapping[str, tuple[Callable[[Column | str], Column], Column]]
# Tests whether a run ends between two consecutive rows, each given as a struct.
BreakPredicate = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class Order:
    """Defines sequences partitioned by ``keys`` and ordered by a numeric ``position``, with ``ties`` as tie-breakers."""

    keys: Sequence[str]
    position: str = TIME
    slice_width: float = to_micros(SLICE_WIDTH)
    ties: Sequence[str] = ()

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add ``SLICE``: the position at which the row's slice starts."""
        return df.withColumn(SLICE, round_down(self.position, self.slice_width))

    def in_slice(self) -> WindowSpec:
        """Return the window over one slice of one sequence."""
        return Window.partitionBy(*self.keys, SLICE).orderBy(self.position, *self.ties)

    def across_slices(self) -> WindowSpec:
        """Return the window over all slices of a sequence, for DataFrames with one row per slice."""
        return Window.partitionBy(*self.keys).orderBy(SLICE)


def with_time(df: DataFrame, time_column: str = "event_time") -> DataFrame:
    """Add the default position column of an ``Order``: ``time_column`` in epoch microseconds."""
    return df.withColumn(TIME, epoch_micros(time_column))


def _prepend_boundary_rows(df: DataFrame, boundary_rows: DataFrame) -> DataFrame:
    """Prepend each boundary row to its slice. Its position is null, so it sorts first."""
    return df.withColumn(IS_SLICE_OWNER, lit(True)).unionByName(
        boundary_rows, allowMissingColumns=True
    )


def with_previous(
    df: DataFrame, order: Order, columns: Sequence[str] = ()
) -> DataFrame:
    """Add ``previous``: the position, tie-breakers and ``columns`` of the preceding row, whichever slice it is in."""
    df = order.sliced(df).withColumn(
        "_row", struct(order.position, *order.ties, *columns)
    )
    last_rows = df.groupBy(*order.keys, SLICE).agg(F.max("_row").alias("_row"))
    boundary_rows = last_rows.withColumn(
        "_row", lag("_row").over(order.across_slices())
    )
    return (
        _prepend_boundary_rows(df, boundary_rows)
        .withColumn("previous", lag("_row").over(order.in_slice()))
        .filter(IS_SLICE_OWNER)
        .drop(SLICE, IS_SLICE_OWNER, "_row")
    )


def with_running_totals(
    df: DataFrame, order: Order, aggregates: AggregateSpecs, strict: bool = False
) -> DataFrame:
    """Add running aggregates over all rows up to the current position, excluding that position if ``strict``.

    Each aggregate function must be able to merge its own partial results: ``F.sum``, ``F.min`` or ``F.max``.
    """

    def aggregate_over(window: WindowSpec) -> dict[str, Column]:
        return {
            name: agg_fn(name).over(window) for name, (agg_fn, _) in aggregates.items()
        }

    df = order.sliced(df).withColumns(
        {name: value for name, (_, value) in aggregates.items()}
    )
    slice_totals = df.groupBy(*order.keys, SLICE).agg(
        *(agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items())
    )
    boundary_rows = slice_totals.withColumns(
        aggregate_over(order.across_slices().rowsBetween(Window.unboundedPreceding, -1))
    )
    return (
        _prepend_boundary_rows(df, boundary_rows)
        .withColumns(
            aggregate_over(
                order.in_slice().rangeBetween(
                    Window.unboundedPreceding, -1 if strict else 0
                )
            )
        )
        .filter(IS_SLICE_OWNER)
        .drop(SLICE, IS_SLICE_OWNER)
    )


def with_overlap(
    df: DataFrame, order: Order, behind: int = 0, ahead: int = 0
) -> DataFrame:
    """Split ``df`` into overlapping slices, each extended by ``behind`` before its start and ``ahead`` after its end.

    Rows near a boundary are replicated; ``IS_SLICE_OWNER`` is true only for the copy in the row's own slice.
    """
    if not behind and not ahead:
        return order.sliced(df).withColumn(IS_SLICE_OWNER, lit(True))
    position = col(order.position)
    width = order.slice_width
    slices = sequence(
        round_down(position - ahead, width),
        round_down(position + behind, width),
        lit(width),
    )
    return df.withColumn(SLICE, explode(slices)).withColumn(
        IS_SLICE_OWNER, col(SLICE) == round_down(position, width)
    )


def with_preceding_rows(df: DataFrame, order: Order, num_rows: int) -> DataFrame:
    """Split ``df`` into slices that each also include the preceding ``num_rows`` rows, from any earlier slices."""
    sort_key = [order.position, *order.ties]
    descending_window = Window.partitionBy(*order.keys, SLICE).orderBy(
        *map(desc, sort_key)
    )
    tail_window = Window.partitionBy(*order.keys).orderBy(*sort_key)
    preceding_rows = collect_list(struct(*df.columns)).over(
        tail_window.rowsBetween(-num_rows, -1)
    )
    df = order.sliced(df)
    tail_rows = df.withColumn("_from_end", row_number().over(descending_window)).filter(
        col("_from_end") <= num_rows
    )
    overlap_rows = (
        tail_rows.select(
            SLICE,
            lag(SLICE).over(tail_window).alias("_slice_before"),
            preceding_rows.alias("_rows"),
        )
        .filter(col("_slice_before") < col(SLICE))
        .select(SLICE, inline("_rows"))
    )
    return df.withColumn(IS_SLICE_OWNER, lit(True)).unionByName(
        overlap_rows.withColumn(IS_SLICE_OWNER, lit(False))
    )


def _find_partial_runs(
    df: DataFrame,
    order: Order,
    columns: Sequence[str],
    is_break: BreakPredicate,
    min_length: int,
) -> DataFrame:
    """Find the runs within each slice, dropping those that are too short and cannot continue in another slice.

    ``_starts`` and ``_ends`` are true where the partial run is bounded by a break, and null at a slice boundary.
    """
    slice_window = order.in_slice()
    row = col("_row")
    is_start = coalesce("_starts", lit(True))
    is_end = coalesce("_ends", lit(True))
    at_slice_boundary = col("_starts").isNull() | col("_ends").isNull()
    endpoints = (
        df.withColumn("_row", struct(order.position, *order.ties, *columns))
        .withColumns(
            {
                "_starts": is_break(lag(row).over(slice_window), row),
                "_ends": is_break(row, lead(row).over(slice_window)),
                "_number": row_number().over(slice_window),
            }
        )
        .filter(
            (is_start | is_end)
            if min_length == 1
            else (is_start != is_end) | at_slice_boundary
        )
    )
    endpoint = struct("_row", "_number", "_starts")
    return (
        endpoints.withColumn(
            "_head",
            when(is_start, endpoint).otherwise(lag(endpoint).over(slice_window)),
        )
        .filter(is_end)
        .select(
            *order.keys,
            SLICE,
            "_head._starts",
            "_ends",
            col("_head._row").alias("first"),
            row.alias("last"),
            (col("_number") - col("_head._number") + 1).alias("length"),
        )
        .filter(at_slice_boundary | (col("length") >= min_length))
    )


def find_runs(
    df: DataFrame,
    order: Order,
    columns: Sequence[str],
    is_break: BreakPredicate,
    min_length: int = 1,
) -> DataFrame:
    """Split each sequence into runs wherever ``is_break(previous, current)`` holds; both are structs of ``columns``.

    ``df`` must already be sliced. Returns the keys, the ``first`` and ``last`` struct and the ``length`` of each run
    with at least ``min_length`` rows. Only the partial runs at slice boundaries, two per slice, are shuffled to a
    single task to be merged.
    """
    # Complete runs stay partitioned by slice; partial runs share a null subpartition per sequence.
    subpartition = when(col("_starts") & col("_ends"), col(SLICE))
    merge_window = Window.partitionBy(*order.keys, "_lane").orderBy("first")
    starts_run = coalesce(
        "_starts", is_break(lag("last").over(merge_window), col("first")), lit(True)
    )
    return (
        _find_partial_runs(df, order, columns, is_break, min_length)
        .withColumn("_lane", subpartition)
        .withColumn("_starts", starts_run)
        .withColumn(
            "_run",
            count_if("_starts").over(
                merge_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*order.keys, "_lane", "_run")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("length").alias("length"),
        )
        .filter(col("length") >= min_length)
        .drop("_lane", "_run")
    )


def with_trailing_partial_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    lookback: int,
    aggregates: AggregateSpecs,
    strict: bool = False,
) -> DataFrame:
    """Add partial aggregates over a trailing range of ``lookback``, excluding the current position if ``strict``.

    Spark recomputes a sliding frame for every row, which is quadratic on a dense series. With slices as wide
    as the frame, each frame is a suffix of one slice plus a prefix of the next, and both are expanding windows.
    Each aggregate is added as ``<name>_near`` (current slice) and ``<name>_far`` (previous slice), for the caller
    to merge.
    """
    slice_window = Window.partitionBy(*keys, SLICE)
    prefix_window = slice_window.orderBy("_offset").rangeBetween(
        Window.unboundedPreceding, -1 if strict else 0
    )
    suffix_window = slice_window.orderBy(desc("_offset")).rangeBetween(
        Window.unboundedPreceding, 0
    )
    partial_aggregates = {
        f"{name}_{part}": agg_fn(when(condition, value)).over(window)
        for part, condition, window in (
            ("near", col(IS_SLICE_OWNER), prefix_window),
            ("far", ~col(IS_SLICE_OWNER), suffix_window),
        )
        for name, (agg_fn, value) in aggregates.items()
    }
    return (
        with_overlap(df, Order(keys, position, lookback), behind=lookback)
        .withColumn("_offset", pmod(position, lit(lookback)))
        .withColumns(partial_aggregates)
        .filter(IS_SLICE_OWNER)
        .drop(SLICE, IS_SLICE_OWNER, "_offset")
    )
