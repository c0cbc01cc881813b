"""Time series resampling, forward filling, alignment, smoothing and downsampling.

A series is one metric of one device. ``readings`` is the output of ``filter_in_range_readings``;
duplicates are counted once.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    first,
    isnotnull,
    isnull,
    lag,
    last,
    least,
    lit,
    max_by,
    sequence,
    struct,
    try_divide,
    when,
)

from gaugewell.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    from_epoch_micros,
    to_micros,
    round_down,
    seconds_between,
    window_start,
)
from gaugewell.functions.values import first_by, to_hundredths, last_by
from gaugewell.operators.copies import (
    deduplicate,
    deduplicate_in_slices,
    flag_duplicates,
    analyse_per_timestamp,
    drop_flagged_duplicates,
)
from gaugewell.operators.deadband import STORE_REASONS, build_deadband_rule
from gaugewell.operators.numbering import with_row_numbers
from gaugewell.operators.ordering import (
    IS_SLICE_OWNER,
    SLICE,
    TIME,
    Order,
    find_runs,
    with_time,
)
from gaugewell.operators.presence import split_spans
from gaugewell.operators.recurrence import Splitting, apply_recurrence
from gaugewell.operators.validation import has_known_metric, with_metric_specs
from gaugewell.schemas import (
    MAX_PAUSE,
    MEASUREMENT_COLUMNS,
    METRICS,
    SAMPLING_INTERVAL,
    SERIES_KEY,
)

# After this many half-lives, a double-precision weight underflows to exactly zero.
_HALF_LIVES_TO_UNDERFLOW = 1075
_HALF_LIVES_PER_SLICE = 20


def _average_per_timestamp(readings: DataFrame) -> DataFrame:
    """Average the readings of each series and timestamp into one row. A stuck clock can produce any number of them."""
    grouped = deduplicate(readings).groupBy(*SERIES_KEY, "event_time")
    return grouped.agg(
        F.min("reading_id").alias("reading_id"), avg("value").alias("value")
    )


def series_points(readings: DataFrame, order: Order, ahead: int = 0) -> DataFrame:
    """Return the mean value per series and timestamp, split into time slices as in ``with_overlap``."""
    slice_window = order.in_slice()
    window_cols = {
        "value": avg("value").over(slice_window.rangeBetween(0, 0)),
        "next_time": F.lead(TIME).over(slice_window),
    }
    return (
        drop_flagged_duplicates(
            flag_duplicates(
                readings.select(*MEASUREMENT_COLUMNS),
                order,
                _average_per_timestamp,
                ahead=ahead,
            )
        )
        .withColumns(window_cols)
        .filter(~col("next_time").eqNullSafe(col(TIME)))
        .select(*SERIES_KEY, SLICE, IS_SLICE_OWNER, TIME, "value")
    )


def _points_with_next(readings: DataFrame, max_gap: timedelta) -> DataFrame:
    """Return each point with ``next_time`` and ``next_value``, both null if no point follows within ``max_gap``."""
    order = Order(SERIES_KEY)
    within_max_gap = col("next_time") - col(TIME) <= to_micros(max_gap)
    lead_cols = {"next_time": F.lead(TIME), "next_value": F.lead("value")}
    return (
        series_points(readings, order, ahead=to_micros(max_gap))
        .withColumns(
            {name: lead.over(order.in_slice()) for name, lead in lead_cols.items()}
        )
        .filter(IS_SLICE_OWNER)
        .withColumns({name: when(within_max_gap, col(name)) for name in lead_cols})
    )


def resample_to_grid(
    readings: DataFrame,
    step: timedelta = SAMPLING_INTERVAL,
    max_gap: timedelta = MAX_PAUSE,
) -> DataFrame:
    """Linearly interpolate each series onto multiples of ``step``, leaving gaps longer than ``max_gap`` unfilled."""
    time = col(TIME)
    value = col("value")
    grid_time = col("_grid")
    grid_start = round_down(time + to_micros(step) - 1, to_micros(step))
    grid_end = coalesce(col("next_time") - 1, time)
    interpolated = value + (col("next_value") - value) * (grid_time - time) / (
        col("next_time") - time
    )
    return (
        _points_with_next(readings, max_gap)
        .withColumn(
            "_grid",
            explode(
                when(
                    grid_start <= grid_end,
                    sequence(grid_start, grid_end, lit(to_micros(step))),
                )
            ),
        )
        .select(
            *SERIES_KEY,
            from_epoch_micros(grid_time).alias("grid_time"),
            when(grid_time == time, value).otherwise(interpolated).alias("value"),
            (grid_time != time).alias("interpolated"),
        )
    )


def time_weighted_averages(
    readings: DataFrame, max_hold: timedelta = MAX_PAUSE
) -> DataFrame:
    """Compute hourly means, weighting each value by the time until the next one, capped at ``max_hold``."""
    span_end = coalesce("next_time", col(TIME) + to_micros(max_hold))
    spans = _points_with_next(readings, max_hold).withColumns(
        {"start": col(TIME), "end": span_end}
    )
    duration = col("end") - col("start")
    return (
        split_spans(spans, HOUR)
        .groupBy(*SERIES_KEY, "period")
        .agg(
            F.sum(duration).alias("held"),
            F.sum(col("value") * duration).alias("weighted"),
        )
        .select(
            *SERIES_KEY,
            from_epoch_micros("period").alias("hour_start"),
            (col("held") / MICROS_PER_SECOND).alias("covered_seconds"),
            (col("weighted") / col("held")).alias("weighted_avg"),
        )
    )


def fill_missing_values(
    lake_rows: DataFrame, specs: DataFrame, max_age: timedelta = MAX_PAUSE
) -> DataFrame:
    """Forward-fill null and out-of-range values with the series' last valid value, if at most ``max_age`` old."""
    known_metric_rows = with_metric_specs(lake_rows, specs).filter(has_known_metric())
    masked_rows = known_metric_rows.select(
        "reading_id",
        *SERIES_KEY,
        "event_time",
        when(col("in_range"), col("value")).alias("good"),
    )
    order = Order(SERIES_KEY, ties=["_needs_value", "reading_id"])

    def with_last_valid_value(sliced_rows: DataFrame) -> DataFrame:
        valid_point = when(~col("_needs_value"), struct(TIME, "good"))
        within_max_age = col(TIME) - col("_source")[TIME] <= to_micros(max_age)
        cumulative_window = order.in_slice().rowsBetween(Window.unboundedPreceding, 0)
        return (
            sliced_rows.withColumn("_needs_value", isnull("good"))
            .withColumn(
                "_source", last(valid_point, ignorenulls=True).over(cumulative_window)
            )
            .filter(IS_SLICE_OWNER)
            .withColumn("last_good", when(within_max_age, col("_source.good")))
        )

    def get_last_valid_per_timestamp(readings: DataFrame) -> DataFrame:
        grouped = readings.withColumn("usable", isnotnull("good")).groupBy(
            *SERIES_KEY, "event_time"
        )
        return grouped.agg(
            last_by(["usable", "reading_id"], ["good"]).alias("last")
        ).select("*", "last.*")

    origin = (
        when(isnotnull("good"), "measured")
        .when(isnotnull("last_good"), "carried")
        .otherwise("missing")
    )
    return analyse_per_timestamp(
        masked_rows,
        order,
        with_last_valid_value,
        ["last_good"],
        get_last_valid_per_timestamp,
        behind=to_micros(max_age),
    ).select(
        *masked_rows.columns[:-1],
        coalesce("good", "last_good").alias("clean_value"),
        origin.alias("origin"),
    )


def align_metrics(
    readings: DataFrame,
    metrics: Sequence[str] = METRICS,
    tolerance: timedelta = SAMPLING_INTERVAL,
) -> DataFrame:
    """As-of join the first metric to the device's nearest value of each other metric, within ``tolerance``.

    Ties are broken by earlier time, then smaller reading id. An ascending and a descending window find the
    two candidates, which avoids a self-join.
    """
    anchor_metric, *other_metrics = metrics
    selected_readings = readings.filter(col("metric").isin(*metrics)).select(
        *MEASUREMENT_COLUMNS
    )
    is_anchor = col("metric") == anchor_metric
    tolerance_micros = to_micros(tolerance)
    slice_window = Window.partitionBy("device_id", SLICE).rowsBetween(
        Window.unboundedPreceding, 0
    )
    windows = {
        "before": slice_window.orderBy(TIME, is_anchor, desc("reading_id")),
        "after": slice_window.orderBy(desc(TIME), is_anchor, desc("reading_id")),
    }
    candidates = {
        f"_{direction}_{metric}": last(
            when(col("metric") == metric, struct(TIME, "value")), True
        ).over(window)
        for direction, window in windows.items()
        for metric in other_metrics
    }

    def get_nearest_value(metric: str) -> Column:
        before = col(f"_before_{metric}")
        after = col(f"_after_{metric}")
        gap_before = col(TIME) - before[TIME]
        gap_after = after[TIME] - col(TIME)
        value = when(
            gap_before <= least(gap_after, lit(tolerance_micros)), before["value"]
        ).when(gap_after <= tolerance_micros, after["value"])
        return value.alias(metric.lower())

    def with_nearest_values(sliced_rows: DataFrame) -> DataFrame:
        return (
            sliced_rows.withColumns(candidates)
            .filter(col(IS_SLICE_OWNER) & is_anchor)
            .select(*MEASUREMENT_COLUMNS, *map(get_nearest_value, other_metrics))
        )

    def get_first_per_timestamp(rows: DataFrame) -> DataFrame:
        first_reading = first_by(["reading_id"], ["value"]).alias("first")
        return (
            rows.groupBy(*SERIES_KEY, "event_time")
            .agg(first_reading)
            .select(*SERIES_KEY, "event_time", "first.*")
        )

    aligned_cols = [metric.lower() for metric in other_metrics]
    return analyse_per_timestamp(
        selected_readings,
        Order(["device_id"]),
        with_nearest_values,
        aligned_cols,
        get_first_per_timestamp,
        behind=tolerance_micros,
        ahead=tolerance_micros,
    ).select(
        "reading_id",
        "device_id",
        "event_time",
        col("value").alias(anchor_metric.lower()),
        *aligned_cols,
    )


def chart_downsample(readings: DataFrame, width: timedelta = MINUTE) -> DataFrame:
    """Return the first, last, minimum and maximum reading per series and window (M4), with a flag for each.

    Duplicates cannot affect these four aggregates, so deduplication is skipped.
    """
    reading = struct("event_time", "reading_id", "value")
    aggs_by_flag = {
        "is_first": F.min(reading),
        "is_last": F.max(reading),
        "is_min": F.min(struct("value", reading.alias("reading")))["reading"],
        "is_max": F.min(struct(-col("value"), reading.alias("reading")))["reading"],
    }
    return (
        readings.groupBy(*SERIES_KEY, window_start("event_time", width))
        .agg(*(agg_expr.alias(flag) for flag, agg_expr in aggs_by_flag.items()))
        .withColumn("chosen", explode(array_distinct(array(*aggs_by_flag))))
        .select(
            "chosen.reading_id",
            *SERIES_KEY,
            "chosen.event_time",
            "chosen.value",
            *(
                (col("chosen.reading_id") == col(flag)["reading_id"]).alias(flag)
                for flag in aggs_by_flag
            ),
        )
    )


def _decay_factor(elapsed: Column, half_life: timedelta) -> Column:
    return F.pow(0.5, elapsed / to_micros(half_life))


def _smooth_slices(points: DataFrame, order: Order, half_life: timedelta) -> DataFrame:
    """Add ``_alone``, the slice-local exponential moving average starting at ``_opened``, the slice's first timestamp.

    The recurrence unrolls to the first value, ``_opening``, plus the decayed contribution of each later point.
    """
    time, value = col(TIME), col("value")
    cumulative_window = order.in_slice().rowsBetween(Window.unboundedPreceding, 0)
    contribution = (
        (1 - _decay_factor(time - col("_previous"), half_life))
        * (value - col("_opening"))
        / col("_decay")
    )
    return (
        points.withColumns(
            {
                "_previous": lag(time).over(order.in_slice()),
                "_opened": first(time).over(cumulative_window),
                "_opening": first(value).over(cumulative_window),
            }
        )
        .withColumn("_decay", _decay_factor(time - col("_opened"), half_life))
        .withColumn(
            "_alone",
            col("_opening")
            + col("_decay")
            * coalesce(F.sum(contribution).over(cumulative_window), lit(0.0)),
        )
    )


def _compute_slice_corrections(
    local_averages: DataFrame,
    order: Order,
    half_life: timedelta,
    restart_after: timedelta,
) -> DataFrame:
    """Compute ``_carry`` per slice: the full-series average minus ``_alone`` at the slice's first point.

    Each correction is the previous slice's decayed correction plus an increment, which is null after a restart.
    """
    cross_slice_window = order.across_slices()
    previous_end = lag("_end").over(cross_slice_window)
    gap = col("_opened") - previous_end[TIME]
    increment = when(
        gap <= to_micros(restart_after),
        _decay_factor(gap, half_life) * (previous_end["_alone"] - col("_opening")),
    )
    decay = _decay_factor(
        col("_opened") - lag("_opened").over(cross_slice_window), half_life
    )
    lookback_window = cross_slice_window.rangeBetween(
        -(_HALF_LIVES_TO_UNDERFLOW * to_micros(half_life) + order.slice_width), 0
    )

    def accumulate_correction(acc: Column, step: Column) -> Column:
        return coalesce(acc * step["kept"] + step["added"], lit(0.0))

    return (
        local_averages.groupBy(*SERIES_KEY, SLICE, "_opened", "_opening")
        .agg(
            struct(
                F.max(TIME).alias(TIME), max_by("_alone", TIME).alias("_alone")
            ).alias("_end")
        )
        .withColumn("_step", struct(decay.alias("kept"), increment.alias("added")))
        .withColumn("_steps", collect_list("_step").over(lookback_window))
        .select(
            *SERIES_KEY,
            SLICE,
            aggregate("_steps", lit(0.0), accumulate_correction).alias("_carry"),
        )
    )


def smooth_series(
    readings: DataFrame,
    half_life: timedelta = timedelta(seconds=30),
    restart_after: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Compute an exponential moving average with ``half_life``, restarting after gaps longer than ``restart_after``.

    The recurrence is linear, so it needs no sequential scan. Each time slice is smoothed independently with a
    running sum. Earlier slices contribute a single correction term per slice, which decays over time.
    """
    order = Order(
        SERIES_KEY,
        slice_width=min(
            to_micros(restart_after), _HALF_LIVES_PER_SLICE * to_micros(half_life)
        ),
    )
    # Filter nulls explicitly: the join would add this filter to one side only, preventing shuffle reuse.
    local_averages = _smooth_slices(
        series_points(readings, order).filter(col(SLICE).isNotNull()), order, half_life
    )
    smoothed = col("_alone") + col("_decay") * col("_carry")
    return local_averages.join(
        _compute_slice_corrections(local_averages, order, half_life, restart_after),
        [*SERIES_KEY, SLICE],
    ).select(
        *SERIES_KEY,
        from_epoch_micros(TIME).alias("event_time"),
        "value",
        smoothed.alias("smoothed"),
    )


def deadband_compress(
    readings: DataFrame,
    band_percent: float = 1.0,
    heartbeat: timedelta = MINUTE,
    splitting: Splitting = Splitting(),
) -> DataFrame:
    """Keep a reading only if it is outside the last stored reading's deadband, or ``heartbeat`` has elapsed since.

    The deadband is ``band_percent`` of the metric's range. ``represented_count`` includes the dropped readings.
    """
    levels = with_time(readings).select(
        "reading_id",
        *SERIES_KEY,
        TIME,
        "value",
        to_hundredths(col("value")).alias("level"),
        ((col("hi") - col("lo")) * band_percent).alias("band"),
    )
    return (
        apply_recurrence(
            levels,
            SERIES_KEY,
            [TIME, "reading_id"],
            build_deadband_rule(to_micros(heartbeat)),
            splitting,
        )
        .groupBy(col("stored_id").alias("reading_id"), *SERIES_KEY)
        .agg(
            from_epoch_micros(F.min(TIME)).alias("event_time"),
            F.max(when(col("reason").isNotNull(), col("value"))).alias("value"),
            lit(list(STORE_REASONS))[F.max("reason")].alias("reason"),
            F.sum("represented").alias("represented_count"),
        )
    )


def battery_discharge_cycles(
    lake_rows: DataFrame, recharge_threshold: float = 10.0
) -> DataFrame:
    """Split each device's battery history into cycles at rises of over ``recharge_threshold`` percentage points."""

    def is_recharge(previous: Column, current: Column) -> Column:
        return current["value"] - previous["value"] > recharge_threshold

    valid_readings = lake_rows.filter(
        (col("metric") == "BATTERY") & col("value").between(0, 100)
    )
    order = Order(["device_id"], ties=["reading_id"])
    levels = deduplicate_in_slices(
        valid_readings.select("reading_id", "device_id", "event_time", "value"), order
    )
    cycles = find_runs(levels, order, ["value"], is_recharge).select(
        "device_id",
        "first.*",
        col("last")[TIME].alias("end"),
        col("last.value").alias("end_value"),
        col("length").alias("reading_count"),
    )
    duration_hours = (col("end") - col(TIME)) / to_micros(HOUR)
    return with_row_numbers(
        cycles, order.keys, [TIME, "reading_id"], "earlier_cycles"
    ).select(
        "device_id",
        (col("earlier_cycles") + 1).alias("cycle_number"),
        from_epoch_micros(TIME).alias("start_time"),
        from_epoch_micros("end").alias("end_time"),
        col("value").alias("start_value"),
        "end_value",
        "reading_count",
        try_divide(col("value") - col("end_value"), duration_hours).alias(
            "drain_per_hour"
        ),
    )


def battery_runout(cycles: DataFrame, low_level: float = 20.0) -> DataFrame:
    """Return each device's latest battery level and the estimated hours until it falls to ``low_level``.

    ``cycles`` is the output of ``battery_discharge_cycles``. The drain rate is computed over all of the
    device's cycles, since the current one may be only minutes old. ``hours_left`` is null for a battery above
    ``low_level`` with no observed drain.
    """
    duration_hours = seconds_between("start_time", "end_time") / HOUR.total_seconds()
    drain_rate_agg = try_divide(
        F.sum(to_hundredths(col("start_value") - col("end_value"))) / 100,
        F.sum(duration_hours),
    )
    usable_charge = col("level") - low_level
    drain_rate = col("drain_per_hour")
    return (
        cycles.groupBy("device_id")
        .agg(
            F.max("end_time").alias("last_seen"),
            max_by("end_value", "cycle_number").alias("level"),
            drain_rate_agg.alias("drain_per_hour"),
        )
        .withColumn(
            "hours_left",
            when(usable_charge <= 0, 0.0).when(
                drain_rate > 0, usable_charge / drain_rate
            ),
        )
    )
