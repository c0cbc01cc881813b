"""Detection of anomalies that pass the null and range checks: outliers, stuck sensors, level shifts, drift and bias.

Time-series detectors take the output of ``filter_in_range_readings`` and deduplicate it. Comparisons across
days or devices take the output of ``good_readings``.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    date_add,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    median,
    regr_sxy,
    sqrt,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from gaugewell.functions.clock import (
    HOUR,
    MINUTE,
    from_epoch_micros,
    to_micros,
    window_start,
)
from gaugewell.functions.values import (
    MIN_SPAN,
    to_hundredths,
    is_finite,
    min_max_scaled_value,
)
from gaugewell.operators.aggregates import filter_known_sites
from gaugewell.operators.copies import (
    deduplicate,
    deduplicate_in_slices,
    analyse_per_timestamp,
)
from gaugewell.operators.group_sizes import transform_by_group_size
from gaugewell.operators.joins import FEW_SALTS, lookup_join, salted_join
from gaugewell.operators.medians import compute_exact_medians
from gaugewell.operators.ordering import (
    IS_SLICE_OWNER,
    SLICE,
    TIME,
    Order,
    find_runs,
    with_running_totals,
    with_time,
    with_trailing_partial_aggregates,
)
from gaugewell.operators.recurrence import (
    SpeculationStrategy,
    RecurrenceRule,
    Splitting,
    apply_recurrence,
)
from gaugewell.schemas import MAX_PAUSE, MEASUREMENT_COLUMNS, SERIES_KEY
from gaugewell.sources.storage import materialize

# The median absolute deviation of a standard normal distribution.
_NORMAL_MAD = 0.6745
# Spark's built-in median buffers a group's values in memory.
_MAX_ROWS_FOR_PLAIN_MEDIAN = 250_000
_SLICES_PER_RANGE = 1024
_DAILY_SERIES = (*SERIES_KEY, "day")


def _compute_moments_per_timestamp(readings: DataFrame) -> DataFrame:
    """Aggregate per series and timestamp: mean ``value``, count, sum of squared deviations, min and max."""
    return readings.groupBy(*SERIES_KEY, "event_time").agg(
        avg("value").alias("value"),
        F.count("*").alias("weight"),
        (var_pop("value") * F.count("*")).alias("squares"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )


def _with_baselines(sliced: DataFrame, lookback: int) -> DataFrame:
    """Add the count, mean and standard deviation (null for constant values) over the preceding ``lookback``.

    Accepts readings or the output of ``_compute_moments_per_timestamp``. To avoid catastrophic cancellation,
    weighted sums of squares are derived from covariances and the two partial aggregates are merged by their means.
    """
    value, weight = col("value"), col("weight")
    if "weight" not in sliced.columns:
        sliced = sliced.withColumns(
            {"weight": lit(1), "squares": lit(0.0), "min": value, "max": value}
        )

    def co_moment(other: Column) -> Column:
        return regr_sxy(other, value)

    aggs = {
        "count": (F.sum, weight),
        "total": (F.sum, weight * value),
        "within": (F.sum, col("squares")),
        "by_total": (co_moment, weight * value),
        "by_weight": (co_moment, weight),
        "min": (F.min, col("min")),
        "max": (F.max, col("max")),
    }

    def get_moments(part: str) -> tuple[Column, Column, Column]:
        count, total, within_sum_sq, total_sxy, weight_sxy = (
            zeroifnull(f"{name}_{part}") for name in list(aggs)[:5]
        )
        mean = zeroifnull(try_divide(total, count))
        return (
            count,
            mean,
            within_sum_sq + greatest(total_sxy - mean * weight_sxy, lit(0.0)),
        )

    (near_n, near_mean, near_sum_sq), (far_n, far_mean, far_sum_sq) = get_moments(
        "near"
    ), get_moments("far")
    count = near_n + far_n
    sum_sq = (
        near_sum_sq
        + far_sum_sq
        + try_divide((near_mean - far_mean) ** 2 * near_n * far_n, count)
    )
    has_variance = least("min_near", "min_far") < greatest("max_near", "max_far")
    baseline_cols = {
        "baseline_count": count,
        "baseline_avg": try_divide(near_n * near_mean + far_n * far_mean, count),
        "baseline_spread": when(has_variance, sqrt(try_divide(sum_sq, count - 1))),
    }
    outer_slices = sliced.withColumnsRenamed(
        {SLICE: "stretch", IS_SLICE_OWNER: "judged"}
    )
    trailing = with_trailing_partial_aggregates(
        outer_slices, [*SERIES_KEY, "stretch"], TIME, lookback, aggs, strict=True
    )
    return trailing.filter("judged").withColumns(baseline_cols)


def rolling_zscore_anomalies(
    readings: DataFrame,
    lookback: timedelta = MINUTE,
    min_baseline: int = 10,
    threshold: float = 4.0,
) -> DataFrame:
    """Return readings whose absolute z-score over their series' preceding ``lookback`` exceeds ``threshold``."""
    with_baselines = analyse_per_timestamp(
        readings.select(*MEASUREMENT_COLUMNS),
        Order(SERIES_KEY),
        lambda sliced: _with_baselines(sliced, to_micros(lookback)),
        ["baseline_count", "baseline_avg", "baseline_spread"],
        _compute_moments_per_timestamp,
        behind=to_micros(lookback),
    )
    return (
        with_baselines.withColumn(
            "z_score", try_divide(col("value") - col("baseline_avg"), "baseline_spread")
        )
        .filter(
            (col("baseline_count") >= min_baseline) & (F.abs("z_score") > threshold)
        )
        .select(
            "reading_id",
            *SERIES_KEY,
            "event_time",
            "value",
            "baseline_count",
            "baseline_avg",
            "z_score",
        )
    )


def _deviation_from_median() -> Column:
    return col("value") - col("median_value")


def _with_mad_single_task(rows: DataFrame) -> DataFrame:
    """Deduplicate and add each group's ``median_value`` and ``mad``. Each group is already in a single partition."""
    group_window = Window.partitionBy(*_DAILY_SERIES)
    return (
        deduplicate(rows)
        .withColumns(
            {
                "size": F.count("*").over(group_window),
                "median_value": median("value").over(group_window),
            }
        )
        .withColumn("mad", median(F.abs(_deviation_from_median())).over(group_window))
    )


def _with_mad_distributed(rows: DataFrame) -> DataFrame:
    """Deduplicate and add each group's ``median_value`` and ``mad``, for groups of any size."""
    readings = materialize(deduplicate(rows))
    medians = compute_exact_medians(readings, _DAILY_SERIES, "value").withColumnRenamed(
        "median", "median_value"
    )
    with_median = lookup_join(
        readings, materialize(medians.drop("lower_median")), _DAILY_SERIES
    )
    mads = compute_exact_medians(
        with_median.withColumn("distance", F.abs(_deviation_from_median())),
        _DAILY_SERIES,
        "distance",
    )
    mads = mads.select(*_DAILY_SERIES, col("median").alias("mad"))
    return lookup_join(with_median, materialize(mads), _DAILY_SERIES)


def robust_outliers(
    lake_rows: DataFrame,
    threshold: float = 3.5,
    min_readings: int = 10,
    min_mad: float = 0.001,
    small_rows: int = _MAX_ROWS_FOR_PLAIN_MEDIAN,
) -> DataFrame:
    """Return outliers among the finite values of each series and day, using the median absolute deviation (MAD).

    Groups with more than ``small_rows`` rows are distributed across tasks; their medians are still exact.
    """
    finite = lake_rows.filter(is_finite("value")).select(
        "reading_id", *_DAILY_SERIES, "value"
    )
    return (
        transform_by_group_size(
            finite,
            _DAILY_SERIES,
            _with_mad_single_task,
            _with_mad_distributed,
            small_rows,
        )
        .filter((col("size") >= min_readings) & (col("mad") >= min_mad))
        .withColumn("score", try_divide(_NORMAL_MAD * _deviation_from_median(), "mad"))
        .filter(F.abs("score") > threshold)
        .select(*finite.columns, "median_value", "mad", "score")
    )


def stuck_sensor_runs(
    readings: DataFrame, min_length: int = 8, max_pause: timedelta = MAX_PAUSE
) -> DataFrame:
    """Return runs of at least ``min_length`` identical values in a series, with no gap longer than ``max_pause``."""

    def is_run_boundary(previous: Column, current: Column) -> Column:
        return (current["value"] != previous["value"]) | (
            current[TIME] - previous[TIME] > to_micros(max_pause)
        )

    order = Order(SERIES_KEY, ties=["reading_id"])
    sliced = deduplicate_in_slices(readings.select(*MEASUREMENT_COLUMNS), order)
    return find_runs(sliced, order, ["value"], is_run_boundary, min_length).select(
        col("first.reading_id").alias("first_reading_id"),
        *SERIES_KEY,
        from_epoch_micros(col("first")[TIME]).alias("start_time"),
        from_epoch_micros(col("last")[TIME]).alias("end_time"),
        col("first.value").alias("stuck_value"),
        col("length").alias("reading_count"),
    )


def _build_cusum_rule(
    warmup: int, max_pause: int, slack_percent: int, limit_percent: int
) -> RecurrenceRule:
    """Build the CUSUM rule. Sums use units of ``1 / (100 * warmup)`` hundredths, so every term is an integer."""

    def step(state, rows):
        previous_time, warmup_count, warmup_total, upper_sum, lower_sum = state or (
            None,
            0,
            0,
            0,
            0,
        )
        alarms = []
        for index, (time, level, metric_range) in enumerate(rows):
            if previous_time is None or time - previous_time > max_pause:
                warmup_count = warmup_total = upper_sum = lower_sum = 0
            previous_time = time
            if warmup_count < warmup:
                warmup_count = warmup_count + 1
                warmup_total = warmup_total + level
                continue
            deviation = 100 * (warmup * level - warmup_total)
            slack = warmup * slack_percent * metric_range
            upper_sum = max(0, upper_sum + deviation - slack)
            lower_sum = max(0, lower_sum - deviation - slack)
            limit = warmup * limit_percent * metric_range
            if upper_sum > limit or lower_sum > limit:
                alarms.append(
                    (index, "up" if upper_sum > limit else "down", warmup_total)
                )
                warmup_count = warmup_total = upper_sum = lower_sum = 0
        return [previous_time, warmup_count, warmup_total, upper_sum, lower_sum], alarms

    def reuse_baseline(known_state: list, approx_state: list) -> list:
        (_, warmup_count, warmup_total, _, _), (previous_time, *_) = (
            known_state,
            approx_state,
        )
        return [previous_time, warmup_count, warmup_total, 0, 0]

    return RecurrenceRule(
        step,
        [TIME, "level", "extent"],
        "direction string, warmup_total bigint",
        SpeculationStrategy(reuse_baseline),
    )


def cusum_level_shifts(
    readings: DataFrame,
    warmup: int = 10,
    slack_percent: int = 5,
    limit_percent: int = 50,
    max_pause: timedelta = MINUTE,
    splitting: Splitting = Splitting(),
) -> DataFrame:
    """Return the readings at which a two-sided cumulative sum (CUSUM) detects a level shift.

    The first ``warmup`` readings of a segment set its baseline. Deviations beyond ``slack_percent`` of the
    metric's range then accumulate until they exceed ``limit_percent`` of that range. An alarm or a gap longer
    than ``max_pause`` starts a new segment.
    """
    levels = with_time(readings).select(
        "reading_id",
        *SERIES_KEY,
        TIME,
        "value",
        to_hundredths(col("value")).alias("level"),
        to_hundredths(col("hi") - col("lo")).alias("extent"),
    )
    rule = _build_cusum_rule(warmup, to_micros(max_pause), slack_percent, limit_percent)
    return apply_recurrence(
        levels, SERIES_KEY, [TIME, "reading_id"], rule, splitting
    ).select(
        "reading_id",
        *SERIES_KEY,
        from_epoch_micros(TIME).alias("event_time"),
        "value",
        (col("warmup_total") / (100 * warmup)).alias("baseline"),
        "direction",
    )


def daily_distribution_drift(readings: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between each metric's values on consecutive days.

    Readings are pre-aggregated to counts per distinct value, and the two empirical CDFs are computed as
    running sums over slices of the metric's range.
    """
    group_keys = ["metric", "date"]
    counts = readings.groupBy(
        "metric", col("event_time").cast("date").alias("date"), "value"
    ).agg(
        F.count("*").alias("count"),
        floor(first(min_max_scaled_value()) * _SLICES_PER_RANGE).alias("band"),
    )
    samples = materialize(
        counts.withColumn("age", explode(lit([0, 1]))).select(
            "metric",
            date_add("date", "age").alias("date"),
            "band",
            "value",
            when(col("age") == 0, col("count")).otherwise(0).alias("current"),
            when(col("age") == 1, col("count")).otherwise(0).alias("previous"),
        )
    )
    aggs = {
        "value_count": F.sum("current"),
        "previous_count": F.sum("previous"),
        "avg_value": try_divide(F.sum(col("value") * col("current")), F.sum("current")),
        "previous_avg": try_divide(
            F.sum(col("value") * col("previous")), F.sum("previous")
        ),
    }
    totals = (
        samples.groupBy(group_keys)
        .agg(*(expr.alias(name) for name, expr in aggs.items()))
        .dropna()
    )
    order = Order(group_keys, "band", 1, ties=["value"])
    cumulative = with_running_totals(
        samples, order, {name: (F.sum, col(name)) for name in ("current", "previous")}
    )
    distance = F.abs(
        col("current") / col("value_count") - col("previous") / col("previous_count")
    )
    return (
        salted_join(cumulative, totals, group_keys)
        .groupBy("metric", col("date").cast("string").alias("day"))
        .agg(
            *(first(name).alias(name) for name in aggs),
            F.max(distance).alias("ks_distance"),
        )
    )


def peer_deviation(
    readings: DataFrame,
    roster: DataFrame,
    metrics: Sequence[str] = ("TEMPERATURE", "HUMIDITY"),
    min_peers: int = 3,
    tolerance_percent: float = 10.0,
) -> DataFrame:
    """Compare each device's hourly mean with its site's median; the tolerance is a percentage of the metric's range."""
    peer_keys = ["site", "metric", "hour_start"]
    tolerance = first(col("hi") - col("lo")) * tolerance_percent / 100 + MIN_SPAN
    hourly = (
        readings.filter(col("metric").isin(*metrics))
        .groupBy(*SERIES_KEY, window_start("event_time", HOUR).alias("hour_start"))
        .agg(avg("value").alias("device_avg"), tolerance.alias("tolerance"))
    )
    means = materialize(filter_known_sites(hourly, roster))
    medians = compute_exact_medians(means, peer_keys, "device_avg").filter(
        col("size") >= min_peers
    )
    return salted_join(
        means, medians.drop("lower_median"), peer_keys, salts=FEW_SALTS
    ).select(
        "site",
        *SERIES_KEY,
        "hour_start",
        "device_avg",
        col("median").alias("site_median"),
        col("size").alias("peer_count"),
        (F.abs(col("device_avg") - col("median")) > col("tolerance")).alias("suspect"),
    )
