"""Data-quality checks over lake rows. Counts include duplicate rows unless a check says otherwise."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    floor,
    greatest,
    inline,
    isnan,
    lag,
    length,
    lit,
    nullif,
    row_number,
    struct,
    try_divide,
    when,
)

from gaugewell.functions.clock import (
    MICROS_PER_SECOND,
    day_of,
    epoch_micros,
    from_epoch_micros,
    to_micros,
    seconds_between,
    time_literal,
)
from gaugewell.operators.copies import flag_duplicates
from gaugewell.operators.joins import lookup_join
from gaugewell.operators.ordering import (
    IS_SLICE_OWNER,
    SLICE,
    TIME,
    Order,
    with_overlap,
    with_time,
)
from gaugewell.operators.presence import find_gaps
from gaugewell.operators.validation import has_known_metric, with_metric_specs
from gaugewell.schemas import MAX_PAUSE, SAMPLING_INTERVAL, SERIES_KEY

_FAULT_COUNTS = ("rows", "surplus", "nulls", "judged", "violations")


@dataclass(frozen=True)
class Thresholds:
    """The maximum observed value (inclusive) at which each check passes."""

    null_rate: float = 0.05
    violation_rate: float = 0.0
    duplicate_rate: float = 0.0
    max_age: timedelta = MAX_PAUSE
    max_gap: timedelta = MAX_PAUSE


def _passes(observed: Column, threshold: Column | float) -> Column:
    """Return whether ``observed`` is at most ``threshold``. Null fails, so that an empty table cannot pass."""
    return coalesce(observed <= threshold, lit(False))


def check_null_rate(
    df: DataFrame,
    group_cols: Sequence[str] = ("day", *SERIES_KEY),
    max_rate: float = Thresholds.null_rate,
) -> DataFrame:
    """Check the fraction of null values per group. NaN does not count as null."""
    return (
        df.groupBy(*group_cols)
        .agg(
            count("*").alias("row_count"),
            count_if(col("value").isNull()).alias("null_count"),
        )
        .withColumn("null_rate", try_divide("null_count", "row_count"))
        .withColumn("passed", _passes(col("null_rate"), max_rate))
    )


def check_bounds(
    df: DataFrame,
    group_cols: Sequence[str] = SERIES_KEY,
    max_rate: float = Thresholds.violation_rate,
) -> DataFrame:
    """Check the fraction of non-null values per group that are NaN or outside their row's ``lo`` and ``hi``."""
    value = col("value")
    violation_count = col("below_count") + col("above_count") + col("nan_count")
    return (
        df.groupBy(*group_cols)
        .agg(
            count(value).alias("value_count"),
            count_if(value < col("lo")).alias("below_count"),
            count_if((value > col("hi")) & ~isnan(value)).alias("above_count"),
            count_if(isnan(value)).alias("nan_count"),
        )
        .withColumn("violation_rate", try_divide(violation_count, "value_count"))
        .withColumn("passed", _passes(col("violation_rate"), max_rate))
    )


def check_range(
    df: DataFrame,
    specs_df: DataFrame,
    group_cols: Sequence[str] = SERIES_KEY,
    max_rate: float = Thresholds.violation_rate,
) -> DataFrame:
    """Run ``check_bounds`` against the specified range of each known metric."""
    return check_bounds(
        with_metric_specs(df, specs_df).filter(has_known_metric()), group_cols, max_rate
    )


def check_freshness(
    df: DataFrame,
    as_of: datetime,
    group_cols: Sequence[str] = SERIES_KEY,
    max_age: timedelta = Thresholds.max_age,
) -> DataFrame:
    """Check the age of each group's latest reading at ``as_of``. Later rows are ignored as clock errors."""
    return (
        df.filter(col("event_time") <= time_literal(as_of))
        .groupBy(*group_cols)
        .agg(F.max("event_time").alias("last_event_time"))
        .withColumn(
            "age_seconds", seconds_between("last_event_time", time_literal(as_of))
        )
        .withColumn("passed", _passes(col("age_seconds"), max_age.total_seconds()))
    )


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return one row per reading id with its row count (``copies``) and duplicate count (``surplus``)."""
    counts_df = df.groupBy("reading_id", *SERIES_KEY, "day").agg(
        count("*").alias("copies")
    )
    return counts_df.withColumn("surplus", col("copies") - 1)


def check_duplicate_keys(df: DataFrame) -> DataFrame:
    """Return the reading ids that are stored more than once."""
    return count_duplicates(df).filter(col("surplus") > 0)


def check_duplicate_rate(
    df: DataFrame, duplicates_df: DataFrame, max_rate: float = Thresholds.duplicate_rate
) -> DataFrame:
    """Check the duplicate rate of ``df`` from the output of ``check_duplicate_keys``, returning a single row."""
    counts_df = df.select(lit(1).alias("stored")).unionByName(
        duplicates_df.select("surplus"), allowMissingColumns=True
    )
    return (
        counts_df.agg(
            count("stored").alias("row_count"),
            coalesce(F.sum("surplus"), lit(0)).alias("surplus"),
        )
        .withColumn("surplus_rate", try_divide("surplus", "row_count"))
        .withColumn("passed", _passes(col("surplus_rate"), max_rate))
    )


def check_gaps(
    df: DataFrame,
    group_cols: Sequence[str] = SERIES_KEY,
    max_gap: timedelta = Thresholds.max_gap,
) -> DataFrame:
    """Return the gaps longer than ``max_gap`` between a group's consecutive readings, including across days."""
    return find_gaps(df, group_cols, "event_time", max_gap).select(
        *group_cols,
        from_epoch_micros("start").alias("gap_start"),
        from_epoch_micros("end").alias("gap_end"),
        ((col("end") - col("start")) / MICROS_PER_SECOND).alias("gap_seconds"),
    )


def check_sampling_rate(
    df: DataFrame,
    interval: timedelta = SAMPLING_INTERVAL,
    max_pause: timedelta = MAX_PAUSE,
    max_rate: float = 0.05,
) -> DataFrame:
    """Check each series and day for missed or early samples while the device was active.

    Each step between distinct timestamps is rounded to the nearest number of intervals: zero means an early sample,
    and more than one means missed samples. Steps over ``max_pause`` are sleep or outages, reported by ``check_gaps``.
    """
    order_spec = Order(SERIES_KEY)
    step = col("step")
    cycles = col("cycles")
    timestamps_df = with_time(df.select(*SERIES_KEY, "event_time").distinct())
    return (
        with_overlap(timestamps_df, order_spec, behind=to_micros(max_pause))
        .withColumn("step", col(TIME) - lag(TIME).over(order_spec.in_slice()))
        .filter(col(IS_SLICE_OWNER) & (step <= to_micros(max_pause)))
        .withColumn("cycles", floor(step / to_micros(interval) + 0.5))
        .groupBy(day_of("event_time").alias("day"), *SERIES_KEY)
        .agg(
            count("*").alias("step_count"),
            F.sum(greatest(cycles - 1, lit(0))).alias("missed_count"),
            count_if(cycles == 0).alias("early_count"),
            (F.sum(step) / count("*") / MICROS_PER_SECOND).alias("avg_step_seconds"),
            (count_if(cycles != 1) / count("*")).alias("irregular_rate"),
        )
        .withColumn("passed", _passes(col("irregular_rate"), max_rate))
    )


def check_units(df: DataFrame, specs_df: DataFrame) -> DataFrame:
    """Return the (metric, unit) pairs missing from the specification, with their row and device counts."""
    problem = when(has_known_metric(), "wrong_unit").otherwise("unknown_metric")
    return (
        with_metric_specs(df, specs_df)
        .filter(~col("unit").eqNullSafe(col("expected_unit")))
        .groupBy("metric", "unit", problem.alias("problem"), "expected_unit")
        .agg(
            count("*").alias("row_count"),
            count_distinct("device_id").alias("device_count"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
    )


def _row_fault_indicators() -> dict[str, Column]:
    """Return 0/1 columns for counting rows, nulls, range-checked values and violations after ``with_metric_specs``."""
    conditions = {
        "rows": lit(True),
        "nulls": col("value").isNull(),
        "judged": col("in_range").isNotNull(),
        "violations": col("in_range").eqNullSafe(False),
    }
    return {name: condition.cast("bigint") for name, condition in conditions.items()}


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _count_faults(enriched_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return one row per reading id with its summed ``_row_fault_indicators`` and duplicate count (``surplus``)."""
    indicators = _row_fault_indicators()
    per_reading_df = (
        enriched_df.withColumns(indicators)
        .groupBy(*group_cols, "reading_id")
        .agg(*_sum_columns(*indicators))
    )
    return per_reading_df.withColumn("surplus", col("rows") - 1)


def run_daily_checks(
    df: DataFrame, specs_df: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Run the null-rate, range and duplicate-key checks for each stored day."""
    daily_df = (
        _count_faults(with_metric_specs(df, specs_df), ["day"])
        .groupBy("day")
        .agg(*_sum_columns(*_FAULT_COUNTS))
    )
    return daily_df.select(
        "day",
        _passes(try_divide("nulls", "rows"), thresholds.null_rate).alias(
            "null_rate_passed"
        ),
        _passes(try_divide("violations", "judged"), thresholds.violation_rate).alias(
            "range_passed"
        ),
        _passes(try_divide("surplus", "rows"), thresholds.duplicate_rate).alias(
            "duplicate_keys_passed"
        ),
    )


def _compute_series_quality_stats(
    enriched_df: DataFrame, as_of: datetime, max_gap: timedelta
) -> DataFrame:
    """Compute fault counts, pauses between distinct timestamps and the latest reading's ``age`` for each series.

    Duplicates and pauses are computed within each time slice first, then the pauses between slices are added.
    """
    order_spec = Order(SERIES_KEY, ties=["reading_id"])
    time = col(TIME)
    pause = col("pause")
    indicators = _row_fault_indicators()

    def aggregate_by_timestamp(df: DataFrame) -> DataFrame:
        per_reading_df = df.groupBy("reading_id", *SERIES_KEY, "event_time").agg(
            *_sum_columns(*indicators)
        )
        per_timestamp_df = per_reading_df.groupBy(*SERIES_KEY, "event_time").agg(
            *_sum_columns(*indicators), count("*").alias("readings")
        )
        return per_timestamp_df.withColumn(
            "reading_id", col("event_time").cast("string")
        )

    indicators_df = enriched_df.withColumns(indicators).select(
        "reading_id", *SERIES_KEY, "event_time", *indicators
    )
    slice_stats_df = (
        flag_duplicates(
            indicators_df.withColumn("readings", lit(1)),
            order_spec,
            collapse=aggregate_by_timestamp,
        )
        .withColumn(
            "pause", nullif(time - lag(time).over(order_spec.in_slice()), lit(0))
        )
        .groupBy(*SERIES_KEY, SLICE)
        .agg(
            *_sum_columns(*indicators),
            F.sum(
                col("rows") - when(col("is_copy"), 0).otherwise(col("readings"))
            ).alias("surplus"),
            count(pause).alias("pauses"),
            count_if(pause > to_micros(max_gap)).alias("gaps"),
            F.max(pause).alias("longest_pause"),
            F.min(time).alias("first"),
            F.max(time).alias("last"),
            F.max(when(time <= epoch_micros(time_literal(as_of)), time)).alias(
                "newest"
            ),
        )
    )
    return (
        slice_stats_df.withColumn(
            "pause", col("first") - lag("last").over(order_spec.across_slices())
        )
        .groupBy(*SERIES_KEY)
        .agg(
            *_sum_columns(*_FAULT_COUNTS),
            (F.sum("pauses") + count(pause)).alias("pauses"),
            (F.sum("gaps") + count_if(pause > to_micros(max_gap))).alias("gaps"),
            (F.max(greatest("longest_pause", pause)) / MICROS_PER_SECOND).alias(
                "longest_pause"
            ),
            seconds_between(
                from_epoch_micros(F.max("newest")), time_literal(as_of)
            ).alias("age"),
        )
    )


def quality_report(
    df: DataFrame,
    specs_df: DataFrame,
    as_of: datetime,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Build a pass/fail report of null rate, range, duplicate keys, freshness and gaps for each specified metric.

    All five checks share one scan and one chain of aggregations: per reading, per series, then per metric.
    """
    series_stats_df = _compute_series_quality_stats(
        with_metric_specs(df, specs_df).filter(has_known_metric()),
        as_of,
        thresholds.max_gap,
    )
    metric_stats_df = series_stats_df.groupBy("metric").agg(
        *_sum_columns(*_FAULT_COUNTS, "pauses", "gaps"),
        F.max("longest_pause").alias("longest_pause"),
        count("age").alias("devices"),
        count_if(col("age") > thresholds.max_age.total_seconds()).alias("stale"),
        F.max("age").alias("greatest_age"),
    )

    def build_check(
        name: str,
        total_col: str,
        failed_col: str,
        threshold: float,
        observed_col: str | None = None,
    ) -> Column:
        return struct(
            lit(name).alias("check_name"),
            col("metric").alias("subject"),
            coalesce(total_col, lit(0)).alias("row_count"),
            coalesce(failed_col, lit(0)).alias("failed_count"),
            (
                col(observed_col) if observed_col else try_divide(failed_col, total_col)
            ).alias("observed"),
            lit(float(threshold)).alias("threshold"),
        )

    checks = array(
        build_check("null_rate", "rows", "nulls", thresholds.null_rate),
        build_check("range", "judged", "violations", thresholds.violation_rate),
        build_check("duplicate_keys", "rows", "surplus", thresholds.duplicate_rate),
        build_check(
            "freshness",
            "devices",
            "stale",
            thresholds.max_age.total_seconds(),
            "greatest_age",
        ),
        build_check(
            "gaps",
            "pauses",
            "gaps",
            thresholds.max_gap.total_seconds(),
            "longest_pause",
        ),
    )
    report_df = (
        specs_df.select("metric")
        .join(metric_stats_df, "metric", "left")
        .select(inline(checks))
    )
    return report_df.withColumn("passed", _passes(col("observed"), col("threshold")))


def worst_devices(df: DataFrame, specs_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` devices by combined count of nulls, out-of-range values and duplicates."""
    rank_window = Window.partitionBy("day").orderBy(desc("fault_count"), "device_id")
    count_cols = [
        "row_count",
        "null_count",
        "out_of_range_count",
        "surplus_count",
        "fault_count",
    ]
    return (
        _count_faults(with_metric_specs(df, specs_df), ["day", "device_id"])
        .groupBy("day", "device_id")
        .agg(
            F.sum("rows").alias("row_count"),
            count_if(col("nulls") > 0).alias("null_count"),
            count_if(col("violations") > 0).alias("out_of_range_count"),
            F.sum("surplus").alias("surplus_count"),
        )
        .withColumn(
            "fault_count",
            col("null_count") + col("out_of_range_count") + col("surplus_count"),
        )
        .filter(col("fault_count") > 0)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "day",
            "place",
            "device_id",
            *count_cols,
            (col("fault_count") / col("row_count")).alias("fault_rate"),
        )
    )


def roster_coverage(
    df: DataFrame, roster_df: DataFrame, specs_df: DataFrame
) -> DataFrame:
    """Return the coverage status of every device that is in the roster or has sent readings."""
    series_stats_df = df.groupBy(*SERIES_KEY).agg(
        count_distinct("reading_id").alias("readings"),
        F.max("event_time").alias("last_event_time"),
    )
    device_stats_df = (
        lookup_join(
            series_stats_df, specs_df.select("metric", "unit"), ["metric"], "left"
        )
        .groupBy("device_id")
        .agg(
            F.sum("readings").alias("reading_count"),
            count("unit").alias("metric_count"),
            F.max("last_event_time").alias("last_event_time"),
        )
    )
    status = (
        when(col("_listed").isNull(), "unregistered")
        .when(col("last_event_time") >= col("retired_at"), "sending_after_retirement")
        .when(col("retired_at").isNotNull(), "retired")
        .when(col("reading_count") == 0, "never_reported")
        .when(
            col("metric_count") < specs_df.agg(count("*")).scalar(), "missing_metrics"
        )
        .otherwise("ok")
    )
    return (
        roster_df.withColumn("_listed", lit(True))
        .join(device_stats_df, "device_id", "full")
        .fillna(0, ["reading_count", "metric_count"])
        .select(
            "device_id",
            "site",
            status.alias("status"),
            "reading_count",
            "metric_count",
            "last_event_time",
        )
    )


def profile_columns(df: DataFrame, group_col: str = "day") -> DataFrame:
    """Profile each column per group: null and exact distinct counts, plus empty counts and lengths for strings.

    Rows are counted per distinct value first, which pre-aggregates low-cardinality columns before the shuffle.
    """
    dtypes = {name: dtype for name, dtype in df.dtypes if name != group_col}
    field_by_dtype = {
        dtype: f"_slot{index}"
        for index, dtype in enumerate(dict.fromkeys(["string", *dtypes.values()]))
    }

    def build_unpivot_struct(name: str) -> Column:
        values = (
            col(name) if dtype == dtypes[name] else lit(None).cast(dtype)
            for dtype in field_by_dtype
        )
        return struct(
            lit(name).alias("column_name"),
            *map(Column.alias, values, field_by_dtype.values()),
        )

    string_value = col(field_by_dtype["string"])
    is_not_null = greatest(
        lit(False), *(col(field).isNotNull() for field in field_by_dtype.values())
    )
    is_string = col("column_name").isin(
        [name for name, dtype in dtypes.items() if dtype == "string"]
    )
    return (
        df.select(group_col, inline(array(*map(build_unpivot_struct, dtypes))))
        .groupBy(group_col, "column_name", *field_by_dtype.values())
        .count()
        .groupBy(group_col, "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(is_not_null, 0).otherwise(col("count"))).alias("null_count"),
            count_if(is_not_null).alias("distinct_count"),
            F.sum(when(string_value == "", col("count")).when(is_string, 0)).alias(
                "empty_count"
            ),
            F.min(length(string_value)).alias("min_length"),
            F.max(length(string_value)).alias("max_length"),
        )
    )


def reconcile_with_lake(delivered_df: DataFrame, lake_df: DataFrame) -> DataFrame:
    """Return the delivered reading ids whose row count in the lake differs from their delivery count."""
    stream_count = col("stream_copies")
    lake_count = col("lake_copies")
    return (
        delivered_df.select("reading_id", "arrival_time")
        .unionByName(lake_df.select("reading_id"), allowMissingColumns=True)
        .groupBy("reading_id")
        .agg(
            F.min("arrival_time").alias("first_arrival"),
            count("arrival_time").alias("stream_copies"),
            count_if(col("arrival_time").isNull()).alias("lake_copies"),
        )
        .filter((stream_count > 0) & (stream_count != lake_count))
        .withColumn(
            "status",
            when(lake_count == 0, "missing")
            .when(lake_count < stream_count, "short")
            .otherwise("surplus"),
        )
    )
