"""Approximate percentiles, distinct counts and frequent keys using mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    transform,
    when,
    xxhash64,
)

from gaugewell.functions.values import is_finite
from gaugewell.operators.aggregates import ALL

PERCENTS = (1, 25, 50, 75, 95, 99)
FREQUENT_KEYS = "total bigint, undercount bigint, counters array<struct<count: bigint, key: string>>"


def estimate_value_percentiles(
    lake_rows: DataFrame, percents: Sequence[int] = PERCENTS, accuracy: int = 1000
) -> DataFrame:
    """Estimate percentiles of each metric's finite values, per day and overall, with a rank error of ``1/accuracy``."""
    estimates = percentile_approx(
        "value", [percent / 100 for percent in percents], accuracy
    )
    grain = when(grouping("day") == 0, "day").otherwise("total")
    return (
        lake_rows.filter(is_finite("value"))
        .groupingSets([["metric", "day"], ["metric"]], "metric", "day")
        .agg(
            grain.alias("grain"),
            count("*").alias("value_count"),
            estimates.alias("estimate"),
        )
        .withColumn("percent", lit(list(percents)))
        .select(
            "metric",
            "grain",
            "day",
            "value_count",
            inline(arrays_zip("percent", "estimate")),
        )
        .fillna(ALL, ["day"])
        .select("metric", "grain", "day", "percent", "value_count", "estimate")
    )


def build_daily_distinct_sketches(
    lake_rows: DataFrame, lg_config_k: int = 14
) -> DataFrame:
    """Return each day's exact row count and HyperLogLog sketches (8 KB each) of the reading and device ids.

    Ids are hashed first because the sketch would ignore an empty string.
    """
    return lake_rows.groupBy("day").agg(
        count("*").alias("row_count"),
        hll_sketch_agg(xxhash64("reading_id"), lg_config_k).alias("readings"),
        hll_sketch_agg(xxhash64("device_id"), lg_config_k).alias("devices"),
    )


def estimate_cumulative_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct counts from ``build_daily_distinct_sketches`` output (one row per day)."""
    cumulative_window = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    sketch_cols = ("readings", "devices")
    return sketches.select(
        "day",
        "row_count",
        *(hll_sketch_estimate(name).alias(f"day_{name}") for name in sketch_cols),
        *(
            hll_sketch_estimate(hll_union_agg(name).over(cumulative_window)).alias(
                f"{name}_to_date"
            )
            for name in sketch_cols
        ),
    )


def update_frequent_keys(
    summary: DataFrame, rows: DataFrame, key: str, capacity: int
) -> DataFrame:
    """Merge ``rows`` into a Misra-Gries summary, which has at most one row with the ``FREQUENT_KEYS`` schema.

    At most ``capacity`` counters are retained. Each key's count is underestimated by at most ``undercount``,
    which is bounded by ``total / (capacity + 1)`` regardless of row order or batching.
    """
    increments = rows.select(lit(1).alias("count"), col(key).alias("key"))
    counts = (
        increments.union(summary.select(inline("counters")))
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
    )
    summary_parts = (
        counts.orderBy(desc("count"))
        .limit(capacity + 1)
        .select(struct("count", "key").alias("counter"))
    )
    untracked_count = aggregate(
        "counters", "total", lambda acc, counter: acc - counter["count"]
    ).alias("total")
    for totals in (
        summary.select(untracked_count, "undercount"),
        counts.agg(F.sum("count").alias("total")),
    ):
        summary_parts = summary_parts.unionByName(totals, allowMissingColumns=True)
    decrement = when(count("counter") > capacity, F.min("counter.count")).otherwise(0)
    decremented_counters = transform(
        "counters",
        lambda counter: counter.withField("count", counter["count"] - col("cut")),
    )
    return summary_parts.agg(
        F.sum("total").alias("total"),
        (coalesce(F.sum("undercount"), lit(0)) + decrement).alias("undercount"),
        collect_list("counter").alias("counters"),
        decrement.alias("cut"),
    ).select(
        "total",
        "undercount",
        F.filter(decremented_counters, lambda counter: counter["count"] > 0).alias(
            "counters"
        ),
    )


def get_frequent_keys(summary: DataFrame, key: str, min_share: float) -> DataFrame:
    """Return the summary's keys that may account for at least ``min_share`` of the rows, with no false negatives."""
    return (
        summary.select("total", "undercount", inline("counters"))
        .filter((col("count") + col("undercount")) / col("total") >= min_share)
        .select(
            col("key").alias(key),
            col("count").alias("estimated_rows"),
            col("total").alias("total_rows"),
        )
    )
