"""Operators use a separate code path for skewed devices (hot keys). The results must not change."""

import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from gaugewell.operators import anomalies, copies, group_sizes, series
from gaugewell.operators.ordering import SLICE, Order, with_overlap
from gaugewell.operators.recurrence import Splitting
from gaugewell.operators.validation import filter_in_range_readings
from gaugewell.plans.registry import discover_queries
from gaugewell.schemas import SERIES_KEY
from gaugewell.sources.datasets import Dataset
from tests.builders import (
    SPECS,
    make_lake_df,
    make_lake_row,
    make_reading,
    write_dataset,
)
from tests.compare import assert_matches_sql, run_concurrently

QUERIES = discover_queries()
SIZE_AWARE_QUERIES = [
    "align_metrics",
    "battery_discharge_cycles",
    "cusum_level_shifts",
    "deadband_compress",
    "fill_missing_values",
    "quality_report",
    "resample_to_grid",
    "rolling_zscore_anomalies",
    "smooth_series",
    "stuck_sensor_runs",
    "time_weighted_averages",
    "wide_minute_table",
]
PER_TIMESTAMP_QUERIES = [
    "align_metrics",
    "battery_discharge_cycles",
    "battery_runout",
    "fill_missing_values",
    "rolling_zscore_anomalies",
    "stuck_sensor_runs",
]
HOT_KEY_ROWS = 100


@pytest.fixture(scope="module", autouse=True)
def low_limits():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(group_sizes, "SMALL_GROUP_ROWS", HOT_KEY_ROWS)
        patch.setattr(group_sizes, "HUGE_GROUP_ROWS", HOT_KEY_ROWS)
        yield


@pytest.fixture(scope="module")
def flooded(spark, awkward):
    return run_concurrently(
        lambda name: QUERIES[name](spark, awkward).toArrow(), SIZE_AWARE_QUERIES
    )


@pytest.mark.parametrize("name", SIZE_AWARE_QUERIES)
def test_query_matches_reference_sql_with_hot_keys(flooded, awkward, name):
    assert_matches_sql(QUERIES[name], awkward, flooded[name].result())


@pytest.fixture(scope="module")
def stopped_clock(spark, tmp_path_factory):
    """Run queries and record slice sizes on a lake where half the rows are distinct readings at one timestamp."""
    rng, rows, slice_sizes = random.Random(0), [], []
    for spec in SPECS:
        for seconds in [*range(-400, 400, 2), *[0] * 400]:
            fraction = rng.choice([0.5] * 12 + [0.51, 0.52, 0.95, 2])
            rows.append(
                make_lake_row(
                    make_reading(
                        seconds,
                        spec["lo"] + fraction * (spec["hi"] - spec["lo"]),
                        **spec,
                    )
                )
            )
    data_dir = write_dataset(
        tmp_path_factory.mktemp("stopped"),
        {"sensor_readings_raw": rows, "metric_specs": SPECS},
    )

    def record_slice_sizes(df, order, *args):
        slice_sizes.append(
            with_overlap(df, order, *args).groupBy(*order.keys, SLICE).count()
        )
        return with_overlap(df, order, *args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(copies, "with_overlap", record_slice_sizes)
        return (
            data_dir,
            run_concurrently(
                lambda name: QUERIES[name](spark, data_dir).toArrow(),
                PER_TIMESTAMP_QUERIES,
            ),
            slice_sizes,
        )


@pytest.mark.parametrize("name", PER_TIMESTAMP_QUERIES)
def test_query_matches_reference_sql_with_timestamp_skew(stopped_clock, name):
    data_dir, futures, _ = stopped_clock
    assert_matches_sql(QUERIES[name], data_dir, futures[name].result())


def test_slice_size_is_bounded_with_timestamp_skew(spark, stopped_clock):
    data_dir, _, slice_sizes = stopped_clock
    dedup_sizes_df = (
        copies.deduplicate_in_slices(Dataset(spark, data_dir).lake, Order(SERIES_KEY))
        .groupBy(*SERIES_KEY, SLICE)
        .count()
    )
    assert slice_sizes and all(
        df.filter(col("count") > HOT_KEY_ROWS).isEmpty()
        for df in [*slice_sizes, dedup_sizes_df]
    )


@pytest.mark.parametrize(
    "walk", [series.deadband_compress, anomalies.cusum_level_shifts]
)
def test_job_count_does_not_scale_with_partitions_for_steady_series(
    spark, specs, tmp_path, walk
):
    rng = random.Random(1)
    steady_rows = [
        make_lake_row(make_reading(1.7 * n, round(rng.uniform(20, 20.1), 2)))
        for n in range(2500)
    ]
    data_dir = write_dataset(
        tmp_path, {"sensor_readings_raw": steady_rows, "metric_specs": SPECS}
    )
    job_counts = []
    for num_partitions in (5, 25):
        spark.sparkContext.setJobGroup(
            job_group := f"{walk.__name__}-{num_partitions}", ""
        )
        result_df = walk(
            filter_in_range_readings(Dataset(spark, data_dir).lake, specs),
            splitting=Splitting(0, num_partitions),
        )
        assert_matches_sql(QUERIES[walk.__name__], data_dir, result_df.toArrow())
        job_counts.append(
            len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))
        )
    assert job_counts[1] <= job_counts[0] + 1


def test_mad_outliers_match_reference_sql_for_large_groups(spark, awkward):
    outliers_df = anomalies.robust_outliers(
        Dataset(spark, awkward).lake, small_rows=HOT_KEY_ROWS
    )
    assert_matches_sql(QUERIES["robust_outliers"], awkward, outliers_df.toArrow())


def test_slice_size_is_bounded_with_duplicates_and_hot_keys(spark):
    duplicate_rows = [make_reading(0, device_id="echo")] * 1000
    hot_key_rows = [make_reading(n / 2, device_id="busy") for n in range(1000)]
    normal_rows = [make_reading(n * 6) for n in range(HOT_KEY_ROWS)]
    sliced_df = copies.flag_duplicates(
        make_lake_df(spark, duplicate_rows + hot_key_rows + normal_rows),
        Order(SERIES_KEY),
        copies.deduplicate,
    )
    max_sizes_df = (
        sliced_df.groupBy("device_id", SLICE)
        .count()
        .groupBy("device_id")
        .agg(F.max("count"))
    )
    assert dict(max_sizes_df.collect()) == {"echo": 1, "busy": 60, "d1": HOT_KEY_ROWS}


@pytest.mark.parametrize("busy", ["busy", None])
def test_hot_key_filter_is_pushed_down_and_null_keys_are_preserved(
    spark, tmp_path, capsys, busy
):
    device_col = (
        when(col("id") == 0, None).when(col("id") == 1, "quiet").otherwise(busy)
    )
    spark.range(2 * HOT_KEY_ROWS).select(device_col.alias("device_id")).write.parquet(
        f"{tmp_path}/rows"
    )
    transforms = [
        lambda df, is_large=is_large: df.withColumn("large", lit(is_large))
        for is_large in (False, True)
    ]
    result_df = group_sizes.transform_by_group_size(
        spark.read.parquet(f"{tmp_path}/rows"), ["device_id"], *transforms
    )
    assert result_df.count() == 2 * HOT_KEY_ROWS
    assert {row.device_id for row in result_df.filter("large").collect()} == {busy}
    result_df.explain("formatted")
    assert bool(
        re.search(
            r"PushedFilters: .*EqualTo\(device_id,busy\)", capsys.readouterr().out
        )
    ) == bool(busy)


@pytest.mark.parametrize(
    ("large_groups", "expected"), [(0, (5, 0)), (2, (5, 4)), (1001, (0, 2007))]
)
def test_groups_are_routed_by_size_up_to_hot_key_limit(spark, large_groups, expected):
    df = spark.range(-5, large_groups).union(spark.range(large_groups))
    transforms = [
        lambda subset_df, is_large=is_large: subset_df.withColumn(
            "large", lit(is_large)
        )
        for is_large in (False, True)
    ]
    result_df = group_sizes.transform_by_group_size(
        df, ["id"], *transforms, small_rows=1
    )
    assert (
        tuple(result_df.agg(count_if(~col("large")), count_if("large")).first())
        == expected
    )
