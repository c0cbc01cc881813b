"""Operator tests for hand-computed edge cases and settings that must not affect results."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from math import isfinite

import pytest
from pyspark.sql.functions import size

from gaugewell.operators import (
    anomalies,
    correlation,
    faults,
    quality,
    series,
    sketches,
    validation,
)
from gaugewell.operators.recurrence import Splitting
from gaugewell.plans.anomalies import queries as anomaly_queries
from gaugewell.plans.rollups import queries as rollups
from gaugewell.sources.datasets import Dataset
from gaugewell.sources.storage import materialize, create_small_df
from tests.builders import (
    INF,
    NAN,
    SPECS,
    timestamp_at,
    make_lake_df,
    make_lake_row,
    make_reading,
    make_readings_df,
    write_dataset,
)
from tests.compare import assert_matches_sql, assert_same_rows, run_sql


def collect_column(df, column: str, order_by: str = "reading_id") -> list:
    return [row[column] for row in df.orderBy(order_by).collect()]


def test_rejection_reasons_at_and_beyond_range_bounds(spark, specs):
    rows = [
        make_reading(value=value)
        for value in (15.0, 30.0, None, 14.99, 30.01, NAN, INF, -INF)
    ]
    validated_df = validation.with_rejection_reason(
        make_readings_df(
            spark, [*rows, make_reading(metric="temperature", value=999.0)]
        ),
        specs,
    )
    assert collect_column(validated_df, "reason") == [None] * 3 + [
        "out_of_range"
    ] * 5 + ["unknown_metric"]


def test_gap_must_strictly_exceed_threshold(spark):
    rows = [
        make_reading(0),
        make_reading(10, None),
        make_reading(20.001),
        make_reading(3 * 86_400),
        make_reading(5, device_id="alone"),
    ]
    assert collect_column(
        quality.check_gaps(make_lake_df(spark, rows)), "gap_seconds", "gap_start"
    ) == [10.001, 259_179.999]


def test_null_rate_check_passes_at_threshold_and_fails_above(spark):
    rows = [
        make_reading(value=None if n < null_count else NAN, device_id=f"d{null_count}")
        for null_count in (1, 2)
        for n in range(20)
    ]
    assert collect_column(
        quality.check_null_rate(make_lake_df(spark, rows)), "passed", "device_id"
    ) == [True, False]


@pytest.mark.parametrize(
    ("copies", "expected"),
    [(0, (0, 0, None, False)), (1, (1, 0, 0.0, True)), (4, (4, 3, 0.75, False))],
)
def test_duplicate_rate_check(spark, copies, expected):
    lake_df = make_lake_df(spark, [make_reading()] * copies)
    assert (
        tuple(
            quality.check_duplicate_rate(
                lake_df, quality.check_duplicate_keys(lake_df)
            ).first()
        )
        == expected
    )


def test_forward_fill_does_not_propagate_imputed_values(spark, specs):
    lake_df = make_lake_df(
        spark, [make_reading(-5, 21.0), make_reading(5, None), make_reading(6, 99.0)]
    )
    filled_df = series.fill_missing_values(lake_df, specs)
    assert collect_column(filled_df, "clean_value") == [21.0, 21.0, None]


def test_exponential_smoothing_decays_by_half_life_and_resets_after_gap(spark, specs):
    rows = [
        make_reading(-30, 16.0),
        make_reading(0, 24.0),
        make_reading(30, 24.0),
        make_reading(631, 30.0),
    ]
    smoothed_df = series.smooth_series(
        validation.good_readings(make_lake_df(spark, rows), specs)
    )
    assert collect_column(smoothed_df, "smoothed", "event_time") == pytest.approx(
        [16, 20, 22, 30]
    )


def test_fault_injection_respects_seed_and_rates_regardless_of_partitioning(
    spark, specs
):
    valid_df = validation.good_readings(
        make_lake_df(spark, [make_reading(n) for n in range(2000)]), specs
    )
    model = faults.FaultModel(seed=1, null_rate=0.5, spike_rate=0.25, late_rate=0.25)
    faulty_df = faults.inject_faults(valid_df, model)
    assert_same_rows(faulty_df, faults.inject_faults(valid_df.repartition(3), model))
    expected = {"null_value": 1000, "out_of_range_spike": 500, "late_event": 500}
    assert Counter(collect_column(faulty_df, "fault")) == pytest.approx(
        expected, rel=0.15
    )
    assert all(
        90 <= value <= 240
        for value in collect_column(
            faulty_df.filter("fault = 'out_of_range_spike'"), "value"
        )
    )
    with pytest.raises(ValueError, match="rates"):
        faults.FaultModel(null_rate=0.99)


@pytest.mark.parametrize(
    ("operator", "query"),
    [
        (series.deadband_compress, rollups.deadband_compress),
        (anomalies.cusum_level_shifts, anomaly_queries.cusum_level_shifts),
    ],
)
def test_recurrence_results_do_not_depend_on_split_granularity(
    spark, awkward, specs, operator, query
):
    result_df = operator(
        validation.good_readings(Dataset(spark, awkward).lake, specs),
        splitting=Splitting(0, 60),
    )
    assert_matches_sql(query, awkward, result_df.toArrow())


@pytest.mark.parametrize("block_size", [3, 256])
def test_device_groups_do_not_depend_on_block_size(spark, specs, tmp_path, block_size):
    rng = random.Random(2)
    device_ids = [f"d{number:02}" for number in rng.sample(range(24), 24)]
    signal, rows = [rng.gauss(0, 1) for _ in range(40)], []
    for index, device_id in enumerate(device_ids):
        signal = [
            0.96 * level + rng.gauss(0, 0.28 if index % 9 else 1.0) for level in signal
        ]
        levels = enumerate([0.1] * 40 if index in (5, 6) else signal)
        rows += [
            make_reading(1000 * step, 22 + level, device_id=device_id)
            for step, level in levels
            if rng.random() < 0.8
        ]
    roster = [
        {"device_id": device_id, "site": "north" if index < 20 else "south"}
        for index, device_id in enumerate(device_ids)
    ]
    tables = {
        "sensor_readings_raw": [make_lake_row(row) for row in rows],
        "device_roster": roster,
        "metric_specs": SPECS,
    }
    dataset = Dataset(spark, write_dataset(tmp_path, tables))
    valid_df = validation.good_readings(dataset.lake, specs)
    groups = correlation.find_correlated_device_groups(
        valid_df, dataset.roster, block_size=block_size
    ).toArrow()
    assert any(row["group_size"] > row["link_count"] + 3 for row in groups.to_pylist())
    assert_matches_sql(anomaly_queries.correlated_device_groups, dataset.folder, groups)


def test_approx_percentiles_are_input_values_within_one_percent_rank_error(
    spark, data_root
):
    data_dir = f"{data_root}/sf0.01"
    values_by_group = defaultdict(list)
    for row in run_sql(
        data_dir, "SELECT metric, day, value FROM sensor_readings_raw ORDER BY value"
    ).to_pylist():
        if row["value"] is not None and isfinite(row["value"]):
            values_by_group[row["metric"], row["day"]].append(row["value"])
            values_by_group[row["metric"], "(all)"].append(row["value"])
    estimates = rollups.approx_value_percentiles(spark, data_dir).collect()
    assert len(estimates) == 6 * len(values_by_group)
    for row in estimates:
        values = values_by_group[row.metric, row.day]
        lower_rank = bisect_left(values, row.estimate)
        upper_rank = bisect_right(values, row.estimate)
        assert (
            row.value_count == len(values)
            and lower_rank < upper_rank
            and (row.grain == "total") == (row.day == "(all)")
        )
        assert (
            upper_rank >= (row.percent - 1) / 100 * len(values) - 1
            and lower_rank <= (row.percent + 1) / 100 * len(values) + 1
        )


def test_approx_distinct_counts_are_within_five_percent(spark, data_root):
    exact_counts_sql = """
        SELECT d.day, count(*) FILTER (r.day = d.day), count(DISTINCT reading_id) FILTER (r.day = d.day),
               count(DISTINCT device_id) FILTER (r.day = d.day), count(DISTINCT reading_id), count(DISTINCT device_id)
        FROM (SELECT DISTINCT day FROM sensor_readings_raw) d JOIN sensor_readings_raw r ON r.day <= d.day
        GROUP BY d.day ORDER BY d.day
    """
    estimates = (
        rollups.approx_distinct_counts(spark, f"{data_root}/sf0.01")
        .orderBy("day")
        .collect()
    )
    for estimate, expected in zip(
        estimates,
        run_sql(f"{data_root}/sf0.01", exact_counts_sql).to_pylist(),
        strict=True,
    ):
        day, row_count, *distinct_counts = expected.values()
        assert estimate[:2] == (day, row_count)
        assert list(estimate[2:]) == pytest.approx(distinct_counts, rel=0.05, abs=2)


def test_frequent_key_estimates_stay_within_error_bounds_at_small_capacity(spark):
    rng, capacity = random.Random(4), 20
    keys = ["early"] * 450
    keys += [
        rng.choice(["steady", *(f"rare{rng.randrange(60)}" for _ in range(6))])
        for _ in range(3550)
    ]
    summary_df = create_small_df(spark, [], sketches.FREQUENT_KEYS)
    for start in range(0, len(keys), 800):
        batch_df = spark.createDataFrame(
            [(key,) for key in keys[start : start + 800]], "key string"
        )
        summary_df = materialize(
            sketches.update_frequent_keys(summary_df, batch_df, "key", capacity)
        )
        assert summary_df.select(size("counters")).first()[0] <= capacity
    frequent_keys = sketches.get_frequent_keys(summary_df, "key", 0.1).collect()
    assert {row.key for row in frequent_keys} == {"early", "steady"}
    for key, estimate, total in frequent_keys:
        assert total == len(keys) and 0 < keys.count(key) - estimate <= total / capacity


def test_freshness_check_ignores_future_timestamps(spark):
    lake_df = make_lake_df(
        spark,
        [
            make_reading(0),
            make_reading(999),
            make_reading(1, None, device_id="d2"),
            make_reading(999, device_id="d3"),
        ],
    )
    freshness_df = (
        quality.check_freshness(lake_df, timestamp_at(11))
        .orderBy("device_id")
        .select("age_seconds", "passed")
    )
    assert list(map(tuple, freshness_df.collect())) == [(11.0, False), (10.0, True)]
