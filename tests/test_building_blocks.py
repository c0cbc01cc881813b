"""Test the skew-safe operators against naive single-task reference implementations."""

import random
import statistics
from datetime import datetime, timedelta, timezone
from itertools import accumulate, groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lit, row_number

from gaugewell.functions import clock
from gaugewell.operators.components import connected_components
from gaugewell.operators.joins import lookup_join
from gaugewell.operators.medians import compute_exact_medians
from gaugewell.operators.numbering import with_row_numbers
from gaugewell.operators.ordering import (
    IS_SLICE_OWNER,
    Order,
    find_runs,
    with_preceding_rows,
    with_previous,
    with_running_totals,
    with_trailing_partial_aggregates,
)
from gaugewell.operators.recurrence import (
    SpeculationStrategy,
    RecurrenceRule,
    Splitting,
    apply_recurrence,
)
from tests.compare import assert_same_rows

RNG = random.Random(11)
ROWS = sorted(
    (
        RNG.choice("aaaaabbc"),
        RNG.choice([RNG.randrange(-40, 120), RNG.randrange(10**6)]),
        serial,
        RNG.randrange(3),
    )
    for serial in range(600)
)
SLICED_ORDER = Order(["key"], "position", 7, ["serial"])


def make_reference_window():
    return Window.partitionBy("key").orderBy("position", "serial")


@pytest.fixture(scope="module")
def rows(spark):
    shuffled = RNG.sample(ROWS, len(ROWS))
    return spark.createDataFrame(
        shuffled, "key string, position bigint, serial bigint, value bigint"
    )


def test_rows_are_numbered_across_partitions(spark, rows):
    no_coalesce_session = spark.newSession()
    no_coalesce_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    numbered = with_row_numbers(
        no_coalesce_session.createDataFrame(ROWS, rows.schema),
        ["key"],
        ["position", "serial"],
        "n",
    )
    assert_same_rows(
        numbered,
        rows.withColumn(
            "n", row_number().over(make_reference_window()).cast("bigint") - 1
        ),
    )


def test_previous_row_is_found_across_empty_slices(rows):
    expected = rows.withColumn("previous", lag("serial").over(make_reference_window()))
    assert_same_rows(
        with_previous(rows, SLICED_ORDER).withColumn(
            "previous", col("previous.serial")
        ),
        expected,
    )


def test_preceding_rows_complete_window_frames_across_slices(rows):
    actual = with_preceding_rows(rows, SLICED_ORDER, 3).withColumn(
        "sum", F.sum("serial").over(SLICED_ORDER.in_slice().rowsBetween(-3, 0))
    )
    expected = rows.withColumn(
        "sum", F.sum("serial").over(make_reference_window().rowsBetween(-3, 0))
    )
    assert_same_rows(actual.filter(IS_SLICE_OWNER).select(expected.columns), expected)


@pytest.mark.parametrize("strict", [False, True])
def test_running_totals(rows, strict):
    frame = (
        Window.partitionBy("key")
        .orderBy("position")
        .rangeBetween(Window.unboundedPreceding, -strict)
    )
    totals = {"total": (F.sum, col("value")), "least": (F.min, col("serial"))}
    expected = rows.withColumns(
        {
            name: aggregate(value).over(frame)
            for name, (aggregate, value) in totals.items()
        }
    )
    assert_same_rows(
        with_running_totals(rows, Order(["key"], "position", 7), totals, strict),
        expected,
    )


@pytest.mark.parametrize("strict", [False, True])
def test_trailing_partial_aggregates_sum_to_sliding_window_result(rows, strict):
    partials = with_trailing_partial_aggregates(
        rows, ["key"], "position", 5, {"n": (count, col("value"))}, strict
    )
    frame = Window.partitionBy("key").orderBy("position").rangeBetween(-5, -strict)
    actual = partials.select(*rows.columns, (col("n_near") + col("n_far")).alias("n"))
    assert_same_rows(actual, rows.withColumn("n", count("value").over(frame)))


@pytest.mark.parametrize("min_length", [1, 3])
def test_runs_continue_across_slices(rows, min_length):
    expected = [
        (key, run[0][2], run[-1][2], len(run))
        for key, sequence in groupby(ROWS, lambda row: row[0])
        for run in (list(run) for _, run in groupby(sequence, lambda row: row[3]))
        if len(run) >= min_length
    ]
    runs = find_runs(
        SLICED_ORDER.sliced(rows),
        SLICED_ORDER,
        ["value"],
        lambda previous, row: previous.value != row.value,
        min_length,
    )
    sorted_runs = runs.orderBy("key", "first").select(
        "key", "first.serial", "last.serial", "length"
    )
    assert list(map(tuple, sorted_runs.collect())) == expected


@pytest.mark.parametrize(
    "splitting", [Splitting(), Splitting(0, 1), Splitting(0, 9), Splitting(200, 9)]
)
def test_recurrence_dependent_on_full_history_matches_sequential_result(
    rows, splitting
):
    def compute_running_sum(state, inputs):
        totals = list(
            accumulate((value for (value,) in inputs), initial=state[0] if state else 0)
        )[1:]
        return totals[-1:], list(enumerate(totals))

    rule = RecurrenceRule(
        compute_running_sum,
        ["value"],
        "total bigint",
        SpeculationStrategy(lambda known_state, approx_state: known_state),
    )
    actual = apply_recurrence(rows, ["key"], ["position", "serial"], rule, splitting)
    assert_same_rows(
        actual, rows.withColumn("total", F.sum("value").over(make_reference_window()))
    )


@pytest.mark.parametrize("accuracy", [20, 10_000])
def test_medians_are_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = random.Random(5)
    groups = {
        size: [rng.lognormvariate(0, 3) for _ in range(size)]
        for size in (*range(1, 12), 100, 1001, 20_000)
    }
    groups |= {-1: [1.0] * 50 + [2.0] * 50, -2: [7.0] * 99 + [0.0]}
    pairs = [(key, value) for key, group in groups.items() for value in [*group, None]]
    medians = compute_exact_medians(
        spark.createDataFrame(pairs, "k int, v double"), ["k"], "v", accuracy
    )
    assert {
        row.k: (row.size, row.lower_median, row.median) for row in medians.collect()
    } == {
        key: (len(group), statistics.median_low(group), statistics.median(group))
        for key, group in groups.items()
    }


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = RNG.sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((150, leaf) for leaf in range(100, 140)),
        (200, 200),
        (301, 300),
        (300, 301),
    ]
    roots = dict(
        connected_components(spark.createDataFrame(edges, "a int, b int")).collect()
    )
    assert roots == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 140), 150], 100
    ) | {301: 300}


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_uses_salting_above_broadcast_limit(spark, rows, how):
    lookup_df = spark.createDataFrame(
        [("a", "first"), ("b", "second"), ("z", "unused")], "key string, name string"
    )
    salted = lookup_join(rows, lookup_df, ["key"], how, broadcast_limit=10)
    assert "_salt" in salted._jdf.queryExecution().analyzed().toString()
    assert_same_rows(salted, rows.join(lookup_df, "key", how))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_does_not_broadcast_large_table_with_small_compressed_size(
    spark, tmp_path, capsys, how
):
    spark.range(5000).withColumn("name", lit("x" * 500)).write.parquet(
        f"{tmp_path}/names"
    )
    lookup_df = spark.read.parquet(f"{tmp_path}/names")
    joined = lookup_join(
        spark.range(100), lookup_df, ["id"], how, broadcast_limit=1_000_000
    )
    assert len(joined.collect()) == 100
    joined.explain()
    assert "Broadcast" not in capsys.readouterr().out


@pytest.mark.parametrize(
    "moment",
    [
        datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime(1969, 12, 31, 23, 59, 59, 5),
        datetime.max,
    ],
)
def test_time_arithmetic_ignores_session_time_zone(spark, moment):
    time_col = clock.time_literal(moment)
    round_tripped = clock.from_instant(clock.to_instant(time_col))
    actual = spark.range(1).select(
        clock.epoch_micros(time_col), round_tripped, clock.day_of(time_col)
    )
    assert tuple(actual.first()) == (
        clock.to_micros(moment - datetime(1970, 1, 1)),
        moment,
        moment.date().isoformat(),
    )


def test_timezone_aware_datetime_is_converted_to_utc(spark):
    berlin_time = datetime(2024, 3, 6, 13, tzinfo=timezone(timedelta(hours=1)))
    assert spark.range(1).select(clock.time_literal(berlin_time)).first()[
        0
    ] == datetime(2024, 3, 6, 12)
