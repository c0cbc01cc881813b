"""Streaming alerts for series that go silent or stay out of range.

A per-key stateful function would send all rows for a hot key through one Python worker. Instead, each
batch is unioned with a small amount of state from the previous one and processed with the same sliced windows
as the batch checks. Batches must be in arrival-time order, which ``streaming.arrivals`` guarantees.
"""

from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    desc,
    explode,
    lag,
    lit,
    row_number,
    some,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from gaugewell.functions.clock import day_of, from_epoch_micros, to_micros
from gaugewell.functions.values import is_finite
from gaugewell.operators.ordering import (
    IS_SLICE_OWNER,
    TIME,
    Order,
    with_preceding_rows,
    with_running_totals,
    with_time,
)
from gaugewell.operators.presence import aggregate_bursts, find_gaps_between_bursts
from gaugewell.operators.readings import arrived_within
from gaugewell.operators.validation import has_known_metric, with_metric_specs
from gaugewell.schemas import ALLOWED_DISORDER, MAX_PAUSE, SERIES_KEY
from gaugewell.sources.batch_folder import BatchId
from gaugewell.sources.storage import cached
from gaugewell.sources.table import ensure_table
from gaugewell.streaming.carried import BatchStateStore
from gaugewell.streaming.runtime import StreamSettings, checkpointed_write

_SERIES_KEY_SCHEMA = "device_id string, metric string"
SILENCE_ALERT_SCHEMA = f"{_SERIES_KEY_SCHEMA}, last_seen timestamp_ntz, alert string, alert_time timestamp_ntz"
RANGE_ALERT_SCHEMA = f"{_SERIES_KEY_SCHEMA}, opened_at timestamp_ntz, closed_at timestamp_ntz, bad_count bigint, day string"

_MIN_TIMESTAMP = -(2**62)


def _build_silence_alerts(
    gaps: DataFrame, open_alerts: DataFrame, max_pause: timedelta
) -> DataFrame:
    """Emit a ``silent`` row for each gap not in ``open_alerts``, and a ``recovered`` row for each closed gap."""
    alerted_gaps = open_alerts.select(*SERIES_KEY, col("last").alias("start"), "silent")
    deadline = when(col("silent").isNull(), col("start") + to_micros(max_pause))
    alerts = create_map(lit("silent"), deadline, lit("recovered"), col("end"))
    return (
        gaps.join(alerted_gaps, [*SERIES_KEY, "start"], "left")
        .select(
            *SERIES_KEY,
            from_epoch_micros("start").alias("last_seen"),
            explode(alerts).alias("alert", "due"),
        )
        .filter(col("due").isNotNull())
        .select(
            *SERIES_KEY,
            "last_seen",
            "alert",
            from_epoch_micros("due").alias("alert_time"),
        )
    )


def start_silence_alerts(
    readings: DataFrame,
    path: str,
    settings: StreamSettings,
    max_pause: timedelta = MAX_PAUSE,
) -> StreamingQuery:
    """Append ``silent`` when a series has no readings for over ``max_pause``, and ``recovered`` when it resumes.

    The current time is the latest arrival time across the stream, so an inactive series still triggers an alert.
    State is one row per series: its last arrival time and whether it is already flagged as silent.
    """
    spark = readings.sparkSession
    alerts = ensure_table(spark, path, SILENCE_ALERT_SCHEMA)
    state = BatchStateStore(
        spark, settings, f"{_SERIES_KEY_SCHEMA}, last bigint, silent boolean"
    )

    def write_batch(batch: DataFrame, batch_id: BatchId) -> None:
        prev_state = state.into(batch_id.batch)
        history = prev_state.select(
            *SERIES_KEY, lit(_MIN_TIMESTAMP).alias("first"), "last"
        )
        with cached(
            aggregate_bursts(batch, SERIES_KEY, "arrival_time", max_pause).unionByName(
                history
            )
        ) as bursts:
            now = lit(bursts.agg(F.max("last")).first()[0])
            last_seen = bursts.groupBy(*SERIES_KEY).agg(F.max("last").alias("last"))
            last_seen = last_seen.withColumn(
                "silent", now - col("last") > to_micros(max_pause)
            )
            open_gaps = last_seen.filter("silent").select(
                *SERIES_KEY, col("last").alias("start")
            )
            gaps = find_gaps_between_bursts(bursts, SERIES_KEY, max_pause).unionByName(
                open_gaps, allowMissingColumns=True
            )
            alerts.append(
                _build_silence_alerts(gaps, prev_state.filter("silent"), max_pause),
                batch_id,
            )
            state.save(last_seen, batch_id)

    return checkpointed_write(
        readings.select(*SERIES_KEY, "arrival_time"),
        write_batch,
        [alerts, state],
        settings,
    )


def _select_alert_events(flags: DataFrame, streak: int) -> DataFrame:
    """Select the out-of-range (``bad``) timestamps and the in-range ones that may close an alert.

    A timestamp is ``decisive`` if it completes a streak. Its ``weight`` is 1 if it is out of range and not yet counted.
    """
    order, is_bad = Order(SERIES_KEY), col("bad")
    *within_streak, before_streak = (
        lag(is_bad, offset).over(order.in_slice()) for offset in range(1, streak + 1)
    )
    completes_streak = reduce(
        and_, (lagged.eqNullSafe(is_bad) for lagged in within_streak)
    )
    return (
        with_preceding_rows(flags, order, streak - 1)
        .withColumns(
            {"decisive": completes_streak, "settled": before_streak.eqNullSafe(False)}
        )
        .filter(col(IS_SLICE_OWNER) & (is_bad | (col("decisive") & ~col("settled"))))
        .select(
            *SERIES_KEY,
            TIME,
            "bad",
            "decisive",
            (is_bad & ~col("counted")).cast("bigint").alias("weight"),
        )
    )


def _build_range_alerts(
    events: DataFrame, open_alerts: DataFrame, streak: int
) -> DataFrame:
    """Build the alerts opened, continued or closed by the events from ``_select_alert_events``.

    There is at most one alert between two completed in-range streaks, opened by the first completed out-of-range
    streak. An already open alert is represented by one ``decisive`` row whose ``weight`` carries its count forward.
    """
    seed_cols = {
        "bad": lit(True),
        "decisive": lit(True),
        "weight": col("bad_count") - (streak - 1),
    }
    all_events = events.union(open_alerts.withColumns(seed_cols).select(events.columns))
    opens = col("decisive") & col("bad")
    closes = col("decisive") & ~col("bad")
    totals = {
        "last_closed": (F.max, when(closes, col(TIME))),
        "bad_before": (F.sum, col("weight")),
    }
    bad_before = coalesce("bad_before", lit(0))
    return (
        with_running_totals(all_events, Order(SERIES_KEY), totals, strict=True)
        .groupBy(*SERIES_KEY, "last_closed")
        .agg(
            F.min(when(opens, col(TIME))).alias("opened"),
            F.max(when(closes, col(TIME))).alias("closed"),
            (
                F.max(bad_before + col("weight"))
                - F.min(when(opens, bad_before))
                + streak
                - 1
            ).alias("bad_count"),
        )
        .filter(col("opened").isNotNull())
    )


def _build_range_alert_state(
    pending: DataFrame, evaluated: DataFrame, alerts: DataFrame, streak: int
) -> DataFrame:
    """Build the state for the next batch. Rows with a non-null ``bad_count`` are open alerts."""
    latest_first = Window.partitionBy(*SERIES_KEY).orderBy(desc(TIME))
    lookback = evaluated.withColumn("age", row_number().over(latest_first)).filter(
        col("age") < streak
    )
    open_alerts = alerts.filter(col("closed").isNull()).select(
        *SERIES_KEY, col("opened").alias(TIME), "bad_count"
    )
    flags = pending.unionByName(lookback.drop("age").withColumn("counted", lit(True)))
    return flags.unionByName(open_alerts, allowMissingColumns=True)


def start_range_alerts(
    readings: DataFrame,
    specs: DataFrame,
    path: str,
    settings: StreamSettings,
    streak: int = 3,
    disorder: timedelta = ALLOWED_DISORDER,
) -> StreamingQuery:
    """Maintain a table of out-of-range alerts, partitioned by day.

    An alert opens after ``streak`` consecutive out-of-range timestamps and closes after as many in-range ones.
    A timestamp is evaluated once it is older than the allowed lateness, ``disorder``, so no more readings can
    arrive for it. State holds the pending timestamps, the latest evaluated ones per series, and the open alerts.
    """
    if streak < 2:
        raise ValueError("a streak needs at least two timestamps")
    spark = readings.sparkSession
    alerts = ensure_table(spark, path, RANGE_ALERT_SCHEMA, "day")
    state = BatchStateStore(
        spark,
        settings,
        f"{_SERIES_KEY_SCHEMA}, {TIME} bigint, bad boolean, counted boolean, bad_count bigint",
    )

    def write_batch(batch: DataFrame, batch_id: BatchId) -> None:
        prev_state = state.into(batch_id.batch)
        is_alert = col("bad_count").isNotNull()
        by_timestamp = batch.unionByName(
            prev_state.filter(~is_alert).drop("bad_count")
        ).groupBy(*SERIES_KEY, TIME)
        with cached(
            by_timestamp.agg(some("bad").alias("bad"), some("counted").alias("counted"))
        ) as flags:
            is_final = col(TIME) + to_micros(disorder) < lit(
                flags.agg(F.max(TIME)).first()[0]
            )
            with (
                cached(_select_alert_events(flags.filter(is_final), streak)) as events,
                cached(
                    _build_range_alerts(events, prev_state.filter(is_alert), streak)
                ) as batch_alerts,
            ):
                time_cols = [
                    from_epoch_micros(name).alias(f"{name}_at")
                    for name in ("opened", "closed")
                ]
                updates = batch_alerts.select(
                    *SERIES_KEY, *time_cols, "bad_count"
                ).withColumn("day", day_of("opened_at"))
                alerts.merge(updates, [*SERIES_KEY, "opened_at"], batch_id)
                state.save(
                    _build_range_alert_state(
                        flags.filter(~is_final),
                        flags.filter(is_final),
                        batch_alerts,
                        streak,
                    ),
                    batch_id,
                )

    valid_readings = with_metric_specs(
        readings.filter(arrived_within(disorder) & is_finite("value")), specs
    )
    new_flags = with_time(
        valid_readings.filter(has_known_metric()), "timestamp"
    ).select(
        *SERIES_KEY, TIME, (~col("in_range")).alias("bad"), lit(False).alias("counted")
    )
    return checkpointed_write(new_flags, write_batch, [alerts, state], settings)
