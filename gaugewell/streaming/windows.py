"""Tumbling, sliding and session event-time windows over the readings stream.

Only readings that arrive within the allowed out-of-order delay are included, so none can fall behind the
watermark and results do not depend on micro-batch boundaries. Each window is written once, when the watermark
passes its end, and its state is then evicted. Partial aggregation before the shuffle prevents skew from
high-volume devices.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    session_window,
    size,
    struct,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from gaugewell.functions.clock import (
    MINUTE,
    format_duration,
    from_instant,
    time_literal,
)
from gaugewell.operators.aggregates import (
    WINDOW_KEY,
    minute_aggregates,
    value_statistics,
    with_site,
)
from gaugewell.operators.readings import arrived_within
from gaugewell.operators.validation import (
    filter_accepted_readings,
    filter_in_range_readings,
)
from gaugewell.schemas import ALLOWED_DISORDER, MAX_PAUSE, MINUTE_AGGREGATE, SERIES_KEY
from gaugewell.sources.batch_folder import BatchId
from gaugewell.sources.storage import cached
from gaugewell.sources.table import ensure_table
from gaugewell.streaming.runtime import (
    EVENT_INSTANT,
    StreamSettings,
    append_stream,
    checkpointed_write,
    with_event_time,
)


def _filter_on_time_readings(readings: DataFrame, disorder: timedelta) -> DataFrame:
    return readings.filter(arrived_within(disorder)).select(
        *SERIES_KEY, "value", "timestamp"
    )


def start_minute_aggregates(
    readings: DataFrame,
    specs: DataFrame,
    path: str,
    settings: StreamSettings,
    disorder: timedelta = ALLOWED_DISORDER,
) -> StreamingQuery:
    """Aggregate accepted readings per series and minute, appending closed windows to a table partitioned by day.

    A rebuild from the lake also writes windows that are still open in this stream. These are skipped to avoid
    duplicates.
    """
    accepted_df = with_event_time(
        filter_accepted_readings(_filter_on_time_readings(readings, disorder), specs),
        disorder,
    )
    table = ensure_table(readings.sparkSession, path, MINUTE_AGGREGATE, "day")

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if not table.was_rewritten():
            table.append(batch_df, batch_id)
            return
        with cached(batch_df):
            min_window_start, days = batch_df.agg(
                F.min("window_start"), collect_set("day")
            ).first()
            table.refresh(days)
            existing_df = table.read(days).filter(
                col("window_start") >= time_literal(min_window_start or datetime.min)
            )
            table.append(
                batch_df.join(existing_df, list(WINDOW_KEY), "left_anti"), batch_id
            )

    return checkpointed_write(
        minute_aggregates(accepted_df, EVENT_INSTANT), write_batch, [table], settings
    )


def start_sliding_statistics(
    readings: DataFrame,
    specs: DataFrame,
    roster: DataFrame,
    path: str,
    settings: StreamSettings,
    length: timedelta = timedelta(minutes=5),
    slide: timedelta = MINUTE,
    disorder: timedelta = ALLOWED_DISORDER,
) -> StreamingQuery:
    """Append statistics of in-range values per site and metric, over windows that start every ``slide``."""
    in_range_df = with_site(
        filter_in_range_readings(_filter_on_time_readings(readings, disorder), specs),
        roster,
    )
    window_stats_df = (
        with_event_time(in_range_df, disorder)
        .groupBy(
            "site",
            "metric",
            window(EVENT_INSTANT, format_duration(length), format_duration(slide)),
        )
        .agg(struct(*value_statistics()).alias("figures"))
        .select(
            "site",
            "metric",
            from_instant("window.start").alias("window_start"),
            from_instant("window.end").alias("window_end"),
            "figures.*",
        )
    )
    return append_stream(window_stats_df, path, settings)


def start_device_sessions(
    readings: DataFrame,
    path: str,
    settings: StreamSettings,
    max_pause: timedelta = MAX_PAUSE,
    disorder: timedelta = ALLOWED_DISORDER,
) -> StreamingQuery:
    """Append a summary of each device session. An inactivity gap longer than ``max_pause`` ends a session."""
    sessions_df = (
        with_event_time(_filter_on_time_readings(readings, disorder), disorder)
        .groupBy("device_id", session_window(EVENT_INSTANT, format_duration(max_pause)))
        .agg(
            F.min("timestamp").alias("session_start"),
            F.max("timestamp").alias("session_end"),
            count("*").alias("reading_count"),
            count_if(col("value").isNull()).alias("null_count"),
            size(collect_set("metric")).cast("bigint").alias("metric_count"),
        )
        .drop("session_window")
    )
    return append_stream(sessions_df, path, settings)
