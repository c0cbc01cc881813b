"""Streaming interval join of shocks (excessive vibration readings) with subsequent temperature readings."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    some,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from gaugewell.functions.clock import day_of, from_epoch_micros, to_micros
from gaugewell.functions.values import is_finite
from gaugewell.operators.joins import FEW_SALTS, salted_join
from gaugewell.operators.ordering import (
    TIME,
    with_time,
    with_trailing_partial_aggregates,
)
from gaugewell.operators.readings import arrived_within
from gaugewell.operators.validation import with_metric_specs
from gaugewell.schemas import ALLOWED_DISORDER, POSITION_COLUMNS
from gaugewell.sources.batch_folder import BatchId
from gaugewell.sources.storage import cached
from gaugewell.sources.table import ensure_table
from gaugewell.streaming.carried import BatchStateStore
from gaugewell.streaming.runtime import StreamSettings, checkpointed_write


def _select_shocks_and_temperatures(readings: DataFrame, specs: DataFrame) -> DataFrame:
    is_shock = (
        (col("metric") == "VIBRATION") & is_finite("value") & (col("value") > col("hi"))
    )
    is_valid_temperature = (col("metric") == "TEMPERATURE") & col("in_range")
    shock_key = when(is_shock, struct(*POSITION_COLUMNS, "reading_id")).alias("shock")
    events_df = with_metric_specs(readings, specs).filter(
        is_shock | is_valid_temperature
    )
    return with_time(events_df, "timestamp").select(
        "device_id", TIME, "value", shock_key
    )


def _summarize_post_shock_temperatures(
    events_df: DataFrame, within: timedelta
) -> DataFrame:
    """Aggregate temperatures after each shock over a sliding window, without materializing shock-temperature pairs."""
    temperature = when(col("shock").isNull(), col("value"))
    per_timestamp_df = events_df.groupBy("device_id", TIME).agg(
        count(temperature).alias("count"),
        F.min(temperature).alias("min"),
        F.max(temperature).alias("max"),
        some(col("shock").isNotNull()).alias("shaken"),
    )
    aggregations = {
        "count": (F.sum, col("count")),
        "min": (F.min, col("min")),
        "max": (F.max, col("max")),
    }
    reversed_df = per_timestamp_df.withColumn("_backwards", -col(TIME))
    lookahead_df = with_trailing_partial_aggregates(
        reversed_df, ["device_id"], "_backwards", to_micros(within), aggregations
    ).filter("shaken")
    return salted_join(
        events_df.filter(col("shock").isNotNull()),
        lookahead_df,
        ["device_id", TIME],
        salts=FEW_SALTS,
    ).select(
        "shock.*",
        "device_id",
        from_epoch_micros(TIME).alias("timestamp"),
        col("value").alias("vibration"),
        (col("count_near") + coalesce("count_far", lit(0))).alias("match_count"),
        least("min_near", "min_far").alias("min_temperature"),
        greatest("max_near", "max_far").alias("max_temperature"),
        day_of(from_epoch_micros(TIME)).alias("day"),
    )


def start_shock_temperatures(
    readings: DataFrame,
    specs: DataFrame,
    path: str,
    settings: StreamSettings,
    within: timedelta = timedelta(seconds=30),
    disorder: timedelta = ALLOWED_DISORDER,
) -> StreamingQuery:
    """Upsert each shock with a summary of the device's in-range temperatures over the following ``within`` interval.

    A shock is written immediately and updated while matches can still arrive. Spark's stream-stream outer join would
    delay it until the window closes, and would pair every shock of a high-volume device with every temperature. Rows
    are retained in state only until they can no longer match.
    """
    spark = readings.sparkSession
    events_df = _select_shocks_and_temperatures(
        readings.filter(arrived_within(disorder)), specs
    )
    state = BatchStateStore(spark, settings, events_df.schema)
    shocks_table = ensure_table(
        spark,
        path,
        _summarize_post_shock_temperatures(state.into(0), within).schema,
        "day",
    )

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(batch_df.unionByName(state.into(batch_id.batch))) as combined_df:
            max_event_time = lit(combined_df.agg(F.max(TIME)).first()[0])
            shocks_table.merge(
                _summarize_post_shock_temperatures(combined_df, within),
                POSITION_COLUMNS,
                batch_id,
            )
            state.save(
                combined_df.filter(
                    col(TIME) >= max_event_time - to_micros(disorder + within)
                ),
                batch_id,
            )

    return checkpointed_write(events_df, write_batch, [shocks_table, state], settings)
