"""Fault injection for verifying downstream data quality checks.

Every random draw is a hash of the seed and the reading id, so results do not depend on partitioning or retries.
Both operators support batch and streaming DataFrames.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, floor, lit, sequence, when

from gaugewell.functions.clock import MINUTE, day_of
from gaugewell.functions.values import deterministic_uniform

NULL_VALUE = "null_value"
SPIKE = "out_of_range_spike"
LATE_EVENT = "late_event"
DUPLICATE = "duplicate"

# (min, max) ranges for spike size, in multiples of the metric's upper bound, and for backdating late readings.
SPIKE_FACTORS = (3, 8)
BACKDATE_MINUTES = (5, 30)


@dataclass(frozen=True)
class FaultModel:
    """Random seed and injection rate for each fault type."""

    seed: int = 42
    null_rate: float = 0.02
    spike_rate: float = 0.02
    late_rate: float = 0.02
    duplicate_rate: float = 0.01

    def __post_init__(self):
        exclusive_rates = (self.null_rate, self.spike_rate, self.late_rate)
        if not all(0 <= rate <= 1 for rate in (*exclusive_rates, self.duplicate_rate)):
            raise ValueError("rates must lie between 0 and 1")
        if sum(exclusive_rates) > 1:
            raise ValueError(
                "the null, spike and late rates must not exceed 1 together"
            )


def inject_faults(readings: DataFrame, model: FaultModel = FaultModel()) -> DataFrame:
    """Inject at most one fault per row and record its type in ``fault``. Requires the metric's ``hi`` column."""
    draw = col("_draw")
    fault = (
        when(draw < model.null_rate, NULL_VALUE)
        .when(draw < model.null_rate + model.spike_rate, SPIKE)
        .when(draw < model.null_rate + model.spike_rate + model.late_rate, LATE_EVENT)
    )
    (min_factor, max_factor), (min_delay, max_delay) = SPIKE_FACTORS, BACKDATE_MINUTES
    factor = min_factor + (max_factor - min_factor) * deterministic_uniform(
        model.seed, "size"
    )
    delay_minutes = min_delay + floor(
        (max_delay - min_delay + 1) * deterministic_uniform(model.seed, "delay")
    )
    value = when(col("fault") == NULL_VALUE, None).when(
        col("fault") == SPIKE, F.round(col("hi") * factor, 2)
    )
    backdated_time = when(
        col("fault") == LATE_EVENT, col("event_time") - delay_minutes * lit(MINUTE)
    )
    return (
        readings.withColumn("_draw", deterministic_uniform(model.seed, "fault"))
        .withColumn("fault", fault)
        .withColumns(
            {
                "value": value.otherwise(col("value")),
                "event_time": coalesce(backdated_time, "event_time"),
            }
        )
        .withColumn("day", day_of("event_time"))
        .drop("_draw")
    )


def is_redelivered(model: FaultModel) -> Column:
    """Return a boolean column that is true for readings the model duplicates."""
    return deterministic_uniform(model.seed, "duplicate") < model.duplicate_rate


def inject_duplicates(
    readings: DataFrame, model: FaultModel = FaultModel(), mark: str | None = None
) -> DataFrame:
    """Add exact duplicates of a fraction of the rows. If ``mark`` is given, flag them in a column of that name."""
    repeat_count = when(is_redelivered(model), 2).otherwise(1)
    repeated = readings.withColumn("_copy", explode(sequence(lit(1), repeat_count)))
    return (repeated.withColumn(mark, col("_copy") > 1) if mark else repeated).drop(
        "_copy"
    )
