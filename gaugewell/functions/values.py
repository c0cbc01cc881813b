"""Column expressions for measured values."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, conv, lit, md5, struct, substring, when

# A series of means with a range below this is treated as constant, so no slope or correlation is computed.
MIN_SPAN = 1e-6


def is_finite(column: str) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity. Null input returns null."""
    return F.abs(column) < float("inf")


def to_hundredths(value: Column) -> Column:
    """Convert a value to integer hundredths to avoid floating-point error in threshold comparisons."""
    return F.round(value * 100).cast("bigint")


def min_max_scaled_value() -> Column:
    """Min-max scale ``value``, mapping ``lo`` to 0 and ``hi`` to 1, so that metrics are comparable."""
    value_range = col("hi") - col("lo")
    return (col("value") - col("lo")) / when(value_range > 0, value_range).otherwise(
        1.0
    )


def span(column: str) -> Column:
    """Return an aggregate expression for the column's range (max minus min)."""
    return F.max(column) - F.min(column)


def first_by(order_by: Sequence[str], columns: Sequence[str]) -> Column:
    """Return an aggregate expression for the first row by ``order_by``, as a struct.

    Unlike a ranking window function, this allows partial aggregation before the shuffle.
    """
    return F.min(struct(*order_by, *(name for name in columns if name not in order_by)))


def last_by(order_by: Sequence[str], columns: Sequence[str]) -> Column:
    """Return an aggregate expression for the last row by ``order_by``, as a struct."""
    return F.max(struct(*order_by, *(name for name in columns if name not in order_by)))


def deterministic_uniform(seed: int, salt: str, key: str = "reading_id") -> Column:
    """Hash the row's key to a uniform value in [0, 1), so task retries produce the same result."""
    digest = md5(concat(lit(f"{seed}:{salt}:"), col(key)))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint") / float(2**32)
