"""Arithmetic on timezone-naive UTC timestamps that is independent of the session time zone.

These helpers avoid casting ``timestamp_ntz`` to ``timestamp``, because that cast applies the session time zone.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    window,
)
from pyspark.sql.types import DayTimeIntervalType

MICROS_PER_SECOND = 1_000_000
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def to_micros(duration: timedelta) -> int:
    """Convert a duration to integer microseconds."""
    return duration // timedelta(microseconds=1)


def format_duration(duration: timedelta) -> str:
    """Format a duration as an interval string for ``window`` and ``withWatermark``."""
    return f"{to_micros(duration)} microseconds"


def to_naive_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be in UTC already."""
    return dt.replace(tzinfo=None) - (dt.utcoffset() or timedelta(0))


def time_literal(dt: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, normalized with ``to_naive_utc``."""
    return lit(to_naive_utc(dt).isoformat()).cast("timestamp_ntz")


def epoch_micros(timestamp: Column | str) -> Column:
    """Return microseconds since the Unix epoch.

    Casting an interval to ``bigint`` truncates to whole seconds, so the fractional part is scaled separately.
    """
    elapsed = _to_column(timestamp) - expr(_EPOCH)
    seconds = elapsed.cast("bigint")
    fraction = elapsed - seconds.cast(DayTimeIntervalType(DayTimeIntervalType.SECOND))
    return seconds * MICROS_PER_SECOND + (fraction * MICROS_PER_SECOND).cast("bigint")


def from_epoch_micros(micros: Column | str) -> Column:
    """Convert epoch microseconds to ``timestamp_ntz``; the inverse of ``epoch_micros``."""
    return expr(_EPOCH) + _to_column(micros) * expr("INTERVAL '0.000001' SECOND")


def to_instant(timestamp: Column | str) -> Column:
    """Convert a naive UTC timestamp to a timezone-aware ``timestamp``, the only type a watermark accepts."""
    return timestamp_micros(epoch_micros(timestamp))


def from_instant(instant: Column | str) -> Column:
    """Convert a timezone-aware ``timestamp`` to naive UTC; the inverse of ``to_instant``."""
    return from_epoch_micros(unix_micros(instant))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds, negative if ``end`` is before ``start``."""
    return (_to_column(end) - _to_column(start)).cast("decimal(18, 6)").cast("double")


def day_of(timestamp: Column | str) -> Column:
    """Return the UTC date as a ``yyyy-MM-dd`` string."""
    return _to_column(timestamp).cast("date").cast("string")


def window_start(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the start of the epoch-aligned tumbling window containing ``timestamp``.

    Spark allows only one time window expression per projection.
    """
    return window(timestamp, format_duration(duration))["start"]


def round_down(number: Column | str, step: float) -> Column:
    """Round ``number`` down to a multiple of ``step``. Exact for 64-bit integers."""
    return _to_column(number) - pmod(number, lit(step))
