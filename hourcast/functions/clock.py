"""TIMESTAMP_NTZ arithmetic that is independent of the session time zone.

`date_trunc`, `unix_timestamp` and `timestampdiff` use the session time zone and return incorrect hours
around daylight saving time transitions, so hours and periods are counted from the epoch instead.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit

HOURS_PER_DAY = 24
MICROS_PER_SECOND = 1_000_000

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def epoch_hour(timestamp: str) -> Column:
    """Convert a timestamp column to hours since the epoch, rounded down."""
    return expr(
        f"unix_date(CAST({timestamp} AS DATE)) * {HOURS_PER_DAY} + hour({timestamp})"
    )


def hour_start(hour: Column | str | int) -> Column:
    """Return the start timestamp of an epoch hour."""
    return add_hours(expr(_EPOCH), hour)


def hour_as_datetime(hour: int) -> datetime:
    return datetime(1970, 1, 1) + timedelta(hours=hour)


def add_hours(timestamp: Column | str, hours: Column | str | int) -> Column:
    return _to_column(timestamp) + expr("INTERVAL 1 HOUR") * _to_column(hours)


def epoch_micros(timestamp: str) -> Column:
    return expr(_epoch_micros_sql(timestamp))


def floor_period_index(timestamp: str, seconds: int) -> Column:
    """Convert a timestamp column to the number of periods of length `seconds` since the epoch, rounded down."""
    micros = _epoch_micros_sql(timestamp)
    period_micros = seconds * MICROS_PER_SECOND
    return expr(f"({micros} - pmod({micros}, {period_micros})) DIV {period_micros}")


def ceil_period_index(timestamp: str, seconds: int) -> Column:
    """Convert a timestamp column to the number of periods of length `seconds` since the epoch, rounded up."""
    micros = _epoch_micros_sql(timestamp)
    period_micros = seconds * MICROS_PER_SECOND
    return expr(f"({micros} + pmod(-{micros}, {period_micros})) DIV {period_micros}")


def period_to_timestamp(period_index: Column | str | int, seconds: int) -> Column:
    """Return the start timestamp of a period, given its index and its length in seconds."""
    return expr(_EPOCH) + expr(f"INTERVAL {seconds} SECONDS") * _to_column(period_index)


def _epoch_micros_sql(timestamp: str) -> str:
    return f"(({timestamp} - {_EPOCH}) DIV {_MICROSECOND})"


def _to_column(value: Column | str | int) -> Column:
    return col(value) if isinstance(value, str) else lit(value)
