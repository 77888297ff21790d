"""Timestamp expressions. They use epoch time, so they are independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, timestamp_micros, unix_micros

SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def floor_time(timestamp: Column | str, interval: timedelta) -> Column:
    """Round a timestamp down to the start of its UTC-aligned ``interval``."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(interval))))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / to_micros(SECOND)
