"""Calendar buckets computed from epoch microseconds, so they never depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_HOUR = 3600 * _MICROS_PER_SECOND
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR


def _floor_micros(ts: Column | str, width_micros: int) -> Column:
    m = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return m - F.pmod(m, F.lit(width_micros))


def bucket_start(ts: Column | str, seconds: int) -> Column:
    """Start of the ``seconds``-wide interval, aligned to the epoch, that contains ``ts``."""
    return F.timestamp_micros(_floor_micros(ts, seconds * _MICROS_PER_SECOND))


def utc_hour(ts: Column | str) -> Column:
    """``ts`` truncated to the start of its UTC hour."""
    return F.timestamp_micros(_floor_micros(ts, _MICROS_PER_HOUR))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of ``ts``."""
    return F.date_from_unix_date((_floor_micros(ts, _MICROS_PER_DAY) / _MICROS_PER_DAY).cast("int"))
