"""Calendar truncation in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def hour_utc(ts: Column | str) -> Column:
    """``ts`` truncated to the start of its UTC hour."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of ``ts`` in UTC."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    days = F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def month_utc(ts: Column | str) -> Column:
    """First instant of the UTC calendar month of ``ts``."""
    first_day = F.trunc(utc_date(ts), "month")
    return F.timestamp_seconds(F.unix_date(first_day).cast("long") * F.lit(86_400))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds, as a double with microsecond precision."""
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)
