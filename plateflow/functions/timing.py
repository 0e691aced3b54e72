"""Time arithmetic on zone-free timestamps and dates."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from plateflow.functions.numeric import int_div

_EPOCH = _dt.datetime(1970, 1, 1)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a timestamp_ntz, zone-free."""
    return F.timestamp_diff("SECOND", F.lit(_EPOCH).cast("timestamp_ntz"), _col(ts))


def _minute_index(ts) -> Column:
    s = epoch_seconds(ts)
    return int_div(s - F.pmod(s, F.lit(60)), F.lit(60))


def minutes_crossed(start, end) -> Column:
    """Minute boundaries crossed from ``start`` to ``end``: both truncated to
    the minute, then subtracted (29 min 17 s across three boundaries is 30).
    Null when either side is null; negative when ``end`` is earlier."""
    return (_minute_index(end) - _minute_index(start)).cast("bigint")


def period_number(day, origin: str | _dt.date, days: int = 7) -> Column:
    """One-based period of ``days`` days counted from ``origin``.

    The day offset is divided truncating toward zero, so the ``days - 1``
    days before the origin also fall in period 1 and earlier days give 0 or
    negative numbers. Null for a null day.
    """
    origin_date = F.lit(origin if isinstance(origin, _dt.date) else _dt.date.fromisoformat(origin))
    offset = F.datediff(_col(day), origin_date)
    return (int_div(offset, F.lit(days)) + 1).cast("int")


def weekday_name(ts) -> Column:
    """Full English day name ('Monday' .. 'Sunday')."""
    return F.date_format(_col(ts), "EEEE")


def instant_of(ts) -> Column:
    """The zone-free wall-clock time ``ts`` read as a UTC instant (TIMESTAMP),
    e.g. to put a watermark on it; independent of the session time zone."""
    return F.timestamp_seconds(epoch_seconds(ts))


def wall_clock_of(instant) -> Column:
    """Inverse of :func:`instant_of`: a UTC instant back to timestamp_ntz."""
    return F.timestamp_add("SECOND", F.unix_seconds(_col(instant)), F.lit(_EPOCH).cast("timestamp_ntz"))
