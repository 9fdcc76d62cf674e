"""Date and time expressions.

All event times are ``timestamp_ntz`` values holding UTC wall time, so every
literal here is built as ``timestamp_ntz`` too: mixing in a zoned timestamp
would make results depend on the session time zone.

Date differences follow the warehouse convention of counting calendar
boundaries crossed: 31 Dec to 1 Jan is one year, 31 Jan to 1 Feb one month,
23:00 to 01:00 the next day one day.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def date_lit(value: str | _dt.date) -> Column:
    """A ``date`` literal."""
    return F.lit(str(value)).cast("date")


def ts_lit(value: str | _dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal, independent of the session time zone."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(value)).cast("timestamp_ntz")


def micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a ``timestamp_ntz`` (a sortable long)."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), F.col(ts) if isinstance(ts, str) else ts)


def hours_between(start: Column, end: Column) -> Column:
    """``end - start`` in hours, as a fraction."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / 3_600_000_000.0


def window_start(as_of: Column, n_days: int) -> Column:
    """Midnight of ``as_of - n_days``: the first instant of an n-day trailing window."""
    return F.date_sub(as_of, n_days).cast("timestamp_ntz")


def in_last_days(ts: Column, n_days: int, as_of: Column, bounded: bool = True) -> Column:
    """True from midnight of ``as_of - n_days`` on.

    With ``bounded`` the window also ends at midnight of ``as_of``; without
    it the window is open-ended, as in a model that can only compute today.
    """
    cond = ts >= window_start(as_of, n_days)
    if bounded:
        cond = cond & (ts < as_of.cast("timestamp_ntz"))
    return cond


def day_diff(start: Column, end: Column) -> Column:
    """Days from ``start`` to ``end`` ignoring time of day, as a long."""
    return F.datediff(F.to_date(end), F.to_date(start)).cast("long")


def month_diff(start: Column, end: Column) -> Column:
    """Month boundaries crossed from ``start`` to ``end``, as a long."""
    return ((F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)).cast("long")


def year_diff(start: Column, end: Column) -> Column:
    """Year boundaries crossed from ``start`` to ``end``, as a long."""
    return (F.year(end) - F.year(start)).cast("long")


def snapshot_cut_date(ts: Column, available_after_hours: int = 2) -> Column:
    """Date of the newest daily snapshot available at ``ts``.

    A snapshot of date ``d`` is published at ``d`` plus ``available_after_hours``;
    an event before that hour still sees the previous day's snapshot.
    """
    return F.to_date(ts - F.make_dt_interval(F.lit(0), F.lit(available_after_hours)))
