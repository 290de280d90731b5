"""Time arithmetic on instants, done on epoch microseconds.

Spark's ``INTERVAL '24 HOURS'`` and timestamp subtraction follow the session's
wall clock, so across a daylight-saving change one "day" can be 23 or 25 real
hours.  Every duration in this library is elapsed time, so all arithmetic is
done on ``unix_micros`` and turned back into a timestamp with
``timestamp_micros``.  Local calendar fields are derived from an explicit IANA
zone, never from the session zone, so results do not depend on how the
session was configured.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_US = 3_600_000_000
DAY_US = 24 * HOUR_US


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def us(ts: Column | str) -> Column:
    """Epoch microseconds of an instant."""
    return F.unix_micros(_c(ts))


def floor_div(a: Column, b: int) -> Column:
    """Exact integer floor division of a long column by a positive constant.

    ``div`` truncates toward zero and ``/`` goes through a double; this stays
    exact for negative numerators too.
    """
    b_lit = F.lit(int(b))
    return ((a - F.pmod(a, b_lit)) / b_lit).cast("long")


def plus_hours(ts: Column | str, hours: float | Column) -> Column:
    """``ts`` plus a number of elapsed hours (not wall-clock hours)."""
    delta = hours * F.lit(HOUR_US) if isinstance(hours, Column) else F.lit(int(round(hours * HOUR_US)))
    return F.timestamp_micros(us(ts) + delta.cast("long"))


def plus_days(ts: Column | str, days: int | Column) -> Column:
    """``ts`` plus ``days`` periods of 24 elapsed hours."""
    d = days if isinstance(days, Column) else F.lit(int(days))
    return F.timestamp_micros(us(ts) + d.cast("long") * F.lit(DAY_US))


def full_days_between(start: Column | str, end: Column | str) -> Column:
    """Number of whole 24-hour periods from ``start`` to ``end``, floored."""
    return floor_div(us(end) - us(start), DAY_US)


def _local_micros(ts: Column | str, tz: str) -> Column:
    # from_utc_timestamp shifts the raw instant by the zone's offset at that
    # instant, independently of the session zone.
    return us(F.from_utc_timestamp(_c(ts), tz))


def local_date(ts: Column | str, tz: str = "UTC") -> Column:
    """Calendar date of an instant as seen on the wall clock of ``tz``."""
    return F.date_from_unix_date(floor_div(_local_micros(ts, tz), DAY_US).cast("int"))


def local_year(ts: Column | str, tz: str = "UTC") -> Column:
    return F.year(local_date(ts, tz))


def local_hour(ts: Column | str, tz: str = "UTC") -> Column:
    return floor_div(F.pmod(_local_micros(ts, tz), F.lit(DAY_US)), HOUR_US).cast("int")


def site_instant(naive: Column, tz: str) -> Column:
    """The instant at which clocks in ``tz`` show a zone-free time, whatever the session zone.

    A skipped daylight-saving hour resolves forward; a repeated hour takes the earlier instant.
    """
    seconds = F.extract(F.lit("SECOND"), naive)
    return F.make_timestamp(F.year(naive), F.month(naive), F.dayofmonth(naive), F.hour(naive), F.minute(naive), seconds, F.lit(tz))


def wall_clock_instant(date_col: Column | str, hour_col: Column | str, tz: str = "UTC") -> Column:
    """The instant whose wall clock in ``tz`` reads ``date`` at ``hour``:00:00.

    A skipped daylight-saving hour resolves forward; a repeated hour takes the
    earlier instant.  NULL when the date or hour is NULL.
    """
    naive = F.timestamp_micros(
        F.unix_date(_c(date_col)).cast("long") * F.lit(DAY_US) + _c(hour_col).cast("long") * F.lit(HOUR_US)
    )
    return F.to_utc_timestamp(naive, tz)
