"""Local-time column expressions.

Stored times are UTC instants.  Local calendar values are always derived with
an explicit IANA zone name; the session time zone is UTC, so a shifted
timestamp formats as the local wall clock.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_instant(value: str | Column) -> Column:
    """A UTC instant from a 'yyyy-MM-dd HH:mm:ss' text (taken as UTC) or a column."""
    if isinstance(value, Column):
        return value
    return F.to_timestamp(F.lit(value))


def local_wall(ts: Column, tz: str) -> Column:
    """The local wall-clock time of instant ``ts`` in ``tz``."""
    return F.from_utc_timestamp(ts, tz)


def local_date(ts: Column, tz: str) -> Column:
    """The local calendar date of instant ``ts`` in ``tz``."""
    return F.to_date(F.from_utc_timestamp(ts, tz))


def local_midnight(date: Column, tz: str) -> Column:
    """The instant at which local date ``date`` begins in ``tz``."""
    return F.to_utc_timestamp(F.to_timestamp(date), tz)


def local_hour_start(ts: Column, tz: str) -> Column:
    """The instant at which the local hour holding ``ts`` began in ``tz``.

    Counted back from ``ts``, so an hour that clocks repeat in autumn keeps its own start.
    """
    local = F.from_utc_timestamp(ts, tz)
    within = F.unix_micros(local) - F.unix_micros(F.date_trunc("HOUR", local))
    return F.timestamp_micros(F.unix_micros(ts) - within)


def utc_offset_text(ts: Column, tz: str) -> Column:
    """The UTC offset of ``tz`` at instant ``ts`` as '+hh:mm' or '-hh:mm'."""
    offset_min = F.floor((F.unix_micros(F.from_utc_timestamp(ts, tz)) - F.unix_micros(ts)) / F.lit(60_000_000))
    sign = F.when(offset_min < 0, F.lit("-")).otherwise(F.lit("+"))
    mag = F.abs(offset_min)
    return F.concat(sign, F.lpad(F.floor(mag / 60).cast("string"), 2, "0"), F.lit(":"),
                    F.lpad(F.pmod(mag, F.lit(60)).cast("string"), 2, "0"))


def local_label(ts: Column, tz: str) -> Column:
    """Local 'yyyy-MM-dd HH:mm:ss' of ``ts`` followed by its UTC offset, e.g. '2024-03-31 13:00:00-07:00'."""
    return F.concat(F.date_format(local_wall(ts, tz), "yyyy-MM-dd HH:mm:ss"), utc_offset_text(ts, tz))


def iso_millis(ts: Column) -> Column:
    """ISO-8601 UTC text with milliseconds and 'Z' (the session zone is UTC)."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def shift_range(first: Column, last: Column, months: int) -> tuple[Column, Column]:
    """Both ends of a date range moved by a calendar amount in months (-12 for a year earlier).

    A day that does not exist in the target month becomes that month's last
    day, so 29 February a year earlier is 28 February.
    """
    return F.add_months(first, months), F.add_months(last, months)
