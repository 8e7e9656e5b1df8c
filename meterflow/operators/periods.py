"""Report period grids.

A grid is a run of half-open periods [period_start, period_end).  Fixed grids
(minutes, hours) step in elapsed seconds from a local start, so an hourly
range across a clock change has 191 or 193 periods.  Calendar grids (days,
months) run between local midnights, so a day may last 23 or 25 hours.

Each grid maps an instant to the key of the period holding it.  A usage row
[s, e] can only meet the periods from key(s) to key(e); the report explodes
that short run of keys per row instead of joining rows against every period,
so its cost follows the number of overlaps rather than rows x periods.
All range bounds are expressions over literals, which Catalyst folds into
constants and pushes into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterflow.functions.localtime import (as_instant, local_date, local_hour_start, local_label,
                                           local_midnight)


@dataclass(frozen=True)
class FixedGrid:
    """``count`` periods of ``step_s`` elapsed seconds from instant ``origin``."""

    origin: Column
    step_s: int
    count: Column
    tz: str

    @property
    def range_start(self) -> Column:
        return self.origin

    @property
    def range_end(self) -> Column:
        return self.start(self.count)

    def key(self, ts: Column) -> Column:
        elapsed = F.unix_micros(ts) - F.unix_micros(self.origin)
        return F.floor(elapsed / F.lit(self.step_s * 1_000_000)).cast("bigint")

    def first_key(self) -> Column:
        return F.lit(0).cast("bigint")

    def last_key(self) -> Column:
        return (self.count - 1).cast("bigint")

    def keys_between(self, first: Column, last: Column) -> Column:
        return F.sequence(first, last)

    def start(self, key: Column) -> Column:
        return F.timestamp_micros(F.unix_micros(self.origin) + key * F.lit(self.step_s * 1_000_000))

    def end(self, key: Column) -> Column:
        return self.start(key + 1)

    def label(self, key: Column) -> Column:
        return local_label(self.start(key), self.tz)


@dataclass(frozen=True)
class CalendarGrid:
    """Local days or months from date ``first`` through date ``last`` in ``tz``."""

    unit: str  # 'day' or 'month'
    first: Column
    last: Column
    tz: str

    def _next(self, date: Column) -> Column:
        return F.date_add(date, 1) if self.unit == "day" else F.add_months(date, 1)

    @property
    def range_start(self) -> Column:
        return local_midnight(self.first, self.tz)

    @property
    def range_end(self) -> Column:
        return local_midnight(self._next(self.last), self.tz)

    def key(self, ts: Column) -> Column:
        date = local_date(ts, self.tz)
        return date if self.unit == "day" else F.trunc(date, "month")

    def first_key(self) -> Column:
        return self.first

    def last_key(self) -> Column:
        return self.last

    def keys_between(self, first: Column, last: Column) -> Column:
        step = F.expr("INTERVAL 1 DAY") if self.unit == "day" else F.expr("INTERVAL 1 MONTH")
        return F.sequence(first, last, step)

    def start(self, key: Column) -> Column:
        return local_midnight(key, self.tz)

    def end(self, key: Column) -> Column:
        return local_midnight(self._next(key), self.tz)

    def label(self, key: Column) -> Column:
        return F.date_format(key, "yyyy-MM-dd" if self.unit == "day" else "yyyy-MM")


def _local_year(as_of: Column, tz: str) -> Column:
    return F.year(local_date(as_of, tz))


def minute_grid(as_of: str | Column, tz: str) -> FixedGrid:
    """1,500 one-minute periods: from 24 hours before the local start of as_of's hour to one hour after it."""
    h = local_hour_start(as_instant(as_of), tz)
    return FixedGrid(h - F.expr("INTERVAL 24 HOURS"), 60, F.lit(1500).cast("bigint"), tz)


def hour_grid(as_of: str | Column, tz: str) -> FixedGrid:
    """One-hour periods from the local midnight seven days before as_of's date to the midnight after it."""
    today = local_date(as_instant(as_of), tz)
    start = local_midnight(F.date_sub(today, 7), tz)
    end = local_midnight(F.date_add(today, 1), tz)
    count = F.floor((F.unix_seconds(end) - F.unix_seconds(start)) / F.lit(3600)).cast("bigint")
    return FixedGrid(start, 3600, count, tz)


def day_grid(as_of: str | Column, tz: str) -> CalendarGrid:
    """Local days from 1 January of the year before as_of's local year through 31 December of that year."""
    year = _local_year(as_instant(as_of), tz)
    return CalendarGrid("day", F.make_date(year - 1, F.lit(1), F.lit(1)), F.make_date(year, F.lit(12), F.lit(31)), tz)


def days_of(ranges: Iterable[tuple[Column, Column]], tz: str) -> CalendarGrid:
    """Local days from the earliest to the latest date of some (first, last) date ranges."""
    first, last = zip(*ranges)
    return CalendarGrid("day", F.array_min(F.array(*first)), F.array_max(F.array(*last)), tz)


def month_grid(as_of: str | Column, tz: str) -> CalendarGrid:
    """The 48 local months from January three years before as_of's local year through December of it."""
    year = _local_year(as_instant(as_of), tz)
    return CalendarGrid("month", F.make_date(year - 3, F.lit(1), F.lit(1)), F.make_date(year, F.lit(12), F.lit(1)),
                        tz)


GRIDS = {"minutely": minute_grid, "hourly": hour_grid, "daily": day_grid, "monthly": month_grid}


def grid_for(kind: str, as_of: str | Column, tz: str):
    """The grid of report type ``kind`` (case-insensitive); an unknown type raises ``ValueError``."""
    name = (kind or "daily").lower()
    if name not in GRIDS:
        raise ValueError(f"unknown report type {kind!r}; expected one of {sorted(GRIDS)}")
    return GRIDS[name](as_of, tz)


def device_report_range(as_of: str | Column, tz: str) -> tuple[Column, Column]:
    """[h - 24 h, h + 3599 s) where h is the local start of as_of's hour (the hour's last second is left out)."""
    h = local_hour_start(as_instant(as_of), tz)
    return h - F.expr("INTERVAL 24 HOURS"), h + F.expr("INTERVAL 3599 SECONDS")
