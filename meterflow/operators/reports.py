"""Prorated usage reports: liters per site and period, with interpolated meter readings.

A usage row [s, e] meets a period [ps, pe) when e >= ps and s < pe.  Per site
and met period:

* ``usage_liters``: sum of liters x weight, rounded to 5 places, where the
  weight is 1 for a point (s = e) and otherwise the overlapping share
  (min(e, pe) - max(s, ps)) / (e - s);
* ``usage_exact``: every row lies inside the period (s >= ps and e <= pe);
* ``meter_reading``: the row reading if the row ends before pe, else the
  reading interpolated back to pe; the non-null candidate with the greatest
  (e, s, candidate) wins;
* ``meter_reading_exact``: every row ends before pe or has no unit count.

Periods no row meets are absent.  A row ending exactly on a boundary also
meets the next period with weight 0.  A backward row (e < s) meets a period
only when both its ends fall inside it.

Plan: prune the scan to the report range, explode each row into the few
period keys it can meet, re-apply the overlap test, then one partial + final
aggregation on (site_id, period key).  No nested-loop or range join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.config import LITERS_DECIMALS
from meterflow.operators.periods import device_report_range, grid_for

REPORT_COLUMNS = ["site_id", "label", "period_start", "period_end", "usage_liters", "usage_exact",
                  "meter_reading", "meter_reading_exact"]


def _micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def overlap_measures(s: Column, e: Column, ps: Column, pe: Column, liters: Column, units: Column,
                     reading: Column) -> list[Column]:
    """Per-overlap columns: weighted liters, the two exactness flags and the reading candidate."""
    weight = F.when(s == e, F.lit(1.0)).otherwise(
        (_micros(F.least(e, pe)) - _micros(F.greatest(s, ps))) / (_micros(e) - _micros(s)))
    interpolated = F.round(reading - units * ((_micros(e) - _micros(pe)) / (_micros(e) - _micros(s)))).cast("bigint")
    candidate = F.when(e < pe, reading).when(e > s, interpolated)
    return [
        (liters * weight).alias("__liters"),
        ((s >= ps) & (e <= pe)).alias("__inside"),
        F.when(candidate.isNotNull(), F.struct(_micros(e).alias("e"), _micros(s).alias("s"),
                                                candidate.alias("c"))).alias("__cand"),
        ((e < pe) | units.isNull()).alias("__reading_exact"),
    ]


def _liter_sums() -> tuple[Column, Column]:
    """Liters added up as decimals, which gives the same sum in any order, and those that no decimal can hold."""
    exact = F.col("__liters").try_cast("decimal(28,10)")
    return F.sum(exact), F.sum(F.when(exact.isNull(), F.col("__liters")))


def _rounded_liters(exact: Column, rest: Column) -> Column:
    exact = exact.cast("double")
    return F.round(F.coalesce(exact + rest, exact, rest), LITERS_DECIMALS).alias("usage_liters")


def overlap_aggregates() -> list[Column]:
    """Aggregates of ``overlap_measures`` columns into the report columns."""
    return [
        _rounded_liters(*_liter_sums()),
        F.bool_and("__inside").alias("usage_exact"),
        F.max("__cand").getField("c").alias("meter_reading"),
        F.bool_and("__reading_exact").alias("meter_reading_exact"),
    ]


def select_range(usage: DataFrame, start: Column | None = None, end: Column | None = None,
                 sites: list[str] | None = None) -> DataFrame:
    """Usage rows of the chosen sites that meet [start, end): time_end >= start and time_start < end.

    No range keeps every row of the chosen sites; no sites keeps every site.
    Both tests reach the Parquet scan as pushed filters.
    """
    out = usage
    if sites is not None:
        out = out.where(F.col("site_id").isin(list(sites)))
    if start is not None:
        out = out.where(F.col("time_end") >= start)
    if end is not None:
        out = out.where(F.col("time_start") < end)
    return out


def grid_overlaps(usage: DataFrame, grid, sites: list[str] | None = None) -> DataFrame:
    """(site_id, __key, overlap measures) of every usage row and grid period it meets."""
    s, e = F.col("time_start"), F.col("time_end")
    rows = select_range(usage, grid.range_start, grid.range_end, sites)
    first = F.greatest(grid.key(s), grid.first_key())
    last = F.least(grid.key(e), grid.last_key())
    exploded = rows.select(
        "site_id", "time_start", "time_end", "usage_liters", "usage_meter_units", "meter_reading",
        F.explode(grid.keys_between(first, F.greatest(first, last))).alias("__key"))
    ps, pe = grid.start(F.col("__key")), grid.end(F.col("__key"))
    met = (exploded.withColumn("__ps", ps).withColumn("__pe", pe)
           .where((e >= F.col("__ps")) & (s < F.col("__pe"))))
    return met.select("site_id", "__key", *overlap_measures(
        s, e, F.col("__ps"), F.col("__pe"), F.col("usage_liters"), F.col("usage_meter_units"),
        F.col("meter_reading")))


def partial_aggregates() -> list[Column]:
    """Mergeable per-period state: unrounded liters, both flags and the best reading candidate."""
    exact, rest = _liter_sums()
    return [exact.alias("__exact"), rest.alias("__rest"), F.bool_and("__inside").alias("__inside"),
            F.max("__cand").alias("__cand"), F.bool_and("__reading_exact").alias("__reading_exact")]


def finish_report(partials: DataFrame, grid) -> DataFrame:
    """Report rows from (site_id, __key, partial aggregates)."""
    key = F.col("__key")
    return partials.select(
        "site_id", grid.label(key).alias("label"), grid.start(key).alias("period_start"),
        grid.end(key).alias("period_end"), _rounded_liters(F.col("__exact"), F.col("__rest")),
        F.col("__inside").alias("usage_exact"), F.col("__cand").getField("c").alias("meter_reading"),
        F.col("__reading_exact").alias("meter_reading_exact"))


def report_over_grid(usage: DataFrame, grid, sites: list[str] | None = None) -> DataFrame:
    """The prorated report of ``usage`` over a regular grid (see ``meterflow.operators.periods``)."""
    measured = grid_overlaps(usage, grid, sites)
    agg = measured.groupBy("site_id", "__key").agg(*overlap_aggregates())
    key = F.col("__key")
    return agg.select("site_id", grid.label(key).alias("label"), grid.start(key).alias("period_start"),
                      grid.end(key).alias("period_end"), "usage_liters", "usage_exact", "meter_reading",
                      "meter_reading_exact")


def usage_report(usage: DataFrame, kind: str, as_of: str | Column, tz: str,
                 sites: list[str] | None = None) -> DataFrame:
    """The 'minutely', 'hourly', 'daily' (default) or 'monthly' report as of ``as_of`` in ``tz``."""
    return report_over_grid(usage, grid_for(kind, as_of, tz), sites)


def report_over_periods(usage: DataFrame, periods: DataFrame, bin_seconds: int = 86400,
                        prune: bool = True) -> DataFrame:
    """The report over arbitrary per-site periods, such as billing cycles.

    ``periods`` has (site_id, label, period_start, period_end); each period
    only meets usage rows of its own site.  Both sides are exploded into
    fixed time bins and equi-joined on (site_id, bin); a row-period pair is
    kept only in the bin holding greatest(time_start, period_start), so it
    counts once.  A hot site spreads over its bins, and each bin meets only
    the one or two periods around it.  Periods take many times their size as
    bins, so both sides are shuffled however small the table of periods is.
    With ``prune`` the span of all periods (two values computed up front)
    bounds the usage scan.
    """
    s, e = F.col("time_start"), F.col("time_end")
    step = F.lit(bin_seconds)
    if prune:
        # Two scalars: the span of all periods.  As literals they reach the usage scan as pushed filters.
        lo, hi = periods.agg(F.min("period_start"), F.max("period_end")).first()
        if lo is None:
            usage = usage.limit(0)
        else:
            usage = select_range(usage, F.lit(lo).cast("timestamp"), F.lit(hi).cast("timestamp"))

    def bin_of(ts: Column) -> Column:
        return F.floor(F.unix_seconds(ts) / step).cast("bigint")

    p = periods.select("site_id", "label", F.col("period_start").alias("__ps"), F.col("period_end").alias("__pe"))
    p_first = bin_of(F.col("__ps"))
    p_last = F.floor((F.unix_micros(F.col("__pe")) - 1) / F.lit(bin_seconds * 1_000_000)).cast("bigint")
    p_bins = p.where(F.col("__pe") > F.col("__ps")).select(
        "*", F.explode(F.sequence(p_first, F.greatest(p_first, p_last))).alias("__bin"))
    u_first = bin_of(s)
    u_bins = usage.select("site_id", "time_start", "time_end", "usage_liters", "usage_meter_units",
                          "meter_reading", F.explode(F.sequence(u_first, F.greatest(u_first, bin_of(e)))).alias("__bin"))
    ps, pe = F.col("__ps"), F.col("__pe")
    met = (u_bins.join(p_bins.hint("merge"), ["site_id", "__bin"], "inner")
           .where((e >= ps) & (s < pe) & (F.col("__bin") == bin_of(F.greatest(s, ps)))))
    measured = met.select("site_id", "label", "__ps", "__pe", *overlap_measures(
        s, e, ps, pe, F.col("usage_liters"), F.col("usage_meter_units"), F.col("meter_reading")))
    agg = measured.groupBy("site_id", "label", "__ps", "__pe").agg(*overlap_aggregates())
    return agg.select("site_id", "label", F.col("__ps").alias("period_start"), F.col("__pe").alias("period_end"),
                      "usage_liters", "usage_exact", "meter_reading", "meter_reading_exact")


def device_rows_in_range(status: DataFrame, as_of: str | Column, tz: str) -> DataFrame:
    """Status rows generated in the device report's 25-hour range."""
    start, end = device_report_range(as_of, tz)
    return status.where((F.col("time_generated") >= start) & (F.col("time_generated") < end))


def order_report(report: DataFrame, within_partitions: bool = False) -> DataFrame:
    """Usage reports ordered by (site_id, period_start); device reports by (site_id, time_generated, sequence).

    ``within_partitions`` sorts each partition only (before a write, where a
    global order would cost an extra range shuffle).
    """
    keys = ["site_id", "period_start"] if "period_start" in report.columns else \
        ["site_id", "time_generated", "sequence"]
    cols = [F.col(k).asc_nulls_first() for k in keys]
    return report.sortWithinPartitions(*cols) if within_partitions else report.orderBy(*cols)
