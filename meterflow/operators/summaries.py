"""Dashboard summaries derived from usage reports, for every site at once.

Reports are small relative to the usage table (one row per site and met
period), so the summaries below are cheap: each is one partial + final
aggregation keyed by site (or by label), or a keyed join of two reports.
No summary collects to the driver.

* ``with_gallons``, ``gallon_series``: a report as the dashboard consumes it
* ``roll_up``: sum a finer report into a coarser grain by label prefix
* ``merge_reports``: one-way upsert of a fresher report into a stored one
* ``range_totals``: gallons of each site over several local date ranges in one pass
* ``moving_totals``: the same for the range before every date, from running sums
* ``year_view``: twelve calendar months per site with this year, last year and
  the seasonal average, from one aggregation of the monthly report
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.config import MERGE_EPSILON
from meterflow.functions.measures import gallons

# Label prefix length of each calendar grain ('yyyy-MM-dd...' and 'yyyy-MM').
LABEL_PREFIX = {"minutely": 10, "hourly": 10, "daily": 10, "monthly": 7}
# Grains from finest to coarsest.
GRAIN_ORDER = ["minutely", "hourly", "daily", "monthly"]

MERGED_COLUMNS = ["site_id", "label", "usage_liters", "usage_exact", "meter_reading", "meter_reading_exact"]


#: Pattern and text format of each report's labels.
LABEL_FORMATS = {"daily": (r"^\d{4}-\d\d-\d\d\z", "yyyy-MM-dd"), "monthly": (r"^\d{4}-\d\d\z", "yyyy-MM")} | dict.fromkeys(
    ("minutely", "hourly"), (r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d[+-]\d\d:\d\d\z", "yyyy-MM-dd HH:mm:ssxxx"))


def label_time(label: Column, kind: str, tz: str) -> Column:
    """The instant that a label of report ``kind`` names; null if it has another format or names no real time.

    Sub-day labels carry their offset; a date or month means its first local midnight.
    """
    pattern, text_format = LABEL_FORMATS[kind]
    parsed = F.when(label.rlike(pattern), F.try_to_timestamp(label, F.lit(text_format)))
    return parsed if kind in ("minutely", "hourly") else F.to_utc_timestamp(parsed, tz)


def with_gallons(report: DataFrame, tz: str, kind: str = "daily") -> DataFrame:
    """Rows of a usage report with ``time``, strictly parsed from the label, and ``usage_gallons``."""
    return report.withColumns({"time": label_time(F.col("label"), kind, tz), "usage_gallons": gallons(F.col("usage_liters"))})


def gallon_series(report: DataFrame, start: Column, end: Column, keep_label: bool = False) -> DataFrame:
    """(site_id, [label,] time, gallons) of report rows with start <= period_start < end."""
    rows = report.where((F.col("period_start") >= start) & (F.col("period_start") < end))
    cols = ["site_id"] + (["label"] if keep_label else [])
    return rows.select(*cols, F.col("period_start").alias("time"), gallons(F.col("usage_liters")).alias("gallons"))


def roll_up(report: DataFrame, from_grain: str, to_grain: str) -> DataFrame:
    """Sum a report's liters into a coarser grain by label prefix; flags and readings are dropped.

    Sums are not rounded again.  Rolling up to the same or a finer grain
    raises ``ValueError``.
    """
    if GRAIN_ORDER.index(to_grain) <= GRAIN_ORDER.index(from_grain) or to_grain not in ("daily", "monthly"):
        raise ValueError(f"cannot roll {from_grain} up to {to_grain}")
    label = F.substring(F.col("label"), 1, LABEL_PREFIX[to_grain])
    return (report.groupBy("site_id", label.alias("label"))
            .agg(F.sum("usage_liters").alias("usage_liters"))
            .select("site_id", "label", "usage_liters", gallons(F.col("usage_liters")).alias("usage_gallons")))


def merge_reports(base: DataFrame, candidate: DataFrame, eps: float = MERGE_EPSILON) -> DataFrame:
    """Upsert ``candidate`` (site_id, label, usage_liters) into ``base`` (a report) by (site_id, label).

    Missing keys are added; a key present in both takes the candidate's liters
    (with null flags and reading) only when they exceed the base's by more
    than ``eps``.  A merge never lowers a total and is idempotent.
    """
    b = base.select("site_id", "label", F.struct(*MERGED_COLUMNS[2:]).alias("__b"))
    c = candidate.select("site_id", "label", F.col("usage_liters").alias("__c"))
    joined = b.join(c, ["site_id", "label"], "full_outer")
    replaced = F.struct(F.col("__c").alias("usage_liters"), F.lit(None).cast("boolean").alias("usage_exact"),
                        F.lit(None).cast("bigint").alias("meter_reading"),
                        F.lit(None).cast("boolean").alias("meter_reading_exact"))
    take_candidate = F.col("__b").isNull() | (
        F.col("__c").isNotNull() & (F.col("__c") - F.col("__b.usage_liters") > F.lit(eps)))
    pick = F.when(take_candidate, replaced).otherwise(F.col("__b"))
    return joined.select("site_id", "label", pick.alias("__r")).select(
        "site_id", "label", *[F.col(f"__r.{c}").alias(c) for c in MERGED_COLUMNS[2:]])


def range_totals(daily: DataFrame, ranges: dict[str, tuple[Column, Column]], sites: DataFrame) -> DataFrame:
    """Gallons of every site in ``sites`` over each named local date range [first, last] of a daily report.

    All ranges are summed in one aggregation; a site without rows in a range
    gets 0.  ``sites`` holds one row per site to report.
    """
    day = F.to_date(F.col("label"))
    g = gallons(F.col("usage_liters"))
    sums = [F.sum(F.when((day >= lo) & (day <= hi), g)).alias(name) for name, (lo, hi) in ranges.items()]
    totals = daily.groupBy("site_id").agg(*sums)
    joined = sites.join(totals, "site_id", "left")
    return joined.select("site_id", *[F.coalesce(F.col(n), F.lit(0.0)).alias(n) for n in ranges])


def moving_totals(daily: DataFrame, sites: DataFrame, first: Column, last: Column, days: int = 30) -> DataFrame:
    """Gallons of every site over the ``days`` local dates up to each ``end_date`` from ``first`` to ``last``.

    ``last_year_gallons`` covers the range with both ends moved back a calendar
    year, so ``daily`` must reach back that far.  Per site, one running sum over the
    days with usage gives both: a range is the difference of the sums at its
    two ends, so no day is added up again for each range that holds it.  Sums are
    decimal, so that a range without usage is exactly 0.  Days without usage repeat the
    sum before them in one array per site, whose length depends on the dates only.
    """
    begin = F.date_sub(F.add_months(F.date_sub(first, days - 1), -12), 1)
    used = daily.select("site_id", F.to_date("label").alias("day"), F.col("usage_liters").cast("decimal(28,5)").alias("liters"))
    opening = sites.select("site_id", begin.alias("day"), F.lit(0).cast("decimal(28,5)").alias("liters"))
    by_day = Window.partitionBy("site_id").orderBy("day")
    running = used.where((F.col("day") >= begin) & (F.col("day") <= last)).unionByName(opening).select(
        "site_id", "day", F.sum("liters").over(by_day).alias("total"),
        F.coalesce(F.lead("day").over(by_day), F.date_add(last, 1)).alias("until"))
    steps = running.groupBy("site_id").agg(F.array_sort(F.collect_list(F.struct("day", "until", "total"))).alias("steps"))
    sums = steps.select("site_id", F.flatten(F.transform(
        "steps", lambda step: F.array_repeat(step["total"], F.date_diff(step["until"], step["day"])))).alias("totals"))

    def upto(date: Column) -> Column:
        return F.get("totals", F.date_diff(date, begin))

    end, start = F.col("end_date"), F.date_sub("end_date", days - 1)
    year_ago = upto(F.add_months(end, -12)) - upto(F.date_sub(F.add_months(start, -12), 1))
    return sums.select("site_id", "totals", F.explode(F.sequence(first, last)).alias("end_date")).select(
        "site_id", "end_date", gallons((upto(end) - upto(F.date_sub(start, 1))).cast("double")).alias("gallons"),
        gallons(year_ago.cast("double")).alias("last_year_gallons"))


def minute_totals(minutely: DataFrame, start: Column, end: Column, sites: DataFrame) -> DataFrame:
    """Gallons of every site in ``sites`` over minutely rows with start <= period_start < end; 0 if none."""
    inside = (F.col("period_start") >= start) & (F.col("period_start") < end)
    totals = minutely.groupBy("site_id").agg(F.sum(F.when(inside, gallons(F.col("usage_liters")))).alias("gallons"))
    return sites.join(totals, "site_id", "left").select(
        "site_id", F.coalesce(F.col("gallons"), F.lit(0.0)).alias("gallons"))


def _month_rows(monthly: DataFrame) -> DataFrame:
    return monthly.select("site_id", F.substring("label", 1, 4).cast("int").alias("__y"),
                          F.substring("label", 6, 2).cast("int").alias("__m"),
                          gallons(F.col("usage_liters")).alias("__g"))


def year_view(monthly: DataFrame, year: Column, seasons: int = 3) -> DataFrame:
    """Twelve rows per site of the monthly report: month, this and last year's gallons, seasonal mean.

    ``this_year_gallons`` and ``last_year_gallons`` are null for months
    without a report row.  ``avg_gallons`` is the mean over the ``seasons``
    years before ``year`` of the months that exist, and ``n_years`` how many
    there were.  One aggregation keyed by site; the twelve rows come from an
    array per site, so there is no join or cross product.
    """
    rows = _month_rows(monthly)
    y, m, g = F.col("__y"), F.col("__m"), F.col("__g")
    past = (y >= year - seasons) & (y <= year - 1)
    aggs = []
    for k in range(1, 13):
        aggs += [F.max(F.when((y == year) & (m == k), g)).alias(f"t{k}"),
                 F.max(F.when((y == year - 1) & (m == k), g)).alias(f"l{k}"),
                 F.sum(F.when(past & (m == k), g)).alias(f"s{k}"),
                 F.count(F.when(past & (m == k), g)).alias(f"n{k}")]
    per_site = rows.groupBy("site_id").agg(*aggs)
    months = F.array(*[F.struct(F.lit(k).alias("month"), F.col(f"t{k}").alias("this_year_gallons"),
                                F.col(f"l{k}").alias("last_year_gallons"),
                                F.when(F.col(f"n{k}") > 0, F.col(f"s{k}") / F.col(f"n{k}")).alias("avg_gallons"),
                                F.col(f"n{k}").alias("n_years"))
                       for k in range(1, 13)])
    return per_site.select("site_id", F.inline(months))


def last_year_to_date(view: DataFrame, daily: DataFrame, today: Column) -> DataFrame:
    """Per site and month, last year's gallons up to today's point in the year.

    ``view`` is ``year_view`` output.  Earlier months take last year's
    monthly gallons or 0; the current month sums last year's daily rows from
    its 1st through today's date a year ago (29 February becoming the 28th),
    or 0; later months are null.
    """
    year_ago = F.add_months(today, -12)
    month_start = F.trunc(year_ago, "month")
    day = F.to_date(F.col("label"))
    current = (daily.where((day >= month_start) & (day <= year_ago))
               .groupBy("site_id").agg(F.sum(gallons(F.col("usage_liters"))).alias("__cur")))
    m, this_month = F.col("month"), F.month(today)
    value = (F.when(m < this_month, F.coalesce(F.col("last_year_gallons"), F.lit(0.0)))
             .when(m == this_month, F.coalesce(F.col("__cur"), F.lit(0.0))))
    return view.join(current, "site_id", "left").select("*", value.alias("last_year_to_date_gallons")).drop("__cur")
