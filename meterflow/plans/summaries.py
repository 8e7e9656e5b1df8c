"""Dashboard jobs: series, trailing totals, year views, roll-ups and merges of the usage reports.

Each job computes the reports it needs once, lazily, and derives its result
with aggregations keyed by site or label.  ``as_of`` is a UTC instant and
``tz`` the local zone of the dates and hours the dashboard shows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.config import DEFAULT_AS_OF, DEFAULT_TZ
from meterflow.functions.localtime import as_instant, local_date, local_hour_start, shift_range
from meterflow.functions.measures import comparison, cost_usd, gallons
from meterflow.operators import summaries
from meterflow.operators.periods import GRIDS, days_of
from meterflow.operators.reports import order_report, report_over_grid, select_range, usage_report
from meterflow.plans.health import current_meter_reading
from meterflow.plans.reports import usage_report_billing_cycles
from meterflow.session import use_utc, work_folder
from meterflow.sources.tables import read_table
from meterflow.sources.warehouse import read_replaced, replace_table
from meterflow.schemas import MERGED_REPORT


def _usage(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "usage_log")


def _report(spark: SparkSession, root: str, kind: str, as_of: str, tz: str) -> DataFrame:
    return usage_report(_usage(spark, root), kind, as_of, tz)


def _sites(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct site of the usage table (a partial aggregation, so a hot site costs nothing extra)."""
    return _usage(spark, root).select("site_id").distinct()


def _day_totals(spark: SparkSession, root: str, ranges: dict, tz: str, sites: DataFrame) -> DataFrame:
    """Gallons of every site over each date range, from a daily report of just the days around them."""
    daily = report_over_grid(_usage(spark, root), days_of(ranges.values(), tz))
    return summaries.range_totals(daily, ranges, sites)


def _today(as_of: str, tz: str):
    return local_date(as_instant(as_of), tz)


def _last_24_hours(as_of: str, tz: str):
    h = local_hour_start(as_instant(as_of), tz)
    return h - F.expr("INTERVAL 23 HOURS"), h + F.expr("INTERVAL 1 HOUR")


def report_with_gallons(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    """Daily report rows with the label parsed to a local midnight and liters converted to gallons."""
    return summaries.with_gallons(_report(spark, root, "daily", as_of, tz), tz).select(
        "site_id", "label", "time", "usage_liters", "usage_gallons", "meter_reading")


def dashboard_report_refresh(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    """Write all four usage reports as the dashboard loads them, each site's rows together and in order of time.

    Each report is a table of its own, so that a view reads one grain and finds a site in few row groups.
    """
    folder, reports = work_folder(spark, "dashboard-reports"), []
    for kind in GRIDS:
        report = summaries.with_gallons(_report(spark, root, kind, as_of, tz), tz, kind).select(
            F.lit(kind).alias("report_type"), "site_id", "label", "time", "period_start", "period_end", "usage_liters", "usage_gallons",
            "usage_exact", "meter_reading", "meter_reading_exact")
        order_report(report.repartition("site_id"), within_partitions=True).write.parquet(f"{folder}/{kind}")
        reports.append(spark.read.schema(report.schema).parquet(f"{folder}/{kind}"))
    return reduce(DataFrame.unionByName, reports)


def past_month_series(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per-day gallons of each site over the 30 local dates ending with as_of's date."""
    today = _today(as_of, tz)
    daily = _report(spark, root, "daily", as_of, tz)
    day = F.to_date(F.col("label"))
    rows = daily.where((day >= F.date_sub(today, 29)) & (day <= today))
    return rows.select("site_id", "label", F.col("period_start").alias("time"),
                       gallons(F.col("usage_liters")).alias("gallons"))


def recent_usage_series(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per-minute gallons of each site over the 24 whole hours ending with as_of's hour."""
    start, end = _last_24_hours(as_of, tz)
    return summaries.gallon_series(_report(spark, root, "minutely", as_of, tz), start, end)


def usage_in_range(spark: SparkSession, root: str, sites: list[str] | None = ("orchard-h0001",),
                   start: str | None = "2024-03-30 07:00:00", end: str | None = "2024-03-31 07:00:00") -> DataFrame:
    """Stored usage rows of the chosen sites that overlap [start, end), every copy kept."""
    return select_range(_usage(spark, root), as_instant(start) if start else None,
                        as_instant(end) if end else None, list(sites) if sites is not None else None)


def roll_up_minutely_to_daily(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                              tz: str = DEFAULT_TZ) -> DataFrame:
    """The minutely report summed into local days: a fresher view of today than the daily report."""
    return summaries.roll_up(_report(spark, root, "minutely", as_of, tz), "minutely", "daily")


def roll_up_daily_to_monthly(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                             tz: str = DEFAULT_TZ) -> DataFrame:
    """The daily report summed into local months."""
    return summaries.roll_up(_report(spark, root, "daily", as_of, tz), "daily", "monthly")


def merge_daily_reports(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    """The daily report freshened with the minutely roll-up: new days added, larger totals replacing smaller."""
    candidate = roll_up_minutely_to_daily(spark, root, as_of, tz)
    return summaries.merge_reports(_report(spark, root, "daily", as_of, tz), candidate)


def reconcile(spark: SparkSession, minutely: DataFrame, daily: DataFrame, monthly: DataFrame,
              store: str | None = None) -> DataFrame:
    """Freshen daily from minutely, then monthly from the freshened daily, and store both.

    ``store`` is a folder with the stored 'daily' and 'monthly' reports (a new
    folder under the checkpoint root when omitted).  Each run replaces the rows that it has and keeps
    the others.  The stored tables are returned as (kind, site_id, label, ...) rows.
    """
    store = store or work_folder(spark, "reports")

    def upsert(fresh: DataFrame, kind: str) -> DataFrame:
        held = read_replaced(spark, f"{store}/{kind}", MERGED_REPORT)
        fresh = fresh.select(*MERGED_REPORT.fieldNames())
        replace_table(fresh.unionByName(held.join(fresh, ["site_id", "label"], "left_anti")), f"{store}/{kind}")
        return read_replaced(spark, f"{store}/{kind}", MERGED_REPORT)

    stored_daily = upsert(summaries.merge_reports(daily, summaries.roll_up(minutely, "minutely", "daily")), "daily")
    stored_monthly = upsert(summaries.merge_reports(monthly, summaries.roll_up(stored_daily, "daily", "monthly")), "monthly")
    return stored_daily.select(F.lit("daily").alias("kind"), "*").unionByName(stored_monthly.select(F.lit("monthly").alias("kind"), "*"))


def reconciled_reports(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    """Daily and monthly reports reconciled with their finer reports and stored."""
    return reconcile(spark, *[_report(spark, root, k, as_of, tz) for k in ("minutely", "daily", "monthly")])


def last_24_hours_usage(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    """Gallons of each site in the 24 whole hours ending with as_of's hour; 0 without usage."""
    start, end = _last_24_hours(as_of, tz)
    return summaries.minute_totals(_report(spark, root, "minutely", as_of, tz), start, end, _sites(spark, root))


def _thirty_day_ranges(today):
    first = F.date_sub(today, 29)
    return {"gallons": (first, today), "last_year_gallons": (F.add_months(first, -12), F.add_months(today, -12))}


def _ytd_ranges(today, year: int | Column | None = None):
    """1 January through today against the same dates a year earlier; any other ``year`` is taken whole."""
    this_year = F.year(today)
    if year is None:
        first, last = F.make_date(this_year, F.lit(1), F.lit(1)), today
    else:
        first = F.make_date(F.lit(year), F.lit(1), F.lit(1))
        last = F.when(F.lit(year) == this_year, today).otherwise(F.make_date(F.lit(year), F.lit(12), F.lit(31)))
    earlier_first, earlier_last = shift_range(first, last, -12)
    return {"ytd": (first, last), "last_ytd": (earlier_first, earlier_last)}


def _compared(df: DataFrame, value: str, baseline: str, prefix: str = "") -> list:
    change, direction, verdict = comparison(F.col(value), F.col(baseline), decrease_is_positive=True)
    return [change.alias(f"{prefix}change"), direction.alias(f"{prefix}direction"),
            verdict.alias(f"{prefix}verdict")]


def last_30_days_usage(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    """Trailing 30-day gallons and cost of each site against the same dates a year earlier."""
    totals = _day_totals(spark, root, _thirty_day_ranges(_today(as_of, tz)), tz, _sites(spark, root))
    return totals.select("site_id", "gallons", "last_year_gallons",
                         cost_usd(F.col("gallons")).alias("cost_usd"),
                         *_compared(totals, "gallons", "last_year_gallons"))


def trailing_month_history(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    """The 30-day scorecard of each site as it stood on every date since 1 January of last year.

    Dates early in that range are compared with usage from before the daily report begins.
    """
    today = _today(as_of, tz)
    first = F.make_date(F.year(today) - 1, F.lit(1), F.lit(1))
    days = days_of([(F.add_months(F.date_sub(first, 29), -12), today)], tz)
    totals = summaries.moving_totals(report_over_grid(_usage(spark, root), days), _sites(spark, root), first, today)
    return totals.select("site_id", "end_date", "gallons", "last_year_gallons", cost_usd(F.col("gallons")).alias("cost_usd"),
                         *_compared(totals, "gallons", "last_year_gallons"))


def year_to_date_usage(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, tz: str = DEFAULT_TZ,
                       year: int | None = None) -> DataFrame:
    """Gallons of each site from 1 January through today against the same dates a year earlier.

    With ``year`` set to an earlier year, that whole year is compared with the year before it.
    """
    totals = _day_totals(spark, root, _ytd_ranges(_today(as_of, tz), year), tz, _sites(spark, root))
    return totals.select("site_id", F.col("ytd").alias("gallons"), F.col("last_ytd").alias("last_year_gallons"),
                         *_compared(totals, "ytd", "last_ytd"))


def yearly_usage_comparison(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, tz: str = DEFAULT_TZ, years: int = 4) -> DataFrame:
    """The yearly scorecard of each site for as_of's year, up to its date, and the whole years before it.

    One pass over the days of all years; each year is compared with the same dates a year earlier.
    """
    today = _today(as_of, tz)
    numbers = [F.year(today) - k for k in range(years)]
    ranges = {f"{name}_{k}": dates for k, year in enumerate(numbers) for name, dates in _ytd_ranges(today, year).items()}
    totals = _day_totals(spark, root, ranges, tz, _sites(spark, root))
    rows = totals.select("site_id", F.inline(F.array(*(
        F.struct(year.alias("year"), F.col(f"ytd_{k}").alias("gallons"), F.col(f"last_ytd_{k}").alias("last_year_gallons"))
        for k, year in enumerate(numbers)))))
    return rows.select("*", *_compared(rows, "gallons", "last_year_gallons"))


def dashboard_scorecards(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    """One row per site: last 24 hours, last 30 days with cost and year to date with verdicts, and the reading.

    The daily report is computed once for both date-range scorecards.
    """
    today = _today(as_of, tz)
    sites = _sites(spark, root)
    day_totals = _day_totals(spark, root, {**_thirty_day_ranges(today), **_ytd_ranges(today)}, tz, sites)
    _, _, v30 = comparison(F.col("gallons"), F.col("last_year_gallons"), decrease_is_positive=True)
    _, _, vytd = comparison(F.col("ytd"), F.col("last_ytd"), decrease_is_positive=True)
    last24 = last_24_hours_usage(spark, root, as_of, tz).withColumnRenamed("gallons", "last_24h_gallons")
    reading = current_meter_reading(spark, root, as_of, tz).select("site_id", "meter_reading")
    return (day_totals.join(last24, "site_id", "left").join(reading, "site_id", "left")
            .select("site_id", "last_24h_gallons", F.col("gallons").alias("last_30d_gallons"),
                    cost_usd(F.col("gallons")).alias("cost_usd"), v30.alias("last_30d_verdict"),
                    F.col("ytd").alias("ytd_gallons"), vytd.alias("ytd_verdict"), "meter_reading"))


def _year_view(spark: SparkSession, root: str, as_of: str, tz: str) -> DataFrame:
    return summaries.year_view(_report(spark, root, "monthly", as_of, tz), F.year(_today(as_of, tz)))


def monthly_year_on_year(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    """Twelve rows per site: each calendar month's gallons this year and last year (null when absent)."""
    return _year_view(spark, root, as_of, tz).select("site_id", "month", "this_year_gallons", "last_year_gallons")


def seasonal_monthly_average(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                             tz: str = DEFAULT_TZ) -> DataFrame:
    """Mean gallons per calendar month over the three years before as_of's year, of the months present."""
    view = _year_view(spark, root, as_of, tz)
    return view.where(F.col("n_years") > 0).select("site_id", "month", "avg_gallons", "n_years")


def _year_to_date_view(spark: SparkSession, root: str, as_of: str, tz: str) -> DataFrame:
    return summaries.last_year_to_date(_year_view(spark, root, as_of, tz), _report(spark, root, "daily", as_of, tz),
                                       _today(as_of, tz))


def last_year_to_date_by_month(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                               tz: str = DEFAULT_TZ) -> DataFrame:
    """Per site and month, last year's gallons up to today's point in the year (null for later months)."""
    return _year_to_date_view(spark, root, as_of, tz).select(
        "site_id", "month", F.col("last_year_to_date_gallons").alias("last_year_gallons"))


def past_year_chart_rows(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    """The past-year chart: this year, last year, last year to date and seasonal mean per site and month."""
    return _year_to_date_view(spark, root, as_of, tz).select(
        "site_id", "month", "this_year_gallons", "last_year_gallons", "last_year_to_date_gallons", "avg_gallons")


def fleet_daily_totals(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    """Fleet-wide liters per local day with the number of reporting sites and of exact days."""
    daily = _report(spark, root, "daily", as_of, tz)
    return daily.groupBy("label").agg(F.sum("usage_liters").alias("total_liters"),
                                      F.count(F.lit(1)).alias("n_sites"),
                                      F.count_if(F.col("usage_exact")).alias("n_exact"))


def approx_daily_usage_percentiles(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                                   tz: str = DEFAULT_TZ, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of site liters for each local day.

    ``percentile_approx`` keeps a bounded sketch per label and merges sketches
    across partitions, so a day's rank error stays within n / ``accuracy``.
    """
    daily = _report(spark, root, "daily", as_of, tz)
    q = F.percentile_approx("usage_liters", [0.5, 0.9, 0.99], accuracy)
    return (daily.groupBy("label").agg(F.count(F.lit(1)).alias("n_sites"), q.alias("__q"))
            .select("label", "n_sites", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"),
                    F.col("__q")[2].alias("p99")))


def billing_cycle_costs(spark: SparkSession, root: str) -> DataFrame:
    """Gallons and cost of every billing cycle; cycles without usage show 0 liters."""
    report = usage_report_billing_cycles(spark, root).select(F.col("label").alias("cycle_id"), "usage_liters",
                                                             "usage_exact")
    cycles = read_table(spark, root, "billing_cycles")
    # There is a report row for nearly every cycle.  Compressed, they look small enough to broadcast, but they would fill the driver.
    joined = cycles.join(report.hint("merge"), "cycle_id", "left")
    liters = F.coalesce(F.col("usage_liters"), F.lit(0.0))
    return joined.select("cycle_id", "site_id", "cycle_start", "cycle_end", liters.alias("usage_liters"),
                         gallons(liters).alias("gallons"), cost_usd(gallons(liters)).alias("cost_usd"),
                         "usage_exact")
