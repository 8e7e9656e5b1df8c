"""Usage report jobs over the stored usage table or freshly ingested messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.config import DEFAULT_AS_OF, DEFAULT_TZ
from meterflow.operators.periods import grid_for
from meterflow.operators.reports import report_over_grid, report_over_periods, usage_report
from meterflow.plans.ingest import usage_rows_of
from meterflow.session import use_utc, work_folder
from meterflow.schemas import USAGE
from meterflow.sources.tables import read_table
from meterflow.sources.warehouse import read_stored


def _usage(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "usage_log")


def usage_report_daily(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    """Liters per site and local day for last year and this year, with the reading at each day's end."""
    return usage_report(_usage(spark, root), "daily", as_of, tz)


def usage_report_hourly(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                        tz: str = DEFAULT_TZ) -> DataFrame:
    """Liters per site and hour over the last eight local days."""
    return usage_report(_usage(spark, root), "hourly", as_of, tz)


def usage_report_minutely(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                          tz: str = DEFAULT_TZ) -> DataFrame:
    """Liters per site and minute over the 25 hours ending with as_of's hour."""
    return usage_report(_usage(spark, root), "minutely", as_of, tz)


def usage_report_monthly(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                         tz: str = DEFAULT_TZ) -> DataFrame:
    """Liters per site and local month over four years."""
    return usage_report(_usage(spark, root), "monthly", as_of, tz)


def stored_usage_report(spark: SparkSession, path: str, kind: str = "daily", as_of: str = DEFAULT_AS_OF,
                        tz: str = DEFAULT_TZ) -> DataFrame:
    """A report over a warehouse usage table at ``path``; only dates that the report covers are read."""
    use_utc(spark)
    grid = grid_for(kind, as_of, tz)
    return report_over_grid(read_stored(spark, path, USAGE, "time_end", since=grid.range_start), grid)


def telemetry_daily_report(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                           tz: str = DEFAULT_TZ) -> DataFrame:
    """Raw messages to the daily report: ingest them into usage rows, prorate into local days, write the report.

    The usage rows are those the capture job stores (``plans.ingest.capture``),
    computed in the same plan instead of being written first.
    """
    report = usage_report(usage_rows_of(spark, root), "daily", as_of, tz)
    folder = work_folder(spark, "daily-report")
    report.write.mode("errorifexists").parquet(folder)
    return spark.read.schema(report.schema).parquet(folder)


def telemetry_minutely_report(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                              tz: str = DEFAULT_TZ) -> DataFrame:
    """Raw messages straight to the minutely report of the last 25 hours."""
    return usage_report(usage_rows_of(spark, root), "minutely", as_of, tz)


def usage_report_billing_cycles(spark: SparkSession, root: str) -> DataFrame:
    """The usage report over every site's own billing cycles, labeled by cycle id, over the whole table."""
    cycles = read_table(spark, root, "billing_cycles").select(
        "site_id", F.col("cycle_id").alias("label"), F.col("cycle_start").alias("period_start"),
        F.col("cycle_end").alias("period_end"))
    return report_over_periods(_usage(spark, root), cycles)
