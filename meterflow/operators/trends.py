"""Trends over stored rows: daily battery levels per device and continuous-flow sessions per site."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.localtime import local_date
from meterflow.operators.scan import day_bucket, ordered_scan


def battery_daily(status: DataFrame, tz: str) -> DataFrame:
    """Per device and local date of generation: status rows, and min and mean battery percent and volts.

    Nulls are skipped; a day whose rows carry no battery value has null
    statistics.  One partial + final aggregation keyed by (device, date).
    """
    return (status.groupBy("device_id", local_date(F.col("time_generated"), tz).alias("local_date"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.min("battery_pct").alias("min_battery_pct"), F.avg("battery_pct").alias("avg_battery_pct"),
                 F.min("battery_v").alias("min_battery_v"), F.avg("battery_v").alias("avg_battery_v")))


def flow_sessions(usage: DataFrame, gap_s: int = 60) -> DataFrame:
    """Runs of continuous flow per site from its pulse rows: pulses no more than ``gap_s`` seconds apart.

    Pulse rows are the distinct single-unit point rows (time_start =
    time_end).  Each site's pulses are ordered by (time, insertId) with two
    ordered scans (previous pulse, then the start of the current run), so a
    site with a large share of rows is spread over day buckets.
    """
    pulses = (usage.where((F.col("usage_meter_units") == 1) & (F.col("time_start") == F.col("time_end")))
              .select("insertId", "site_id", F.col("time_end").alias("t"), "usage_liters").distinct())
    bucket = day_bucket(F.col("t"))
    prev = ordered_scan(pulses, ["site_id"], ["t", "insertId", "usage_liters"], bucket,
                        [("__prev", "last_before", F.col("t"))])
    gap = F.unix_micros(F.col("t")) - F.unix_micros(F.col("__prev"))
    starts = prev.withColumn("__start", F.when(F.col("__prev").isNull() | (gap > gap_s * 1_000_000), F.col("t")))
    runs = ordered_scan(starts.drop("__prev"), ["site_id"], ["t", "insertId", "usage_liters"], bucket,
                        [("session_start", "last_upto", F.col("__start"))])
    return (runs.groupBy("site_id", "session_start")
            .agg(F.max("t").alias("session_end"), F.count(F.lit(1)).alias("n_pulses"),
                 F.sum("usage_liters").alias("liters")))
