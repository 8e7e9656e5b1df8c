"""Upkeep of usage tables: merge old single pulses, and drop rows that were stored twice.

Both rewrite a table of usage rows into a smaller one.  Each is one aggregation
with map-side combining, so a busy site or a row stored very often costs one row
per task, and neither collects the rows of a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.config import LITERS_DECIMALS
from meterflow.functions.localtime import local_date
from meterflow.schemas import USAGE


def merge_old_pulses(usage: DataFrame, before: Column, tz: str) -> DataFrame:
    """Usage rows with the single pulses (equal times) before an instant merged into one row per site and local day.

    A merged row spans its pulses, sums their liters and units, keeps their last
    known reading and counts them in ``n_merged``, which is null on other rows.
    It lies within its local day, so daily and longer reports keep their liters.
    Its id is a hash of what was merged.  Merging a merged table again adds up ``n_merged``.
    """
    if "n_merged" not in usage.columns:
        usage = usage.withColumn("n_merged", F.lit(None).cast("bigint"))
    old = (F.col("time_start") == F.col("time_end")) & (F.col("time_end") < before)
    day = local_date(F.col("time_end"), tz).alias("day")
    latest = F.max(F.when(F.col("meter_reading").isNotNull(), F.struct("time_end", "meter_reading")))
    merged = usage.where(old).groupBy("site_id", day).agg(
        F.min("insertId").alias("first_id"), F.max("insertId").alias("last_id"),
        F.min("time_start").alias("time_start"), F.max("time_end").alias("time_end"),
        F.sum("usage_liters").alias("usage_liters"), F.sum("usage_meter_units").alias("usage_meter_units"),
        latest.getField("meter_reading").alias("meter_reading"),
        F.sum(F.coalesce("n_merged", F.lit(1).cast("bigint"))).alias("n_merged"))
    source = F.concat_ws("|", "site_id", F.col("day").cast("string"), "first_id", "last_id", F.col("n_merged").cast("string"))
    merged = merged.withColumn("insertId", F.concat(F.lit("merged:"), F.sha2(source, 256)))
    return usage.where(~old).unionByName(merged.select(*usage.columns))


def distinct_rows(usage: DataFrame) -> DataFrame:
    """One of each group of equal usage rows, with its number of ``copies``; nulls equal nulls."""
    return usage.groupBy(*USAGE.fieldNames()).agg(F.count(F.lit(1)).alias("copies"))


def repair_summary(repaired: DataFrame) -> DataFrame:
    """Per site of ``distinct_rows``: stored rows, dropped copies and their liters, and ids that different rows still share."""
    extra = F.col("copies") - 1
    by_id = repaired.groupBy("site_id", "insertId").agg(
        F.count(F.lit(1)).alias("kept"), F.sum("copies").alias("copies"), F.sum(extra).alias("extra"),
        F.sum(F.when(extra > 0, extra * F.col("usage_liters"))).alias("liters"))
    return by_id.groupBy("site_id").agg(
        F.sum("copies").alias("n_rows"), F.sum("extra").alias("n_removed"),
        F.coalesce(F.round(F.sum("liters"), LITERS_DECIMALS), F.lit(0.0)).alias("liters_removed"),
        F.count_if(F.col("kept") > 1).alias("n_conflicts"))
