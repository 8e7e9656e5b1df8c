"""Trend jobs: daily battery levels per device and continuous-flow sessions per site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.config import DEFAULT_TZ
from meterflow.operators import trends
from meterflow.session import use_utc
from meterflow.sources.tables import read_table


def device_battery_daily(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Daily minimum and mean battery percent and volts per device, to spot batteries running down."""
    use_utc(spark)
    return trends.battery_daily(read_table(spark, root, "status_log"), tz)


def site_flow_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Runs of continuous flow per site (pulses at most 60 s apart), for spotting leaks and long irrigation runs."""
    use_utc(spark)
    return trends.flow_sessions(read_table(spark, root, "usage_log"))
