"""Device registry: resolve duplicate listings and attach sites to payloads.

The registry grows with the number of devices, not with traffic.  Joins
against it are plain equi-joins; Spark broadcasts the registry only while its
estimated size is under ``spark.sql.autoBroadcastJoinThreshold`` and uses a
sort-merge join beyond that, so no hint forces a broadcast of unchecked size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resolve_sites(sites: DataFrame) -> DataFrame:
    """One row per device id: its greatest (site_id, liters_per_meter_pulse) and ``n_mappings``.

    Device ids are compared exactly.  A partial aggregation, so a device listed
    many times is reduced before the shuffle.
    """
    best = F.max(F.struct("site_id", "liters_per_meter_pulse"))
    return (sites.groupBy("device_id")
            .agg(best.alias("__best"), F.count(F.lit(1)).alias("n_mappings"))
            .select("device_id", F.col("__best.site_id").alias("site_id"),
                    F.col("__best.liters_per_meter_pulse").alias("liters_per_meter_pulse"), "n_mappings"))


def attach_site(payloads: DataFrame, resolved: DataFrame) -> DataFrame:
    """Payloads of registered devices with their ``site_id`` and ``liters_per_meter_pulse``."""
    return payloads.join(resolved.select("device_id", "site_id", "liters_per_meter_pulse"), "device_id", "inner")


def unknown_devices(payloads: DataFrame, sites: DataFrame) -> DataFrame:
    """Payloads whose device id matches no registry row exactly; they reach no stored table."""
    return payloads.join(sites.select("device_id"), "device_id", "left_anti")
