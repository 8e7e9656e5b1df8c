"""Export reports as one JSON document per site, the form the dashboard fetches.

A document is {"data": [...rows...], "generated_at": ISO time, "timestamp":
epoch milliseconds}.  Rows are gathered per site with ``collect_list`` and
ordered with ``sort_array``; a site's document holds one report, whose size is
fixed by the report's range (at most 731 days, or one device's messages over
25 hours), not by the size of the tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.localtime import as_instant, iso_millis


def _envelope(data: Column, generated: Column) -> Column:
    # Nulls are written as JSON null rather than left out.
    return F.to_json(F.struct(data.alias("data"), iso_millis(generated).alias("generated_at"),
                              F.unix_millis(generated).alias("timestamp")), {"ignoreNullFields": "false"})


def usage_documents(report: DataFrame, as_of: str | Column) -> DataFrame:
    """(site_id, document) of a usage report, rows ordered by period_start."""
    row = F.struct(F.col("period_start").alias("__o"), F.col("label"),
                   iso_millis(F.col("period_start")).alias("period_start"),
                   iso_millis(F.col("period_end")).alias("period_end"), F.col("usage_liters"), F.col("usage_exact"),
                   F.col("meter_reading"), F.col("meter_reading_exact"))
    per_site = report.groupBy("site_id").agg(F.sort_array(F.collect_list(row)).alias("__rows"))
    data = F.transform(F.col("__rows"), lambda r: r.dropFields("__o"))
    return per_site.select("site_id", _envelope(data, as_instant(as_of)).alias("document"))


def device_documents(report: DataFrame, as_of: str | Column) -> DataFrame:
    """(site_id, document) of a device health report, rows ordered by (time_generated, sequence, delays)."""
    order = ["time_generated", "sequence", "publish_sec", "delivery_sec"]
    rest = [c for c in report.columns if c not in ("site_id", *order)]
    row = F.struct(F.struct(*[F.col(c) for c in order]).alias("__o"),
                   iso_millis(F.col("time_generated")).alias("time_generated"),
                   *[F.col(c) for c in order[1:]], *[F.col(c) for c in rest])
    per_site = report.groupBy("site_id").agg(F.sort_array(F.collect_list(row)).alias("__rows"))
    data = F.transform(F.col("__rows"), lambda r: r.dropFields("__o"))
    return per_site.select("site_id", _envelope(data, as_instant(as_of)).alias("document"))


def write_documents(documents: DataFrame, folder: str) -> None:
    """Write (site_id, document) rows as JSON lines to the new folder ``folder``, one line per site."""
    documents.write.mode("errorifexists").json(folder)
