"""Turn stored snapshots into usage interval rows and device status rows.

Both transforms are narrow: each snapshot row maps to its output rows with
built-in expressions only, so they fuse into the scan's whole-stage code.

Usage rows of a snapshot (f = liters per pulse, n = size(pts), t0 = t - per):

* the guarded use g is ``use`` when ``lst > 0`` and 0 after a counter reset;
  a use sent as ``cur - lst + 2^32`` (an unsigned wrap) is read as ``cur - lst``;
* one signed residual interval [t0, t0 + pts[0]] (or [t0, t] without pulses)
  carries the ``g - n`` units whose timestamps were lost or corrected, if any;
* one point row per pulse at t0 + pts[0] + ... + pts[i], one unit each.

A snapshot's units therefore always sum to g.  Times are epoch seconds;
backward intervals (a drained backlog) are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.config import COUNTER_WRAP

USAGE_COLUMNS = ["insertId", "site_id", "time_start", "time_end", "usage_liters", "usage_meter_units",
                 "meter_reading"]
STATUS_COLUMNS = ["insertId", "site_id", "device_id", "time_generated", "time_sent", "time_received",
                  "sequence", "meter_reading", "battery_pct", "battery_v", "wifi_strength_pct", "wifi_quality_pct",
                  "wifi_signal_dbm", "wifi_snr_db", "network_retry_count", "firmware_version"]


def snapshot_id(device: Column, t: Column, seq: Column) -> Column:
    """Deterministic row id 'device:t:seq' (``concat`` keeps a null part visible as a null id)."""
    return F.concat(device, F.lit(":"), t.cast("string"), F.lit(":"), seq.cast("string"))


def guarded_use(use: Column, cur: Column, lst: Column) -> Column:
    """Units a snapshot adds: ``use`` read back from an unsigned wrap, and 0 after a counter reset."""
    fixed = F.when(use == cur - lst + F.lit(COUNTER_WRAP), cur - lst).otherwise(use)
    return F.when(lst > 0, fixed).otherwise(F.lit(0).cast("bigint"))


def usage_row_structs(device: Column, t: Column, seq: Column, per: Column, cur: Column, lst: Column,
                      use: Column, pts: Column) -> Column:
    """Array of (insertId, start, end, units, reading) structs for one snapshot, residual first."""
    pts = F.coalesce(pts, F.array().cast("array<bigint>"))
    n = F.size(pts).cast("bigint")
    t0 = t - per
    missing = guarded_use(use, cur, lst) - n
    base_id = snapshot_id(device, t, seq)
    # Pulse times are prefix sums of the deltas (at most a few dozen per message).
    offsets = F.transform(pts, lambda _x, i: F.aggregate(F.slice(pts, 1, i + 1), F.lit(0).cast("bigint"),
                                                          lambda acc, d: acc + d))
    pulses = F.transform(offsets, lambda off, i: F.struct(
        F.concat(base_id, F.lit(":"), i.cast("string")).alias("insertId"),
        (t0 + off).alias("start_s"), (t0 + off).alias("end_s"),
        F.lit(1).cast("bigint").alias("units"),
        (cur - n + i + 1).alias("reading")))
    residual = F.struct(
        base_id.alias("insertId"), t0.alias("start_s"),
        F.when(n > 0, t0 + F.get(pts, 0)).otherwise(t).alias("end_s"),
        missing.alias("units"), (cur - n).alias("reading"))
    return F.concat(F.when(missing != 0, F.array(residual)).otherwise(F.array().cast(
        "array<struct<insertId:string,start_s:bigint,end_s:bigint,units:bigint,reading:bigint>>")), pulses)


def usage_rows(snapshots: DataFrame) -> DataFrame:
    """Usage table rows of snapshots that carry ``site_id`` and ``liters_per_meter_pulse``.

    Residual and pulse rows come out of one ``inline`` over one scan, so the
    union of the two row kinds costs no second pass.
    """
    rows = usage_row_structs(F.col("device_id"), F.col("t"), F.col("seq"), F.col("per"), F.col("cur"),
                             F.col("lst"), F.col("use"), F.col("pts"))
    return (snapshots
            .select("site_id", "liters_per_meter_pulse", F.inline(rows))
            .select("insertId", "site_id",
                    F.timestamp_seconds("start_s").alias("time_start"),
                    F.timestamp_seconds("end_s").alias("time_end"),
                    (F.col("units") * F.col("liters_per_meter_pulse")).alias("usage_liters"),
                    F.col("units").alias("usage_meter_units"),
                    F.col("reading").alias("meter_reading")))


def status_rows(snapshots: DataFrame) -> DataFrame:
    """One device status row per snapshot, health fields renamed, defaults applied.

    Receipt time is floored to the second; signal and noise are rounded half
    away from zero to whole numbers.  Clocks need not be ordered.
    """
    return snapshots.select(
        snapshot_id(F.col("device_id"), F.col("t"), F.col("seq")).alias("insertId"),
        "site_id", "device_id",
        F.timestamp_seconds("t").alias("time_generated"),
        F.timestamp_seconds("at").alias("time_sent"),
        F.date_trunc("second", "received_at").alias("time_received"),
        F.col("seq").alias("sequence"),
        F.col("cur").alias("meter_reading"),
        F.col("btp").alias("battery_pct"),
        F.col("btv").alias("battery_v"),
        F.col("sgp").alias("wifi_strength_pct"),
        F.col("sqp").alias("wifi_quality_pct"),
        F.round("sig").cast("bigint").alias("wifi_signal_dbm"),
        F.round("snr").cast("bigint").alias("wifi_snr_db"),
        F.coalesce(F.col("try"), F.lit(0).cast("bigint")).alias("network_retry_count"),
        F.coalesce(F.col("v"), F.lit("unknown")).alias("firmware_version"),
    )
