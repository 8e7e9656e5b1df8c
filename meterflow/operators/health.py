"""Device-health views over stored status rows.

All are aggregations or projections keyed by site or device.  "Newest row"
choices use ``max`` over a struct of the ordering columns: struct comparison
orders a null field first, which is how a missing ``sequence`` must sort, and
it runs as a partial aggregation, so a site with a large share of rows is
reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.localtime import local_date, local_label
from meterflow.operators.dedup import keep_first_copy
from meterflow.operators.reports import device_rows_in_range
from meterflow.operators.scan import day_bucket, ordered_scan

DEVICE_REPORT_COLUMNS = ["site_id", "label", "time_generated", "sequence", "meter_reading", "battery_v",
                         "battery_pct", "wifi_strength_pct", "wifi_quality_pct", "wifi_signal_dbm", "wifi_snr_db",
                         "publish_sec", "delivery_sec", "network_retry_count", "firmware_version"]
# Health metrics charted per site, in display order.
METRICS = ["battery_pct", "battery_v", "wifi_strength_pct", "wifi_quality_pct", "publish_sec", "delivery_sec"]


def publish_sec() -> Column:
    """Seconds from snapshot to send; negative when the clocks disagree."""
    return F.unix_seconds(F.col("time_sent")) - F.unix_seconds(F.col("time_generated"))


def delivery_sec() -> Column:
    """Seconds from send to receipt; negative when the clocks disagree."""
    return F.unix_seconds(F.col("time_received")) - F.unix_seconds(F.col("time_sent"))


def device_report(status: DataFrame, as_of: str | Column, tz: str) -> DataFrame:
    """Health rows of each site generated in the 25 hours before as_of's hour ends, resends included."""
    rows = device_rows_in_range(status, as_of, tz)
    return rows.select(
        "site_id", local_label(F.col("time_generated"), tz).alias("label"), "time_generated", "sequence",
        "meter_reading", "battery_v", "battery_pct", "wifi_strength_pct", "wifi_quality_pct", "wifi_signal_dbm",
        "wifi_snr_db", publish_sec().alias("publish_sec"), delivery_sec().alias("delivery_sec"),
        "network_retry_count", "firmware_version")


def metric_series(report: DataFrame) -> DataFrame:
    """Long-format (site_id, metric, time, value) series: one row per non-null metric value."""
    values = report.select("site_id", F.col("time_generated").alias("time"),
                           *[F.col(m).cast("double").alias(m) for m in METRICS])
    long = values.unpivot(["site_id", "time"], METRICS, "metric", "value")
    return long.where(F.col("value").isNotNull()).select("site_id", "metric", "time", "value")


def _newest(order: list[str], payload: list[str]) -> Column:
    return F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload]))


def latest_metrics(rows: DataFrame, order: list[str]) -> DataFrame:
    """Per site and metric, the value of the newest row (by ``order``) where that metric is non-null.

    ``rows`` carries ``time_generated`` and the metric columns; metrics are
    chosen independently, so they may come from different rows.
    """
    values = rows.select("site_id", F.struct(*[F.col(c) for c in order]).alias("__o"),
                        F.col("time_generated").alias("__t"), *[F.col(m).cast("double").alias(m) for m in METRICS])
    long = values.unpivot(["site_id", "__o", "__t"], METRICS, "metric", "value").where(F.col("value").isNotNull())
    best = long.groupBy("site_id", "metric").agg(F.max(F.struct("__o", "__t", "value")).alias("__best"))
    return best.select("site_id", "metric", F.col("__best.__t").alias("time"), F.col("__best.value").alias("value"))


def current_reading(report: DataFrame) -> DataFrame:
    """Each site's newest report row by (time_generated, sequence, publish_sec, delivery_sec): its reading, even if null."""
    best = report.groupBy("site_id").agg(
        _newest(["time_generated", "sequence", "publish_sec", "delivery_sec"], ["meter_reading"]).alias("__b"))
    return best.select("site_id", F.col("__b.meter_reading").alias("meter_reading"),
                       F.col("__b.time_generated").alias("time_generated"))


def last_per_label(report: DataFrame) -> DataFrame:
    """One report row per (site_id, label): the greatest (sequence, publish_sec, delivery_sec) in that second."""
    order = ["sequence", "publish_sec", "delivery_sec"]
    rest = [c for c in DEVICE_REPORT_COLUMNS if c not in ("site_id", "label", *order)]
    best = report.groupBy("site_id", "label").agg(_newest(order, rest).alias("__b"))
    return best.select("site_id", "label", *[F.col(f"__b.{c}").alias(c) for c in order + rest]) \
        .select(*DEVICE_REPORT_COLUMNS)


def silent_devices(status: DataFrame, as_of: Column, heartbeat_s: int) -> DataFrame:
    """Devices whose newest status row (at or before as_of) is more than one heartbeat old."""
    rows = status.where(F.col("time_generated") <= as_of)
    newest = rows.groupBy("device_id").agg(F.max(F.struct("time_generated", "site_id")).alias("__b"))
    out = newest.select("device_id", F.col("__b.site_id").alias("site_id"),
                        F.col("__b.time_generated").alias("last_generated"),
                        (F.unix_seconds(as_of) - F.unix_seconds(F.col("__b.time_generated"))).alias("silent_sec"))
    return out.where(F.col("silent_sec") > heartbeat_s)


def delay_daily(status: DataFrame, tz: str) -> DataFrame:
    """Publish and delivery delay statistics per device and local date of generation."""
    pub, dlv = publish_sec(), delivery_sec()
    return (status.groupBy("device_id", local_date(F.col("time_generated"), tz).alias("local_date"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.avg(pub).alias("avg_publish_sec"), F.max(pub).alias("max_publish_sec"),
                 F.avg(dlv).alias("avg_delivery_sec"), F.max(dlv).alias("max_delivery_sec"),
                 F.count(F.when(F.col("network_retry_count") > 0, F.lit(1))).alias("retried_rows")))


def firmware_census(status: DataFrame) -> DataFrame:
    """Devices per firmware version of each device's newest status row."""
    newest = status.groupBy("device_id").agg(
        _newest(["time_generated", "sequence", "time_sent", "time_received"], ["firmware_version"]).alias("__b"))
    return (newest.groupBy(F.col("__b.firmware_version").alias("firmware_version"))
            .agg(F.count(F.lit(1)).alias("n_devices")))


def firmware_rollout(status: DataFrame, tz: str) -> DataFrame:
    """Devices per firmware version and local day; a device counts once a day, under the version of its newest row."""
    rows = status.withColumn("firmware_version", F.coalesce("firmware_version", F.lit("unknown")))
    newest = rows.groupBy("device_id", local_date(F.col("time_generated"), tz).alias("local_date")).agg(
        _newest(["time_generated", "sequence", "time_sent", "time_received"], ["firmware_version"]).alias("__b"))
    return newest.groupBy("local_date", F.col("__b.firmware_version").alias("firmware_version")).agg(F.count(F.lit(1)).alias("n_devices"))


def snapshot_deltas(status: DataFrame, bucket_seconds: int = 86400) -> DataFrame:
    """Sequence, period, previous reading and use from consecutive stored readings of each device.

    Copies sharing an ``insertId`` collapse to the earliest received; each
    device's snapshots are then ordered by (time_generated, sequence) with a
    two-level scan, so one busy device does not land in a single task.
    """
    snaps = keep_first_copy(status.select("insertId", "device_id", "time_generated", "sequence", "meter_reading",
                                          "time_received", "time_sent"),
                            ["insertId"], ["time_received", "time_sent"])
    scanned = ordered_scan(
        snaps, ["device_id"], ["time_generated", "sequence", "insertId"], day_bucket(F.col("time_generated"),
                                                                                 bucket_seconds),
        [("__n", "sum_upto", F.lit(1).cast("bigint")),
         ("__prev", "last_before", F.struct(F.col("time_generated").alias("t"), F.col("meter_reading").alias("r")))])
    return scanned.select(
        "device_id", "insertId", F.col("time_generated").alias("t"), (F.col("__n") - 1).alias("seq"),
        (F.unix_seconds(F.col("time_generated")) - F.unix_seconds(F.col("__prev.t"))).alias("per"),
        F.col("meter_reading").alias("cur"), F.col("__prev.r").alias("lst"),
        (F.col("meter_reading") - F.col("__prev.r")).alias("use"))


def message_gaps(snapshots: DataFrame) -> DataFrame:
    """Runs of messages that never came, and what the counter gained meanwhile.

    ``snapshots`` are payloads with ``site_id`` and ``liters_per_meter_pulse``, one per
    snapshot.  A device numbers its messages; where ``seq`` skips numbers between two
    neighbours, one row tells how many are lost, from when to when, and the pulses and liters
    that only they reported.  That is 0 for lost heartbeats, negative after a downward correction
    and null if the counter was started anew.  A ``seq`` that falls is a battery change, not a loss.
    """
    previous = F.struct("t", "seq", "cur")
    rows = ordered_scan(snapshots, ["device_id"], ["t", "seq"], day_bucket(F.timestamp_seconds("t")), [("previous", "last_before", previous)])
    lost = F.when(F.col("lst") != 0, F.col("lst") - F.col("previous.cur"))
    return rows.where(F.col("seq") > F.col("previous.seq") + 1).select(
        "device_id", "site_id", F.timestamp_seconds("t").alias("time_generated"), "seq",
        F.timestamp_seconds("previous.t").alias("gap_start"), F.timestamp_seconds(F.col("t") - F.col("per")).alias("gap_end"),
        (F.col("seq") - F.col("previous.seq") - 1).alias("lost_messages"), lost.alias("lost_pulses"),
        (lost * F.col("liters_per_meter_pulse")).alias("lost_liters"))
