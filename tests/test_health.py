"""Device-health jobs against DuckDB statements of the same rules, on regular and odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from meterflow.operators.health import message_gaps
from meterflow.plans import health, ingest
from tests.conftest import assert_same_rows, spark_rows

JOBS = {
    "device_health_report": health.device_health_report,
    "device_metric_series": health.device_metric_series,
    "current_meter_reading": health.current_meter_reading,
    "silent_devices": health.silent_devices,
    "device_delay_daily": health.device_delay_daily,
    "firmware_census": health.firmware_census,
    "firmware_rollout_daily": health.firmware_rollout_daily,
    "snapshot_deltas": health.snapshot_deltas,
    "resolved_meter_sites": ingest.resolved_meter_sites,
    "latest_device_metrics": health.latest_device_metrics,
    "device_rows_last_per_second": health.device_rows_last_per_second,
    "decoded_payloads": ingest.decoded_payloads,
    "message_rejects": ingest.rejected_message_rows,
    "unknown_device_messages": ingest.unknown_device_messages,
    "redelivery_free_payloads": ingest.redelivery_free_payloads,
    "ingest_usage_rows": ingest.usage_rows_of,
    "unreported_usage_gaps": ingest.unreported_usage_gaps,
    "ingest_status_rows": ingest.status_rows_of,
    "telemetry_device_health_report": health.telemetry_device_health_report,
}


def test_latest_metrics_and_last_per_second(spark, odd):
    report = spark_rows(health.device_health_report(spark, odd))
    cols = ["site_id", "label", "time_generated", "sequence", "meter_reading", "battery_v", "battery_pct",
            "wifi_strength_pct", "wifi_quality_pct", "wifi_signal_dbm", "wifi_snr_db", "publish_sec", "delivery_sec",
            "network_retry_count", "firmware_version"]
    rows = [dict(zip(cols, r)) for r in report]

    def order(r):
        seq = r["sequence"]
        return (r["time_generated"], seq is not None, seq if seq is not None else 0, r["publish_sec"], r["delivery_sec"])

    expected = {}
    for m in ["battery_pct", "battery_v", "wifi_strength_pct", "wifi_quality_pct", "publish_sec", "delivery_sec"]:
        for r in rows:
            if r[m] is None:
                continue
            key = (r["site_id"], m)
            if key not in expected or order(r) > order(expected[key][0]):
                expected[key] = (r, float(r[m]))
    want = [(k[0], k[1], v[0]["time_generated"], v[1]) for k, v in expected.items()]
    assert_same_rows(spark_rows(health.latest_device_metrics(spark, odd)), want)

    last = {}
    for r in rows:
        key = (r["site_id"], r["label"])
        o = (r["sequence"] is not None, r["sequence"] or 0, r["publish_sec"], r["delivery_sec"])
        if key not in last or o > last[key][0]:
            last[key] = (o, tuple(r[c] for c in cols))
    assert_same_rows(spark_rows(health.device_rows_last_per_second(spark, odd)), [v[1] for v in last.values()])


def test_message_gaps_by_hand(spark):
    """Made-up snapshots: a lost pair, lost heartbeats, a correction, a new counter, a battery change, and no gap."""
    rows = [  # seq, counter before and now; a minute apart, each covering 20 seconds
        (0, 5, 7), (3, 10, 11), (5, 11, 12), (7, 9, 10), (9, 0, 2), (10, 2, 3), (0, 3, 4), (2, 6, 6)]
    snapshots = spark.createDataFrame([("d", "s", 1.5, 60 * k, seq, 20, lst, cur) for k, (seq, lst, cur) in enumerate(rows)],
                                      "device_id string, site_id string, liters_per_meter_pulse double, t long, seq long, per long, lst long, cur long")
    found = message_gaps(snapshots).select("seq", F.unix_seconds("gap_start"), F.unix_seconds("gap_end"), "lost_messages", "lost_pulses", "lost_liters")
    assert sorted(spark_rows(found), key=lambda r: r[1]) == [
        (3, 0, 40, 2, 3, 4.5), (5, 60, 100, 1, 0, 0.0), (7, 120, 160, 1, -3, -4.5), (9, 180, 220, 1, None, None), (2, 360, 400, 1, 2, 3.0)]
