"""Capture, history import and exports: stored tables equal the lazy jobs, and re-runs add nothing."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import functions as F

from meterflow.plans import ingest, reports, warehouse
from meterflow.plans.health import device_health_report
from meterflow.schemas import HISTORY_IMPORT, METER_SITES, TELEMETRY
from meterflow.sources import history
from meterflow.sources.capture import capture_messages, decoded_stages, stored
from meterflow.sources.tables import read_table
from tests.conftest import assert_same_rows, spark_rows


def test_capture_matches_lazy_ingest_and_is_idempotent(spark, odd, tmp_path):
    store = str(tmp_path / "wh")
    messages, sites = read_table(spark, odd, "telemetry"), read_table(spark, odd, "meter_sites")
    capture_messages(spark, messages, sites, store)
    capture_messages(spark, messages, sites, store)
    assert_same_rows(spark_rows(stored(spark, store, "usage_data")), spark_rows(ingest.usage_rows_of(spark, odd)))
    assert_same_rows(spark_rows(stored(spark, store, "device_data")), spark_rows(ingest.status_rows_of(spark, odd)))
    assert_same_rows(spark_rows(stored(spark, store, "message_rejects")),
                     spark_rows(ingest.rejected_message_rows(spark, odd)))


def test_messages_of_one_file_are_decoded_by_several_tasks(spark, tmp_path):
    # Made-up bodies that decode to no payload, in a file with a single row group.
    body = F.concat(*[F.sha2(F.concat("id", F.lit(f":{i}")), 512) for i in range(5)])
    device = F.struct(*[F.lit("dev-a").alias(name) for name in TELEMETRY["attributes"].dataType.fieldNames()])
    rows = spark.range(0, 20_000, 1, 1).select(F.col("id").alias("message_id"), device.alias("attributes"), body.alias("data"),
                                               F.timestamp_seconds("id").alias("received_at"))
    rows.write.parquet(str(tmp_path / "messages"))
    messages = spark.read.schema(TELEMETRY).parquet(str(tmp_path / "messages"))
    decoded, _ = decoded_stages(messages, spark.createDataFrame([], METER_SITES))
    written = decoded.groupBy(F.input_file_name()).count().collect()
    assert len(messages.inputFiles()) == 1 and len(written) > 1
    assert sum(n for _, n in written) == 20_000


def test_every_message_is_payload_or_reject(spark, odd):
    ids = {r[0] for r in spark_rows(read_table(spark, odd, "telemetry").select("message_id"))}
    good = [r[0] for r in spark_rows(ingest.decoded_payloads(spark, odd).select("message_id"))]
    bad = [r[0] for r in spark_rows(ingest.rejected_message_rows(spark, odd).select("message_id"))]
    assert len(good) == len(set(good)) and len(bad) == len(set(bad))
    assert set(good) | set(bad) == ids and not set(good) & set(bad)


def test_history_checks(spark):
    # Made-up export rows covering each check, in the order the checks run.
    rows = [
        (" ", "2021-01-01 00:00:00", "2021-01-01 01:00:00", "1.5", "", ""),
        ("nowhere", "2021-01-01 00:00:00", "2021-01-01 01:00:00", "1.5", "", ""),
        ("SITE-A", "2021-01-01 00:00:00", "2021-01-01 01:00:00", "1.5", "", ""),
        ("site-a", "01/02/2021 10:00", "2021-01-01 01:00:00", "1.5", "", ""),
        ("site-a", "2021-01-01T00:00:00", "2021-01-01T01:00:00Z", "1.5", "", ""),
        ("site-a", "2021-01-01 00:00:00", None, "1.5", "", ""),
        ("site-a", "2021-01-01 00:00:00", "2021-01-01 01:00:00", "NaN", "", ""),
        ("site-a", "2021-01-01 00:00:00", "2021-01-01 01:00:00", "1,5", "", ""),
        ("site-a", "2021-01-01 00:00:00", "2021-01-01 01:00:00", "", "", ""),
        ("site-a", "2021-01-01 00:00:00", "2021-01-01 01:00:00", "1.5", "2.5", ""),
        ("site-a", "2021-01-01 00:00:00", "2021-01-01 01:00:00", "1.5", "", "x"),
        (" site-a ", "2021-01-01T00:00:00.000Z", "2021-01-01T01:00:00-08:00", "-2.5", " 3 ", ""),
        ("site-a", "2021-01-02 00:00:00", "2021-01-01 23:00:00", "4", "", "120"),
        ("site-a", "2021-01-02 00:00:00", "2021-01-01 23:00:00", "4", "", "120"),
    ]
    checked = history.checked_history(spark.createDataFrame(rows, HISTORY_IMPORT),
                                      spark.createDataFrame([("d1", "site-a", 1.0)], METER_SITES))
    reasons = [r[0] for r in spark_rows(checked.select("reason"))]
    assert reasons == ["no_site", "unknown_site", "unknown_site", "bad_time", "bad_time", "bad_time", "bad_liters",
                       "bad_liters", "bad_liters", "bad_number", "bad_number", None, None, None]
    usage = sorted(spark_rows(history.history_usage(checked)), key=str)
    assert usage == sorted([
        ("import:site-a:1609491600", "site-a", datetime(2021, 1, 1), datetime(2021, 1, 1, 9), -2.5, 3, None),
        ("import:site-a:1609542000", "site-a", datetime(2021, 1, 2), datetime(2021, 1, 1, 23), 4.0, None, 120),
    ], key=str)


def test_import_twice_adds_nothing(spark, odd, tmp_path):
    usage_table, rejects = str(tmp_path / "usage"), str(tmp_path / "rejects")
    h, s = read_table(spark, odd, "history_import"), read_table(spark, odd, "meter_sites")
    history.import_history(spark, h, s, usage_table, rejects)
    first = spark.read.parquet(usage_table).count()
    history.import_history(spark, h, s, usage_table, rejects)
    assert spark.read.parquet(usage_table).count() == first > 0


def test_documents_hold_the_report(spark, sf001):
    docs = {r[0]: json.loads(r[1]) for r in spark_rows(warehouse.report_documents(spark, sf001))}
    report = spark_rows(reports.usage_report_daily(spark, sf001).select("site_id", "label", "usage_liters",
                                                                       "meter_reading"))
    assert set(docs) == {r[0] for r in report}
    for site, doc in docs.items():
        assert doc["generated_at"] == "2024-03-31T20:20:00.000Z" and doc["timestamp"] == 1711916400000
        labels = [d["label"] for d in doc["data"]]
        assert labels == sorted(labels)
        assert all("meter_reading" in d for d in doc["data"])
    expected = {(s, lab): (lit, rd) for s, lab, lit, rd in report}
    got = {(s, d["label"]): (d["usage_liters"], d["meter_reading"]) for s, doc in docs.items() for d in doc["data"]}
    assert got == expected


def test_device_documents_order(spark, odd):
    docs = spark_rows(warehouse.device_report_documents(spark, odd))
    n_rows = device_health_report(spark, odd).count()
    assert sum(len(json.loads(d)["data"]) for _, d in docs) == n_rows
    for _, d in docs:
        keys = [(r["time_generated"], -1 if r["sequence"] is None else r["sequence"]) for r in json.loads(d)["data"]]
        assert keys == sorted(keys)


def test_quality_counts_add_up(spark, odd):
    q = spark_rows(warehouse.message_quality_daily(spark, odd))
    telemetry = read_table(spark, odd, "telemetry")
    assert sum(r[1] for r in q) == telemetry.count()
    assert sum(r[3] for r in q) == ingest.rejected_message_rows(spark, odd).count()
    payloads = ingest.decoded_payloads(spark, odd).count()
    assert sum(r[7] for r in q) == payloads - ingest.redelivery_free_payloads(spark, odd).count()


def test_active_devices_close_to_exact(spark, sf001):
    got = {r[0]: (r[1], r[2]) for r in spark_rows(warehouse.approx_active_devices_daily(spark, sf001))}
    exact = spark_rows(ingest.decoded_payloads(spark, sf001).groupBy(F.to_date("received_at"))
                       .agg(F.count_distinct("device_id"), F.count(F.lit(1))))
    assert len(got) == len(exact)
    for day, devices, messages in exact:
        assert got[day][1] == messages
        assert abs(got[day][0] - devices) <= max(1, 0.05 * devices)


def test_open_tables_creates_missing_ones(spark, tmp_path):
    rows = {r[0]: (r[1], r[2]) for r in spark_rows(warehouse.open_warehouse_tables(spark, str(tmp_path)))}
    assert rows == {"meter_sites": (0, "device_id,site_id,liters_per_meter_pulse"),
                    "usage_log": (0, "insertId,site_id,time_start,time_end,usage_liters,usage_meter_units,"
                                     "meter_reading"),
                    "status_log": (0, ",".join(read_table(spark, str(tmp_path), "status_log").columns))}


def test_history_matches_sql(spark, sf001, odd):
    from tests.conftest import duck_rows, plan_sql
    for root in (sf001, odd):
        assert_same_rows(spark_rows(warehouse.history_import_rejects(spark, root)),
                         duck_rows(root, plan_sql("history_import_rejects")))
        assert_same_rows(spark_rows(warehouse.import_usage_history(spark, root)),
                         duck_rows(root, plan_sql("import_usage_history")))


def test_quality_and_combined_match_sql(spark, sf001, odd):
    from tests.conftest import duck_rows, plan_sql
    for root in (sf001, odd):
        for name in ("message_quality_daily", "combined_monthly_report"):
            assert_same_rows(spark_rows(getattr(warehouse, name)(spark, root)), duck_rows(root, plan_sql(name)))
