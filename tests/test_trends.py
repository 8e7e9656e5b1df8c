"""Trend jobs against DuckDB and a brute-force walk of each site's pulses."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta

from meterflow.plans import trends
from tests.conftest import assert_same_rows, duck_rows, plan_sql, spark_rows


def test_battery_daily_matches_sql(spark, sf001, odd):
    for root in (sf001, odd):
        assert_same_rows(spark_rows(trends.device_battery_daily(spark, root)),
                         duck_rows(root, plan_sql("device_battery_daily")))


def test_flow_sessions_brute_force(spark, sf001, odd):
    for root in (sf001, odd):
        rows = duck_rows(root, "SELECT DISTINCT insertId, site_id, time_end, usage_liters FROM usage_log "
                               "WHERE usage_meter_units = 1 AND time_start = time_end")
        by_site = defaultdict(list)
        for insert_id, site, t, liters in rows:
            by_site[site].append((t.replace(tzinfo=None), insert_id, liters))
        expected = []
        for site, pulses in by_site.items():
            pulses.sort()
            start = end = None
            n, total = 0, 0.0
            for t, _, liters in pulses:
                if start is not None and t - end > timedelta(seconds=60):
                    expected.append((site, start, end, n, total))
                    start = None
                if start is None:
                    start, n, total = t, 0, 0.0
                end, n, total = t, n + 1, total + liters
            expected.append((site, start, end, n, total))
        assert_same_rows(spark_rows(trends.site_flow_sessions(spark, root)), expected)


def test_flow_sessions_match_sql(spark, sf001, odd):
    for root in (sf001, odd):
        assert_same_rows(spark_rows(trends.site_flow_sessions(spark, root)), duck_rows(root, plan_sql("site_flow_sessions")))
