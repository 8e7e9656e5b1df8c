"""Plan shape: reports, ingest and health jobs stay on the JVM, without nested-loop joins, and push filters down."""

from __future__ import annotations

import pytest

from meterflow.plans import health, ingest, reports, summaries

FORBIDDEN = ["BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "MapInPandas",
             "FlatMapGroupsInPandas", "PythonUDF"]

JOBS = {
    "usage_report_daily": reports.usage_report_daily,
    "usage_report_hourly": reports.usage_report_hourly,
    "usage_report_minutely": reports.usage_report_minutely,
    "usage_report_monthly": reports.usage_report_monthly,
    "usage_report_billing_cycles": reports.usage_report_billing_cycles,
    "usage_rows": ingest.usage_rows_of,
    "status_rows": ingest.status_rows_of,
    "device_health_report": health.device_health_report,
    "snapshot_deltas": health.snapshot_deltas,
    "dashboard_scorecards": summaries.dashboard_scorecards,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_or_nested_loops(spark, sf001, name):
    plan = _plan(JOBS[name](spark, sf001))
    assert not [f for f in FORBIDDEN if f in plan], plan


def test_report_range_reaches_the_scan(spark, sf001):
    plan = _plan(reports.usage_report_daily(spark, sf001))
    assert "PushedFilters: [IsNotNull(time_end), IsNotNull(time_start), GreaterThanOrEqual(time_end," in plan
    assert "ReadSchema: struct<site_id:string,time_start:timestamp,time_end:timestamp,usage_liters:double," in plan
