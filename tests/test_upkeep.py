"""Upkeep jobs against their statements, reports before and after them, and the layout of stored tables."""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from meterflow.operators.reports import usage_report
from meterflow.operators.upkeep import distinct_rows, merge_old_pulses
from meterflow.plans import reports, upkeep
from meterflow.schemas import USAGE
from meterflow.sources import warehouse
from meterflow.sources.tables import read_table
from tests.conftest import assert_same_rows, duck_rows, plan_sql, spark_rows

AS_OF, TZ = "2024-03-31 20:20:00", "US/Pacific"


@pytest.mark.parametrize("name", ["compacted_usage_log", "usage_table_repair"])
def test_upkeep_matches_sql(spark, sf001, odd, name):
    for root in (sf001, odd):
        assert_same_rows(spark_rows(getattr(upkeep, name)(spark, root)), duck_rows(root, plan_sql(name)))


def test_compaction_keeps_every_report(spark, odd):
    before, after = read_table(spark, odd, "usage_log"), upkeep.compacted_usage_log(spark, odd)
    assert after.count() < before.count()
    for kind in ("minutely", "hourly", "daily", "monthly"):
        columns = ["site_id", "label", "usage_liters"]
        assert_same_rows(spark_rows(usage_report(after, kind, AS_OF, TZ).select(columns)),
                         spark_rows(usage_report(before, kind, AS_OF, TZ).select(columns)))


def test_merged_rows_can_be_merged_again(spark):
    day = [datetime(2024, 1, 5, 8, minute) for minute in range(4)]
    rows = [("a", "s", day[0], day[0], 1.0, 1, 10), ("b", "s", day[1], day[1], 1.0, None, None), ("c", "t", day[2], day[2], 2.0, None, None),
            ("c", "t", day[2], day[2], 2.0, None, None), ("d", "s", day[0], day[3], 5.0, 5, 15)]
    before = F.to_timestamp(F.lit("2024-03-01 00:00:00"))
    once = merge_old_pulses(spark.createDataFrame(rows, USAGE), before, "UTC")
    found = {r.n_merged: (r.site_id, r.time_start, r.time_end, r.usage_liters, r.usage_meter_units, r.meter_reading)
             for r in once.where("site_id = 's'").collect()}
    assert found == {2: ("s", day[0], day[1], 2.0, 1, 10), None: ("s", day[0], day[3], 5.0, 5, 15)}
    late = spark.createDataFrame([("e", "t", day[3], day[3], 3.0, 1, 16)], USAGE).withColumn("n_merged", F.lit(None).cast("bigint"))
    twice = merge_old_pulses(once.unionByName(late), before, "UTC").where("site_id = 't'").collect()
    assert [(r.n_merged, r.usage_liters, r.usage_meter_units) for r in twice] == [(3, 7.0, 1)]


def test_repairing_twice_removes_nothing_more(spark, odd):
    once = distinct_rows(read_table(spark, odd, "usage_log"))
    assert once.where("copies > 1").count() > 0
    assert distinct_rows(once).where("copies > 1").count() == 0


def test_files_of_a_date_follow_its_size_and_reports_read_only_their_dates(spark, sf001, tmp_path):
    usage, path = read_table(spark, sf001, "usage_log"), str(tmp_path / "usage")
    warehouse.append(spark, usage.repartition(16), path, "time_end")
    assert set(Counter(f.parent for f in Path(path).rglob("*.parquet")).values()) == {1}
    found = reports.stored_usage_report(spark, path, "minutely")
    assert_same_rows(spark_rows(found), spark_rows(reports.usage_report_minutely(spark, sf001)))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan and ">= 2024-03-30)" in plan, plan
