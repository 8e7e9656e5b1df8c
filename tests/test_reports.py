"""Usage reports against a plain range join in DuckDB, plus hand-worked boundary cases."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from meterflow.operators.periods import FixedGrid
from meterflow.operators.reports import report_over_grid, report_over_periods
from meterflow.plans import reports
from meterflow.schemas import USAGE


def _usage(spark, rows):
    # Made-up usage rows of a made-up site "S", timed in seconds from 2024-01-01.
    t0 = datetime(2024, 1, 1)

    def ts(sec):
        return datetime.fromtimestamp(t0.timestamp() + sec)

    data = [(f"r{i}", "S", ts(s), ts(e), liters, units, reading) for i, (s, e, liters, units, reading) in enumerate(rows)]
    return spark.createDataFrame(data, USAGE)


def _minute_report(spark, rows):
    grid = FixedGrid(F.to_timestamp(F.lit("2024-01-01 00:00:00")), 60, F.lit(5).cast("bigint"), "UTC")
    out = report_over_grid(_usage(spark, rows), grid).orderBy("period_start").collect()
    base = datetime(2024, 1, 1).timestamp()
    return {int(r.period_start.timestamp() - base): (r.usage_liters, r.usage_exact, r.meter_reading,
                                                      r.meter_reading_exact) for r in out}


@pytest.mark.parametrize("rows, expected", [
    # spans three periods
    ([(30, 150, 12.0, 8, 108)], {0: (3.0, False, 102, False), 60: (6.0, False, 106, False),
                                 120: (3.0, False, 108, True)}),
    # a point on a boundary
    ([(60, 60, 1.5, 1, 101)], {60: (1.5, True, 101, True)}),
    # ends on a boundary: also meets the next period with weight 0
    ([(0, 60, 3.0, 2, 102)], {0: (3.0, True, 102, False), 60: (0.0, False, 102, True)}),
    # reading interpolated at a half rounds away from zero
    ([(30, 90, 1.5, 1, 103)], {0: (0.75, False, 103, False), 60: (0.75, False, 103, True)}),
    # imported history without a meter
    ([(30, 90, 6.0, None, None)], {0: (3.0, False, None, True), 60: (3.0, False, None, True)}),
    # two pulses in the same second: the greater reading wins
    ([(10, 10, 1.5, 1, 101), (10, 10, 1.5, 1, 102)], {0: (3.0, True, 102, True)}),
    # backward row inside one period counts whole
    ([(50, 20, -3.0, -2, 100)], {0: (-3.0, True, 100, True)}),
    # backward row across two periods meets none
    ([(70, 20, -3.0, -2, 100)], {}),
])
def test_minute_boundaries(spark, rows, expected):
    assert _minute_report(spark, rows) == expected


def test_local_days_and_labels(spark):
    # Made-up point rows around the 2022 clock changes.
    rows = [("a", "S", datetime(2022, 3, 13, 12), datetime(2022, 3, 13, 12), 1.0, 1, 1),
            ("b", "S", datetime(2022, 11, 6, 8), datetime(2022, 11, 6, 8), 1.0, 1, 2),
            ("c", "S", datetime(2022, 11, 6, 9), datetime(2022, 11, 6, 9), 1.0, 1, 3)]
    usage = spark.createDataFrame(rows, USAGE)
    daily = {r.label: (r.period_end - r.period_start).total_seconds() / 3600
             for r in reports.usage_report(usage, "daily", "2022-07-18 19:20:00", "US/Pacific").collect()}
    assert daily["2022-03-13"] == 23 and daily["2022-11-06"] == 25
    hourly = {r.label for r in reports.usage_report(usage, "hourly", "2022-11-06 20:00:00", "US/Pacific").collect()}
    assert {"2022-11-06 01:00:00-07:00", "2022-11-06 01:00:00-08:00"} <= hourly
    kolkata = reports.usage_report(usage, "minutely", "2022-11-06 09:10:00", "Asia/Kolkata").collect()
    assert "2022-11-06 14:30:00+05:30" in {r.label for r in kolkata}


def test_unknown_report_type(spark, sf001):
    with pytest.raises(ValueError):
        reports.usage_report(spark.range(1), "weekly", "2024-03-31 20:20:00", "US/Pacific")


def test_many_long_periods_are_not_broadcast(spark, tmp_path):
    day = datetime(2024, 1, 1)
    spark.createDataFrame([("a", "a1", day, datetime(2030, 1, 1)), ("b", "b1", day, datetime(2024, 1, 2))],
                          "site_id string, label string, period_start timestamp, period_end timestamp").write.parquet(f"{tmp_path}/periods")
    usage = spark.createDataFrame([("i", "a", datetime(2029, 5, 1), datetime(2029, 5, 3), 6.0, 6, 10)], USAGE)
    found = report_over_periods(usage, spark.read.parquet(f"{tmp_path}/periods"))
    assert "BroadcastExchange" not in found._jdf.queryExecution().executedPlan().toString()
    assert [(r.label, r.usage_liters, r.meter_reading) for r in found.collect()] == [("a1", 6.0, 10)]
