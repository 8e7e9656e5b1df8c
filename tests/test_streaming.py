"""What the device streams settle equals the batch jobs, whatever order rows arrive in."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from meterflow.operators import pulses as ops
from meterflow.schemas import COUNTER_FIXES, SWITCH_EDGES
from meterflow.streaming import devices
from tests.conftest import spark_rows


def _edges():
    # Made-up switch edges of two made-up devices: bounces, short presses, repeats, a duplicate,
    # a run of 25 quick pulses and a long quiet gap.
    t0 = datetime(2024, 3, 1, 8)
    rows = []
    for dev, offset in (("dev-a", 0), ("dev-b", 7)):
        t = t0 + timedelta(seconds=offset)
        for i in range(25):
            rows += [(dev, t, 0), (dev, t + timedelta(milliseconds=500), 1)]
            t += timedelta(seconds=2)
        rows += [(dev, t, 0), (dev, t + timedelta(milliseconds=5), 1), (dev, t + timedelta(milliseconds=9), 0),
                 (dev, t + timedelta(milliseconds=700), 1), (dev, t + timedelta(milliseconds=700), 1)]
        t += timedelta(hours=5)
        rows += [(dev, t, 0), (dev, t + timedelta(milliseconds=100), 1), (dev, t + timedelta(seconds=1), 0),
                 (dev, t + timedelta(seconds=1, milliseconds=400), 1), (dev, t + timedelta(seconds=2), 0)]
    return rows


def _fixes():
    # Made-up overwrite requests: one accepted inside dev-a's quick run, one refused.
    return [("dev-a", datetime(2024, 3, 1, 8, 0, 10, 500000), "1000"), ("dev-b", datetime(2024, 3, 1, 8, 0, 20), "-5")]


@pytest.fixture(scope="module")
def held(spark, tmp_path_factory):
    """Paths of edges and requests held by streams that each ran twice, over halves dealt by a hash, and the rows themselves."""
    folder = tmp_path_factory.mktemp("held")
    paths, tables = {}, []
    for name, rows, schema in (("edges", _edges(), SWITCH_EDGES), ("fixes", _fixes(), COUNTER_FIXES)):
        table = spark.createDataFrame(rows, schema)
        paths[name] = f"{folder}/held-{name}"
        for half in (0, 1):
            table.where(F.pmod(F.xxhash64(*table.columns), F.lit(2)) == half).write.mode("append").parquet(f"{folder}/{name}")
            devices.hold_stream(spark, f"{folder}/{name}", schema, paths[name], f"{folder}/checkpoint-{name}",
                                devices.TIMES[name]).awaitTermination()
        tables.append(table)
    return paths, *tables


@pytest.mark.parametrize("instants", [
    [], ["08:00:21"], ["08:00:50.2", "08:00:50.4", "08:00:52"], ["08:00:10.5", "08:00:38", "08:01:20", "10:00:00"],
    ["08:00:00", "08:00:00.3", "08:00:58.4", "13:00:52.31", "13:00:53"]])
def test_releases_equal_the_batch_jobs(spark, held, tmp_path, instants):
    paths, edges, fixes = held
    folder = str(tmp_path / "releases")
    for until in instants:
        devices.release(spark, folder, **paths, until=datetime.fromisoformat(f"2024-03-01T{until}+00:00"))
        if until == "08:00:38":  # its first batch is full, and the second one is due a minute after its first pulse
            assert devices.released(spark, folder, "batches").count() > 0
    devices.release(spark, folder, **paths)
    pulses = ops.debounce(edges)
    expected = spark_rows(ops.publish_batches(pulses, ops.accepted_fixes(fixes)).select(*ops.BATCH_COLUMNS))
    assert sorted(spark_rows(devices.released(spark, folder, "pulses"))) == sorted(spark_rows(pulses))
    assert sorted(spark_rows(devices.released(spark, folder, "batches")), key=str) == sorted(expected, key=str)
    assert len(expected) > 5 and any(r[3] == 0 for r in expected) and any(r[3] == 20 for r in expected)


def test_a_release_reads_only_dates_since_the_last(spark, held):
    rows = devices._held(spark, held[0]["edges"], SWITCH_EDGES, "ts", F.to_timestamp(F.lit("2024-03-02 00:00:00")), None)
    assert "PartitionFilters: [isnotnull(date" in rows._jdf.queryExecution().executedPlan().toString()
    assert rows.count() == 0
