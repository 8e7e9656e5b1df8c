"""Pulse jobs against straightforward per-device Python walks of the same device rules."""

from __future__ import annotations

import base64
import json
import math
import re
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from meterflow.operators import pulses as ops
from meterflow.plans import pulses as jobs
from tests.conftest import assert_same_rows, duck_rows, plan_sql, spark_rows

HOLD = timedelta(milliseconds=300)
HEARTBEAT = 14400
UNTIL = datetime(2024, 4, 1)
# Pulse seconds held by the brute-force walk's batches, per device.
HELD = defaultdict(list)


def _naive(ts):
    return ts.astimezone(timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def _table(root, name):
    return [tuple(_naive(v) if isinstance(v, datetime) else v for v in r.values())
            for r in pq.read_table(Path(root) / f"{name}.parquet").to_pylist()]


def ref_pulses(edges):
    by_dev = defaultdict(set)
    for dev, ts, level in edges:
        by_dev[dev].add((ts, level))
    out = []
    for dev, rows in by_dev.items():
        kept, level = [], 1
        for ts, lv in sorted(rows):
            if lv != level:
                kept.append((ts, lv))
                level = lv
        for i, (ts, lv) in enumerate(kept):
            if lv == 0 and (i + 1 == len(kept) or kept[i + 1][0] - ts > HOLD):
                pt = ts + HOLD
                out.append((dev, pt, pt.replace(microsecond=0)))
    return out


def ref_parse(arg):
    if arg is None:
        return None, "null"
    m = re.match(r"\s*([+-]?)(\d*)", arg)
    sign, digits = m.group(1), m.group(2)
    if not digits:
        return None, "not_a_number"
    value = int(digits) * (-1 if sign == "-" else 1)
    if value == 0 and arg != "0":
        return None, "not_a_number"
    if value < 0:
        return None, "negative"
    if value > 2147483647:
        return None, "too_large"
    return value, None


def ref_counters(pulses, fixes):
    events = defaultdict(list)
    for dev, pt, _ in pulses:
        events[dev].append((pt, 0, 0))
    for dev, at, arg in fixes:
        value, reason = ref_parse(arg)
        if reason is None:
            events[dev].append((at, 1, value))
    out = []
    for dev, evs in events.items():
        counter, since = 0, None
        for t, kind, value in sorted(evs):
            if kind == 0:
                counter += 1
                out.append((dev, t, counter, since))
            else:
                counter, since = value, t
    return out


def ref_batches(pulses, fixes):
    """Cut each device's timeline into batches one by one, the deadline taken from the real previous close."""
    events = defaultdict(set)
    for dev, pt, ps in pulses:
        events[dev].add((pt, 0, ps))
    for dev, at, arg in fixes:
        if ref_parse(arg)[1] is None:
            events[dev].add((at, 1, at.replace(microsecond=0)))
    out = []
    for dev, found in events.items():
        left, prev, no = sorted(found), None, 0
        while left:
            p0 = left[0][2]
            close = p0 + timedelta(seconds=60)
            if prev is not None:
                k = max(1, math.ceil((p0 - prev).total_seconds() / HEARTBEAT))
                close = min(close, prev + timedelta(seconds=k * HEARTBEAT))
            inside = [e for e in left[:20] if e[2] <= close]
            fix = next((i for i, e in enumerate(inside) if e[1]), None)
            if fix is not None:
                taken, held = fix + 1, []
            else:
                taken, held = len(inside), [e[2] for e in inside]
            if fix is not None or taken == 20:
                close = left[taken - 1][2]
            HELD[dev].extend(held)
            no += 1
            out.append((dev, no, close, len(held), held[0] if held else None, held[-1] if held else None))
            prev, left = close, left[taken:]
    return out


def ref_heartbeats(batches):
    by_dev = defaultdict(list)
    for dev, no, close, *_ in batches:
        by_dev[dev].append((no, close))
    out = []
    for dev, rows in by_dev.items():
        rows.sort()
        for idx, (no, close) in enumerate(rows):
            nxt = rows[idx + 1][1] if idx + 1 < len(rows) else None
            k = 1
            while True:
                hb = close + timedelta(seconds=k * HEARTBEAT)
                if (nxt is not None and hb >= nxt) or hb > UNTIL:
                    break
                out.append((dev, hb, no))
                k += 1
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_dir, odd):
    root = odd if request.param == "odd" else str(data_dir / request.param)
    HELD.clear()
    edges, fixes = _table(root, "switch_edges"), _table(root, "counter_fixes")
    pulses = ref_pulses(edges)
    batches = ref_batches(pulses, fixes)
    return root, edges, fixes, pulses, batches


def test_debounce(spark, case):
    root, _, _, pulses, _ = case
    assert sorted(spark_rows(jobs.debounced_pulses(spark, root))) == sorted(pulses)


def test_counter_fix_rejects(spark, case):
    root, _, fixes, _, _ = case
    expected = [(d, at, arg, ref_parse(arg)[1]) for d, at, arg in fixes if ref_parse(arg)[1] is not None]
    got = spark_rows(jobs.counter_fix_rejects(spark, root))
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_counter_readings(spark, case):
    root, _, fixes, pulses, _ = case
    got = spark_rows(jobs.counter_readings(spark, root))
    assert sorted(got, key=str) == sorted(ref_counters(pulses, fixes), key=str)


def test_pulse_batches(spark, case):
    root, *_, batches = case
    got = spark_rows(jobs.pulse_batches(spark, root))
    assert sorted(got, key=str) == sorted(batches, key=str)


def test_heartbeats(spark, case):
    root, *_, batches = case
    got = spark_rows(jobs.heartbeat_snapshots(spark, root))
    assert sorted(got, key=str) == sorted(ref_heartbeats(batches), key=str)


def test_daily_counts_add_up(spark, case):
    root, _, _, pulses, _ = case
    got = spark_rows(jobs.daily_pulse_counts(spark, root))
    assert sum(r[2] for r in got) == len(pulses)


def test_packed_messages_decode_to_batches(spark, case):
    root, _, fixes, pulses, batches = case
    got = spark_rows(jobs.packed_messages(spark, root))
    per_dev = defaultdict(list)
    for row in got:
        dev, t, seq, per, cur, lst, use, pts, data = row
        body = json.loads(base64.b64decode(data, validate=True).decode("utf-8"))
        assert body == {"t": t, "at": t, "seq": seq, "per": per, "cur": cur, "lst": lst, "use": use, "pts": pts}
        assert use == cur - lst
        per_dev[dev].append((seq, t, per, pts))
    sent = defaultdict(list)
    for dev, msgs in per_dev.items():
        msgs.sort()
        assert [m[0] for m in msgs] == list(range(len(msgs)))
        assert msgs[0][2] == 3600
        for (_, t0, _, _), (_, t1, per, _) in zip(msgs, msgs[1:]):
            assert per == t1 - t0
        for _, t, per, pts in msgs:
            clock = t - per
            for d in pts:
                clock += d
                sent[dev].append(clock)
    assert sum(len(v) for v in sent.values()) == sum(b[3] for b in batches)
    for dev, seconds in sent.items():
        expected = sorted(int(p.replace(tzinfo=timezone.utc).timestamp()) for p in HELD[dev])
        assert sorted(seconds) == expected


@pytest.mark.parametrize("name", ["debounced_pulses", "daily_pulse_counts", "counter_fix_rejects", "counter_readings"])
def test_matches_sql(spark, case, name):
    root = case[0]
    assert_same_rows(spark_rows(getattr(jobs, name)(spark, root)), duck_rows(root, plan_sql(name)))


def test_overwrites_close_batches(spark):
    # Made-up device: two pulses, an overwrite to 100 within their batch, one in a quiet hour, then a last pulse.
    t0 = datetime(2024, 3, 1, 8)
    at = [t0 + timedelta(seconds=s) for s in (0.4, 5.4, 3600.4)]
    pulses = spark.createDataFrame([("dev-a", t, t.replace(microsecond=0)) for t in at],
                                   "device_id string, pulse_time timestamp, pulse_second timestamp")
    fixes = spark.createDataFrame([("dev-a", t0 + timedelta(seconds=10.7), 100), ("dev-a", t0 + timedelta(seconds=1800.2), 7),
                                   ("dev-a", t0 + timedelta(seconds=1800.2), 9)],
                                  "device_id string, called_at timestamp, value long")
    batches = ops.publish_batches(pulses, fixes)
    rows = sorted(spark_rows(batches.select("batch_no", "close_time", "n_pulses")))
    assert rows == [(1, t0 + timedelta(seconds=10), 0), (2, t0 + timedelta(seconds=1800), 0),
                    (3, t0 + timedelta(seconds=3660), 1)]
    beats = ops.heartbeats(batches, F.lit(t0 + timedelta(seconds=3660 + HEARTBEAT)))
    sent = sorted(spark_rows(ops.pack_messages(batches, beats).select("seq", "per", "cur", "lst", "use", "pts")))
    assert sent == [(0, 3600, 100, 0, 100, []), (1, 1790, 9, 100, -91, []), (2, 1860, 10, 9, 1, [1800]),
                    (3, HEARTBEAT, 10, 10, 0, [])]
