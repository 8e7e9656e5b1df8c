"""From switch edges to pulses, counters, publish batches, heartbeats and packed messages.

These jobs model what each meter computes on the device, for a whole fleet:

* ``debounce``: a kept falling edge (level 0 after an open switch) is a pulse
  when the switch stays closed for the hold (300 ms); the pulse is stamped
  when the hold ends.
* ``counter_fix_checks``: overwrite requests are parsed the way a device
  parses them (leading blanks, sign, digits, rest ignored) and refused with
  a reason when null, not a number, negative or too large.
* ``counter_values``: the running counter per device, where an accepted
  overwrite sets it and each pulse adds one.
* ``publish_batches``: pulses grouped as a device publishes them: a batch
  closes 60 s after its first pulse, at its 20th pulse, at the heartbeat
  deadline after the previous close, or at an accepted overwrite, which
  clears the pulses held so far (and makes an empty batch if there were none).
* ``heartbeats``: zero-usage snapshots every 4 hours without a publish.
* ``pack_messages``: snapshots delta-encoded into base64 JSON payloads, the
  inverse of decoding and pulse expansion.

Everything sequential per device runs as a two-level ordered scan (see
``meterflow.operators.scan``), so a device with a large share of the edges
is spread over many tasks.  Only the greedy batching walk needs Python: it
runs with ``mapInArrow`` over rows sorted by device and *flow chain*, a run of events no
more than 60 s apart (linked further only across a gap within 60 s of a
multiple of the heartbeat, the only case in which one run's last close can
move the next run's batches), and holds no more than the open batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.config import (BATCH_MAX_PULSES, BATCH_MAX_WAIT_S, COUNTER_MAX, DEBOUNCE_HOLD_MS,
                              FIRST_PERIOD_S, HEARTBEAT_S)
from meterflow.functions.localtime import local_date
from meterflow.operators.scan import day_bucket, ordered_scan
from meterflow.session import materialize

PULSE_COLUMNS = ["device_id", "pulse_time", "pulse_second"]
BATCH_COLUMNS = ["device_id", "batch_no", "close_time", "n_pulses", "first_pulse", "last_pulse"]
FIX_REASONS = ["null", "not_a_number", "negative", "too_large"]

_US = 1_000_000


def _micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def classify_edges(edges: DataFrame, hold_ms: int = DEBOUNCE_HOLD_MS) -> DataFrame:
    """Distinct edges with ``kept``, ``pulse`` and ``bounced`` flags and the ``pulse_time`` of pulses.

    Per device, edges are ordered by (ts, level) and the level before the
    first edge is open (1).  An edge is kept when its level differs from the
    previous edge's.  After a kept closing edge the next kept edge is the next
    opening edge, so a pulse needs no opening edge within the hold.
    """
    distinct = edges.select("device_id", "ts", "level").dropDuplicates(["device_id", "ts", "level"])
    scanned = ordered_scan(
        distinct, ["device_id"], ["ts", "level"], day_bucket(F.col("ts")),
        [("__prev_level", "last_before", F.col("level")),
         ("__next_open", "first_after", F.when(F.col("level") == 1, F.col("ts")))])
    kept = F.col("level") != F.coalesce(F.col("__prev_level"), F.lit(1))
    closing = kept & (F.col("level") == 0)
    held = F.col("__next_open").isNull() | (
        _micros(F.col("__next_open")) - _micros(F.col("ts")) > F.lit(hold_ms * 1000))
    return scanned.select(
        "device_id", "ts", "level", kept.alias("kept"), (closing & held).alias("pulse"),
        (closing & ~held).alias("bounced"),
        F.when(closing & held, F.col("ts") + F.expr(f"INTERVAL {hold_ms / 1000:.3f} SECONDS")).alias("pulse_time"))


def pulses_from(classified: DataFrame) -> DataFrame:
    """(device_id, pulse_time, pulse_second) of the pulse edges."""
    return classified.where(F.col("pulse")).select(
        "device_id", "pulse_time", F.date_trunc("second", F.col("pulse_time")).alias("pulse_second"))


def debounce(edges: DataFrame, hold_ms: int = DEBOUNCE_HOLD_MS) -> DataFrame:
    """Counted pulses of raw switch edges, stamped when the hold ends."""
    return pulses_from(classify_edges(edges, hold_ms))


def daily_pulse_counts(edges: DataFrame, tz: str, hold_ms: int = DEBOUNCE_HOLD_MS) -> DataFrame:
    """Pulses per device and local date of the pulse, with the bounced closing edges of that date."""
    c = classify_edges(edges, hold_ms)
    day = F.when(F.col("pulse"), local_date(F.col("pulse_time"), tz)).otherwise(local_date(F.col("ts"), tz))
    return (c.where(F.col("pulse") | F.col("bounced"))
            .groupBy("device_id", day.alias("local_date"))
            .agg(F.count_if(F.col("pulse")).alias("n_pulses"), F.count_if(F.col("bounced")).alias("bounced_edges"))
            .where(F.col("n_pulses") > 0))


def counter_fix_checks(fixes: DataFrame) -> DataFrame:
    """Overwrite requests with ``reason`` (null when accepted) and the parsed ``value`` of accepted ones.

    The argument is read like a C ``atoi``: leading white space, an optional
    sign, the longest run of digits; anything after is ignored.  A zero
    result from text other than exactly '0' counts as not a number.
    """
    arg = F.col("argument")
    m = F.regexp_extract(F.coalesce(arg, F.lit("")), r"^\s*([+-]?)([0-9]*)", 0)
    sign = F.regexp_extract(m, r"([+-]?)([0-9]*)$", 1)
    digits = F.regexp_extract(m, r"([+-]?)([0-9]*)$", 2)
    magnitude = F.regexp_replace(digits, r"^0+", "")
    is_zero = (F.length(digits) > 0) & (magnitude == "")
    too_long = (F.length(magnitude) > 10) | ((F.length(magnitude) == 10) & (magnitude > F.lit(str(COUNTER_MAX))))
    negative = (sign == "-") & ~is_zero
    reason = (F.when(arg.isNull(), F.lit("null"))
              .when((F.length(digits) == 0) | (is_zero & (arg != "0")), F.lit("not_a_number"))
              .when(negative, F.lit("negative"))
              .when(too_long, F.lit("too_large")))
    value = F.when(reason.isNull(), F.when(is_zero, F.lit(0)).otherwise(magnitude).cast("bigint"))
    return fixes.select("device_id", "called_at", "argument", reason.alias("reason"), value.alias("value"))


def accepted_fixes(fixes: DataFrame) -> DataFrame:
    """(device_id, called_at, value) of the accepted overwrite requests."""
    return counter_fix_checks(fixes).where(F.col("reason").isNull()).select("device_id", "called_at", "value")


# Event kinds on a device timeline; at the same instant a pulse counts before an overwrite.
# CLOSED tells a walk that goes on from an earlier one when the device's last batch closed.
CLOSED, PULSE, FIX = -1, 0, 1


def counter_timeline(pulses: DataFrame, fixes: DataFrame) -> DataFrame:
    """The device counter right after each event of a timeline of pulses and overwrites.

    ``pulses`` has (device_id, pulse_time) and ``fixes`` (device_id, called_at,
    value).  Returns (device_id, kind, time, counter, since_fix).  Overwrites at the
    same instant apply in ascending value order.  Two ordered scans: the
    running pulse count, then the last overwrite with the count it saw.
    """
    timeline = pulses.select("device_id", F.col("pulse_time").alias("time"), F.lit(PULSE).alias("kind"),
                             F.lit(None).cast("bigint").alias("value")).unionByName(
        fixes.select("device_id", F.col("called_at").alias("time"), F.lit(FIX).alias("kind"), "value"))
    order = ["time", "kind", "value"]
    bucket = day_bucket(F.col("time"))
    counted = ordered_scan(timeline, ["device_id"], order, bucket,
                           [("__n", "sum_upto", (F.col("kind") == PULSE).cast("bigint"))])
    fixed = ordered_scan(counted, ["device_id"], order, bucket,
                         [("__fix", "last_upto", F.when(F.col("kind") == FIX, F.struct(
                             F.col("value").alias("v"), F.col("__n").alias("n"), F.col("time").alias("t"))))])
    counter = F.coalesce(F.col("__fix.v"), F.lit(0)) + F.col("__n") - F.coalesce(F.col("__fix.n"), F.lit(0))
    return fixed.select("device_id", "kind", "time", counter.cast("bigint").alias("counter"),
                        F.col("__fix.t").alias("since_fix"))


def counter_values(pulses: DataFrame, fixes: DataFrame) -> DataFrame:
    """(device_id, pulse_time, counter, since_fix): the counter right after each pulse."""
    tl = counter_timeline(pulses, accepted_fixes(fixes))
    return tl.where(F.col("kind") == PULSE).select("device_id", F.col("time").alias("pulse_time"), "counter",
                                                   "since_fix")


# --- publish batches -------------------------------------------------------------------------

def _may_meet_heartbeat(gap_s: Column, window_s: int = BATCH_MAX_WAIT_S, heartbeat_s: int = HEARTBEAT_S) -> Column:
    """True when a run starting ``gap_s`` after the previous event could hit a heartbeat deadline.

    The previous close lies within ``window_s`` after that event, so the
    deadline can fall inside the new run's first batch only when the gap is
    within ``window_s`` (plus a second of slack) of a whole number of heartbeats.
    """
    r = F.pmod(gap_s, F.lit(heartbeat_s))
    return (gap_s >= heartbeat_s - window_s - 1) & ((r <= window_s + 1) | (r >= heartbeat_s - window_s - 1))


def flow_chains(pulses: DataFrame, fixes: DataFrame, window_s: int = BATCH_MAX_WAIT_S, earlier: DataFrame | None = None) -> DataFrame:
    """Pulses and accepted overwrites of each device tagged with the ``chain`` (start instant) they belong to.

    An event more than ``window_s`` after the previous one finds no batch open.
    It starts a new chain, unless it is a pulse and a heartbeat deadline, which
    depends on the previous close, could fall in its batch.  Overwrites at the
    same instant are one event with the largest value.  ``earlier`` (device_id, time,
    kind) has what an earlier walk left: the last close and the pulses held since.
    """
    overwrites = fixes.groupBy("device_id", F.col("called_at").alias("time")).agg(F.max("value").alias("value"))
    events = pulses.select("device_id", F.col("pulse_time").alias("time"), F.lit(None).cast("bigint").alias("value"),
                           F.lit(PULSE).alias("kind")).unionByName(overwrites.withColumn("kind", F.lit(FIX)))
    if earlier is not None:
        events = events.unionByName(earlier.withColumn("value", F.lit(None).cast("bigint")))
    order, bucket = ["time", "kind"], day_bucket(F.col("time"))
    gaps = ordered_scan(events, ["device_id"], order, bucket, [("__prev", "last_before", F.col("time"))])
    gap = F.unix_seconds(F.col("time")) - F.unix_seconds(F.col("__prev"))
    starts = F.col("__prev").isNull() | (
        (gap > window_s) & ((F.col("kind") == FIX) | ~_may_meet_heartbeat(gap, window_s)))
    chained = ordered_scan(gaps, ["device_id"], order, bucket,
                           [("chain", "last_upto", F.when(starts, F.col("time")))])
    return chained.select("device_id", "chain", "time", "kind", "value")


_WALKED = pa.schema([("device_id", pa.string()), ("chain_us", pa.int64()), ("local_no", pa.int64()),
                     ("close_s", pa.int64()), ("pulse_seconds", pa.list_(pa.int64())), ("fix_value", pa.int64())])


def walk_batches(events: Iterator[pa.RecordBatch], until_s: int | None = None) -> Iterator[pa.RecordBatch]:
    """Batches of events (device_id, chain_us, second, kind, value) sorted by device, chain and time.

    Only the open batch and the previous close are held between Arrow batches,
    so a chain may be of any length.  With ``until_s``, events of that second and later ones are
    still to come: a batch that they could change is given without a close.
    """
    owner, number, closed, due, held, out = None, 0, None, 0, [], []

    def close(second: int | None, seconds: list[int], value: int | None = None) -> None:
        nonlocal number, closed, held
        if seconds and until_s is not None and len(seconds) < BATCH_MAX_PULSES and second >= until_s:
            second = None
        out.append((*owner, number, second, seconds, value))
        number, closed, held = number + 1, second, []

    def written() -> pa.RecordBatch:
        columns = zip(*out) if out else [[] for _ in _WALKED]
        batch = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _WALKED)], schema=_WALKED)
        out.clear()
        return batch

    for batch in events:
        for device, chain, second, kind, value in zip(*(c.to_pylist() for c in batch.columns)):
            if held and ((device, chain) != owner or second > due):
                close(due, held)
            if (device, chain) != owner:
                owner, number, closed = (device, chain), 0, None
            if kind == CLOSED:
                closed = second
                continue
            if kind == FIX:
                close(second, [], value)
                continue
            if not held:
                due = second + BATCH_MAX_WAIT_S
                if closed is not None:
                    beats = max(1, -(-(second - closed) // HEARTBEAT_S))
                    due = min(due, closed + beats * HEARTBEAT_S)
            held.append(second)
            if len(held) == BATCH_MAX_PULSES:
                close(second, held)
        yield written()
    if held:
        close(due, held)
        yield written()


def walked_batches(pulses: DataFrame, fixes: DataFrame, earlier: DataFrame | None = None, until_s: int | None = None) -> DataFrame:
    """Unnumbered batches, written once; ``close_s`` is null for those still open at ``until_s`` (see ``walk_batches``)."""
    events = (flow_chains(pulses, fixes, earlier=earlier).repartition("device_id", day_bucket(F.col("chain")))
              .sortWithinPartitions("device_id", "chain", "time", "kind")
              .select("device_id", F.unix_micros("chain").alias("chain_us"), F.unix_seconds("time").alias("second"),
                      "kind", "value"))
    return materialize(events.mapInArrow(lambda rows: walk_batches(rows, until_s),
                                         "device_id string, chain_us long, local_no long, close_s long, "
                                         "pulse_seconds array<long>, fix_value long"), "walked-batches")


def publish_batches(pulses: DataFrame, fixes: DataFrame) -> DataFrame:
    """Batches of each device with ``batch_no`` from 1, the held ``pulse_seconds`` (epoch seconds) and ``next_close``.

    ``fixes`` are accepted overwrites (device_id, called_at, value); each closes
    a batch without pulses, whose ``fix_value`` is the new count.  All times are whole seconds.  Rows
    are hash-partitioned by device and the day their chain starts, sorted by
    chain and time, and walked once; the walked batches are written before they are numbered.
    """
    return number_batches(walked_batches(pulses, fixes))


def number_batches(walked: DataFrame) -> DataFrame:
    """``walked_batches`` in order per device, with their times."""
    numbered = ordered_scan(walked, ["device_id"], ["chain_us", "local_no"],
                            day_bucket(F.timestamp_micros("chain_us")),
                            [("batch_no", "sum_upto", F.lit(1).cast("bigint")),
                             ("__next", "first_after", F.col("close_s"))])
    return numbered.select(
        "device_id", "batch_no", F.timestamp_seconds("close_s").alias("close_time"),
        F.size("pulse_seconds").cast("bigint").alias("n_pulses"),
        F.timestamp_seconds(F.get(F.col("pulse_seconds"), 0)).alias("first_pulse"),
        F.timestamp_seconds(F.get(F.col("pulse_seconds"), F.size("pulse_seconds") - 1)).alias("last_pulse"),
        "pulse_seconds", "fix_value", F.timestamp_seconds("__next").alias("next_close"))


def heartbeats(batches: DataFrame, until: Column, heartbeat_s: int = HEARTBEAT_S) -> DataFrame:
    """Heartbeat instants s + k * heartbeat after each batch close s, before the next close and not after ``until``.

    ``beat_no`` is k, counting the heartbeats that follow one close.
    """
    if "next_close" in batches.columns:
        nxt = batches.select("device_id", "batch_no", "close_time", F.col("next_close").alias("__next"))
    else:
        nxt = ordered_scan(batches.select("device_id", "batch_no", "close_time"), ["device_id"], ["batch_no"],
                           day_bucket(F.col("close_time")), [("__next", "first_after", F.col("close_time"))])
    step = heartbeat_s * _US
    s = _micros(F.col("close_time"))
    by_next = F.when(F.col("__next").isNull(), F.lit(None)).otherwise(
        F.floor((_micros(F.col("__next")) - s - 1) / F.lit(step)))
    by_until = F.floor((_micros(until) - s) / F.lit(step))
    kmax = F.least(F.coalesce(by_next, by_until), by_until).cast("bigint")
    rows = nxt.where(kmax >= 1).select("device_id", "batch_no", "close_time",
                                       F.explode(F.sequence(F.lit(1).cast("bigint"), kmax)).alias("__k"))
    return rows.select("device_id", F.timestamp_micros(s + F.col("__k") * F.lit(step)).alias("heartbeat_time"),
                       "batch_no", F.col("__k").alias("beat_no"))


def _prefix_deltas(seconds: Column, origin: Column) -> Column:
    """Deltas of an ascending array of epoch seconds, the first counted from ``origin``."""
    return F.transform(seconds, lambda x, i: x - F.when(i == 0, origin).otherwise(F.get(seconds, i - 1)))


def pack_messages(batches: DataFrame, beats: DataFrame) -> DataFrame:
    """Delta-encoded payload messages of each device's snapshots (batch closes and heartbeats).

    ``cur`` is the last overwrite's value plus the pulses of the batches since
    then; ``data`` is base64 of the JSON payload the device would send.
    """
    # A snapshot is identified by its batch and the heartbeat number after that batch's close (0 for the close).
    snaps = batches.select("device_id", "close_time", "batch_no", F.lit(0).cast("bigint").alias("beat_no"),
                           "pulse_seconds", "fix_value").unionByName(
        beats.select("device_id", F.col("heartbeat_time").alias("close_time"), "batch_no", "beat_no",
                     F.array().cast("array<bigint>").alias("pulse_seconds"),
                     F.lit(None).cast("bigint").alias("fix_value")))
    order, bucket = ["close_time", "batch_no", "beat_no"], day_bucket(F.col("close_time"))
    counted = ordered_scan(snaps, ["device_id"], order, bucket,
                           [("__n", "sum_upto", F.lit(1).cast("bigint")),
                            ("__sent", "sum_upto", F.size("pulse_seconds").cast("bigint"))])
    fixed = ordered_scan(counted, ["device_id"], order, bucket,
                         [("__fix", "last_upto", F.when(F.col("fix_value").isNotNull(), F.struct(
                             F.col("fix_value").alias("v"), F.col("__sent").alias("n"))))])
    counter = F.coalesce(F.col("__fix.v"), F.lit(0)) + F.col("__sent") - F.coalesce(F.col("__fix.n"), F.lit(0))
    ordered = ordered_scan(
        fixed.select("*", F.unix_seconds("close_time").alias("t"), counter.cast("bigint").alias("counter")),
        ["device_id"], order, bucket,
        [("__prev", "last_before", F.struct(F.col("t").alias("t"), F.col("counter").alias("cur")))])
    per = F.coalesce(F.col("t") - F.col("__prev.t"), F.lit(FIRST_PERIOD_S).cast("bigint"))
    lst = F.coalesce(F.col("__prev.cur"), F.lit(0).cast("bigint"))
    msg = ordered.select("device_id", "t", (F.col("__n") - 1).alias("seq"), per.alias("per"),
                         F.col("counter").alias("cur"), lst.alias("lst"), "pulse_seconds")
    msg = msg.select("device_id", "t", "seq", "per", "cur", "lst", (F.col("cur") - F.col("lst")).alias("use"),
                     _prefix_deltas(F.col("pulse_seconds"), F.col("t") - F.col("per")).alias("pts"))
    body = F.to_json(F.struct(F.col("t"), F.col("t").alias("at"), "seq", "per", "cur", "lst", "use", "pts"))
    # Spark's base64 breaks lines every 76 characters; a message body is one unbroken line.
    data = F.regexp_replace(F.base64(F.encode(body, "UTF-8")), r"[\r\n]", "")
    return msg.select("*", data.alias("data"))
