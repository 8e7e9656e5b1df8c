"""Ordered per-key scans that stay parallel when one key holds a large share of rows.

Many device computations are sequential: the previous edge's level, the next
edge's time, a running pulse count, the last correction before a pulse.  A
window partitioned by device alone would send a device's whole history to
one task, so a device holding a third of all rows would stall the job.

``ordered_scan`` splits each key's rows into time buckets (a day by default)
and computes the scan in two levels:

1. a window over (key, bucket) gives each row its value within the bucket;
2. a small summary, one row per (key, bucket), is scanned over the buckets of
   a key to give each bucket the carry-in from all earlier (or later) buckets;
3. the carry-in is joined back on (key, bucket), which the window output is
   already partitioned and sorted by, and combined with the within-bucket value.

The summary is aggregated from the window output itself, so the rows are
shuffled once per scan and the input plan is evaluated once, even when many
scans are stacked.

Only the summary (keys x buckets, not rows) is ever ordered per key.

Scan kinds, each over an expression ``x``:

* ``last_before``: last non-null x among strictly earlier rows
* ``last_upto``: last non-null x among earlier rows and the row itself
* ``first_after``: first non-null x among strictly later rows
* ``sum_upto``: running sum of x including the row
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KINDS = ("last_before", "last_upto", "first_after", "sum_upto")


def day_bucket(ts: Column, seconds: int = 86400) -> Column:
    """Bucket number of instant ``ts`` for buckets of ``seconds``."""
    return F.floor(F.unix_seconds(ts) / F.lit(seconds)).cast("bigint")


def ordered_scan(df: DataFrame, keys: list[str], order: list[str], bucket: Column,
                 specs: list[tuple[str, str, Column]]) -> DataFrame:
    """Add one column per ``(name, kind, x)`` spec, scanning each key's rows in ``order``.

    ``order`` names columns that order rows within a key, ascending with nulls
    first; it should make the order total.  ``bucket`` must not decrease along
    that order (derive it from the leading time column).
    """
    for _, kind, _ in specs:
        if kind not in KINDS:
            raise ValueError(f"unknown scan kind {kind!r}")
    xs = {name: f"__x_{i}" for i, (name, _, _) in enumerate(specs)}
    base = df.withColumn("__bucket", bucket)
    for name, _, x in specs:
        base = base.withColumn(xs[name], x)

    up = Window.partitionBy(*keys, "__bucket").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    down = Window.partitionBy(*keys, "__bucket").orderBy(*[F.col(c).desc_nulls_last() for c in order])
    before = up.rowsBetween(Window.unboundedPreceding, -1)
    upto = up.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = down.rowsBetween(Window.unboundedPreceding, -1)

    within = base
    aggs = []
    for name, kind, _ in specs:
        x = F.col(xs[name])
        ordered = F.struct(*[F.col(c) for c in order], x.alias("x"))
        if kind == "last_before":
            within = within.withColumn(f"__in_{name}", F.last(x, ignorenulls=True).over(before))
            aggs.append(F.max(F.when(x.isNotNull(), ordered)).getField("x").alias(f"__b_{name}"))
        elif kind == "last_upto":
            within = within.withColumn(f"__in_{name}", F.last(x, ignorenulls=True).over(upto))
            aggs.append(F.max(F.when(x.isNotNull(), ordered)).getField("x").alias(f"__b_{name}"))
        elif kind == "first_after":
            within = within.withColumn(f"__in_{name}", F.last(x, ignorenulls=True).over(after))
            aggs.append(F.min(F.when(x.isNotNull(), ordered)).getField("x").alias(f"__b_{name}"))
        else:
            within = within.withColumn(f"__in_{name}", F.sum(x).over(upto))
            aggs.append(F.sum(x).alias(f"__b_{name}"))

    per_key = Window.partitionBy(*keys).orderBy("__bucket")
    per_key_down = Window.partitionBy(*keys).orderBy(F.col("__bucket").desc())
    # The summary is aggregated from the window's output, which is already
    # partitioned by (keys, bucket): no second shuffle of the rows, and the
    # input is scanned once however many scans are stacked on it.
    summary = within.groupBy(*keys, "__bucket").agg(*aggs)
    carries = []
    for name, kind, _ in specs:
        b = F.col(f"__b_{name}")
        if kind in ("last_before", "last_upto"):
            carry = F.last(b, ignorenulls=True).over(per_key.rowsBetween(Window.unboundedPreceding, -1))
        elif kind == "first_after":
            carry = F.last(b, ignorenulls=True).over(per_key_down.rowsBetween(Window.unboundedPreceding, -1))
        else:
            carry = F.sum(b).over(per_key.rowsBetween(Window.unboundedPreceding, -1))
        carries.append(carry.alias(f"__c_{name}"))
    summary = summary.select(*keys, "__bucket", *carries)

    joined = within.join(summary, [*keys, "__bucket"], "left")
    out = joined
    for name, kind, _ in specs:
        inside, carry = F.col(f"__in_{name}"), F.col(f"__c_{name}")
        if kind == "sum_upto":
            value = inside + F.coalesce(carry, F.lit(0))
        else:
            value = F.coalesce(inside, carry)
        out = out.withColumn(name, value)
    drop = ["__bucket", *xs.values(), *[f"__in_{n}" for n, _, _ in specs], *[f"__c_{n}" for n, _, _ in specs]]
    return out.drop(*drop)
