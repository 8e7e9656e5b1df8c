"""Keep one copy of each snapshot.

A device resends a snapshot until it is acknowledged (same device, ``t`` and
``seq``, later ``at``, higher ``try``, new ``message_id``) and the transport
may redeliver a message as is.  The copy received first is kept, ties going to
the smallest ``message_id``.

The choice is an aggregation on (device_id, t, seq) rather than a window, so
copies are reduced on the map side before the shuffle: even a snapshot copied
millions of times costs one row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_first_copy(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` tuple, all columns unchanged."""
    others = [c for c in df.columns if c not in keys and c not in order]
    first = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in others]))
    return (df.groupBy(*keys).agg(first.alias("__first"))
            .select(*keys, *[F.col(f"__first.{c}").alias(c) for c in order + others])
            .select(*df.columns))


def drop_redeliveries(payloads: DataFrame) -> DataFrame:
    """One payload per snapshot (device_id, t, seq): the earliest received copy."""
    return keep_first_copy(payloads, ["device_id", "t", "seq"], ["received_at", "message_id"])
