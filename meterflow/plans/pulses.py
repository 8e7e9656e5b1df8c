"""Device-side jobs over raw switch edges and counter overwrite requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.config import DEFAULT_TZ
from meterflow.functions.localtime import as_instant
from meterflow.operators import pulses as ops
from meterflow.session import use_utc
from meterflow.sources.tables import read_table

# Heartbeats are generated up to this instant unless the caller names another.
DEFAULT_UNTIL = "2024-04-01 00:00:00"


def _edges(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "switch_edges")


def _fixes(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "counter_fixes")


def debounced_pulses(spark: SparkSession, root: str) -> DataFrame:
    """Counted pulses of every device, stamped when the 300 ms hold ends."""
    return ops.debounce(_edges(spark, root))


def daily_pulse_counts(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Pulses per device and local day, with the closing edges that bounced."""
    return ops.daily_pulse_counts(_edges(spark, root), tz)


def counter_fix_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Counter overwrite requests a device refuses, each with its reason."""
    checked = ops.counter_fix_checks(_fixes(spark, root))
    return checked.where(F.col("reason").isNotNull()).select("device_id", "called_at", "argument", "reason")


def counter_readings(spark: SparkSession, root: str) -> DataFrame:
    """The device counter right after each pulse, with the time of the overwrite it counts from."""
    return ops.counter_values(ops.debounce(_edges(spark, root)), _fixes(spark, root))


def _batches(spark: SparkSession, root: str) -> DataFrame:
    return ops.publish_batches(ops.debounce(_edges(spark, root)), ops.accepted_fixes(_fixes(spark, root)))


def pulse_batches(spark: SparkSession, root: str) -> DataFrame:
    """The publish batches of every device: close time, pulses held, first and last pulse second."""
    return _batches(spark, root).select(*ops.BATCH_COLUMNS)


def heartbeat_snapshots(spark: SparkSession, root: str, until: str = DEFAULT_UNTIL) -> DataFrame:
    """Zero-usage heartbeat snapshots after each 4 hours without a publish, up to ``until``."""
    return ops.heartbeats(_batches(spark, root), as_instant(until)).select("device_id", "heartbeat_time", "batch_no")


def device_messages(spark: SparkSession, root: str, until: str = DEFAULT_UNTIL) -> DataFrame:
    """Packed payload messages of every device's batches and heartbeats."""
    batches = _batches(spark, root)
    return ops.pack_messages(batches, ops.heartbeats(batches, as_instant(until)))


def packed_messages(spark: SparkSession, root: str) -> DataFrame:
    """Delta-encoded payload messages (t, seq, per, cur, lst, use, pts and base64 data) per device."""
    return device_messages(spark, root)
