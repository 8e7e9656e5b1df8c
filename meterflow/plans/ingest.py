"""Batch ingest jobs: raw messages to payloads, quarantine, usage rows and status rows.

One decode pass feeds everything.  Registered payloads are joined to the
resolved registry (a size-checked broadcast), copies of a snapshot are
dropped with one partial aggregation on (device_id, t, seq), and usage and
status rows are narrow projections of the surviving snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators.decode import decode_messages, rejected_messages
from meterflow.operators.dedup import drop_redeliveries
from meterflow.operators.health import message_gaps
from meterflow.operators.ingest import status_rows, usage_rows
from meterflow.operators.registry import attach_site, resolve_sites, unknown_devices
from meterflow.session import use_utc, work_folder
from meterflow.sources.capture import capture_messages, stored
from meterflow.sources.tables import read_table


def stored_snapshots(payloads: DataFrame, sites: DataFrame) -> DataFrame:
    """Snapshots that reach the warehouse: registered devices only, one copy each, with site and factor."""
    return drop_redeliveries(attach_site(payloads, resolve_sites(sites)))


def _snapshots(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    payloads = decode_messages(read_table(spark, root, "telemetry"), distinct_ids=False)
    return stored_snapshots(payloads, read_table(spark, root, "meter_sites"))


def decoded_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Typed payload of every valid message, one row per distinct message id."""
    use_utc(spark)
    return decode_messages(read_table(spark, root, "telemetry"))


def capture(spark: SparkSession, root: str, warehouse: str | None = None) -> str:
    """Capture every message of the telemetry table into a warehouse folder (a new one by default).

    Creates the tables if absent, quarantines rejects, reports unknown
    devices, drops redeliveries and merges usage and status rows by id.
    Returns the warehouse folder.
    """
    use_utc(spark)
    warehouse = warehouse or work_folder(spark, "warehouse")
    capture_messages(spark, read_table(spark, root, "telemetry"), read_table(spark, root, "meter_sites"), warehouse)
    return warehouse


def message_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Messages that cannot be stored, one row per message id with the first failing reason, as quarantined."""
    return stored(spark, capture(spark, root), "message_rejects")


def rejected_message_rows(spark: SparkSession, root: str) -> DataFrame:
    """The rejected messages, computed lazily without writing the quarantine table."""
    use_utc(spark)
    return rejected_messages(read_table(spark, root, "telemetry"))


def unknown_device_messages(spark: SparkSession, root: str) -> DataFrame:
    """Valid messages from devices missing from the registry; each resend appears."""
    use_utc(spark)
    payloads = decode_messages(read_table(spark, root, "telemetry"))
    return unknown_devices(payloads, read_table(spark, root, "meter_sites")).select(
        "message_id", "device_id", "t", "seq", "received_at")


def redelivery_free_payloads(spark: SparkSession, root: str) -> DataFrame:
    """One payload per snapshot (device_id, t, seq), registered or not: the earliest received copy."""
    use_utc(spark)
    return drop_redeliveries(decode_messages(read_table(spark, root, "telemetry"), distinct_ids=False))


def resolved_meter_sites(spark: SparkSession, root: str) -> DataFrame:
    """The registry resolved to one site and factor per device, with its number of listings."""
    return resolve_sites(read_table(spark, root, "meter_sites"))


def usage_rows_of(spark: SparkSession, root: str) -> DataFrame:
    """Usage interval rows of every stored snapshot, computed lazily without writing."""
    return usage_rows(_snapshots(spark, root))


def status_rows_of(spark: SparkSession, root: str) -> DataFrame:
    """One device status row per stored snapshot, computed lazily without writing."""
    return status_rows(_snapshots(spark, root))


def unreported_usage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Water that meters counted but the warehouse never got, because whole messages were lost or rejected."""
    return message_gaps(_snapshots(spark, root))


def ingest_usage_rows(spark: SparkSession, root: str) -> DataFrame:
    """Capture the messages into a warehouse and scan its usage table."""
    return stored(spark, capture(spark, root), "usage_data")


def ingest_status_rows(spark: SparkSession, root: str) -> DataFrame:
    """Capture the messages into a warehouse and scan its status table."""
    return stored(spark, capture(spark, root), "device_data")
