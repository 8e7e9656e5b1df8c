"""Capture: store a batch of raw messages in the warehouse, idempotently.

One decode pass is written once (a Parquet stage in the shared folder) and feeds every
output of the batch:

* ``message_rejects``: invalid messages with their first failing reason (keyed by message_id)
* ``unknown_devices``: valid messages of unregistered devices (keyed by message_id)
* ``usage_data``: usage interval rows of stored snapshots (keyed by insertId)
* ``device_data``: one status row per stored snapshot (keyed by insertId; the
  copy received first wins)

Every table only gains the rows whose key it does not hold yet, checked
against the date partitions the batch touches, so re-running a batch,
replaying a micro-batch or capturing overlapping input (in receipt order)
stores each snapshot once, from its earliest received copy.  The same function
serves batch jobs and ``foreachBatch`` in the streaming capture.

``capture_archive`` captures an archive of JSON lines and accounts for each of its
messages in two more tables:

* ``message_ledger``: what became of the message and how much usage it added
* ``broken_lines``: lines that are no whole message
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators.decode import PAYLOAD_COLUMNS, REJECT_COLUMNS, decode_with_reason
from meterflow.operators.dedup import drop_redeliveries
from meterflow.operators.ingest import snapshot_id, status_rows, usage_row_structs, usage_rows
from meterflow.operators.registry import attach_site, resolve_sites, unknown_devices
from meterflow.schemas import STATUS, USAGE, make_schema
from meterflow.session import materialize
from meterflow.sources.tables import BROKEN, read_messages
from meterflow.sources.warehouse import insert_new, read_stored, table_exists
from pyspark.sql.types import LongType, StringType, TimestampType

REJECTS = make_schema(("message_id", LongType()), ("device_id", StringType()), ("received_at", TimestampType()),
                  ("reason", StringType()))
UNKNOWN = make_schema(("message_id", LongType()), ("device_id", StringType()), ("t", LongType()), ("seq", LongType()),
                  ("received_at", TimestampType()))
LEDGER = make_schema(("message_id", LongType()), ("received_at", TimestampType()), ("outcome", StringType()),
                 ("n_usage_rows", LongType()), ("usage_meter_units", LongType()))
BROKEN_LINES = make_schema((BROKEN, StringType()))

# Stored table name -> (schema, time column partitioning it, key columns).
CAPTURE_TABLES = {
    "usage_data": (USAGE, "time_end", ["insertId"]),
    "device_data": (STATUS, "time_generated", ["insertId"]),
    "message_rejects": (REJECTS, "received_at", ["message_id"]),
    "unknown_devices": (UNKNOWN, "received_at", ["message_id"]),
}
ARCHIVE_TABLES = {
    "message_ledger": (LEDGER, "received_at", ["message_id"]),
    "broken_lines": (BROKEN_LINES, None, [BROKEN]),
}


def table_path(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{name}"


def stored(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """Scan a captured table."""
    schema, time_col, _ = (CAPTURE_TABLES | ARCHIVE_TABLES)[name]
    return read_stored(spark, table_path(warehouse, name), schema, time_col)


def decoded_stages(messages: DataFrame, sites: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every decoded message, and the snapshots to store, each written once for all that reads them.

    Decoding costs far more than moving the messages, and a large file with one row group would be decoded by one task.
    """
    decoded = materialize(decode_with_reason(messages.hint("rebalance")), "decoded")
    payloads = decoded.where(F.col("reason").isNull()).select(*PAYLOAD_COLUMNS)
    return decoded, materialize(drop_redeliveries(attach_site(payloads, resolve_sites(sites))), "snapshots")


def capture_outputs(decoded: DataFrame, snapshots: DataFrame, sites: DataFrame) -> dict[str, DataFrame]:
    """The four outputs of one batch of messages."""
    rejects = decoded.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS).dropDuplicates(["message_id"])
    payloads = decoded.where(F.col("reason").isNull()).select(*PAYLOAD_COLUMNS)
    unknown = (unknown_devices(payloads, sites).select(*UNKNOWN.fieldNames()).dropDuplicates(["message_id"]))
    return {"usage_data": usage_rows(snapshots), "device_data": status_rows(snapshots),
            "message_rejects": rejects, "unknown_devices": unknown}


def capture_messages(spark: SparkSession, messages: DataFrame, sites: DataFrame, warehouse: str) -> None:
    """Store a batch of raw messages in the warehouse tables under ``warehouse``, adding only new keys.

    A table that does not exist yet is created by its first write.
    """
    _store(spark, capture_outputs(*decoded_stages(messages, sites), sites), warehouse)


def _store(spark: SparkSession, outputs: dict[str, DataFrame], warehouse: str) -> None:
    for name, df in outputs.items():
        schema, time_col, keys = CAPTURE_TABLES[name]
        prefer = None
        if name == "device_data":
            prefer = [F.col(c) for c in ("time_received", "time_sent")]
        insert_new(spark, df, table_path(warehouse, name), schema, time_col, keys, prefer=prefer)


def message_ledger(decoded: DataFrame, snapshots: DataFrame, sites: DataFrame, held: DataFrame | None = None) -> DataFrame:
    """One row per message id: its ``outcome`` and the usage rows and units that it added (0 if none).

    The outcome is the reject reason, ``unknown_device``, ``stored`` for the copy of a
    snapshot that is kept, or ``resent`` for its other copies.  Snapshots whose id ``held``
    (``insertId``) already has were stored before, so all their copies count as resent.
    """
    if held is not None:
        id = snapshot_id(F.col("device_id"), F.col("t"), F.col("seq"))
        snapshots = snapshots.withColumn("insertId", id).join(held.select("insertId"), "insertId", "left_anti")
    rows = usage_row_structs(*(F.col(c) for c in ("device_id", "t", "seq", "per", "cur", "lst", "use", "pts")))
    kept = snapshots.select("message_id", rows.alias("rows")).select(
        "message_id", F.size("rows").cast("bigint").alias("n_usage_rows"),
        F.aggregate("rows.units", F.lit(0).cast("bigint"), lambda total, units: total + units).alias("usage_meter_units"))
    known = sites.select("device_id").distinct().withColumn("known", F.lit(True))
    outcome = (F.when(F.col("reason").isNotNull(), F.col("reason")).when(F.col("known").isNull(), F.lit("unknown_device"))
               .when(F.col("n_usage_rows").isNotNull(), F.lit("stored")).otherwise(F.lit("resent")))
    joined = decoded.select("message_id", "device_id", "received_at", "reason").dropDuplicates(["message_id"]).join(
        known, "device_id", "left").join(kept, "message_id", "left")
    return joined.select("message_id", "received_at", outcome.alias("outcome"),
                         *(F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("n_usage_rows", "usage_meter_units")))


def capture_archive(spark: SparkSession, path: str, sites: DataFrame, warehouse: str) -> None:
    """Store an archive of JSON lines in the warehouse and account for every line and message of it.

    The ledger is written first, while the warehouse doesn't hold the archive's snapshots yet.
    """
    # Written once: a scan of only some columns would judge a line by those alone.
    lines = materialize(read_messages(spark, path, fmt="json"), "archive-lines")
    decoded, snapshots = decoded_stages(lines.where(F.col(BROKEN).isNull()).drop(BROKEN), sites)
    before = stored(spark, warehouse, "device_data") if table_exists(spark, table_path(warehouse, "device_data")) else None
    added = {"message_ledger": message_ledger(decoded, snapshots, sites, before),
             "broken_lines": lines.where(F.col(BROKEN).isNotNull()).select(BROKEN).distinct()}
    for name, df in added.items():
        schema, time_col, keys = ARCHIVE_TABLES[name]
        insert_new(spark, df, table_path(warehouse, name), schema, time_col, keys)
    _store(spark, capture_outputs(decoded, snapshots, sites), warehouse)
