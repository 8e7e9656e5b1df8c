"""Explicit schemas of every table the jobs read or write.

Nothing is inferred: readers apply these schemas, and writers select exactly
these columns in this order.
"""

from pyspark.sql.types import (ArrayType, BooleanType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)


def make_schema(*fields: tuple[str, object]) -> StructType:
    """A struct of nullable fields from (name, type) pairs; Parquet columns are read as nullable anyway."""
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ATTRIBUTES = make_schema(("device_id", StringType()), ("event", StringType()), ("published_at", StringType()))

# Raw device messages as delivered: the body is base64 of a JSON payload.
TELEMETRY = make_schema(
    ("message_id", LongType()),
    ("attributes", ATTRIBUTES),
    ("data", StringType()),
    ("received_at", TimestampType()),
)

# Decoded payload of one message.
PAYLOAD = make_schema(
    ("message_id", LongType()), ("device_id", StringType()), ("received_at", TimestampType()),
    ("t", LongType()), ("at", LongType()), ("seq", LongType()), ("per", LongType()),
    ("cur", LongType()), ("lst", LongType()), ("use", LongType()), ("pts", ArrayType(LongType())),
    ("sig", DoubleType()), ("snr", DoubleType()), ("sgp", DoubleType()), ("sqp", DoubleType()),
    ("btv", DoubleType()), ("btp", DoubleType()), ("try", LongType()), ("v", StringType()),
)

# Device registry: which site a device meters and its liters per pulse.
METER_SITES = make_schema(("device_id", StringType()), ("site_id", StringType()),
                      ("liters_per_meter_pulse", DoubleType()))

# Stored usage intervals: an amount of water over [time_start, time_end].
USAGE = make_schema(
    ("insertId", StringType()), ("site_id", StringType()),
    ("time_start", TimestampType()), ("time_end", TimestampType()),
    ("usage_liters", DoubleType()), ("usage_meter_units", LongType()), ("meter_reading", LongType()),
)

# Stored device status rows, one per snapshot.
STATUS = make_schema(
    ("insertId", StringType()), ("site_id", StringType()), ("device_id", StringType()),
    ("time_generated", TimestampType()), ("time_sent", TimestampType()), ("time_received", TimestampType()),
    ("sequence", LongType()), ("meter_reading", LongType()),
    ("battery_pct", DoubleType()), ("battery_v", DoubleType()),
    ("wifi_strength_pct", DoubleType()), ("wifi_quality_pct", DoubleType()),
    ("wifi_signal_dbm", LongType()), ("wifi_snr_db", LongType()), ("network_retry_count", LongType()),
    ("firmware_version", StringType()),
)

# Raw level changes of a meter's switch (0 closed, 1 open).
SWITCH_EDGES = make_schema(("device_id", StringType()), ("ts", TimestampType()), ("level", IntegerType()))

# Requests to overwrite a device's pulse counter, with the count as typed.
COUNTER_FIXES = make_schema(("device_id", StringType()), ("called_at", TimestampType()), ("argument", StringType()))

# Past usage exported to text before validation.
HISTORY_IMPORT = make_schema(
    ("site_id", StringType()), ("time_start", StringType()), ("time_end", StringType()),
    ("usage_liters", StringType()), ("usage_meter_units", StringType()), ("meter_reading", StringType()),
)

# Billing periods per site.
BILLING_CYCLES = make_schema(("cycle_id", StringType()), ("site_id", StringType()),
                         ("cycle_start", TimestampType()), ("cycle_end", TimestampType()))

# Usage report rows.
USAGE_REPORT = make_schema(
    ("site_id", StringType()), ("label", StringType()),
    ("period_start", TimestampType()), ("period_end", TimestampType()),
    ("usage_liters", DoubleType()), ("usage_exact", BooleanType()),
    ("meter_reading", LongType()), ("meter_reading_exact", BooleanType()),
)

# Stored report rows after reconciliation: periods are identified by label only.
MERGED_REPORT = make_schema(
    ("site_id", StringType()), ("label", StringType()), ("usage_liters", DoubleType()),
    ("usage_exact", BooleanType()), ("meter_reading", LongType()), ("meter_reading_exact", BooleanType()),
)

TABLES = {
    "telemetry": TELEMETRY,
    "meter_sites": METER_SITES,
    "usage_log": USAGE,
    "status_log": STATUS,
    "switch_edges": SWITCH_EDGES,
    "counter_fixes": COUNTER_FIXES,
    "history_import": HISTORY_IMPORT,
    "billing_cycles": BILLING_CYCLES,
}
