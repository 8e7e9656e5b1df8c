"""Device-health jobs over the stored status table or freshly ingested messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.config import DEFAULT_AS_OF, DEFAULT_TZ, HEARTBEAT_S
from meterflow.functions.localtime import as_instant
from meterflow.operators import health
from meterflow.plans.ingest import status_rows_of
from meterflow.session import use_utc
from meterflow.sources.tables import read_table


def _status(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "status_log")


def device_health_report(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                         tz: str = DEFAULT_TZ) -> DataFrame:
    """Health rows of each site for the 25 hours before as_of's hour ends, with publish and delivery delays."""
    return health.device_report(_status(spark, root), as_of, tz)


def telemetry_device_health_report(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                                   tz: str = DEFAULT_TZ) -> DataFrame:
    """The device health report computed from raw messages through the batch ingest rules, without writing."""
    return health.device_report(status_rows_of(spark, root), as_of, tz)


def device_metric_series(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                         tz: str = DEFAULT_TZ) -> DataFrame:
    """Long-format health series per site for sparklines."""
    return health.metric_series(device_health_report(spark, root, as_of, tz))


def latest_device_metrics(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                          tz: str = DEFAULT_TZ) -> DataFrame:
    """Newest non-null value of each health metric per site within the device report's range."""
    return health.latest_metrics(device_health_report(spark, root, as_of, tz),
                                 ["time_generated", "sequence", "publish_sec", "delivery_sec"])


def current_meter_reading(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                          tz: str = DEFAULT_TZ) -> DataFrame:
    """Each site's newest device report row: reading and time, even when the reading is null."""
    return health.current_reading(device_health_report(spark, root, as_of, tz))


def device_rows_last_per_second(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                                tz: str = DEFAULT_TZ) -> DataFrame:
    """One device report row per site and local second, the last one sent."""
    return health.last_per_label(device_health_report(spark, root, as_of, tz))


def silent_devices(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Devices silent for more than one heartbeat interval before as_of."""
    return health.silent_devices(_status(spark, root), as_instant(as_of), HEARTBEAT_S)


def device_delay_daily(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Daily publish and delivery delay statistics per device over the whole status table."""
    return health.delay_daily(_status(spark, root), tz)


def firmware_census(spark: SparkSession, root: str) -> DataFrame:
    """Devices per firmware version, by each device's newest status row."""
    return health.firmware_census(_status(spark, root))


def firmware_rollout_daily(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Devices per firmware version and local day, to follow a rollout."""
    return health.firmware_rollout(_status(spark, root), tz)


def snapshot_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Sequence, period, previous reading and use between consecutive stored snapshots of each device."""
    return health.snapshot_deltas(_status(spark, root))
