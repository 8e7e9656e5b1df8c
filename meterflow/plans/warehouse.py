"""Warehouse jobs: open tables, import history, export documents, combined reports and ingest quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.config import DEFAULT_AS_OF, DEFAULT_TZ
from meterflow.operators.decode import decode_with_reason
from meterflow.operators.dedup import drop_redeliveries
from meterflow.operators.registry import unknown_devices
from meterflow.operators.reports import usage_report
from meterflow.plans.health import device_health_report
from meterflow.plans.ingest import capture
from meterflow.plans.reports import usage_report_daily
from meterflow.schemas import TABLES, USAGE
from meterflow.session import materialize, use_utc, work_folder
from meterflow.sources import history, warehouse
from meterflow.sources.capture import stored
from meterflow.sources.export import device_documents, usage_documents, write_documents
from meterflow.sources.tables import read_table, table_path


def save(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in a new folder under the checkpoint root and scan the written table."""
    folder = work_folder(spark, name)
    df.write.mode("errorifexists").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def open_warehouse_tables(spark: SparkSession, root: str) -> DataFrame:
    """Create the registry, usage and status tables under ``root`` with their fixed schemas if absent, then scan them.

    Existing tables are left untouched.  Returns one row per table with its
    name, row count and column names, counted on the executors.
    """
    use_utc(spark)
    summaries = []
    for name in ("meter_sites", "usage_log", "status_log"):
        warehouse.create_table(spark, table_path(root, name), TABLES[name], None)
        df = read_table(spark, root, name)
        summaries.append(df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table"), "n_rows", F.lit(",".join(df.columns)).alias("columns")))
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


def _import(spark: SparkSession, root: str) -> str:
    use_utc(spark)
    store = work_folder(spark, "history")
    history.import_history(spark, read_table(spark, root, "history_import"), read_table(spark, root, "meter_sites"),
                           f"{store}/usage_data", f"{store}/history_rejects")
    return store


def import_usage_history(spark: SparkSession, root: str) -> DataFrame:
    """Validate the exported history and append the valid rows to a usage table; scan what was stored."""
    store = _import(spark, root)
    return warehouse.read_stored(spark, f"{store}/usage_data", USAGE, "time_end")


def history_import_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Exported history rows that cannot be imported, with the first failing check, as written by the import."""
    store = _import(spark, root)
    return history.stored_rejects(spark, f"{store}/history_rejects")


def report_documents(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    """The daily report as one JSON document per site, written to a folder and scanned back."""
    docs = usage_documents(usage_report_daily(spark, root, as_of, tz), as_of)
    folder = work_folder(spark, "report-documents")
    write_documents(docs, folder)
    return spark.read.schema(docs.schema).json(folder)


def device_report_documents(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                            tz: str = DEFAULT_TZ) -> DataFrame:
    """The device health report as one JSON document per site, written to a folder and scanned back."""
    docs = device_documents(device_health_report(spark, root, as_of, tz), as_of)
    folder = work_folder(spark, "device-documents")
    write_documents(docs, folder)
    return spark.read.schema(docs.schema).json(folder)


def combined_monthly_report(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                            tz: str = DEFAULT_TZ) -> DataFrame:
    """The monthly report over stored usage, imported history and newly captured messages together.

    The stored usage table stays as it is; validated history and the usage
    rows of newly captured messages are appended to a table of added rows,
    with no merging across the sources, and the report runs over both tables
    and is written.
    """
    use_utc(spark)
    store = capture(spark, root)
    added = f"{store}/added_usage"
    checked = history.checked_history(read_table(spark, root, "history_import"),
                                      read_table(spark, root, "meter_sites"))
    warehouse.append(spark, history.history_usage(checked), added, "time_end")
    warehouse.append(spark, stored(spark, store, "usage_data"), added, "time_end")
    usage = read_table(spark, root, "usage_log").unionByName(warehouse.read_stored(spark, added, USAGE, "time_end"))
    return save(spark, usage_report(usage, "monthly", as_of, tz), "combined-monthly-report")


def _decoded(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct message once with its reason and payload, written once for the several counts below."""
    use_utc(spark)
    return materialize(decode_with_reason(read_table(spark, root, "telemetry")).dropDuplicates(["message_id"]))


def approx_active_devices_daily(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct devices sending valid messages per UTC day, with the exact message count.

    ``approx_count_distinct`` keeps a HyperLogLog++ sketch per day and merges
    sketches across partitions, so memory does not grow with the devices.
    """
    use_utc(spark)
    valid = decode_with_reason(read_table(spark, root, "telemetry")).where(F.col("reason").isNull()) \
        .dropDuplicates(["message_id"])
    return (valid.groupBy(F.to_date("received_at").alias("day"))
            .agg(F.approx_count_distinct("device_id", rsd).alias("devices"), F.count(F.lit(1)).alias("messages")))


def message_quality_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily ingest quality: rows, distinct messages, rejects by kind, unknown devices and resent copies."""
    use_utc(spark)
    telemetry = read_table(spark, root, "telemetry")
    day = F.to_date("received_at").alias("day")
    raw = telemetry.groupBy(day).agg(F.count(F.lit(1)).alias("rows"),
                                     F.count_distinct("message_id").alias("distinct_messages"))
    decoded = _decoded(spark, root)
    reason = F.col("reason")
    rejected = decoded.where(reason.isNotNull()).groupBy(day).agg(
        F.count(F.lit(1)).alias("rejected"),
        F.count_if(~reason.isin("no_device", "missing_field")).alias("bad_body"),
        F.count_if(reason == "missing_field").alias("missing_field"))
    valid = decoded.where(reason.isNull())
    unknown = unknown_devices(valid, read_table(spark, root, "meter_sites")).groupBy(day) \
        .agg(F.count(F.lit(1)).alias("unknown"))
    all_copies = valid.groupBy(day).agg(F.count(F.lit(1)).alias("__valid"))
    kept = drop_redeliveries(valid).groupBy(day).agg(F.count(F.lit(1)).alias("__kept"))
    out = (raw.join(rejected, "day", "left").join(unknown, "day", "left").join(all_copies, "day", "left")
           .join(kept, "day", "left"))
    zero = F.lit(0).cast("bigint")
    return out.select("day", "rows", "distinct_messages",
                      *[F.coalesce(F.col(c), zero).alias(c) for c in ("rejected", "bad_body", "missing_field",
                                                                     "unknown")],
                      (F.coalesce(F.col("__valid"), zero) - F.coalesce(F.col("__kept"), zero)).alias("resent"))
