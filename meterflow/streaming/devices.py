"""Switch edges and counter overwrites collected as they arrive, and the pulses and batches they settle.

Rows may arrive in any order and any time late, so no clock tells when a pulse
is final.  ``hold_stream`` therefore appends every row to a held table exactly
once, by date.  The caller of ``release`` names an ``until`` up to which all rows
have arrived; the last call leaves it out.  A release returns what no later
row can change and what no earlier one returned, so each pulse and batch is
released once, and all releases together equal the batch jobs.

A release reads only rows since the one before it.  What it needs of the past is
carried over per device: its last edge, the number and last close of its batches, and
the pulses of its open batch.  A busy device's new rows are still spread over tasks.

Releases are rows of a table in the given folder, written when all their results
are.  One that broke off has no such row: its results are never read, and the next
call does its work again.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from meterflow.config import DEBOUNCE_HOLD_MS
from meterflow.operators import pulses as ops
from meterflow.schemas import COUNTER_FIXES, SWITCH_EDGES, make_schema
from meterflow.sources.warehouse import PART_COL, read_stored, table_exists
from meterflow.streaming.tables import read_folder

#: Time column of each held table.
TIMES = {"edges": "ts", "fixes": "called_at"}
RELEASES = make_schema(("release", StringType()), ("until", TimestampType()), ("released_at", TimestampType()))
RESULTS = {
    "pulses": make_schema(("device_id", StringType()), ("pulse_time", TimestampType()), ("pulse_second", TimestampType())),
    "batches": make_schema(("device_id", StringType()), ("batch_no", LongType()), ("close_time", TimestampType()),
                           ("n_pulses", LongType()), ("first_pulse", TimestampType()), ("last_pulse", TimestampType())),
    "last_edges": SWITCH_EDGES,
    # The last close of each device with the number of its batches so far, and the pulses held since.
    "open_batches": make_schema(("device_id", StringType()), ("time", TimestampType()), ("kind", LongType()), ("n_batches", LongType())),
}


def hold_stream(spark: SparkSession, source: str, schema: StructType, held: str, checkpoint: str, time: str,
                max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Append the rows of files landing in ``source`` to the Parquet table ``held``, each once, by the date of ``time``."""
    rows = read_folder(spark, source, schema, max_files_per_trigger=max_files_per_trigger).withColumn(PART_COL, F.to_date(time))
    writer = rows.writeStream.format("parquet").partitionBy(PART_COL).option("path", held).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _held(spark: SparkSession, path: str, schema: StructType, time: str, since: Column | None, until: Column | None) -> DataFrame:
    rows = read_stored(spark, path, schema, time, since=since)
    return rows if until is None else rows.where(F.col(time) < until)


def released(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The ``pulses`` or ``batches`` of all releases in ``folder``."""
    rows = spark.read.schema(StructType([*RESULTS[name], StructField("release", StringType())])).parquet(f"{folder}/{name}")
    return rows.join(spark.read.schema(RELEASES).parquet(f"{folder}/releases"), "release", "left_semi").drop("release")


def release(spark: SparkSession, folder: str, edges: str, fixes: str | None = None, until: datetime | None = None) -> None:
    """Settle the held rows before ``until`` (UTC if it names no zone; all of them if left out) and add the results to ``folder``.

    ``edges`` and ``fixes`` are paths of held tables.  Without ``fixes`` only pulses are released, no batches.
    """
    before = None
    if table_exists(spark, f"{folder}/releases"):
        before = spark.read.schema(RELEASES).parquet(f"{folder}/releases").orderBy(F.desc("released_at")).first()
    if until is not None and until.tzinfo is None:
        until = until.replace(tzinfo=timezone.utc)
    since = F.lit(before.until) if before else None
    end = None if until is None else F.lit(until)
    name = uuid.uuid4().hex

    def carried(result: str) -> DataFrame:
        if before is None:
            return spark.createDataFrame([], RESULTS[result])
        rows = spark.read.schema(StructType([*RESULTS[result], StructField("release", StringType())])).parquet(f"{folder}/{result}")
        return rows.where(F.col("release") == before.release).drop("release")

    def write(df: DataFrame, result: str) -> DataFrame:
        """Add ``df`` to the folder as part of this release and scan it there."""
        df = df.select(*(F.col(f.name).cast(f.dataType) for f in RESULTS[result]))
        df.write.mode("append").parquet(f"{folder}/{result}/release={name}")
        return spark.read.schema(RESULTS[result]).parquet(f"{folder}/{result}/release={name}")

    # An edge is settled once its hold is over, so this release begins with those that were still held.
    hold = F.expr(f"INTERVAL {DEBOUNCE_HOLD_MS / 1000:.3f} SECONDS")
    rows = _held(spark, edges, SWITCH_EDGES, TIMES["edges"], None if since is None else since - hold, end).unionByName(carried("last_edges"))
    pulses = ops.debounce(rows)
    if since is not None:
        pulses = pulses.where(F.col("pulse_time") >= since)
    if end is not None:
        pulses = pulses.where(F.col("pulse_time") < end)
    pulses = write(pulses, "pulses")
    past = rows if end is None else rows.where(F.col("ts") < end - hold)
    write(past.groupBy("device_id").agg(F.max(F.struct("ts", "level")).alias("last")).select("device_id", "last.*"), "last_edges")

    if fixes is not None:
        earlier = carried("open_batches")
        asked = ops.accepted_fixes(_held(spark, fixes, COUNTER_FIXES, TIMES["fixes"], since, end))
        walked = ops.walked_batches(pulses, asked, earlier.select("device_id", "time", F.col("kind").cast("int")),
                                    None if until is None else spark.range(1).select(F.unix_seconds(end)).first()[0])
        counts = earlier.where(F.col("kind") == ops.CLOSED).select("device_id", "n_batches", F.col("time").alias("closed"))
        done = ops.number_batches(walked.where("close_s is not null")).join(counts, "device_id", "left")
        done = done.withColumn("batch_no", F.col("batch_no") + F.coalesce("n_batches", F.lit(0)))
        batches = write(done, "batches")
        closes = batches.groupBy("device_id").agg(F.max("close_time").alias("closed"), F.max("batch_no").alias("n_batches"))
        closes = closes.unionByName(counts).groupBy("device_id").agg(F.max("closed").alias("time"), F.max("n_batches").alias("n_batches"))
        open_pulses = walked.where("close_s is null").select("device_id", F.explode(F.transform("pulse_seconds", F.timestamp_seconds)).alias("time"))
        write(closes.withColumn("kind", F.lit(ops.CLOSED)).unionByName(open_pulses.withColumn("kind", F.lit(ops.PULSE)), allowMissingColumns=True),
              "open_batches")

    done = spark.range(1).select(F.lit(name).alias("release"), F.lit(until).cast("timestamp").alias("until"), F.current_timestamp().alias("released_at"))
    done.write.mode("append").parquet(f"{folder}/releases")
