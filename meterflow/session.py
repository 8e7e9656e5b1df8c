"""Session helpers: a configured SparkSession and a shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Makes Spark drop a query's shuffle files when the query ends, not when its driver next collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app: str = "meterflow", shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Return a SparkSession configured the way the jobs expect.

    The session time zone is UTC (all stored times are UTC instants; local
    times are always derived with an explicit zone), ANSI mode is on and
    adaptive query execution re-plans joins and coalesces partitions at run
    time.  ``autoBroadcastJoinThreshold`` is the size check behind every
    broadcast: a side is broadcast only when Spark's estimate is below it, and
    the join falls back to a sort-merge join otherwise.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.ansi.enabled": "true",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Tasks that list a table's date folders; by default each folder is a task of its own.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": "100",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Make the session time zone UTC, which every job's date arithmetic assumes."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system folder set by the operator.
    Only a local-mode session without the setting gets a fresh folder of its
    own, which is then registered as the session's checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running meterflow jobs")
    root = tempfile.mkdtemp(prefix="meterflow-")
    sc.setCheckpointDir(root)
    return root


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet in a new folder under the shared checkpoint root and continue from it.

    Used where one intermediate result feeds several branches of a job: its
    plan runs once, the lineage is cut (so a lost executor re-reads the
    written files instead of recomputing from the raw tables), later plans
    stay small, and later reads prune columns.  The shuffle files behind the result
    are dropped as soon as it is written.
    """
    spark = df.sparkSession
    folder = work_folder(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.mode("errorifexists").parquet(folder)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(folder)
