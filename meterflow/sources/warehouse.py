"""The warehouse: typed Parquet tables in a folder, created if absent and only ever appended to.

Tables live at ``<root>/<name>``.  Usage rows are partitioned by the UTC
date of ``time_end`` and status rows by the UTC date of ``time_generated``.
A report of a time range reads only its dates' folders (``read_stored`` with
``since``), and a write gathers the rows of a date first, so that its number of
files follows the date's size and not the number of tasks.  Writes only ever
append, and never remove a file:

* ``insert_new`` appends the rows whose key is not stored yet, so a replayed
  or repeated batch adds nothing (keyed tables: usage, status, quarantine);
* ``replace_table`` writes a table whose rows are refined over time, such as a
  stored report, as a whole, and ``read_replaced`` reads its newest content.
"""

from __future__ import annotations

import time
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

PART_COL = "date"


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a written table (its commit marker or Parquet files)."""
    fs, hpath = _jvm_path(spark, path)
    return bool(fs.exists(hpath))


def _with_partition(df: DataFrame, time_col: str | Column | None) -> DataFrame:
    """Add the date partition column: the UTC date of a timestamp column name or of an expression."""
    if time_col is None:
        return df
    ts = time_col if isinstance(time_col, Column) else F.col(time_col)
    return df.withColumn(PART_COL, F.to_date(ts))


def create_table(spark: SparkSession, path: str, schema: StructType, time_col: str | Column | None) -> None:
    """Create an empty table with ``schema`` at ``path`` unless one exists."""
    if table_exists(spark, path):
        return
    empty = _with_partition(spark.createDataFrame([], schema), time_col)
    writer = empty.write.mode("errorifexists")
    if time_col is not None:
        writer = writer.partitionBy(PART_COL)
    writer.parquet(path)


def read_stored(spark: SparkSession, path: str, schema: StructType, time_col: str | None,
                since: Column | None = None) -> DataFrame:
    """Scan a stored table with its fixed schema (the date partition column is hidden).

    With ``since``, only rows whose ``time_col`` isn't before that instant; older dates aren't read.
    """
    full = schema if time_col is None else StructType(schema.fields + [_date_field()])
    rows = spark.read.schema(full).parquet(path)
    if since is not None:
        rows = rows.where((F.col(PART_COL) >= F.to_date(since)) & (F.col(time_col) >= since))
    return rows.select(*schema.fieldNames())


def _date_field() -> StructField:
    return StructField(PART_COL, DateType(), True)


def _write(df: DataFrame, path: str) -> None:
    """Append rows to the table at ``path``, by date if they have the partition column.

    Rows of one date meet in one task; Spark splits dates that are too large for one file.
    """
    if PART_COL in df.columns:
        df.hint("rebalance", PART_COL).write.mode("append").partitionBy(PART_COL).parquet(path)
    else:
        df.write.mode("append").parquet(path)


def append(spark: SparkSession, df: DataFrame, path: str, time_col: str | None) -> None:
    """Append rows (already in the table's column order) to the table at ``path``."""
    _write(_with_partition(df, time_col), path)


def _reduce_by_key(df: DataFrame, keys: list[str], prefer: list[Column]) -> DataFrame:
    """One row per key: the row with the smallest ``prefer`` tuple (then the smallest row)."""
    rest = [c for c in df.columns if c not in keys]
    ranked = [p.alias(f"__p{i}") for i, p in enumerate(prefer)]
    best = F.min(F.struct(*ranked, *[F.col(c) for c in rest]))
    return df.groupBy(*keys).agg(best.alias("__b")).select(*keys, *[F.col(f"__b.{c}").alias(c) for c in rest]) \
        .select(*df.columns)


def insert_new(spark: SparkSession, df: DataFrame, path: str, schema: StructType, time_col: str | Column | None,
               keys: list[str], prefer: list[Column] | None = None) -> None:
    """Append to the table at ``path`` the rows of ``df`` whose key it does not hold yet.

    With ``prefer``, rows sharing a key are first reduced to the one with the
    smallest ``prefer`` tuple.  Keys are compared null-safely, against the
    stored partitions the new rows fall in only.  Nothing stored is ever
    rewritten or removed, so re-running or replaying a batch adds nothing,
    and when batches arrive in receipt order the first stored copy stays.
    """
    new = df.select(*schema.fieldNames())
    if prefer:
        new = _reduce_by_key(new, keys, prefer)
    new = _with_partition(new, time_col)
    existed = table_exists(spark, path)
    if existed:
        fields = schema.fields + ([_date_field()] if time_col is not None else [])
        stored = spark.read.schema(StructType(fields)).parquet(path)
        if time_col is not None:
            stored = stored.join(new.select(PART_COL).distinct(), PART_COL, "left_semi")
        held = stored.select(*[F.col(k).alias(f"__k_{k}") for k in keys])
        same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"__k_{k}")) for k in keys])
        new = new.join(held, same, "left_anti")
    _write(new, path)
    if not existed:
        # A first write of no rows leaves no files; make sure the table is there with its schema.
        create_table(spark, path, schema, time_col)


def replace_table(df: DataFrame, path: str, mine: list[str] | None = None) -> None:
    """Make ``df`` the content of the table at ``path``, which ``read_replaced`` scans.

    Each content is a folder of its own and counts once it is whole, so readers see
    the old or the new one.  A writer that replaces a table again and again keeps its folders in
    ``mine``; all but the newest two of these are removed, and no others.
    """
    folder = f"{path}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(folder)
    if mine is not None:
        mine.append(folder)
        while len(mine) > 2:
            fs, old = _jvm_path(df.sparkSession, mine.pop(0))
            fs.delete(old, True)


def read_replaced(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Scan the newest whole content of a table that ``replace_table`` writes; no rows if there is none."""
    if table_exists(spark, path):
        fs, folder = _jvm_path(spark, path)
        for name in sorted((entry.getPath().getName() for entry in fs.listStatus(folder)), reverse=True):
            if table_exists(spark, f"{path}/{name}/_SUCCESS"):
                return spark.read.schema(schema).parquet(f"{path}/{name}")
    return spark.createDataFrame([], schema)
