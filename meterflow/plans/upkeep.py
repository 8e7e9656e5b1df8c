"""Upkeep jobs over the stored usage table; each writes a new table and leaves the old one as it is."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from meterflow.config import DEFAULT_AS_OF, DEFAULT_TZ
from meterflow.operators.periods import hour_grid
from meterflow.operators.upkeep import distinct_rows, merge_old_pulses, repair_summary
from meterflow.schemas import USAGE
from meterflow.session import use_utc, work_folder
from meterflow.sources import warehouse
from meterflow.sources.tables import read_table

#: A usage table whose old pulses were merged: how many rows each merged row stands for.
COMPACTED = StructType(USAGE.fields + [StructField("n_merged", LongType(), True)])
#: A repaired usage table: how often each row had been stored.
REPAIRED = StructType(USAGE.fields + [StructField("copies", LongType(), True)])


def compact_usage(spark: SparkSession, usage: DataFrame, path: str, as_of: str = DEFAULT_AS_OF, tz: str = DEFAULT_TZ) -> None:
    """Write ``usage`` to a new table at ``path`` with single pulses merged by day where no report needs them singly.

    Hourly and minutely reports look back to the start of the hourly report's range; older rows only meet whole days.
    """
    warehouse.append(spark, merge_old_pulses(usage, hour_grid(as_of, tz).range_start, tz), path, "time_end")


def compacted_usage_log(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    """The usage table rewritten with its old single-pulse rows merged into one per site and local day."""
    use_utc(spark)
    path = work_folder(spark, "compacted-usage")
    compact_usage(spark, read_table(spark, root, "usage_log"), path, as_of, tz)
    return warehouse.read_stored(spark, path, COMPACTED, "time_end")


def usage_table_repair(spark: SparkSession, root: str) -> DataFrame:
    """Write the usage table without repeated rows, and report per site what its reports overcounted.

    Different rows that share an ``insertId`` are kept and counted: which is right can't be told from the table.
    """
    use_utc(spark)
    path = work_folder(spark, "repaired-usage")
    warehouse.append(spark, distinct_rows(read_table(spark, root, "usage_log")), path, "time_end")
    return repair_summary(warehouse.read_stored(spark, path, REPAIRED, "time_end"))
