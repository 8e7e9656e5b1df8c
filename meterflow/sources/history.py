"""Import past usage exported as text: validate every row, append the valid ones as history intervals.

Checks, first failing wins:

    no_site        site_id is blank after trimming
    unknown_site   the trimmed site_id is not a registry site (case matters)
    bad_time       a time is null or neither 'yyyy-MM-dd HH:mm:ss' (UTC) nor ISO-8601
                   'yyyy-MM-ddTHH:mm:ss[.fraction]' with 'Z' or '+hh:mm'/'-hh:mm'
    bad_liters     usage_liters is not a finite decimal number with '.' as separator
    bad_number     a non-blank unit count or reading is not an integer

The registry check is a join against the distinct registry sites (which
grow with the number of devices), so no site list is collected or broadcast
unchecked.  Valid rows keep backward intervals and negative liters;
exactly repeated rows become one, so an import can be re-run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from meterflow.schemas import USAGE
from meterflow.schemas import HISTORY_IMPORT
from meterflow.sources.warehouse import insert_new

HISTORY_COLUMNS = ["site_id", "time_start", "time_end", "usage_liters", "usage_meter_units", "meter_reading"]
HISTORY_REASONS = ["no_site", "unknown_site", "bad_time", "bad_liters", "bad_number"]

_PLAIN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
_ISO = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"
_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"
_INTEGER = r"^[+-]?\d+\z"


def parse_time(text: Column) -> Column:
    """A UTC instant from either accepted time format; null when the text is not one of them."""
    plain = F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss"))
    iso = text.try_cast("timestamp")
    return (F.when(text.rlike(_PLAIN), plain)
            .when(text.rlike(_ISO), iso))


def _strip(text: Column) -> Column:
    """``text`` without white space of any kind around it."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+\z", "")


def _blank(text: Column) -> Column:
    return text.isNull() | (_strip(text) == "")


def _integer(text: Column) -> Column:
    """The integer in ``text`` (surrounding blanks allowed); null when blank or not an integer."""
    t = _strip(text)
    return F.when(t.rlike(_INTEGER), t.try_cast("bigint"))


def checked_history(history: DataFrame, sites: DataFrame) -> DataFrame:
    """History rows with ``reason`` (null when valid) and their typed usage columns."""
    known = sites.select(F.col("site_id").alias("__known")).distinct()
    site = _strip(F.col("site_id"))
    rows = history.select(*HISTORY_COLUMNS, site.alias("__site"))
    joined = rows.join(known, F.col("__site") == F.col("__known"), "left")
    start, end = parse_time(F.col("time_start")), parse_time(F.col("time_end"))
    liters = F.when(F.col("usage_liters").rlike(_DECIMAL), F.col("usage_liters").try_cast("double"))
    bad_number = ((~_blank(F.col("usage_meter_units")) & _integer(F.col("usage_meter_units")).isNull())
                  | (~_blank(F.col("meter_reading")) & _integer(F.col("meter_reading")).isNull()))
    reason = (F.when(F.coalesce(F.col("__site"), F.lit("")) == "", F.lit("no_site"))
              .when(F.col("__known").isNull(), F.lit("unknown_site"))
              .when(start.isNull() | end.isNull(), F.lit("bad_time"))
              .when(liters.isNull() | F.isnan(liters) | (F.abs(liters) == float("inf")), F.lit("bad_liters"))
              .when(bad_number, F.lit("bad_number")))
    return joined.select(*HISTORY_COLUMNS, reason.alias("reason"), F.col("__site").alias("__site"),
                         start.alias("__start"), end.alias("__end"), liters.alias("__liters"),
                         _integer(F.col("usage_meter_units")).alias("__units"),
                         _integer(F.col("meter_reading")).alias("__reading"))


def history_rejects(checked: DataFrame) -> DataFrame:
    """The rejected rows as given, each with its reason."""
    return checked.where(F.col("reason").isNotNull()).select(*HISTORY_COLUMNS, "reason")


def history_usage(checked: DataFrame) -> DataFrame:
    """Valid rows as usage table rows, exact repeats collapsed; insertId is 'import:site:end seconds'."""
    valid = checked.where(F.col("reason").isNull())
    insert_id = F.concat(F.lit("import:"), F.col("__site"), F.lit(":"), F.unix_seconds(F.col("__end")).cast("string"))
    return valid.select(insert_id.alias("insertId"), F.col("__site").alias("site_id"),
                        F.col("__start").alias("time_start"), F.col("__end").alias("time_end"),
                        F.col("__liters").alias("usage_liters"), F.col("__units").alias("usage_meter_units"),
                        F.col("__reading").alias("meter_reading")).distinct()


REJECT_TABLE = StructType(HISTORY_IMPORT.fields + [StructField("reason", StringType(), True),
                                                  StructField("copies", LongType(), True)])


def import_history(spark: SparkSession, history: DataFrame, sites: DataFrame, usage_table: str,
                   rejects_table: str) -> None:
    """Append the valid history rows to the usage table and the rejects, with reasons, to the rejects table.

    Usage rows are keyed by the whole row and rejects by the whole row and
    reason (with the number of identical copies), and only new keys are
    appended, so importing the same export again adds nothing.
    """
    checked = checked_history(history, sites)
    insert_new(spark, history_usage(checked), usage_table, USAGE, "time_end", USAGE.fieldNames())
    counted = history_rejects(checked).groupBy(*HISTORY_COLUMNS, "reason").agg(F.count(F.lit(1)).alias("copies"))
    insert_new(spark, counted, rejects_table, REJECT_TABLE, None, HISTORY_COLUMNS + ["reason"])


def stored_rejects(spark: SparkSession, rejects_table: str) -> DataFrame:
    """The rejected rows of the rejects table, each repeated as often as it was exported."""
    stored = spark.read.schema(REJECT_TABLE).parquet(rejects_table)
    return stored.select(*HISTORY_COLUMNS, "reason", F.explode(F.sequence(F.lit(1).cast("bigint"),
                                                                         F.col("copies"))).alias("__n")) \
        .drop("__n")
