"""Read the fleet's tables from a folder with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from meterflow.schemas import TABLES, TELEMETRY


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` inside the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan table ``name`` under ``root`` with its declared schema (no inference)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


#: Column of ``read_messages`` with the text of a line that isn't a whole JSON object of a message.
BROKEN = "broken_line"


def read_messages(spark: SparkSession, path: str, streaming: bool = False, fmt: str = "parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in telemetry messages from Parquet files or JSON lines, as a batch or as a stream.

    The schema is always the fixed message schema.  JSON lines have one more
    column, ``broken_line``: it holds the line as it stands if it was cut short, isn't an
    object or has a field of another type, and is null for messages.  A stream
    reads new files as they land in ``path``.
    """
    reader, schema = (spark.readStream if streaming else spark.read), TELEMETRY
    if fmt == "json":
        schema = StructType([*schema, StructField(BROKEN, StringType())])
        reader = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", BROKEN)
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.schema(schema).format(fmt).load(path)
