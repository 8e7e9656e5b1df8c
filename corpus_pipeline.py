"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes (spark, docs, root), where
``docs`` has the columns of the table ``documents`` and ``root`` is the folder of
tables, and returns what it keeps; the last one returns packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.components import join_small
from meterflow.llm.decontamination import benchmark_overlaps
from meterflow.llm.jaccard_join import jaccard_components
from meterflow.llm.line_dedup import drop_repeated_lines
from meterflow.llm.packing import pack_documents
from meterflow.llm.quality_rules import judge
from meterflow.session import materialize


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` but for those with one of these ids."""
    return join_small(docs, ids.select("doc_id").distinct(), "doc_id", "left_anti")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return judge(docs, spark.read.parquet(f"{root}/labels.parquet")).where("kept").select("row.*")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut line runs that an earlier document has, and drop documents that consist of nothing else."""
    cut = drop_repeated_lines(docs).where("removed_lines = 0 or text != ''")
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return without(docs, materialize(jaccard_components(docs).where("doc_id != component_id").select("doc_id"), "near-copies"))


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of the table ``benchmark``."""
    leaks = benchmark_overlaps(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    return without(docs, materialize(leaks.select("doc_id"), "leaks"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", remove_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each stage's result is written before the next one reads it."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
