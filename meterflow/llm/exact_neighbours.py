"""Exact top-k search over vectors, one term at a time.

A term is a vector component.  Each batch of rows becomes an inverted index: per
term, the rows where it isn't zero and their weights.  A query scatters its
weight times each posting into an array with one score per row, term after term,
and a partition selection takes the highest scores.  The selections of all
batches and tasks are merged by rank.  Every row is scored: nothing is pruned.

Vectors that are null or hold a null or non-finite component take no part, and
shorter ones count as padded with zeros.  A query never finds rows of its own id,
rows that are repeated are ranked each, and equal scores go to the smaller id.  Of
queries with the same id, the one with the smallest vector asks.
Scores are exact while below 2^53.  An empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.llm.vector_cells import Search, best, matrix, meet, usable, whole

MATCHES = "query_id long, id long, score long"


class TermSearch(Search):
    """The ``count`` best rows of each query, by term-at-a-time scores."""

    def __init__(self, queries: pa.Table, count: int, scale: int):
        self.ids, self.weights = queries.column("id").to_numpy(), matrix(queries.column("vector"), scale)
        self.count, self.scale = count, scale
        self.found = [(np.zeros(0, np.int64), np.zeros(0))] * len(self.ids)

    def add(self, rows: pa.RecordBatch) -> None:
        ids = rows.column("id").to_numpy()
        order = np.argsort(ids, kind="stable")
        ids, values = ids[order], np.ascontiguousarray(matrix(rows.column("vector"), self.scale)[order].T)
        postings = []
        for column in values:
            at = np.flatnonzero(column)
            # A term that most rows have is cheaper to add to all of them; the others gain a zero.
            postings.append((slice(None), column) if 2 * len(at) > len(ids) else (at, column[at]))
        firsts, lasts = np.searchsorted(ids, self.ids, "left"), np.searchsorted(ids, self.ids, "right")
        for k, weights in enumerate(self.weights):
            scores = np.zeros(len(ids))
            for term in np.flatnonzero(weights[: len(postings)]):
                at, posting = postings[term]
                scores[at] += weights[term] * posting
            scores[firsts[k] : lasts[k]] = -np.inf
            top = best(scores, self.count)
            top = top[scores[top] > -np.inf]
            held, kept = self.found[k]
            held, kept = np.concatenate([held, ids[top]]), np.concatenate([kept, scores[top]])
            top = np.lexsort((held, -kept))[: self.count]
            self.found[k] = held[top], kept[top]

    def results(self) -> pa.RecordBatch:
        found = [np.concatenate(x) for x in zip(*self.found)]
        queries = np.repeat(self.ids, [len(x) for x, _ in self.found])
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (queries, found[0], whole(found[1]))], names=["query_id", "id", "score"])


def nearest(vectors: DataFrame, is_query: Column, count: int, scale: int = 256, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id`` and ``score`` of each query's ``count`` highest inner products.

    Queries are the rows of ``vectors`` where ``is_query`` holds.  Components count
    as floor(``scale`` * component), so scores are whole numbers.
    """
    rows = vectors.where(usable(vector) & F.col(id).isNotNull())
    queries, rows = (df.select(F.col(id).cast("long").alias("id"), F.col(vector).alias("vector")) for df in (rows.where(is_query), rows))
    queries = queries.groupBy("id").agg(F.min("vector").alias("vector"))
    found = meet(queries, rows, lambda held: TermSearch(held, count, scale), MATCHES)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "id", "score")


def five_nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest rows of ``embeddings`` to each vector whose id is divisible by 50."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest(vectors, F.col("vec_id") % 50 == 0, 5).withColumnRenamed("id", "vec_id")
