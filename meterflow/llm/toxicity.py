"""Toxicity scores by logistic regression on hashed word n-grams and skip-grams.

The model learns with FTRL-proximal: every weight has its own learning rate, and
an L1 penalty keeps all but the telling ones at zero, so what is sent to the
tasks that score documents stays small.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.components import join_small
from meterflow.llm.words import WHITE_SPACE, mix, word_hashes

#: Hash buckets of features, a power of two.
BUCKETS = 1 << 20
#: Words are what lies between white space and ASCII punctuation.
SEPARATORS = WHITE_SPACE + string.punctuation.encode()
STEM_BYTES = 6
#: Labelled documents that the model learns from at most: those whose ids have the smallest hashes.
TRAINING_DOCUMENTS = 8_000
EPOCHS = 8
#: The L1 penalty outweighs what a feature of one example can gather in all epochs.
ALPHA, BETA, L1, L2 = 1.0, 1.0, 12.0, 0.1
#: Score from which a document counts as toxic.
TOXIC_SCORE = 0.7


def features(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text the buckets of its words, their stems, word pairs and pairs with one word between them.

    Bucket 0 is in every text.  A stem is the first ``STEM_BYTES`` bytes, for languages that inflect.
    """
    words, stems = (word_hashes(texts, separators=SEPARATORS, stem=stem) for stem in (None, STEM_BYTES))
    for own, stem in zip(words, stems):
        pairs, skips = own[:-1] * np.uint64(3) + own[1:], own[:-2] * np.uint64(5) + own[2:]
        buckets = mix(np.concatenate([own, stem * np.uint64(7), pairs, skips])) & np.uint64(BUCKETS - 1)
        yield np.unique(np.append(buckets, np.uint64(0))).astype(np.int32)


def learned_weights(examples: list[tuple[np.ndarray, int]]) -> np.ndarray:
    """FTRL-proximal weights from (features, label) examples, taken in the given order ``EPOCHS`` times."""
    z, n = np.zeros(BUCKETS), np.zeros(BUCKETS)

    def weights(at) -> np.ndarray:
        own = z[at]
        return np.where(np.abs(own) > L1, -(own - np.sign(own) * L1) / ((BETA + np.sqrt(n[at])) / ALPHA + L2), 0.0)

    for _ in range(EPOCHS):
        for at, label in examples:
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            z[at] += gradient - (np.sqrt(n[at] + gradient * gradient) - np.sqrt(n[at])) / ALPHA * w
            n[at] += gradient * gradient
    return weights(slice(None))


def train(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Weights that aren't zero (``bucket``, ``weight``), learned from ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Rows without id or label are left out.  Without any example there are no weights.
    """
    chosen = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).where("doc_id is not null and toxic in (0, 1)")
    chosen = chosen.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    examples = join_small(texts, chosen, "doc_id")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = pa.array(list(features(batch.column("text"))), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"), buckets], names=["doc_id", "toxic", "buckets"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(own.values.to_numpy(), label) for batch in batches for own, label in zip(batch.column("buckets"), batch.column("toxic").to_pylist())]
        found = learned_weights(rows)
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(found[at])], names=["bucket", "weight"])

    # The sample is bounded by TRAINING_DOCUMENTS, and each step needs the last one's weights: one task learns.
    ordered = examples.mapInArrow(read, "doc_id long, toxic int, buckets array<int>").repartition(1)
    return ordered.sortWithinPartitions(F.xxhash64("doc_id")).mapInArrow(learn, "bucket int, weight double")


def score(documents: DataFrame, weights: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for each row; other columns are ignored and a null text is empty."""
    learned = weights.toPandas()
    dense = np.zeros(BUCKETS, np.float32)
    dense[learned["bucket"].to_numpy(np.int64)] = learned["weight"].to_numpy(np.float32)
    shared = documents.sparkSession.sparkContext.broadcast(dense)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.array([shared.value[own].sum(dtype=np.float64) for own in features(batch.column(1))])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-sums)), pa.float64())], names=["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scored, "doc_id long, score double")


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from learning: a third of all ids, by their checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Learn from ``labels`` but for the held-out third, and score every row of ``documents``."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    weights = train(documents, spark.read.parquet(f"{root}/labels.parquet").where(~held_out()))
    return score(documents, weights).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))
