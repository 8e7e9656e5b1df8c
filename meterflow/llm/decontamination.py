"""Benchmark passages in training documents, found by spaced seeds.

A seed hashes only the word positions that its mask keeps, so a passage is found
although words at the other positions were replaced.  Seeds of the documents are
joined with those of the benchmark; around each hit the two texts are compared
word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.components import join_small
from meterflow.llm.words import mix, signed, word_hashes
from meterflow.session import materialize

#: Word positions that a seed keeps (1) or ignores (0).  However its replaced words lie, each overlap of 11 words or
#: more with ``SAME_PERCENT`` equal ones has a seed of these.
MASKS = ("11111", "111011", "1101011")
#: Words in an overlap, or in all of a shorter benchmark item, from which a document counts as contaminated.
OVERLAP_WORDS = 13
#: Least share of equal words in an overlap, in percent.
SAME_PERCENT = 80
#: Long words in the bit table of benchmark seeds that every task gets (4 MB whatever the benchmark's size).
TABLE_WORDS = 1 << 19


def spaced_seeds(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start positions of the seeds of all masks that fit into a text."""
    hashes, starts = [], []
    for number, mask in enumerate(MASKS):
        n = len(words) - len(mask) + 1
        if n > 0:
            total = np.full(n, number + 1, np.uint64)
            for k in (k for k, kept in enumerate(mask) if kept == "1"):
                total = total * np.uint64(0x9E3779B97F4A7C15) + words[k : k + n]
            hashes.append(mix(total))
            starts.append(np.arange(n))
    return (np.concatenate(hashes), np.concatenate(starts)) if hashes else (np.zeros(0, np.uint64), np.zeros(0, int))


def longest_similar(same: np.ndarray) -> tuple[int, int]:
    """Start and end of the longest stretch with ``SAME_PERCENT`` in 100 equal words or more.

    A different word costs as much as the equal words that the percentage asks for
    it, so these are the stretches over which the running total doesn't fall.
    """
    total = np.concatenate([[0], np.cumsum(np.where(same, 100 - SAME_PERCENT, -SAME_PERCENT))])
    starts = np.searchsorted(-np.minimum.accumulate(total), -total)  # the first total that is no higher
    end = int(np.argmax(np.arange(len(total)) - starts))
    return int(starts[end]), end


def overlap(document: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int]:
    """Start, words and equal words of the longest overlap, the item's first word lying at ``shift`` in the document.

    Item words before or after the document's text count as different ones, so the start can be negative.
    """
    first, last = max(0, shift), min(len(document), shift + len(item))
    same = np.zeros(len(item), bool)
    same[first - shift : last - shift] = document[first:last] == item[first - shift : last - shift]
    start, end = longest_similar(same)
    return shift + start, end - start, int(same[start:end].sum())


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``start_word``, ``n_words`` and ``n_same`` of each benchmark passage in a document.

    Words are compared with A-Z as a-z.  A passage counts from ``OVERLAP_WORDS``
    words on (or all words of a shorter item), of which ``SAME_PERCENT`` in 100 must
    be equal; per document and item the one with the most equal words is returned.  Where the
    document begins or ends within an item, the missing words count as different and aren't
    part of ``n_words``.  Items shorter than the shortest mask, and rows without id or text,
    match nothing.  Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("item_id is not null").distinct()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = list(word_hashes(batch.column(1)))
            seeds = [[(s, a) for s, a in zip(signed(h).tolist(), at.tolist())] for h, at in map(spaced_seeds, words)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([signed(w) for w in words], pa.list_(pa.int64())),
                 pa.array([[s for s, _ in own] for own in seeds], pa.list_(pa.int64())),
                 pa.array([[a for _, a in own] for own in seeds], pa.list_(pa.int64()))],
                names=["item_id", "item_words", "seeds", "starts"])

    items = items.mapInArrow(hashed, "item_id long, item_words array<long>, seeds array<long>, starts array<long>")
    seeds = items.select("item_id", F.explode(F.arrays_zip("seeds", "starts")).alias("s")).select("item_id", F.col("s.seeds").alias("seed"), F.col("s.starts").alias("item_start"))
    bits = seeds.groupBy(F.shiftrightunsigned("seed", 6).bitwiseAND(TABLE_WORDS - 1).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(seed & 63 as int)))").alias("bits")).toPandas()
    table = np.zeros(TABLE_WORDS, np.uint64)
    table[bits["word"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.int64).view(np.uint64)
    shared = documents.sparkSession.sparkContext.broadcast(table)

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            found, rows = [], []
            for row, words in enumerate(word_hashes(batch.column(1))):
                own, starts = spaced_seeds(words)
                hit = known[(own >> np.uint64(6)) & np.uint64(TABLE_WORDS - 1)] >> (own & np.uint64(63)) & np.uint64(1) == 1
                if hit.any():
                    found.append((signed(own[hit]), starts[hit]))
                    rows += [row] * int(hit.sum())
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), pa.array(np.concatenate([s for s, _ in found])),
                                                  pa.array(np.concatenate([a for _, a in found]))], names=["doc_id", "seed", "start"])

    matched = texts.mapInArrow(hits, "doc_id long, seed long, start long").join(seeds, "seed")
    shifts = materialize(matched.select("doc_id", "item_id", (F.col("start") - F.col("item_start")).alias("shift")).distinct(), "shifts")
    wanted = join_small(shifts, items.select("item_id", "item_words"), "item_id", values="size(item_words)")
    compared = join_small(texts, shifts.select("doc_id").distinct(), "doc_id", "left_semi").join(wanted, "doc_id")

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for k, words in enumerate(word_hashes(batch.column("text"))):
                item = batch.column("item_words")[k].values.to_numpy(zero_copy_only=False).view(np.uint64)
                start, size, same = overlap(words, item, batch.column("shift")[k].as_py())
                if size >= min(len(item), OVERLAP_WORDS):
                    begin, end = max(0, start), min(len(words), start + size)
                    rows.append((batch.column("doc_id")[k].as_py(), batch.column("item_id")[k].as_py(), begin, end - begin, same))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                 names=["doc_id", "item_id", "start_word", "n_words", "n_same"])

    found = compared.mapInArrow(verified, "doc_id long, item_id long, start_word long, n_words long, n_same long")
    best = found.groupBy("doc_id", "item_id").agg(F.max(F.struct("n_same", "n_words", (-F.col("start_word")).alias("before"))).alias("best"))
    return best.select("doc_id", "item_id", (-F.col("best.before")).alias("start_word"), "best.n_words", "best.n_same")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Passages of the table ``benchmark`` in ``documents``."""
    return benchmark_overlaps(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
