"""Fuzzy passages that repeat across documents, found by collinear chaining.

Sampled word runs (seeds) are joined with the first document that has them.
Matches of two documents that follow each other in both are chained, with a cost
for gaps, by dynamic programming over a Fenwick tree; each chain's two passages
are then aligned word by word.  Every match points at one earlier document, so a
passage that thousands share makes a row for each, not for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.components import join_small
from meterflow.llm.words import shingles, signed, word_hashes
from meterflow.session import materialize

#: Words of a seed.
SEED_WORDS = 8
#: Seeds of which the one with the smallest hash is kept; equal stretches of both numbers less one share a seed.
SEED_WINDOW = 12
#: Words in a reported passage.
PASSAGE_WORDS = 50
#: Equal words in a reported passage, in percent.
SAME_PERCENT = 80
#: What a word of gap costs against a matched seed's words; a gap of more than 80 words in both texts ends a chain.
GAP_COST = SEED_WORDS / 160
#: Words per row of a text that passages are read from.
BLOCK_WORDS = 64


def sampled_seeds(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and positions of a text's seeds: the least of every window."""
    if len(words) < SEED_WORDS:
        return words[:0], np.zeros(0, int)
    hashes = shingles(words, SEED_WORDS)
    # Of one word said over and over, every window would pick another copy of the same seed.
    begins = np.concatenate([[0], np.flatnonzero(hashes[1:] != hashes[:-1]) + 1])
    within = np.arange(len(hashes)) - np.repeat(begins, np.diff(np.append(begins, len(hashes))))
    ranked = np.where(within % SEED_WINDOW == 0, hashes, ~np.uint64(0))
    windows = np.lib.stride_tricks.sliding_window_view(ranked, min(SEED_WINDOW, len(hashes)))
    at = np.unique(windows.argmin(1) + np.arange(len(windows)))
    return hashes[at], at


def chains(here: list[int], there: list[int]) -> list[list[int]]:
    """Chains of matches (numbers into both lists, sorted by ``here``), best first; each match is in one at most.

    A chain scores the words of its seeds less ``GAP_COST`` for each word between
    them.  That cost splits into a part of either match, so the best chain to
    continue is a prefix maximum over positions in the other text.
    """
    ranks = {p: k + 1 for k, p in enumerate(sorted(set(there)))}
    tree: list[tuple[float, int]] = [(-1e300, -1)] * (len(ranks) + 1)
    score, before = [0.0] * len(here), [-1] * len(here)
    waiting: list[int] = []
    for k, (a, b) in enumerate(zip(here, there)):
        if waiting and here[waiting[0]] < a:  # a match may only follow those further up in both texts
            for j in waiting:
                entry, at = (score[j] + GAP_COST * (here[j] + there[j]), j), ranks[there[j]]
                while at < len(tree):
                    tree[at] = max(tree[at], entry)
                    at += at & -at
            waiting = []
        best, at = (-1e300, -1), ranks[b] - 1
        while at:
            best = max(best, tree[at])
            at -= at & -at
        joined = best[0] - GAP_COST * (a + b)
        score[k], before[k] = (joined + SEED_WORDS, best[1]) if joined > 0 else (SEED_WORDS, -1)
        waiting.append(k)
    used, found = set(), []
    for k in sorted(range(len(here)), key=score.__getitem__, reverse=True):
        chain = []
        while k >= 0 and k not in used:
            used.add(k)
            chain.append(k)
            k = before[k]
        if chain:
            found.append(chain[::-1])
    return found


def aligned(a: np.ndarray, b: np.ndarray, here: list[int], there: list[int]) -> tuple[int, int, int, int, int]:
    """Align two passages along a chain: start and end in ``a``, start and end in ``b``, and equal words.

    Between two seeds the texts run side by side; where they are shifted against
    each other, the words go to whichever side matches more.  The ends are trimmed or
    extended to the best scoring stretch.
    """
    same, at_a, at_b = [], [], []

    def side_by_side(start: int, end: int, shift: int) -> np.ndarray:
        return a[start:end] == b[start - shift : end - shift]

    shift = here[0] - there[0]
    start = max(0, shift)
    for k in range(len(here)):
        if k + 1 < len(here):
            next_shift, end = here[k + 1] - there[k + 1], here[k + 1]
        else:
            next_shift, end = shift, min(len(a), len(b) + shift)
        if next_shift != shift:
            n = max(0, min(end - start, there[k + 1] - (start - shift)))
            left, right = side_by_side(start, start + n, shift), side_by_side(end - n, end, next_shift)
            kept = int(np.argmax(np.concatenate([[0], np.cumsum(left)]) + np.append(np.cumsum(right[::-1])[::-1], 0)))
            parts = [(start, start + kept, shift), (end - n + kept, end, next_shift)]
        else:
            parts = [(start, end, shift)]
        for first, last, own in parts:
            if last > first:
                same.append(side_by_side(first, last, own))
                at_a.append(np.arange(first, last))
                at_b.append(np.arange(first, last) - own)
        start, shift = max(start, end), next_shift
    if not same:
        return 0, 0, 0, 0, 0
    same, at_a, at_b = np.concatenate(same), np.concatenate(at_a), np.concatenate(at_b)
    total = np.concatenate([[0], np.cumsum(np.where(same, 100 - SAME_PERCENT, -SAME_PERCENT))])
    lowest = np.minimum.accumulate(total)
    last = int(np.argmax(total - lowest))
    first = int(np.flatnonzero(total[: last + 1] == lowest[last])[-1])
    if last <= first:
        return 0, 0, 0, 0, 0
    return int(at_a[first]), int(at_a[last - 1]) + 1, int(at_b[first]), int(at_b[last - 1]) + 1, int(same[first:last].sum())


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Passages of ``PASSAGE_WORDS`` words or more that an earlier document has too, up to ``SAME_PERCENT`` in 100 equal words.

    Columns: ``doc_id``, ``start_word``, ``end_word``, the same of the earlier
    document with ``first_`` before them, and ``n_same`` equal words.  Words are compared
    with A-Z as a-z.  Texts shorter than a passage, and rows without ``doc_id``,
    have none; rows that repeat a ``doc_id`` must have the same text and count once.
    Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sampled_seeds(words) for words in word_hashes(batch.column(1))]
            rows = np.repeat(np.arange(len(found)), [len(at) for _, at in found])
            if len(rows):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array(signed(np.concatenate([s for s, _ in found]))),
                     pa.array(np.concatenate([at for _, at in found]).astype(np.int32))], names=["doc_id", "seed", "word"])

    sampled = texts.mapInArrow(seeds, "doc_id long, seed long, word int")
    first = sampled.groupBy("seed").agg(F.min(F.struct("doc_id", "word")).alias("first"), F.max("doc_id").alias("last")).where("first.doc_id < last")
    matches = sampled.join(first, "seed").where("doc_id > first.doc_id").select(
        "doc_id", F.col("first.doc_id").alias("first_id"), "word", F.col("first.word").alias("first_word")).distinct()

    def chained(table: pa.Table) -> Iterator[tuple]:
        doc, first_id, word, first_word = (table.column(k).to_numpy() for k in range(4))
        cuts = np.flatnonzero((np.diff(doc) != 0) | (np.diff(first_id) != 0)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(doc)]):
            here, there = word[a:b].tolist(), first_word[a:b].tolist()
            covered: list[tuple[int, int]] = []
            for chain in chains(here, there):
                own, theirs = [here[k] for k in chain], [there[k] for k in chain]
                if any(start <= own[0] and own[-1] <= end for start, end in covered):
                    continue  # a better chain already links these words with the other document
                covered.append((own[0] - SEED_WINDOW, own[-1] + SEED_WINDOW))
                margin = SEED_WORDS + SEED_WINDOW + PASSAGE_WORDS
                if own[-1] - own[0] + 2 * margin >= PASSAGE_WORDS:
                    yield int(doc[a]), int(first_id[a]), own, theirs

    def chain_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Batches come sorted by document, so only the last one's rows wait for the next batch."""
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]).combine_chunks() if held is not None else table
            doc = table.column(0).to_numpy()
            cut = int(np.searchsorted(doc, doc[-1])) if len(doc) else 0
            yield from batch_of(chained(table.slice(0, cut)) if cut else ())
            held = table.slice(cut)
        if held is not None and held.num_rows:
            yield from batch_of(chained(held))

    def batch_of(rows) -> Iterator[pa.RecordBatch]:
        rows = list(rows)
        if rows:
            types = [pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["doc_id", "first_id", "words", "first_words"])

    sorted_matches = matches.repartition("doc_id").sortWithinPartitions("doc_id", "first_id", "word", "first_word")
    found = materialize(sorted_matches.mapInArrow(chain_all, "doc_id long, first_id long, words array<int>, first_words array<int>")
                        .withColumn("chain", F.xxhash64("doc_id", "first_id", "words", "first_words")), "chains")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, numbers, parts = [], [], []
            for row, words in enumerate(word_hashes(batch.column(1))):
                low = signed(words).astype(np.int32)
                for k in range(0, len(low), BLOCK_WORDS):
                    rows.append(row)
                    numbers.append(k // BLOCK_WORDS)
                    parts.append(low[k : k + BLOCK_WORDS])
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), pa.array(numbers, pa.int32()),
                                                  pa.array(parts, pa.list_(pa.int32()))], names=["text_id", "block", "part"])

    margin = PASSAGE_WORDS + SEED_WORDS + SEED_WINDOW

    def needed(side: int, doc: str, words: str):
        start = F.greatest(F.element_at(words, 1) - margin, F.lit(0))
        end = F.element_at(words, -1) + margin
        return found.select("chain", F.lit(side).alias("side"), F.col(doc).alias("text_id"),
                            F.explode(F.sequence((start / BLOCK_WORDS).cast("int"), (end / BLOCK_WORDS).cast("int"))).alias("block"))

    wanted = needed(0, "doc_id", "words").union(needed(1, "first_id", "first_words"))
    ids = found.select(F.explode(F.array("doc_id", "first_id")).alias("doc_id")).distinct()
    read = join_small(texts, ids, "doc_id", "left_semi").mapInArrow(blocks, "text_id long, block int, part array<int>")
    passages = wanted.join(read, ["text_id", "block"]).groupBy("chain").agg(F.collect_set(F.struct("side", "block", "part")).alias("parts"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, first_id, words, first_words, parts in zip(*(batch.column(k).to_pylist() for k in range(5))):
                sides, starts = ([], []), [None, None]
                for part in sorted(parts, key=lambda p: (p["side"], p["block"])):
                    if starts[part["side"]] is None:
                        starts[part["side"]] = part["block"] * BLOCK_WORDS
                    sides[part["side"]].extend(part["part"])
                s, t = starts
                a, b, c, d, same = aligned(np.array(sides[0]), np.array(sides[1]), [w - s for w in words], [w - t for w in first_words])
                if b - a >= PASSAGE_WORDS:
                    rows.append((doc, a + s, b + s, first_id, c + t, d + t, same))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                 names=["doc_id", "start_word", "end_word", "first_id", "first_start", "first_end", "n_same"])

    return found.join(passages, "chain").select("doc_id", "first_id", "words", "first_words", "parts").mapInArrow(
        align, "doc_id long, start_word long, end_word long, first_id long, first_start long, first_end long, n_same long").distinct()


def shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages that documents of ``documents`` share with an earlier one."""
    return repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
