"""Hard-negative mining with segment summaries.

An anchor's positives are the rows of its label that score highest with it; its
hard negatives for a positive are rows of other labels that score nearly as high,
but not so high that they may be unlabelled positives.  Scores are inner products.

Each vector is cut into segments, and each segment's mean and deviation (the
length of what is left without the mean) are stored.  Over a segment of n
components the product of two vectors is n times the product of the means, plus
or minus at most the product of the deviations.  So a few numbers bound a score.
Rows whose bounds rule them out are skipped; for the others the segments are made
finer, and only what is left is scored in full.  Bounds never lose a match.

Rows with a null id or label, a null vector or a null or non-finite component take
no part, and shorter vectors count as padded with zeros.  Repeated rows are ranked
each, of anchors with the same id the one with the smallest label and vector asks,
and equal scores go to the smaller id.  An empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.vector_cells import Search, matrix, meet, usable, whole
from meterflow.session import materialize

#: Segments of a vector, from coarse to fine; each number divides the next.
SEGMENTS = (1, 4, 16)
PAIRS = "anchor_id long, id long, score long"
NEGATIVES = "anchor_id long, positive_id long, positive_score long, id long, score long"


class Summaries:
    """Vectors with the mean and deviation of their segments at each level."""

    def __init__(self, vectors: np.ndarray, width: int):
        self.vectors = np.zeros((len(vectors), width))
        self.vectors[:, : vectors.shape[1]] = vectors[:, :width]
        self.levels = []
        for count in SEGMENTS:
            parts = self.vectors.reshape(len(vectors), count, width // count)
            means = parts.mean(axis=2)
            self.levels.append((means, np.sqrt(((parts - means[:, :, None]) ** 2).sum(axis=2))))


class SegmentSearch(Search):
    """Finds rows by score for each anchor of a cell; subclasses say which rows count and how high they must score."""

    def __init__(self, anchors: pa.Table, scale: int):
        vectors = matrix(anchors.column("vector"), scale)
        self.scale, self.width = scale, -(-max(1, vectors.shape[1]) // SEGMENTS[-1]) * SEGMENTS[-1]
        self.ids, self.labels = anchors.column("id").to_numpy(), anchors.column("label").to_numpy()
        self.anchors = Summaries(vectors, self.width)

    def add(self, rows: pa.RecordBatch) -> None:
        order = np.lexsort((rows.column("id").to_numpy(), rows.column("label").to_numpy()))
        ids, labels = (rows.column(c).to_numpy()[order] for c in ("id", "label"))
        held = Summaries(matrix(rows.column("vector"), self.scale)[order], self.width)
        firsts, lasts = np.searchsorted(labels, self.labels, "left"), np.searchsorted(labels, self.labels, "right")
        for k in range(len(self.ids)):
            self.visit(k, held, ids, slice(firsts[k], lasts[k]))

    def visit(self, k: int, rows: Summaries, ids: np.ndarray, same: slice) -> None:
        raise NotImplementedError

    def scores(self, k: int, rows: Summaries, at: np.ndarray, least: float, most: float, count: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Those of the rows ``at`` whose score with anchor ``k`` may lie from ``least`` to ``most``, and all their scores.

        With ``count``, rows that surely aren't among so many highest are left out too.
        """
        def product(own: np.ndarray, others: np.ndarray) -> np.ndarray:
            return (others @ own)[at] if 2 * len(at) > len(others) else others[at] @ own

        for (means, rest), (row_means, row_rest) in zip(self.anchors.levels, rows.levels):
            middle = product(means[k] * (self.width // means.shape[1]), row_means)
            reach = product(rest[k], row_rest)
            reach += 0.5 + 1e-9 * (np.abs(middle) + reach)  # rounding can't rule a row out
            if 0 < count <= len(at):
                least = max(least, np.partition(middle - reach, len(at) - count)[len(at) - count])
            at = at[(middle + reach >= least) & (middle - reach <= most)]
        return at, product(self.anchors.vectors[k], rows.vectors)


class PositiveSearch(SegmentSearch):
    """The ``count`` highest rows of each anchor's label."""

    def __init__(self, anchors: pa.Table, scale: int, count: int):
        super().__init__(anchors, scale)
        self.count, self.found = count, [(np.zeros(0, np.int64), np.zeros(0))] * len(self.ids)

    def visit(self, k: int, rows: Summaries, ids: np.ndarray, same: slice) -> None:
        held, kept = self.found[k]
        at = np.arange(same.start, same.stop)
        at, scores = self.scores(k, rows, at[ids[same] != self.ids[k]], kept[-1] if len(kept) == self.count else -np.inf, np.inf, self.count)
        held, kept = np.concatenate([held, ids[at]]), np.concatenate([kept, scores])
        top = np.lexsort((held, -kept))[: self.count]
        self.found[k] = held[top], kept[top]

    def results(self) -> pa.RecordBatch:
        ids, scores = (np.concatenate(x) for x in zip(*self.found))
        anchors = np.repeat(self.ids, [len(x) for x, _ in self.found])
        return pa.RecordBatch.from_arrays([pa.array(anchors), pa.array(ids), pa.array(whole(scores))], names=["anchor_id", "id", "score"])


class NegativeSearch(SegmentSearch):
    """Per anchor and positive, the ``count`` highest rows of other labels within a share of the positive's score."""

    def __init__(self, anchors: pa.Table, scale: int, count: int, percent: tuple[int, int]):
        super().__init__(anchors, scale)
        self.count, self.positives = count, anchors.column("positives").to_pylist()
        self.ranges = [[(-(-percent[0] * p["score"] // 100), percent[1] * p["score"] // 100) for p in own] for own in self.positives]
        self.found = [[(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(own) for own in self.positives]

    def visit(self, k: int, rows: Summaries, ids: np.ndarray, same: slice) -> None:
        at = np.concatenate([np.arange(same.start), np.arange(same.stop, len(ids))])
        # A full list only takes rows that reach its last score.
        floors = [max(low, kept[-1]) if len(kept) == self.count else low for (low, _), (_, kept) in zip(self.ranges[k], self.found[k])]
        at, scores = self.scores(k, rows, at[ids[at] != self.ids[k]], min(floors), max(high for _, high in self.ranges[k]))
        scores = whole(scores)
        for n, ((_, high), low, (held, kept)) in enumerate(zip(self.ranges[k], floors, self.found[k])):
            within = np.flatnonzero((low <= scores) & (scores <= high))
            held, kept = np.concatenate([held, ids[at[within]]]), np.concatenate([kept, scores[within]])
            top = np.lexsort((held, -kept))[: self.count]
            self.found[k][n] = held[top], kept[top]

    def results(self) -> pa.RecordBatch:
        rows = [(anchor, p["id"], p["score"], *row) for anchor, own, found in zip(self.ids.tolist(), self.positives, self.found)
                for p, (ids, scores) in zip(own, found) for row in zip(ids.tolist(), scores.tolist())]
        columns = list(zip(*rows)) or [()] * 5
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                          names=["anchor_id", "positive_id", "positive_score", "id", "score"])


def ranked(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    """The ``count`` highest rows of each key, with their ``rank`` from 1."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90),
                   scale: int = 256, id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Up to ``negatives`` rows for each anchor and each of its first ``positives`` rows of the same label.

    Anchors are the rows of ``vectors`` where ``is_anchor`` holds.  A negative has
    another label and scores from ``percent[0]`` to ``percent[1]`` percent of the
    positive.  Components count as floor(``scale`` * component), so scores are whole
    numbers.  Columns: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score``, ``negative_score``.
    """
    rows = vectors.where(usable(vector) & F.col(id).isNotNull() & F.col(label).isNotNull())
    columns = [F.col(id).cast("long").alias("id"), F.xxhash64(label).alias("label"), F.col(vector).alias("vector")]
    anchors = rows.where(is_anchor).select(columns).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("first"))
    anchors, rows = anchors.select("id", "first.*"), rows.select(columns)

    found = meet(anchors, rows, lambda held: PositiveSearch(held, scale, positives), PAIRS)
    own = ranked(found, ["anchor_id"], positives).groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct(F.col("id"), F.col("score"))).alias("positives"))
    anchors = materialize(anchors.join(own, "id"), "positives")
    found = meet(anchors, rows, lambda held: NegativeSearch(held, scale, negatives, percent), NEGATIVES)
    return ranked(found, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
