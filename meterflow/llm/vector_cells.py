"""Vectors laid out so that a stated set of queries meets all rows in blocks.

Queries and rows are dealt over a grid of cells: a query goes to the cells of
its grid row, a row to those of its grid column, so each pair meets in one cell.
A task holds one cell's queries, a number with a fixed mean, and streams the
cell's rows past them, so no group is ever collected and equal vectors or hot
labels only lengthen the stream.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Queries that a task holds at once, and rows that it reads for them.
CELL_QUERIES = 4096
CELL_ROWS = 8192


def usable(vector: str) -> Column:
    """Whether a vector and all its components are there and finite."""
    x = F.col(vector)
    good = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v.cast("double")) < float("inf")))
    return F.coalesce(x.isNotNull() & good, F.lit(False))


def meet(queries: DataFrame, rows: DataFrame, search: Callable[[pa.Table], Search], schema: str) -> DataFrame:
    """Run ``search`` over every pair of ``queries`` and ``rows`` (both with a long ``id``).

    ``search`` is called with a cell's queries and returns an object that takes
    the cell's rows batch by batch (``add``) and then gives its ``results``.
    """
    down, across = (max(1, ceil(df.count() / size)) for df, size in ((queries, CELL_QUERIES), (rows, CELL_ROWS)))

    def dealt(df: DataFrame, own: Column, others: Column, side: int) -> DataFrame:
        return df.withColumn("side", F.lit(side)).withColumn("other", F.explode(others)).withColumn("cell", own)

    line = lambda n: F.sequence(F.lit(0), F.lit(n - 1))
    place = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    both = dealt(queries, place(down) * across + F.col("other"), line(across), 0).unionByName(
        dealt(rows, F.col("other") * across + place(across), line(down), 1), allowMissingColumns=True)
    both = both.drop("other").repartition(2 * down * across, "cell").sortWithinPartitions("cell", "side")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, held, found = None, [], None
        for batch in batches:
            keys = 2 * batch.column("cell").to_numpy() + batch.column("side").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                if b == a:
                    continue
                if keys[a] // 2 != cell:
                    if found:
                        yield found.results()
                    cell, held, found = keys[a] // 2, [], None
                part = batch.slice(a, b - a)
                if keys[a] % 2 == 0:
                    held.append(part)
                elif held:
                    found = found or search(pa.Table.from_batches(held))
                    found.add(part)
        if found:
            yield found.results()

    return both.mapInArrow(run, schema)


class Search:
    """What a task keeps of one cell: the best matches of its queries so far."""

    def add(self, rows: pa.RecordBatch) -> None:
        raise NotImplementedError

    def results(self) -> pa.RecordBatch:
        raise NotImplementedError


def matrix(vectors: pa.Array | pa.ChunkedArray, scale: int, width: int = 0) -> np.ndarray:
    """A row per vector of floor(scale * component) as double; missing components, to ``width`` at least, are 0."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(sizes), max(width, int(sizes.max(initial=0)))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(float) * scale)
    return out


def whole(scores: np.ndarray) -> np.ndarray:
    """Scores as long; they are exact below 2^53, and those beyond it become 2^53."""
    return np.clip(scores, -(2.0**53), 2.0**53).astype(np.int64)


def best(scores: np.ndarray, count: int) -> np.ndarray:
    """Positions of the ``count`` highest scores, in order; of equal scores the first positions."""
    if len(scores) > count:
        last = np.partition(scores, len(scores) - count)[len(scores) - count]
        above = np.flatnonzero(scores > last)
        chosen = np.concatenate([above, np.flatnonzero(scores == last)[: count - len(above)]])
    else:
        chosen = np.arange(len(scores))
    return chosen[np.lexsort((chosen, -scores[chosen]))]
