"""Hierarchical multi-length packing of documents into training sequences.

Documents are routed to context-size tiers by their length, each tier is packed
into windows of its own size, gaps of long windows are filled from shorter
tiers, and windows are dealt to step groups of even cost.  Texts are cut where
a window ends, so every window is full: what is left when a task's documents run
out goes to windows at powers of two.  Tasks pack what they scan, with no
shuffle, and hold one pool of documents at a time.
"""

from __future__ import annotations

import heapq
from bisect import bisect_right, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.tokens import token_ids, vocabulary_path

#: Window sizes, longest first.
TIERS = (2048, 1024, 512, 256)
#: Tokens that a task packs together.
POOL_TOKENS = 2_000_000
#: Tokens of a training step, by which windows are grouped.
STEP_TOKENS = 65_536
PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
          "context int, step_group long, ids binary")


def pack_pool(lengths: list[int], tiers: tuple[int, ...] = TIERS) -> list[tuple[int, list[tuple[int, int, int]]]]:
    """Windows (size, pieces) for documents of these lengths; a piece is (document, start, length)."""
    longest = tiers[0]
    waiting: dict[int, list[tuple[int, int, int]]] = {size: [] for size in tiers}
    windows: list[tuple[int, list[tuple[int, int, int]]]] = []

    def wait(length: int, doc: int, start: int) -> None:
        tier = longest if start or length > longest else min(size for size in tiers if size >= length)
        insort(waiting[tier], (length, doc, start))

    for doc, length in enumerate(lengths):
        whole = length // longest * longest if length > longest else 0
        windows += [(longest, [(doc, start, longest)]) for start in range(0, whole, longest)]
        if length > whole:
            wait(length - whole, doc, whole)
    for at, size in enumerate(tiers):
        while waiting[size]:
            gap, pieces = size, []
            while gap:
                fits = next((tier for tier in tiers[at:] if waiting[tier] and waiting[tier][0][0] <= gap), None)
                if fits:
                    length, doc, start = waiting[fits].pop(bisect_right(waiting[fits], (gap, 1 << 62, 0)) - 1)
                    pieces.append((doc, start, length))
                elif rest := next((tier for tier in reversed(tiers[at:]) if waiting[tier]), None):
                    length, doc, start = waiting[rest].pop(0)
                    pieces.append((doc, start, gap))
                    insort(waiting[rest], (length - gap, doc, start + gap))
                    length = gap
                else:
                    break
                gap -= length
            windows += [(size, pieces)] if not gap else at_powers_of_two(pieces)
    return windows


def at_powers_of_two(pieces: list[tuple[int, int, int]]) -> list[tuple[int, list[tuple[int, int, int]]]]:
    """The same tokens in windows whose sizes are the powers of two that make up their number."""
    total, windows = sum(length for _, _, length in pieces), []
    pieces = pieces[::-1]
    while total:
        size = gap = 1 << total.bit_length() - 1
        own = []
        while gap:
            doc, start, length = pieces.pop()
            taken = min(gap, length)
            own.append((doc, start, taken))
            if taken < length:
                pieces.append((doc, start + taken, length - taken))
            gap -= taken
        windows.append((size, own))
        total -= size
    return windows


def step_groups(windows: list, step_tokens: int = STEP_TOKENS) -> list[int]:
    """A step group for each window: costliest first, always to the group that has the least to do.

    A window costs its tokens plus the attention within its pieces.
    """
    cost = [size + sum(length * length for _, _, length in pieces) / TIERS[0] for size, pieces in windows]
    groups = [(0.0, g) for g in range(max(1, round(sum(size for size, _ in windows) / step_tokens)))]
    chosen = [0] * len(windows)
    for k in sorted(range(len(windows)), key=cost.__getitem__, reverse=True):
        load, group = heapq.heappop(groups)
        chosen[k] = group
        heapq.heappush(groups, (load + cost[k], group))
    return chosen


def pack_documents(documents: DataFrame, vocabulary: str | None = None, end_id: int = 1) -> DataFrame:
    """One row per piece of a document: where it lies in the document and in which sequence, with its ids.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.  A
    document's ids are those of its text (null: none) and then ``end_id``, so an
    empty text makes one token.  Every id lies in exactly one piece, and rows that
    repeat are packed as often as they occur.  ``ids`` holds little-endian unsigned
    32-bit ids.  An empty table gives no rows.
    """
    path = vocabulary_path(vocabulary)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, sequences, steps = TaskContext.get().partitionId() << 33, 0, 0
        schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                            ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
                            ("context", pa.int32()), ("step_group", pa.int64()), ("ids", pa.binary())])

        def packed(docs: list, ids: list[bytes]) -> pa.RecordBatch:
            nonlocal sequences, steps
            windows, rows = pack_pool([len(x) // 4 for x in ids]), []
            groups = step_groups(windows)
            for (size, pieces), group in zip(windows, groups):
                offset = 0
                for doc, start, length in pieces:
                    rows.append((docs[doc], start, length, len(ids[doc]) // 4, task + sequences, offset, size,
                                 task + steps + group, ids[doc][4 * start : 4 * (start + length)]))
                    offset += length
                sequences += 1
            steps += max(groups, default=-1) + 1
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

        docs, ids, held = [], [], 0
        for batch in batches:
            for doc, own in zip(batch.column(0).to_pylist(), token_ids(batch.column(1), path, end_id)):
                docs.append(doc)
                ids.append(own)
                held += len(own) // 4
                if held >= POOL_TOKENS:
                    yield packed(docs, ids)
                    docs, ids, held = [], [], 0
        if docs:
            yield packed(docs, ids)

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, PIECES)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack the table ``documents`` and describe each piece, with a checksum in place of its ids."""
    pieces = pack_documents(spark.read.parquet(f"{root}/documents.parquet"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "context", "step_group")
