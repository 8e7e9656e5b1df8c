"""Token ids of a corpus as wavelet matrices, one per shard of documents.

A shard keeps each bit of its token ids in a plane of its own, ordered so that
counting ones in a few planes finds a token: any position can be read, and any
token counted or located, without unpacking the shard.  Shards are rows of
zstd-compressed Parquet files that Spark's writer commits, so the format works in
any store that Spark reaches and survives lost tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.llm.components import join_small
from meterflow.llm.tokens import token_ids, vocabulary_path
from meterflow.session import work_folder

#: A shard is closed when it holds this many tokens; a longer document still lies whole in one shard.
SHARD_TOKENS = 1 << 20
#: Bits per stored count of ones.
BLOCK = 512
_FIELDS = [("part", pa.int32()), ("shard", pa.int32()), ("part_start", pa.int64()), ("n_tokens", pa.int64()),
           ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())), ("zeros", pa.list_(pa.int64())),
           ("planes", pa.list_(pa.binary())), ("ones_before", pa.list_(pa.binary()))]
SHARDS = ("part int, shard int, part_start long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
          "zeros array<long>, planes array<binary>, ones_before array<binary>")


@dataclass
class WaveletMatrix:
    """Bit planes of a token sequence, highest bit first; after each plane, tokens with a zero come first."""

    size: int
    zeros: list[int]
    planes: list[bytes]
    ones_before: list[bytes]

    @classmethod
    def build(cls, tokens: np.ndarray) -> "WaveletMatrix":
        zeros, planes, ones_before = [], [], []
        width = max(1, int(tokens.max()).bit_length()) if len(tokens) else 1
        tokens = tokens.astype(np.uint16 if width <= 16 else np.uint32)
        for level in range(width - 1, -1, -1):
            ones = (tokens >> level & 1).astype(bool)
            packed = np.packbits(ones)
            counts = np.bitwise_count(np.pad(packed, (0, -len(packed) % (BLOCK // 8)))).reshape(-1, BLOCK // 8)
            before = np.concatenate([[0], np.cumsum(counts.sum(1, dtype=np.uint32))]).astype("<u4")
            tokens = np.concatenate([tokens[~ones], tokens[ones]])
            zeros.append(len(ones) - int(before[-1]))
            planes.append(packed.tobytes())
            ones_before.append(before.tobytes())
        return cls(len(tokens), zeros, planes, ones_before)

    @cached_property
    def _bits(self) -> list[tuple[np.ndarray, np.ndarray]]:
        return [(np.frombuffer(p, np.uint8), np.frombuffer(b, "<u4")) for p, b in zip(self.planes, self.ones_before)]

    def _ones(self, level: int, at: int) -> int:
        """Ones before position ``at`` of a plane."""
        plane, before = self._bits[level]
        block = at // BLOCK
        count = int(before[block]) + int(np.bitwise_count(plane[block * BLOCK // 8 : at // 8]).sum())
        return count + (int(plane[at // 8]) >> 8 - at % 8).bit_count() if at % 8 else count

    def token(self, at: int) -> int:
        """The token at a position."""
        found = 0
        for level, zeros in enumerate(self.zeros):
            bit = int(self._bits[level][0][at // 8]) >> 7 - at % 8 & 1
            ones = self._ones(level, at)
            at = zeros + ones if bit else at - ones
            found = found << 1 | bit
        return found

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Where the occurrences of a token between two positions lie in the last order."""
        if token >> len(self.zeros):
            return 0, 0
        for level, zeros in enumerate(self.zeros):
            a, b = self._ones(level, start), self._ones(level, end)
            one = token >> len(self.zeros) - 1 - level & 1
            start, end = (zeros + a, zeros + b) if one else (start - a, end - b)
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Occurrences of a token between two positions."""
        a, b = self._range(token, start, self.size if end is None else end)
        return b - a

    def _select(self, level: int, bit: int, k: int) -> int:
        """The position of the ``k``-th (from 0) zero or one of a plane."""
        low, high = 0, self.size
        while low < high:
            middle = (low + high) // 2
            ones = self._ones(level, middle + 1)
            if (ones if bit else middle + 1 - ones) <= k:
                low = middle + 1
            else:
                high = middle
        return low

    def positions(self, token: int) -> list[int]:
        """Every position of a token, in order."""
        found = []
        for at in range(*self._range(token, 0, self.size)):
            for level in range(len(self.zeros) - 1, -1, -1):
                one = token >> len(self.zeros) - 1 - level & 1
                at = self._select(level, one, at - self.zeros[level] if one else at)
            found.append(at)
        return found

    def tokens(self) -> np.ndarray:
        """The whole sequence, as little-endian unsigned 32-bit ids."""
        found = np.zeros(self.size, np.uint16 if len(self.zeros) <= 16 else np.uint32)
        for level in range(len(self.zeros) - 1, -1, -1):
            ones = np.unpackbits(self._bits[level][0], count=self.size).astype(bool)
            above = np.empty_like(found)
            above[~ones] = found[: self.zeros[level]]
            above[ones] = found[self.zeros[level] :] | found.dtype.type(1 << len(self.zeros) - 1 - level)
            found = above
        return found.astype("<u4")


def write_token_shards(documents: DataFrame, path: str, vocabulary: str | None = None, end_id: int = 0) -> None:
    """Write the ids of ``text`` (null: none), each followed by ``end_id``, in ascending ``doc_id`` order to a new folder.

    Other columns are ignored; rows without ``doc_id`` come first and repeated
    rows are written as often as they occur.  An empty table makes an empty folder of shards.
    """
    vocabulary = vocabulary_path(vocabulary)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, shard, start = TaskContext.get().partitionId(), 0, 0

        def closed(docs: list, ids: list[bytes]) -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.frombuffer(b"".join(ids), "<u4"))
            row = (part, shard, start, matrix.size, docs, [len(x) // 4 for x in ids], matrix.zeros, matrix.planes,
                   matrix.ones_before)
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, (_, t) in zip(row, _FIELDS)], schema=pa.schema(_FIELDS))

        docs, ids, held = [], [], 0
        for batch in batches:
            for doc, own in zip(batch.column(0).to_pylist(), token_ids(batch.column(1), vocabulary, end_id)):
                docs.append(doc)
                ids.append(own)
                held += len(own) // 4
                if held >= SHARD_TOKENS:
                    yield closed(docs, ids)
                    start, shard, docs, ids, held = start + held, shard + 1, [], [], 0
        if docs:
            yield closed(docs, ids)

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(shards, SHARDS).write.option("compression", "zstd").parquet(path)


def matrix_of(row: dict) -> WaveletMatrix:
    """The matrix of a shard's row."""
    return WaveletMatrix(row["n_tokens"], row["zeros"], row["planes"], row["ones_before"])


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Each document of a folder of shards: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``."""
    stored = spark.read.schema(SHARDS).parquet(path)
    # One row per writing task, so the running total over them stays small.
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("corpus_start"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                sizes, ids = np.array(row["doc_tokens"]), matrix_of(row).tokens()
                ends = np.cumsum(sizes)
                starts = ends - sizes + row["part_start"] + row["corpus_start"]
                texts = [ids[b - n : b].tobytes() for b, n in zip(ends, sizes)]
                yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), pa.array(starts, pa.int64()),
                                                  pa.array(sizes, pa.int64()), pa.array(texts, pa.binary())],
                                                 names=["doc_id", "start", "n_tokens", "ids"])

    return join_small(stored, parts, "part").mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary")


def token_shard_index(spark: SparkSession, root: str) -> DataFrame:
    """Write ``documents`` as token shards to a new work folder and list what the files hold."""
    path = work_folder(spark, "token-shards")
    write_token_shards(spark.read.parquet(f"{root}/documents.parquet"), path)
    return read_token_shards(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
