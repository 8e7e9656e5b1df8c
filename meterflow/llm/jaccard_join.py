"""Exact Jaccard join of documents on word shingles, and the groups that its links make.

Only documents that can be linked meet.  The hash range of shingles is cut into
more parts than two similar sets can differ in, so similar sets agree on
several whole parts; documents that agree on a part lie in one block.  A document that has
fewer parts in common with all others together than with a linked one is left out.  Parts that
say little, being nearly empty or shared by many documents (a common passage),
join only documents that have enough of them to be linked by nothing else.  Each block is then
searched by DivideSkip: the inverted lists of a document's rare shingles are
merged, those of its common shingles are probed for what the merge found, and
documents that reach the required overlap are linked.

Copies of a set are one node, blocks beyond ``UNIT_SHINGLES`` are searched as a
grid of chunks, and within a search documents that are already connected aren't
compared again, so no group's pairs are ever listed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.components import connected_components, join_small
from meterflow.llm.words import mix, shingles, signed, word_hashes
from meterflow.session import materialize

#: Shingles from which on a part tells sets apart.
TELLING_SHINGLES = 3
#: Sets in a part's list from which on the list is long.
LONG_LIST = 64
#: Shingles that one task searches at once.
UNIT_SHINGLES = 1_000_000
#: Ranges of part hashes that are joined one after another, so that only one range's parts are on disk at a time.
PART_RANGES = 2
#: Blocks are searched one after another in so many shares that the copied texts of one are about this part of the corpus.
COPIED_AT_ONCE = 0.25
#: Rows of parts from which on a task hands them over.
PART_ROWS = 500_000


def size_class(n: int) -> int:
    """Class ``k`` has the set sizes from ``class_start(k)`` on, each class 1.6 times as wide as the last."""
    k = int(math.log(n) / math.log(1.6))
    return k + (class_start(k + 1) <= n) - (class_start(k) > n)


def class_start(k: int) -> int:
    return math.ceil(1.6**k - 1e-9)


def shared_parts(k: int, percent: int) -> int:
    """Parts on which two linked sets agree at least, the larger one being in class ``k``."""
    return 3 + most_different(k, percent) // 8


def most_different(k: int, percent: int) -> int:
    """Shingles that only one of two linked sets has, at most."""
    return 2 * (class_start(k + 1) - 1) * (100 - percent) // (100 + percent)


@cache
def part_bounds(k: int, percent: int) -> np.ndarray:
    """Hash bounds of the parts for pairs whose larger set is in class ``k``."""
    parts = most_different(k, percent) + shared_parts(k, percent)
    return np.array([(i << 64) // parts for i in range(parts)], np.uint64)


def agreed_parts(filled: int, n: int, k: int, percent: int) -> int:
    """Of the ``filled`` parts that aren't empty, those that a set of ``n`` has in common with a linked one, at least.

    The larger of the two is in class ``k``.  Each shingle that only one of them has changes one part.
    """
    largest = min(100 * n // percent, class_start(k + 1) - 1)
    return filled - (n + largest) * (100 - percent) // (100 + percent)


def part_hashes(own: np.ndarray, percent: int) -> list[tuple[int, np.ndarray]]:
    """For every class in which a sorted shingle set may have a partner: the parts that they share at least, and a hash of each part.

    Hashes of parts that say little are odd, the others even.  Empty parts are left out unless
    two linked sets might share no others.
    """
    if not len(own):
        return []
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(own))])
    found, k = [], size_class(len(own))
    while class_start(k) * percent <= len(own) * 100:
        bounds = part_bounds(k, percent)
        at = np.append(np.searchsorted(own, bounds), len(own))
        number = np.arange(len(bounds), dtype=np.uint64) + np.uint64(k << 40)
        hashes = mix(total[at[1:]] - total[at[:-1]] + mix(number))
        sizes = np.diff(at)
        hashes = hashes & ~np.uint64(1) | (sizes < TELLING_SHINGLES).astype(np.uint64)
        agreed = agreed_parts(np.count_nonzero(sizes), len(own), k, percent)
        found.append((agreed, hashes[sizes > 0]) if agreed > 0 else (1, hashes))
        k += 1
    return found


def part_rows(held: list[tuple[int, int, np.ndarray]]) -> pa.RecordBatch:
    """One row per part, of sets given as node, number of parts that linked sets share, and part hashes."""
    nodes, shared, found = zip(*held)
    sizes = [len(x) for x in found]
    return pa.RecordBatch.from_arrays(
        [pa.array(np.repeat(np.array(nodes, np.int64), sizes)), pa.array(np.repeat(np.array(shared, np.int32), sizes)),
         pa.array(signed(np.concatenate(found)))], names=["node", "shared", "part"])


def linked_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of set numbers that connect all sets linked at ``percent``; sets are sorted hash arrays.

    Sets are searched from small to large for partners no smaller than they are.
    """
    if len(sets) < 2:
        return []
    by_size = np.argsort([len(x) for x in sets], kind="stable")
    sizes = np.array([len(sets[k]) for k in by_size])
    ends = np.cumsum(sizes)
    _, shingle = np.unique(np.concatenate([sets[k] for k in by_size]), return_inverse=True)
    postings = np.repeat(np.arange(len(sets)), sizes)[np.argsort(shingle, kind="stable")]
    lengths = np.bincount(shingle)
    list_end = np.cumsum(lengths)
    group = np.arange(len(sets))
    members = [[k] for k in range(len(sets))]
    links = []
    for x, (end, size) in enumerate(zip(ends, sizes)):
        own = shingle[end - size : end]
        own = own[np.argsort(lengths[own], kind="stable")]
        least = -(-percent * int(size) // 100)
        longest = int(lengths[own[-1]]) if size else 0
        if longest < 2:
            continue
        # DivideSkip's choice of how many lists are only probed.
        probed = min(least - 1, int(least / (0.01 * math.log2(longest) + 1)))
        merged, long = own[: size - probed], own[size - probed :]
        merged = merged[lengths[merged] > 1]
        if not len(merged):
            continue
        lists = np.concatenate([postings[list_end[s] - lengths[s] : list_end[s]] for s in merged])
        found, overlap = np.unique(lists[lists > x], return_counts=True)
        keep = (overlap >= least - probed) & (group[found] != group[x]) & (percent * sizes[found] <= 100 * size)
        found, overlap = found[keep], overlap[keep]
        needed = -(-percent * (size + sizes[found]) // (100 + percent))
        if len(found) < len(long):
            by_number = np.sort(long)
            for k, y in enumerate(found):
                theirs = shingle[ends[y] - sizes[y] : ends[y]]
                at = np.searchsorted(theirs, by_number)
                overlap[k] += np.count_nonzero(theirs[np.minimum(at, len(theirs) - 1)] == by_number)
        else:
            for left, s in zip(range(len(long) - 1, -1, -1), long):
                entries = postings[list_end[s] - lengths[s] : list_end[s]]
                at = np.searchsorted(entries, found)
                overlap += entries[np.minimum(at, len(entries) - 1)] == found
                if left % 16 == 0:
                    possible = overlap + left >= needed
                    found, overlap, needed = found[possible], overlap[possible], needed[possible]
        for y in found[overlap >= needed]:
            a, b = sorted((group[x], group[y]), key=lambda g: len(members[g]))
            if a != b:
                links.append((int(by_size[x]), int(by_size[y])))
                group[members[a]] = b
                members[b] += members[a]
                members[a] = []
    return links


def jaccard_components(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (the smallest linked ``doc_id``) for each row of ``documents``.

    Two documents are linked if their sets of ``words``-word shingles, A-Z taken as
    a-z, have a Jaccard similarity of ``percent`` or more.  A text with fewer words
    has one shingle; one without words has none and is linked with nothing.  Rows
    that repeat a ``doc_id`` are one document; a row without ``doc_id`` gets the component of its copies.  Other columns
    are ignored.
    """
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = []
            for own in (np.unique(shingles(x, words)) for x in word_hashes(batch.column(1))):
                sums.append([len(own), *(mix(x).sum(dtype=np.uint64) for x in (own, own ^ np.uint64(0x5555)))])
            sums = signed(np.array(sums, np.uint64).reshape(-1, 3))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(sums[:, k]) for k in range(3))],
                                             names=["doc_id", "n_shingles", "set_a", "set_b"])

    def cut(batches: Iterator[pa.RecordBatch], number: int) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, size = [], 0
            for node, own in zip(batch.column(0).to_pylist(), word_hashes(batch.column(1))):
                own = np.unique(shingles(own, words))
                for agreed, found in part_hashes(own, percent):
                    found = found[(found >> np.uint64(32)) % np.uint64(PART_RANGES) == number]
                    held.append((node, agreed, found))
                    size += len(found)
                if size >= PART_ROWS:
                    yield part_rows(held)
                    held, size = [], 0
            if size:
                yield part_rows(held)

    sketched = materialize(rows.mapInArrow(sketch, "doc_id long, n_shingles long, set_a long, set_b long"), "shingle-sets")
    sets = sketched.groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("node"))
    copies = sketched.join(sets, ["set_a", "set_b", "n_shingles"]).where("doc_id != node").select("doc_id")
    nodes = join_small(rows.where("doc_id is not null"), materialize(copies, "set-copies"), "doc_id", "left_anti")
    # Parts take more room than the texts they come from, so they are cut anew where they are needed and never stored.
    ranges = []
    for number in range(PART_RANGES):
        parts = nodes.mapInArrow(lambda batches, number=number: cut(batches, number), "node long, shared int, part long")
        lists = parts.groupBy("part").agg(F.count("*").alias("entries")).where("entries > 1")
        ranges.append(materialize(parts.join(lists, "part"), "shared-parts"))
    entries, own = reduce(DataFrame.union, ranges), ["node", "shared"]
    enough = entries.groupBy(own).agg(F.count("*").alias("n")).where("n >= shared")
    entries = materialize(entries.drop("entries").join(enough, own, "left_semi"), "linkable-parts")
    lists = entries.groupBy("part").agg(F.count("*").alias("entries"), F.min("node").alias("least")).where("entries > 1")
    entries = entries.join(lists, "part")
    vague = (F.col("entries") > LONG_LIST) | (F.col("part") % 2 != 0)
    bound = entries.where(vague).groupBy(own).agg(F.count("*").alias("n")).where("n >= shared")
    common = entries.where(vague).join(bound, own, "left_semi").select("node", "part")
    common = common.join(common.groupBy("part").agg(F.min("node").alias("least")), "part")
    telling = entries.where(~vague)
    blocks = connected_components(telling.select("node", "least").union(common.select("node", "least")))

    block = blocks.join(sets.where("n_shingles > 0").groupBy("node").agg(F.max("n_shingles").alias("n_shingles")), "node")
    weights = block.groupBy("component").agg(F.sum("n_shingles").alias("weight"))
    total = weights.agg(F.sum("weight")).first()[0] or 0
    # Linked sets have similar sizes, so a large block is searched in bands, each with the next one.  A band is a little
    # wider than the largest ratio of two sizes, and rounding can't put linked sets two bands apart.
    band = F.floor(F.log("n_shingles") / math.log(100.1 / percent))
    bands = F.when(F.col("weight") > UNIT_SHINGLES, F.array(band, band - 1)).otherwise(F.array(F.lit(-2).cast("long")))
    block = block.join(weights, "component").select("node", "component", "n_shingles", F.explode(bands).alias("band"))
    weights = block.groupBy("component", "band").agg(F.sum("n_shingles").alias("weight"))
    chunks = F.ceil(F.col("weight") / UNIT_SHINGLES)
    chunk = F.pmod(F.xxhash64("node"), chunks)
    grid = F.transform(F.sequence(F.lit(0).cast("long"), chunks - 1),
                       lambda k: F.xxhash64("component", "band", F.least(k, chunk), F.greatest(k, chunk)))
    shared = F.array(F.pmod(F.xxhash64("component", "band"), F.lit(total // UNIT_SHINGLES + 1)))
    units = block.join(weights, ["component", "band"]).select(
        F.col("node").alias("doc_id"), "n_shingles", F.when(chunks > 1, grid).otherwise(shared).alias("units"))

    def search(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids = table.column("doc_id").to_pylist()
        texts = table.column("text").combine_chunks() if len(ids) else pa.array([], pa.string())
        links = linked_sets([np.unique(shingles(x, words)) for x in word_hashes(texts)], percent)
        return pa.table({"a": pa.array([ids[a] for a, _ in links], pa.int64()), "b": pa.array([ids[b] for _, b in links], pa.int64())})

    units = materialize(units, "search-units")
    copied = units.agg(F.sum(F.col("n_shingles") * F.size("units"))).first()[0] or 0
    corpus = sketched.agg(F.sum("n_shingles")).first()[0] or 1
    rounds, links = max(1, math.ceil(copied / corpus / COPIED_AT_ONCE)), []
    for number in range(rounds):
        here = units.select("doc_id", F.filter("units", lambda unit: F.pmod(F.xxhash64(unit), F.lit(rounds)) == number).alias("units"))
        texts = join_small(rows, here.where(F.size("units") > 0), "doc_id", values="size(units)").select(F.explode("units").alias("unit"), "doc_id", "text")
        links.append(materialize(texts.groupBy("unit").applyInArrow(search, "a long, b long"), "links"))
    linked = connected_components(reduce(DataFrame.union, links))
    joined = sketched.join(sets, ["set_a", "set_b", "n_shingles"]).join(linked, "node", "left")
    return joined.select("doc_id", "n_shingles", F.coalesce("component", F.when(F.col("n_shingles") > 0, F.col("node")), "doc_id").alias("component_id"))


def three_word_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of ``documents`` that share at least nine tenths of their three-word shingles."""
    return jaccard_components(spark.read.parquet(f"{root}/documents.parquet"), words=3, percent=90)
