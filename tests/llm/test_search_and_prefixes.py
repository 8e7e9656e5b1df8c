"""Exact search, hard negatives and conversation prefixes against brute force, on small and odd rows."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from meterflow.llm.exact_neighbours import nearest
from meterflow.llm.hard_negatives import hard_negatives
from meterflow.llm.prefix_trie import Node, insert, prefix_nodes

VECTORS = "vec_id long, embedding array<float>, label int, id string, side string"


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors: clusters, equal and short ones, sparse ones, and some with nulls, NaN or infinity."""
    rng = random.Random(5)
    centres = [[rng.gauss(0, 0.2) for _ in range(20)] for _ in range(4)]
    rows = [(k, [x + rng.gauss(0, 0.05) for x in centres[k % 4]], k % 5 and k % 4, "x", None) for k in range(300)]
    rows += [(300 + k, rows[8][1], 0, "x", None) for k in range(40)]
    rows += [(340 + k, [0.0] * k + [1.0 + k], 1, None, "y") for k in range(12)]
    rows += [(360, None, 1, "x", None), (361, [], 2, "x", None), (362, [0.5, None], 1, "x", None), (363, [float("nan")] * 20, 1, "x", None),
             (364, [float("inf")], 2, "x", None), (365, rows[5][1], None, "x", None), rows[17]]
    return rows


def scores(rows, usable):
    """The usable rows' (id, label) and every inner product between them."""
    good = [(r[0], r[2], [int(256 * x // 1) for x in r[1]]) for r in rows
            if r[1] is not None and all(x is not None and abs(x) < float("inf") for x in r[1]) and usable(r)]
    return good, lambda a, b: sum(x * y for x, y in zip(a[2], b[2]))


def as_floats(spark, rows):
    """The frame, and its rows with components rounded to the float that the frame holds."""
    frame = spark.createDataFrame(rows, VECTORS).repartition(3).cache()
    return frame, [tuple(r) for r in frame.collect()]


def test_nearest_equals_brute_force(spark, vectors):
    frame, rows = as_floats(spark, vectors)
    good, product = scores(rows, lambda r: True)
    expected = []
    for query in {r[0]: r for r in good if r[0] % 7 == 0}.values():
        others = sorted((-product(query, r), r[0]) for r in good if r[0] != query[0])[:6]
        expected += [(query[0], k + 1, id, -score) for k, (score, id) in enumerate(others)]
    assert sorted(tuple(r) for r in nearest(frame, F.col("vec_id") % 7 == 0, 6).collect()) == sorted(expected)


def test_few_rows_give_what_there_is(spark):
    frame = spark.createDataFrame([(0, [1.0], 1, "", ""), (1, [2.0], 1, "", "")], VECTORS)
    assert [tuple(r) for r in nearest(frame, F.col("vec_id") == 0, 5).collect()] == [(0, 1, 1, 256 * 512)]
    assert nearest(frame.limit(0), F.lit(True), 5).collect() == []
    assert hard_negatives(frame.limit(0), F.lit(True)).collect() == []
    assert hard_negatives(frame, F.lit(True)).collect() == []


def test_hard_negatives_equal_brute_force(spark, vectors):
    frame, rows = as_floats(spark, vectors)
    good, product = scores(rows, lambda r: r[2] is not None)
    expected = []
    for anchor in (r for r in good if r[0] % 9 == 0):
        ranked = sorted(((-product(anchor, r), r[0], r[1]) for r in good if r[0] != anchor[0]), key=lambda x: x[:2])
        for p, positive, _ in [x for x in ranked if x[2] == anchor[1]][:3]:
            found = [x for x in ranked if x[2] != anchor[1] and -30 * p <= -100 * x[0] <= -90 * p][:4]
            expected += [(anchor[0], positive, k + 1, id, -p, -score) for k, (score, id, _) in enumerate(found)]
    assert expected
    found = hard_negatives(frame, F.col("vec_id") % 9 == 0, positives=3, negatives=4).collect()
    assert sorted(tuple(r) for r in found) == sorted(expected)


TURNS = "conv_id long, turn long, role string, text string, node string, words string"


def brute_force(convs):
    members, ends, children, leaves, saved = defaultdict(list), defaultdict(list), defaultdict(int), defaultdict(int), defaultdict(int)
    for conv, turns in convs.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
        ends[turns].append(conv)
    for prefix in members:
        if prefix:
            children[prefix[:-1]] += 1
    for prefix, convs in members.items():
        for depth in range(len(prefix) + 1):
            saved[prefix[:depth]] += (len(convs) - 1) * len(prefix[-1][1].split()) if prefix else 0
            leaves[prefix[:depth]] += not children[prefix]
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), children[p], leaves[p], saved[p],
                   hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest()) for p, m in members.items())


@pytest.mark.parametrize("batch", [3, 10_000])
def test_prefix_nodes_equal_brute_force(spark, batch):
    """Made-up turns; small batches cut shared prefixes and groups of equal conversations into many parts."""
    rng = random.Random(batch)
    convs = {k: tuple((rng.choice(["user", ""]), rng.choice(["a b", "c", "", "é d  f"])) for _ in range(rng.randint(0, 5))) for k in range(150)}
    convs |= {k: convs[7] + (("user", "hot"),) * 2 for k in range(200, 260)} | {300: (("user", "long"),) * 400, 301: ()}
    rows = [(conv, k or None, role or None, text or None, "x", None) for conv, turns in convs.items() for k, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "without a conversation", "x", None))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = prefix_nodes(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(k,) for k in convs], "conv_id long")).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted((*r[:2], -1 if r[2] is None else r[2], *r[3:]) for r in found) == brute_force(convs)


def test_prefix_nodes_of_no_conversation(spark):
    assert prefix_nodes(spark.createDataFrame([], TURNS)).collect() == []


@pytest.mark.parametrize("children", [4, 16, 17, 48, 49, 256])
def test_tree_keeps_its_children_as_it_grows(children):
    root = Node(b"", 0)
    order = random.Random(children).sample(range(256), children)
    for byte in order:
        insert(root, bytes([byte, 1]), byte)
        insert(root, bytes([byte, 2]), byte)
    assert [root.child(b) is not None for b in range(256)] == [b in order for b in range(256)]
    assert all(root.child(b).child(2).ends == [b] for b in order)
