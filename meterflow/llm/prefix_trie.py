"""A trie of conversation prefixes, to see how much work shared openings save.

Every turn gets an id of fixed width (a 128-bit hash of its role and text, as
big-endian bytes), and a conversation's key is the ids of its turns in order.
Keys are sorted across the cluster.  Each task puts one batch of keys after
another into an adaptive radix tree: nodes hold up to 16, 48 or 256 children in
layouts that grow with them, and runs of bytes without a branch are one node.
Only depths at a turn's end become rows.

A prefix whose conversations lie within one batch is complete there.  The others
lie on the path to a batch's first or last key; they are few, and their parts are
merged in a second step.  So a prefix, or a whole conversation, that very many
have in common is spread over the batches.

A null role or text counts as empty.  Turns are ordered by ``turn`` (null first),
then by their ids, and repeated rows count as turns of their own.  Rows without
a ``conv_id`` are left out.  An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.components import join_small
from meterflow.session import materialize

#: Bytes of a turn's id.
WIDTH = 16
#: A row of a batch's tree.  ``node`` is set if other batches may have more of it, ``parent`` if they may have more of its parent.
PART = pa.schema([("node", pa.binary()), ("parent", pa.binary()), *((c, pa.int64()) for c in (
    "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "words", "ends_from")), ("ends", pa.string())])
COLUMNS = ", ".join(f"{f.name} {'long' if pa.types.is_integer(f.type) else f.type}" for f in PART)
SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


class Node:
    """A radix-tree node: the bytes that lead to it from its parent, its children by their first byte, and a key below it."""

    __slots__ = ("path", "row", "ends", "keys", "children")

    def __init__(self, path: bytes, row: int):
        self.path, self.row, self.ends = path, row, []
        #: Up to 16 children: their bytes in order of arrival.  Up to 48: 256 positions, 0 for none.  Beyond: None.
        self.keys: bytearray | None = bytearray()
        self.children: list[Node | None] = []

    def child(self, byte: int) -> Node | None:
        if self.keys is None:
            return self.children[byte]
        at = self.keys.find(byte) if len(self.children) <= 16 else self.keys[byte] - 1
        return self.children[at] if at >= 0 else None

    def put(self, node: Node) -> None:
        """Add a child or replace the one with the same first byte; a full layout gives way to the next larger one."""
        byte, size = node.path[0], len(self.children)
        if self.keys is None:
            self.children[byte] = node
            return
        at = self.keys.find(byte) if size <= 16 else self.keys[byte] - 1
        if at >= 0:
            self.children[at] = node
        elif size < 16:
            self.keys.append(byte)
            self.children.append(node)
        elif size < 48:
            if size == 16:
                positions = bytearray(256)
                for k, b in enumerate(self.keys):
                    positions[b] = k + 1
                self.keys = positions
            self.keys[byte] = size + 1
            self.children.append(node)
        else:
            spread: list[Node | None] = [None] * 256
            for x in (*self.children, node):
                spread[x.path[0]] = x
            self.keys, self.children = None, spread


def common(a: bytes, b: bytes) -> int:
    """How many first bytes two strings share."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


def insert(root: Node, key: bytes, row: int) -> None:
    node, at = root, 0
    while at < len(key):
        child = node.child(key[at])
        if child is None:
            child = Node(key[at:], row)
            node.put(child)
            node, at = child, len(key)
            continue
        shared = common(child.path, key[at : at + len(child.path)])
        if shared < len(child.path):
            upper = Node(child.path[:shared], child.row)
            child.path = child.path[shared:]
            upper.put(child)
            node.put(upper)
            child = upper
        node, at = child, at + shared
    node.ends.append(row)


def digest(ends: str) -> str:
    return hashlib.sha256(ends.encode()).hexdigest()


def tree_rows(convs: list[int], keys: list[bytes], words: list[list[int]]) -> list[dict]:
    """The turn-aligned nodes of sorted keys, parents first, each with the sums of its subtree.

    Nodes on the path to the first or last key are open: they leave out what their
    open children hold, as that is only known when all batches are merged.
    """
    root = Node(b"", 0)
    for row, key in enumerate(keys):
        insert(root, key, row)
    nodes, stack = [], [(root, 0, -1)]
    while stack:
        node, at, above = stack.pop()
        end = at + len(node.path)
        for depth in range(at // WIDTH + 1 if end else 0, end // WIDTH + 1):
            turn = keys[node.row][(depth - 1) * WIDTH : depth * WIDTH] if depth else b""
            paths = {k for k in (0, -1) if not depth or k in nodes[above]["paths"] and turn == keys[k][(depth - 1) * WIDTH : depth * WIDTH]}
            name = hashlib.blake2b(nodes[above]["node"] + turn, digest_size=WIDTH).digest() if paths and depth else b"" if paths else None
            nodes.append({"node": name, "above": above, "paths": paths, "depth": depth, "words": words[node.row][depth - 1] if depth else 0,
                          "conv_id": None, "ends": [], **dict.fromkeys(SUMS, 0)})
            above = len(nodes) - 1
        nodes[above]["ends"] += [convs[k] for k in node.ends]
        stack += [(x, end, above) for x in node.children if x]

    for node in reversed(nodes):
        ends = node["ends"]
        node["n_convs"] += len(ends)
        node["conv_id"] = min([*ends[:1], *([] if node["conv_id"] is None else [node["conv_id"]])])
        node["ends_from"], node["ends"] = ends[0] if ends else None, ",".join(map(str, ends))
        if not node["paths"]:
            node["n_leaves"] = node["n_leaves"] or 1
            node["saved_tokens"] += (node["n_convs"] - 1) * node["words"]
            node["ends"] = digest(node["ends"])
        if node["depth"]:
            above = nodes[node["above"]]
            above["n_convs"] += node["n_convs"]
            above["conv_id"] = min(node["conv_id"], node["conv_id"] if above["conv_id"] is None else above["conv_id"])
            if not node["paths"]:
                above["n_children"] += 1
                above["n_leaves"] += node["n_leaves"]
                above["saved_tokens"] += node["saved_tokens"]
    for node in nodes[1:]:
        node["parent"], node["parent_conv_id"] = nodes[node["above"]]["node"], nodes[node["above"]]["conv_id"]
    return nodes


def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One tree per batch of sorted (conv_id, key, words)."""
    for batch in batches:
        if batch.num_rows:
            yield pa.RecordBatch.from_pylist(tree_rows(*(batch.column(c).to_pylist() for c in ("conv_id", "key", "words"))), PART)


def merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per open node from its parts, which follow each other in the order of the conversations that end there."""
    held, ends = None, None
    for batch in batches:
        done = []
        for k in range(batch.num_rows):
            part = {c: batch.column(c)[k].as_py() for c in PART.names}
            if held and held["node"] == part["node"]:
                held |= {c: held[c] + part[c] for c in SUMS} | {"conv_id": min(held["conv_id"], part["conv_id"])}
            else:
                if held:
                    done.append(held | {"ends": ends.hexdigest()})
                held, ends = part | {"ends_from": None}, hashlib.sha256()
            if part["ends"]:
                ends.update((b"," if held["ends_from"] is not None else b"") + part["ends"].encode())
                held["ends_from"] = part["ends_from"]
        if done:
            yield pa.RecordBatch.from_pylist(done, PART)
    if held:
        yield pa.RecordBatch.from_pylist([held | {"ends": ends.hexdigest()}], PART)


def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each open node's sums to its parent's; the deepest nodes come first."""
    below: dict[bytes, list[int]] = {}
    for batch in batches:
        nodes = batch.to_pylist()
        for node in nodes:
            children, leaves, saved = below.pop(node["node"], (0, 0, 0))
            node["n_children"] += children
            node["n_leaves"] = node["n_leaves"] + leaves or 1
            node["saved_tokens"] += saved + (node["n_convs"] - 1) * node["words"]
            if node["depth"]:
                above = below.setdefault(node["parent"], [0, 0, 0])
                above[:] = above[0] + 1, above[1] + node["n_leaves"], above[2] + node["saved_tokens"]
        yield pa.RecordBatch.from_pylist(nodes, PART)


def conversation_keys(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id``, ``key`` and the ``words`` of each turn."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * WIDTH).alias("id"),
                    F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    rows = turns.select(F.col("conv_id").cast("long"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")).distinct(), allowMissingColumns=True)
    rows = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return rows.select("conv_id", F.unhex(F.array_join("turns.id", "")).alias("key"), F.col("turns.words").alias("words"))


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one on, that a conversation starts with.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Conversations that only
    ``conversations`` (``conv_id``) has are without turns.  A node is named by its
    smallest conversation and its ``depth`` in turns:

    - ``parent_conv_id``: the parent's conversation (null for the root);
    - ``n_convs``: conversations that start with it; ``n_children``: its longer prefixes by one turn;
    - ``n_leaves``: nodes without children in its subtree, itself included;
    - ``saved_tokens``: words of the subtree's turns that needn't be read again when each prefix is read once;
    - ``ends_sha256``: hash of the ids, ascending and joined by commas, of conversations that end there.
    """
    keys = materialize(conversation_keys(turns, conversations), "conversation-keys")
    in_order = keys.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
    parts = materialize(in_order.mapInArrow(build_trees, COLUMNS), "prefix-trees")
    is_open = F.col("node").isNotNull()
    merged = parts.where(is_open).repartition("node").sortWithinPartitions("node", "ends_from").mapInArrow(merge_parts, COLUMNS)
    # A few rows per batch of conversations: the turns of its first and last one.
    tops = materialize(merged.repartition(1).sortWithinPartitions(F.desc("depth")).mapInArrow(add_up, COLUMNS), "shared-prefixes")
    parents = tops.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    rest = parts.where(~is_open)
    below = join_small(rest.where("parent is not null").unionByName(tops), parents, "parent", "left").withColumn("parent_conv_id", F.col("above"))
    return rest.where("parent is null").unionByName(below.drop("above")).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.col("ends").alias("ends_sha256"))
