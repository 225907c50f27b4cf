"""The trie of conversation beginnings: how many conversations share each sequence of first turns.

Every turn becomes an id of fixed width, so a conversation is a byte string and turns end at known depths.
Conversations are sorted by these strings over all tasks; a conversation that thousands repeat may fill several.
Each task builds adaptive radix trees over its range: nodes change their layout as they gain children, and chains
without forks are compressed into one path. Only depths at which a turn ends become nodes of the result.

A node at the edge of a range also appears in the next. Each task knows its neighbours' nearest conversations, so
it can tell which nodes begin with it and which end in it, and all its numbers add up over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlens.llm.texts import WORD_PATTERN

TURN = 20  # bytes of a turn's id: an MD5 digest, then its number of words, big-endian
TREE_BYTES = 1 << 25  # of conversations in one tree
LIST_CHARS = 1 << 20  # of a list of ids in one row

PARTS = "node binary, parent binary, depth long, conv_id long, parent_conv long, shared boolean, n_convs long, n_children long, n_leaves long, saved_tokens long"


def turn_sequences(turns: DataFrame) -> DataFrame:
    """Each conversation's conv_id and its turns in order as ids (hex strings); one conversation must fit a task.

    Takes conv_id, turn, role and text. Turns come by number, nulls first; those of one number in the order of their ids.
    Null roles and texts are empty, equal role and text give equal ids. Rows without conv_id are left out.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    words = F.lpad(F.hex(F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")), 8, "0")
    key = F.concat(F.upper(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))), words)
    one = turns.filter("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", key.alias("id")).alias("at"))
    return one.groupBy("conv_id").agg(F.sort_array(F.collect_list("at"))["id"].alias("turns"))


class Node:
    """A tree node: the bytes on the way to it, its children by their first byte, and the conversations that end at it."""

    __slots__ = ("path", "first", "slots", "kids", "count", "least")

    def __init__(self, path: bytes, count: int = 0, least: int | None = None):
        self.path, self.count, self.least = path, count, least
        self.first: bytearray | None = bytearray()  # up to 16 children: their first bytes, side by side
        self.slots: bytearray | None = None  # up to 48: for each byte, the child's place plus one
        self.kids: list[Node | None] = []  # beyond: one place for each byte

    def child(self, byte: int) -> Node | None:
        if self.first is not None:
            at = self.first.find(byte)
        elif self.slots is not None:
            at = self.slots[byte] - 1
        else:
            return self.kids[byte]
        return self.kids[at] if at >= 0 else None

    def add(self, child: Node) -> None:
        byte = child.path[0]
        if self.first is not None and len(self.kids) == 16:
            self.slots = bytearray(256)
            for i, b in enumerate(self.first):
                self.slots[b] = i + 1
            self.first = None
        elif self.slots is not None and len(self.kids) == 48:
            self.kids = [self.kids[at - 1] if at else None for at in self.slots]
            self.slots = None
        if self.first is None and self.slots is None:
            self.kids[byte] = child
            return
        self.kids.append(child)
        if self.first is not None:
            self.first.append(byte)
        else:
            self.slots[byte] = len(self.kids)

    def children(self) -> list[Node]:
        return sorted((k for k in self.kids if k), key=lambda k: k.path[0])

    def split(self, at: int) -> None:
        """Cut the path after ``at`` bytes; what follows becomes the only child."""
        rest = Node(self.path[at:], self.count, self.least)
        rest.first, rest.slots, rest.kids = self.first, self.slots, self.kids
        self.path, self.count, self.least = self.path[:at], 0, None
        self.first, self.slots, self.kids = bytearray(), None, []
        self.add(rest)


def common(a: bytes, b: bytes) -> int:
    """Length of the longest common beginning."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle)
    return low


def insert(root: Node, key: bytes, count: int, least: int) -> None:
    node = root
    while True:
        n = common(node.path, key)
        if n < len(node.path):
            node.split(n)
        key = key[n:]
        if not key:
            node.count, node.least = count, least
            return
        following = node.child(key[0])
        if following is None:
            node.add(Node(key, count, least))
            return
        node = following


def turn_nodes(root: Node) -> list[list]:
    """The nodes at turn ends, parents first: parent's place, digest, words of the last turn, conversations below, smallest id."""
    start = hashlib.md5()
    nodes, hashes = [[None, start.digest(), 0, 0, None]], [start]
    stack = [(root, 0, b"")]
    while stack:
        node, place, begun = stack.pop()
        path = begun + node.path
        whole = len(path) - len(path) % TURN
        for at in range(0, whole, TURN):
            digest = hashes[place].copy()
            digest.update(path[at:at + TURN])
            nodes.append([place, digest.digest(), int.from_bytes(path[at + TURN - 4:at + TURN], "big"), 0, None])
            hashes.append(digest)
            place = len(nodes) - 1
        if node.count:
            nodes[place][3:] = node.count, node.least
        stack.extend((child, place, path[whole:]) for child in reversed(node.children()))
    for parent, _, _, count, least in reversed(nodes):
        if parent is not None:
            up = nodes[parent]
            up[3] += count
            up[4] = least if up[4] is None else min(up[4], least)
    return nodes


def tree_rows(found: list[tuple[bytes, int, int]], before: bytes | None, after: bytes | None, beyond: bytes | None) -> pa.RecordBatch:
    """This range's part of every node. ``before`` and ``after`` are the neighbouring conversations, ``beyond`` the next different one."""
    root = Node(b"")
    for key, count, least in found:
        insert(root, key, count, least)
    nodes = turn_nodes(root)
    depth = [0] * len(nodes)
    for i, (parent, *_) in enumerate(nodes):
        depth[i] = 0 if parent is None else depth[parent] + 1
    # The first conversation's nodes come first, and the last conversation ends at the last node.
    old = -1 if before is None else common(before, found[0][0]) // TURN
    last = found[-1][0]
    ahead = -1 if after is None else common(after, last) // TURN
    shared, at = set(range(old + 1)), len(nodes) - 1
    while at is not None:
        if depth[at] <= ahead:
            shared.add(at)
        at = nodes[at][0]
    grows = beyond is not None and beyond.startswith(last)
    children, leaves, saved = ([0] * len(nodes) for _ in range(3))
    inner = {node[0] for node in nodes}
    for i in range(len(nodes) - 1, -1, -1):
        parent, _, words, count, _ = nodes[i]
        new = i > old
        leaves[i] += new and i not in inner and not (grows and i == len(nodes) - 1)
        saved[i] += words * (count - new)
        if parent is not None:
            children[parent] += new
            leaves[parent] += leaves[i]
            saved[parent] += saved[i]
    rows = [(digest, None if up is None else nodes[up][1], d, least, None if up is None else nodes[up][4], i in shared, count)
            for i, ((up, digest, _, count, least), d) in enumerate(zip(nodes, depth))]
    kinds = [pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.int64()]
    columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)] + [pa.array(c, pa.int64()) for c in (children, leaves, saved)]
    return pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in PARTS.split(", ")])


def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, int]]:
    for batch in batches:
        yield from zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())


def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A partition's number, its first and last conversation, and the first that differs from the first."""
    first = second = last = None
    for last, _ in pairs(batches):
        first = last if first is None else first
        second = last if second is None and last != first else second
    if first is not None:
        yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId()], pa.int32()), "first": [first],
                                          "second": pa.array([second], pa.binary()), "last": [last]})


def neighbours(ends: list) -> dict[int, tuple[bytes | None, bytes | None, bytes | None]]:
    """For each partition the conversation before it, the one after it, and the next that differs from its last."""
    out, after, beyond = {}, None, None
    ends = sorted(ends)
    for i in range(len(ends) - 1, -1, -1):
        part, first, second, last = ends[i]
        if after is not None and after != last:
            beyond = after
        out[part] = (ends[i - 1].last if i else None, after, beyond)
        if second is not None:
            beyond = second
        after = first
    return out


def end_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ids of the conversations that end at a node, joined by commas, in rows of bounded length."""
    for key, group in groupby(pairs(batches), lambda pair: pair[0]):
        node, ids, size = hashlib.md5(key).digest(), [], 0
        for _, conv in group:
            ids.append(str(conv))
            size += len(ids[-1]) + 1
            if size > LIST_CHARS:
                yield list_row(node, ids)
                ids, size = [], 0
        if ids:
            yield list_row(node, ids)


def list_row(node: bytes, ids: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"node": [node], "first": [int(ids[0])], "ids": [",".join(ids)]})


def together(batches: Iterator[pa.RecordBatch], rows: int = 4096) -> Iterator[pa.RecordBatch]:
    """Small batches as larger ones."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows + batch.nbytes // 1024
        if size >= rows:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held, size = [], 0
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def list_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 per node over its lists in order, read as a stream."""
    rows = ((node, ids) for batch in batches for node, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()))

    def hashed() -> Iterator[pa.RecordBatch]:
        for node, group in groupby(rows, lambda row: row[0]):
            digest = hashlib.sha256()
            for i, (_, ids) in enumerate(group):
                digest.update((("," if i else "") + ids).encode())
            yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [digest.hexdigest()]})

    return together(hashed())


def prefix_nodes(sequences: DataFrame) -> DataFrame:
    """The nodes of the trie over conversations, given as conv_id and turns (ids, as ``turn_sequences`` makes them).

    conv_id must not repeat. A null sequence is empty, and such conversations belong to the root, the node without turns.
    Returns per node conv_id (its smallest member), depth, parent_conv_id, n_convs, n_children, n_leaves (nodes without
    children in its subtree), saved_tokens (words that its subtree's members share with an earlier one) and ends_sha256 (of
    the comma-joined ids of the conversations that end there). Without conversations there is no root.
    """
    key = F.unhex(F.array_join(F.coalesce("turns", F.array().cast("array<string>")), ""))
    ordered = sequences.select(key.alias("key"), F.col("conv_id").cast("long").alias("conv_id")).repartitionByRange("key", "conv_id")
    ordered = ordered.sortWithinPartitions("key", "conv_id").checkpoint()
    # One row for each partition.
    around = neighbours(ordered.mapInArrow(edges, "part int, first binary, second binary, last binary").collect())

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, after, beyond = around.get(TaskContext.get().partitionId(), (None, None, None))
        held, size = [], 0
        for key, group in groupby(pairs(batches), lambda pair: pair[0]):
            if size > TREE_BYTES:
                yield tree_rows(held, before, key, key)
                before, held, size = held[-1][0], [], 0
            least, count = next(group)[1], 1
            count += sum(1 for _ in group)
            held.append((key, count, least))
            size += len(key) + 100
        if held:
            yield tree_rows(held, before, after, beyond)

    parts = ordered.mapInArrow(trees, PARTS)
    total = {c: F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")}
    nodes = parts.groupBy("node").agg(F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
                                      F.min("parent_conv").alias("parent_conv"), F.bool_or("shared").alias("shared"), *total.values()).checkpoint()
    # A parent within one range is complete there; only those at edges, a few per range, are looked up.
    split = nodes.filter("shared").select(F.col("node").alias("parent"), F.col("conv_id").alias("least"))
    lists = ordered.mapInArrow(lambda batches: together(end_lists(batches)), "node binary, first long, ids string")
    ends = lists.repartition("node").sortWithinPartitions("node", "first").mapInArrow(list_hashes, "node binary, ends_sha256 string")
    return nodes.join(split, "parent", "left").join(ends, "node", "left").select(
        "conv_id", "depth", F.coalesce("least", "parent_conv").alias("parent_conv_id"), *total,
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
