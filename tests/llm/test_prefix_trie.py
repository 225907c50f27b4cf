"""The trie of conversation beginnings against plain counting, on turns made up for the tests."""

import hashlib
import random

import pytest
from threatlens.llm import prefix_trie


def plain(talks: dict[int, list[str]]) -> list[tuple]:
    nodes = {}
    for conv, turns in talks.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(conv)
    out = []
    for way, members in nodes.items():
        below = [n for n in nodes if n[:len(way)] == way]
        inner = {n[:-1] for n in nodes if n}
        ends = ",".join(str(c) for c in sorted(members) if len(talks[c]) == len(way))
        saved = sum((len(nodes[n]) - 1) * len(n[-1].split()) for n in below if n)
        out.append((min(members), len(way), min(nodes[way[:-1]]) if way else None, len(members), sum(n[:-1] == way for n in nodes if n),
                    sum(n not in inner for n in below), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("tree_bytes", [prefix_trie.TREE_BYTES, 150])
def test_nodes_match_plain_counting(spark, monkeypatch, tree_bytes):
    monkeypatch.setattr(prefix_trie, "TREE_BYTES", tree_bytes)
    monkeypatch.setattr(prefix_trie, "LIST_CHARS", 9)
    draw = random.Random(5)
    talks = {i: ["hi there", *(draw.choice(("a", "b c", "")) for _ in range(draw.randrange(5)))] for i in range(150)}
    talks |= {i: ["hi there", "a"] for i in range(200, 300)} | {i: [f"opening {i}"] for i in range(300, 370)} | {-7: [f"t {k}" for k in range(300)]}
    rows = [(c, None if t == 0 else t, "user", text, "x") for c, turns in talks.items() for t, text in enumerate(turns)]
    sequences = prefix_trie.turn_sequences(spark.createDataFrame([*rows, (None, 1, "user", "lost", "x")], "conv_id long, turn long, role string, text string, node string"))
    empty = spark.createDataFrame([(999, None)], "conv_id long, turns array<string>")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that copies and beginnings are spread over tasks
    try:
        found = prefix_trie.prefix_nodes(sequences.unionByName(empty)).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sorted(map(tuple, found), key=str) == plain(talks | {999: []})


def test_null_turns_and_no_conversations(spark):
    schema = "conv_id long, turn long, role string, text string"
    turns = spark.createDataFrame([(1, None, None, None), (2, 5, "", ""), (2, 5, "", "")], schema)
    found = prefix_trie.prefix_nodes(prefix_trie.turn_sequences(turns)).collect()
    assert sorted((r.depth, r.n_convs, r.n_leaves) for r in found) == [(0, 2, 1), (1, 2, 1), (2, 1, 1)]
    assert prefix_trie.prefix_nodes(prefix_trie.turn_sequences(turns.limit(0))).count() == 0
