"""Near-duplicate documents by SimHash: 64-bit fingerprints that differ in a few bits.

Two fingerprints within ``radius`` bits agree completely in at least
``CUTS - radius`` of ``CUTS`` cuts of their bits. So each fingerprint joins one tile
for every choice of that many cuts, and every close pair meets in some tile. Inside
a tile all pairs are compared exactly, by exclusive-or and bit counts; parts whose
numbers of set bits differ by more than the radius cannot match and are skipped.
Crowded tiles are split into parts, and pairs of parts are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.llm.components import connected_components
from threatlens.llm.texts import LOWER, Block, annotate, documents, words

CUTS = 5
PART = 1024


def fingerprints(docs: DataFrame, shingle: int = 3, keep: list[str] | None = None) -> DataFrame:
    """Each document (as ``row``) with its fingerprint as a signed 64-bit number.

    The words, A-Z in lower case, form overlapping shingles joined by single spaces, repeats
    included; a shorter text is one shingle. A bit is set where over half the XXH64 hashes
    (seed 42) of the shingles have it. Null and empty texts get zero.
    """
    def run(block: Block) -> list[np.ndarray]:
        data = LOWER[block.data]
        starts, ends, first = words(data, block.bounds)
        # Words with one space after each, so that a shingle is a slice of the text.
        size = ends - starts
        at = np.concatenate([[0], np.cumsum(size + 1)])
        text = np.full(at[-1], 32, np.uint8)
        inside = np.ones(len(text), bool)
        inside[at[1:] - 1] = False
        covered = np.zeros(len(data) + 1, np.int8)
        covered[starts] += 1
        covered[ends] -= 1
        text[inside] = data[np.cumsum(covered[:-1], dtype=np.int8).astype(bool)]
        text = text.tobytes()
        digest = xxhash.xxh64_intdigest
        out = np.zeros(len(block.bounds) - 1, np.uint64)
        for i, (a, b) in enumerate(zip(first[:-1], first[1:])):
            if a < b:
                n = max(1, b - a - shingle + 1)
                begin, end = at[a:a + n].tolist(), (at[min(a + shingle, b):b + 1] - 1).tolist()
                hashes = np.array([digest(text[s:e], 42) for s, e in zip(begin, end)], np.uint64)
                ones = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
                out[i] = np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0]
        return [out.view(np.int64)]

    return annotate(docs, keep, run, "fingerprint long")


def tiles(prints: DataFrame, radius: int) -> DataFrame:
    """Every fingerprint once per choice of cuts that a close partner must share: tile, fingerprint."""
    edges = np.linspace(0, 64, CUTS + 1).astype(int)
    masks = [((1 << int(b)) - (1 << int(a))) for a, b in zip(edges, edges[1:])]
    chosen = [sum(c) for c in combinations(masks, CUTS - radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in chosen]
    keys = F.array(*(F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)))
    return prints.select("fingerprint", F.explode(keys).alias("tile"))


def compare(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each of one tile's fingerprints, the smallest index that a chain of close pairs leads to."""
    ones = np.bitwise_count(prints)
    order = np.argsort(ones, kind="stable")
    prints, ones = prints[order], ones[order]
    label = np.arange(len(prints))
    pairs = []
    for start in range(0, len(prints), 256):
        block = slice(start, start + 256)
        # Sorted by set bits: everything from here on that is not too far off.
        stop = int(np.searchsorted(ones, int(ones[block][-1]) + radius, "right"))
        a, b = np.nonzero(np.bitwise_count(prints[block, None] ^ prints[None, start:stop]) <= radius)
        pairs.append(np.stack([a + start, b + start]))
    a, b = np.concatenate(pairs, 1)
    while True:
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
        if np.array_equal(before, label):
            break
    out = np.empty_like(order)
    out[order] = order[label]
    return out


def links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links a, b between distinct fingerprints that connect exactly those within ``radius`` bits of each other.

    Copies of a link set are not all listed: each tile yields a tree over its close fingerprints.
    """
    placed = tiles(prints, radius)
    shared = placed.groupBy("tile").count().filter("count > 1")
    parts = F.ceil(F.col("count") / PART).cast("int")
    part = F.pmod(F.xxhash64("fingerprint"), parts).cast("int")
    # A fingerprint of part p meets each other part once, under the key (smaller part, larger part).
    meets = F.transform(F.sequence(F.lit(0), parts - 1), lambda q: F.struct(F.least(part, q).alias("p"), F.greatest(part, q).alias("q")))
    dealt = placed.join(shared, "tile").select("tile", "fingerprint", F.explode(meets).alias("meet"))
    dealt = dealt.select(F.xxhash64("tile", "meet.p", "meet.q").alias("tile"), "fingerprint")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, values in runs(batches):
            values = values.view(np.uint64)
            first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            size = np.diff(np.r_[first, len(keys)])
            # Tiles of two, the most common, are compared all at once.
            two = first[size == 2]
            close = two[np.bitwise_count(values[two] ^ values[two + 1]) <= radius]
            a, b = [values[close]], [values[close + 1]]
            for start, n in zip(first[size > 2], size[size > 2]):
                tile = values[start:start + n]
                to = compare(tile, radius)
                linked = to != np.arange(n)
                a.append(tile[to[linked]])
                b.append(tile[linked])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (a, b)], ["a", "b"])

    return dealt.repartition("tile").sortWithinPartitions("tile").mapInArrow(link, "a long, b long").distinct()


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys and values of rows sorted by key, cut so that no key is divided."""
    keys, values = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        keys = np.concatenate([keys, batch.column(0).to_numpy()])
        values = np.concatenate([values, batch.column(1).to_numpy()])
        if len(keys):
            whole = int(np.searchsorted(keys, keys[-1]))
            if whole:
                yield keys[:whole], values[:whole]
            keys, values = keys[whole:], values[whole:]
    if len(keys):
        yield keys, values


def groups(printed: DataFrame, radius: int = 3) -> DataFrame:
    """Each fingerprint's component, and component_id, the smallest doc_id in it; null if all ids are null."""
    ids = printed.groupBy("fingerprint").agg(F.min("row.doc_id").alias("smallest"))
    found = connected_components(links(ids.select("fingerprint"), radius))
    joined = ids.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    joined = joined.withColumn("component", F.coalesce("component", "fingerprint"))
    lowest = joined.groupBy("component").agg(F.min("smallest").alias("component_id"))
    return joined.join(lowest, "component").select("fingerprint", "component", "component_id")


def duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near duplicates that it belongs to."""
    printed = fingerprints(documents(spark, sf_dir), keep=["doc_id"]).checkpoint()
    return printed.join(groups(printed), "fingerprint").select(
        "row.doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, with all its columns: the one with the smallest doc_id.

    Null ids come first. Rows are told apart by id and text, so a different text under the same id is safe.
    """
    text_hash = F.xxhash64("text")
    printed = fingerprints(docs.select("doc_id", text_hash.alias("hash"), "text"), keep=["doc_id", "hash"]).checkpoint()
    chosen = printed.join(groups(printed), "fingerprint").groupBy("component").agg(F.min("row").alias("one")).select("one")
    # All columns travel inside one, so that no name can clash.
    whole = docs.select(F.struct("*").alias("doc"), F.struct("doc_id", text_hash.alias("hash")).alias("one"))
    return whole.join(chosen, "one").dropDuplicates(["one"]).select("doc.*")
