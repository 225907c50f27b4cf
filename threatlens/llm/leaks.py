"""Benchmark decontamination: documents that contain benchmark items, word for word or paraphrased.

Items and stretches of the documents are placed in a latent space, from a randomised singular
value decomposition of the items' TF-IDF vectors with the products spread over Spark tasks. A
stretch that lies near an item there holds a paraphrase if it has most of the item's words, the
rarer the weightier, in whatever order.

A space of fixed rank cannot hold every item well. So an index of the items' rarer words also
finds every stretch that can have enough of an item's words in order, however many and however long
the items are: a long common subsequence, or a shorter one that also gives the item's answer away
and is close by TF-IDF, as frequent words alone can match by chance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.llm.texts import LOWER, SPACE, Block, SpanHash, blocks, distinct_counts, documents, positions, words
from threatlens.sources.tables import read

# Stretches of a text start at every so many words, and are twice as long as an item and this together.
STEP = 16
# Stretches are sifted in pieces of an item's length over PIECES, by this share of the words that they need. Both only change the speed.
PIECES, SIFTED = 2, 0.5
RANK = 64
# To be compared word by word, a stretch needs this cosine with an item in the latent space, and this share of the item's length there.
NEAR, HELD = 0.6, 0.75
# Frequent words stand in order near each other by chance. Items of fewer words than SHORT must stand complete and unbroken,
# and those of fewer than LEAST words say too little to be found at all.
SHORT, LEAST = 12, 4

# White space, and ASCII punctuation, which a paraphrase may change freely.
BETWEEN = SPACE.copy()
BETWEEN[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True

# A-Z count as a-z, and capital letters with accents (in their second byte) as small ones.
FOLD = LOWER.copy()
FOLD[0x80:0xA0] += 0x20


def word_keys(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, without case and punctuation, and each row's first word."""
    starts, ends, first = words(block.data, block.bounds, BETWEEN)
    return SpanHash(block.data, fold=FOLD)(starts, ends), first


def document_frequencies(docs: DataFrame, vocabulary: np.ndarray) -> tuple[np.ndarray, int]:
    """How many documents hold each word of a sorted vocabulary, and how many documents there are."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows = np.zeros(len(shared.value), np.int64), 0
        for batch in batches:
            rows += batch.num_rows
            for block in blocks(batch):
                keys, first = word_keys(block)
                at = positions(shared.value, keys)
                row = np.repeat(np.arange(len(first) - 1), np.diff(first))[at >= 0]
                each = np.unique(row * len(found) + at[at >= 0])
                found += np.bincount(each % max(len(found), 1), minlength=len(found))
        seen = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[-1, seen]), pa.array(np.r_[rows, found[seen]])], ["word", "n"])

    counted = docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(len(vocabulary) + 1, np.int64)
    out[counted["word"]] = counted["n"]  # -1 is the last place
    return out[:-1], int(out[-1])


def singular_vectors(vectors: DataFrame, size: int, rank: int = RANK, rounds: int = 3) -> np.ndarray:
    """Leading right singular vectors (size x rank) of the sparse rows ``at``, ``weight``.

    A random start is multiplied by the matrix and its transpose a few times. Tasks multiply the rows
    they hold; only their sums, of the size of the result, come together.
    """
    context = vectors.sparkSession.sparkContext
    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((size, min(rank, size))))[0]
    for _ in range(rounds):
        shared = context.broadcast(basis.astype(np.float32))

        def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros_like(shared.value)
            for batch in batches:
                for at, weight in zip(batch["at"], batch["weight"]):
                    total[at] += np.outer(weight, weight @ shared.value[at])
            yield pd.DataFrame({"total": [total.tobytes()]})

        parts = vectors.mapInPandas(multiply, "total binary").toPandas()["total"]
        basis = np.linalg.qr(sum(np.frombuffer(p, np.float32).reshape(basis.shape).astype(float) for p in parts))[0]
    return basis


def word_places(item: list[int]) -> dict[int, int]:
    """Where each word stands in an item, one bit per word of the item."""
    places: dict[int, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    return places


def common_subsequence(places: dict[int, int], size: int, text: list[int]) -> int:
    """Length of the longest common subsequence of a text and an item of ``size`` words."""
    full = row = (1 << size) - 1
    for word in text:
        both = row & places.get(word, 0)
        if both:
            row = (row + both | row - both) & full
    return size - row.bit_count()


def searched(item: list[int]) -> tuple[dict[int, int], int, dict[int, int], int, list[int] | None]:
    """The places of an item's words and their number, the same for its answer, the last quarter, and all words of a short item."""
    last = item[-max(1, len(item) // 4):]
    return word_places(item), len(item), word_places(last), len(last), item if len(item) < SHORT else None


def unbroken(item: list[int], text: np.ndarray) -> bool:
    """Whether an item's words follow each other in a text."""
    starts = np.flatnonzero(text[:len(text) - len(item) + 1] == item[0]) if len(text) >= len(item) else []
    return any(np.array_equal(text[i:i + len(item)], item) for i in starts)


class WordIndex(NamedTuple):
    """The items that each word of the vocabulary points to, and how many such words a stretch needs."""

    first: np.ndarray   # where each word's items start, and the total
    items: np.ndarray
    times: np.ndarray   # how often the item has the word
    needed: np.ndarray  # per item
    piece: np.ndarray   # per item: the length of the pieces that texts are sifted in


def word_index(items: list[np.ndarray], rarity: np.ndarray, share: float) -> WordIndex:
    """An index that misses no stretch with at least ``share`` of an item's words.

    Where m of an item's n words are needed, any n - m + k of them include k of those found. The rarest
    words are taken for this.
    """
    word, item, times, needed = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], []
    for i, at in enumerate(items):
        least = max(1, math.ceil(share * len(at) - 1e-9))
        needed.append(max(1, int(least * SIFTED)))
        found, n = distinct_counts(at[np.argsort(-rarity[at], kind="stable")[:len(at) - least + needed[-1]]])
        word.append(found)
        times.append(n)
        item.append(np.full(len(found), i))
    word, item, times = map(np.concatenate, (word, item, times))
    order = np.argsort(word, kind="stable")
    return WordIndex(np.searchsorted(word[order], np.arange(len(rarity) + 1)), item[order], times[order], np.array(needed, np.int64),
                     np.array([-(-(len(at) + STEP) // PIECES) for at in items], np.int64))


def candidates(index: WordIndex, at: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Items, and from where to where stretches start that may hold them, in texts given as places in the vocabulary."""
    if not len(index.items):
        return
    # Counts per item and piece of text are held for so many words at a time.
    size = min(1 << 17, max(1 << 12, (1 << 25) // len(index.piece)))
    # A stretch that starts in one piece ends at most so many pieces later.
    span = 2 * PIECES
    for begin in range(0, len(at), size):
        part = at[begin:begin + size + (span + 1) * int(index.piece.max())]
        place = np.flatnonzero(part >= 0)
        word = part[place]
        order = np.argsort(word, kind="stable")
        before = np.full(len(place), -len(part) - 1)
        again = word[order][1:] == word[order][:-1]
        before[order[1:][again]] = place[order[:-1][again]]
        start, n = index.first[word], index.first[word + 1] - index.first[word]
        entry = np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())
        item, times = index.items[entry], index.times[entry]
        piece = index.piece[item]
        # A word counts once in all stretches that hold it: from where its last place is out of reach to its own piece.
        last = np.repeat(place, n) // piece
        low = np.maximum(np.maximum(np.repeat(before, n) // piece + 1, last - span), 0)
        pieces = len(part) // index.piece + 2
        offset = np.cumsum(pieces) - pieces
        count = np.bincount(offset[item] + low, times, int(pieces.sum())) - np.bincount(offset[item] + last + 1, times, int(pieces.sum()))
        found = np.flatnonzero(np.cumsum(count) >= np.repeat(index.needed, pieces))
        item = np.searchsorted(offset, found, "right") - 1
        low = (found - offset[item]) * index.piece[item]
        for i, a, b in zip(item.tolist(), low.tolist(), np.minimum(low + index.piece[item], size).tolist()):
            if a < b:
                yield i, begin + a, begin + b


class Placed(NamedTuple):
    """Items whose stretches have the same length, in the latent space."""

    pieces: int             # length of their stretches, in steps
    items: np.ndarray
    directions: np.ndarray  # unit vectors, one column per item
    lengths: np.ndarray     # of their vectors before


def placed_items(passages: list[np.ndarray], weighted: np.ndarray) -> list[Placed]:
    """The items in the latent space by the length of their stretches: an item and one step, and up to a quarter more if it is long."""
    groups: dict[int, list[int]] = {}
    for i, at in enumerate(passages):
        pieces = -(-len(at) // STEP) + 1
        coarse = 1 << max(0, pieces.bit_length() - 3)
        if len(at) >= SHORT:
            groups.setdefault(-(-pieces // coarse) * coarse, []).append(i)
    out = []
    for pieces, items in groups.items():
        vectors = np.stack([weighted[passages[i]].sum(0) for i in items])
        lengths = np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)
        out.append(Placed(pieces, np.array(items), (vectors / lengths[:, None]).T.astype(np.float32), lengths.astype(np.float32)))
    return out


def near_stretches(at: np.ndarray, starts: np.ndarray, row: np.ndarray, weighted: np.ndarray, groups: list[Placed]) -> Iterator[tuple[int, int, int]]:
    """Items, and start and end of the stretches that lie near them in the latent space.

    ``weighted`` has each word's vector, and zeros in the last place for words that no item has.
    """
    if not len(starts):
        return
    bounds = np.r_[starts, len(at)]
    step = np.repeat(np.arange(len(starts)), np.diff(bounds))
    grid = np.full((STEP, len(starts)), -1)
    grid[np.arange(len(at)) - starts[step], step] = at
    steps = np.zeros((len(starts), weighted.shape[1]), np.float32)
    added = np.empty_like(steps)
    for word in grid:
        steps += np.take(weighted, word, axis=0, out=added, mode="wrap")
    sums = np.zeros((len(starts) + 1, weighted.shape[1]), np.float32)
    np.cumsum(steps, 0, out=sums[1:])
    row_end = np.searchsorted(row[starts], row[starts], "right")
    for pieces, items, directions, lengths in groups:
        size = max(1, (1 << 23) // len(items))
        for begin in range(0, len(starts), size):
            first = np.arange(begin, min(begin + size, len(starts)))
            last = np.minimum(first + pieces, row_end[first])
            vectors = sums[last] - sums[first]
            norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
            # A shorter vector cannot hold enough of any item.
            enough = np.flatnonzero(norms >= HELD * lengths.min())
            along = vectors[enough] @ directions
            i, item = np.divmod(np.flatnonzero(along >= HELD * lengths), len(items))
            near = along[i, item] >= NEAR * norms[enough[i]]
            i, item = enough[i[near]], item[near]
            yield from zip(items[item].tolist(), starts[first[i]].tolist(), bounds[last[i]].tolist())


def find_leaks(docs: DataFrame, benchmark: DataFrame, cosine: float = 0.15, sure: float = 0.8, likely: float = 0.5) -> DataFrame:
    """One row per document and benchmark item found in it: doc_id, item_id, similarity, common, answer.

    ``common`` is the share of the item's words, in order, in a stretch of the document; ``answer`` that of its
    last quarter, taken as the answer. An item is found if ``common`` reaches ``sure``, or reaches ``likely``
    while ``answer`` reaches ``sure`` and the TF-IDF vectors reach ``cosine``. It is also found if a stretch near it in the
    latent space has ``likely`` of its words, and ``sure`` by their rarity, in any order. ``similarity`` is the cosine in that space. Items of 4 to 11 words must
    stand complete and unbroken; shorter ones are not found. Null and empty texts hold and match nothing. The benchmark is the
    query set: it goes to every task, and its size must allow that.
    """
    items = benchmark.select("item_id", "text").filter("text is not null").distinct().toPandas()
    batch = pa.RecordBatch.from_arrays([pa.array(items["text"], pa.string())], ["text"])
    keys, first = [], [0]
    for block in blocks(batch):
        found, start = word_keys(block)
        keys.append(found)
        first += (start[1:] + first[-1]).tolist()
    keys = np.concatenate(keys) if keys else np.zeros(0, np.uint64)
    vocabulary = np.unique(keys)
    spark = docs.sparkSession
    kind = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {kind}, similarity double, common double, answer double"
    if not len(vocabulary):
        return spark.createDataFrame([], schema)

    frequency, total = document_frequencies(docs, vocabulary)
    rarity = np.log((total + 1) / (frequency + 1)) + 0.01
    at = positions(vocabulary, keys)
    passages = [at[a:b] for a, b in zip(first, first[1:])]
    vectors = [(a, n * rarity[a] / max(np.linalg.norm(n * rarity[a]), 1e-9)) for a, n in map(distinct_counts, passages)]
    table = spark.createDataFrame([(a.tolist(), w.tolist()) for a, w in vectors], "at array<long>, weight array<double>")
    latent = singular_vectors(table, len(vocabulary))
    weighted = np.r_[rarity[:, None] * latent, np.zeros((1, latent.shape[1]))].astype(np.float32)
    shared = spark.sparkContext.broadcast((vocabulary, tuple(word_index(passages, rarity, likely)), [searched(p.tolist()) for p in passages],
                                           rarity, vectors, weighted, [tuple(group) for group in placed_items(passages, weighted)]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = pa.array(items["item_id"], from_pandas=True)
        for batch in batches:
            best: dict[tuple[int, int], tuple[float, float, float]] = {}
            for block in blocks(batch, size=1 << 19):
                for row, item, near, common, answer in confirmed(block, *shared.value, cosine, sure, likely):
                    best[block.first + row, item] = max(best.get((block.first + row, item), (0, 0, 0)), (common, answer, near))
            row, item = (np.array([k[i] for k in best], np.int64) for i in (0, 1))
            common, answer, near = (pa.array([float(v[i]) for v in best.values()], pa.float64()) for i in range(3))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(row)), ids.take(pa.array(item)), near, common, answer],
                                             ["doc_id", "item_id", "similarity", "common", "answer"])

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def confirmed(block: Block, vocabulary, index, passages, rarity, vectors, weighted, groups, cosine, sure, likely) -> Iterator[tuple]:
    """Row, item, cosine, common share and answer share of the block's stretches that hold an item."""
    keys, first = word_keys(block)
    at = positions(vocabulary, keys)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    starts = np.flatnonzero((np.arange(len(keys)) - first[row]) % STEP == 0)

    def similarity(item: int, region: np.ndarray) -> float:
        word, weight = vectors[item]
        a, b = weighted[region].sum(0), (weight / rarity[word]) @ weighted[word]
        return a @ b / max(np.linalg.norm(a) * np.linalg.norm(b), 1e-9)

    in_order = set()
    for item, low, high in candidates(WordIndex(*index), at):
        places, size, last_places, last, whole = passages[item]
        for start in starts[slice(*np.searchsorted(starts, (low, high)))].tolist():
            region = at[start:min(first[row[start] + 1], start + 2 * (size + STEP))]
            text = list(filter(places.__contains__, region.tolist()))
            if len(text) < likely * size:
                continue
            common = common_subsequence(places, size, text) / size
            if common >= likely:
                answer = common_subsequence(last_places, last, text) / last
                if common < sure and answer < sure or whole and not (size >= LEAST and unbroken(whole, region)):
                    continue
                word, n = distinct_counts(region[region >= 0])
                weight = n * rarity[word] / np.linalg.norm(n * rarity[word])
                _, mine, its = np.intersect1d(word, vectors[item][0], assume_unique=True, return_indices=True)
                if common >= sure or weight[mine] @ vectors[item][1][its] >= cosine:
                    in_order.add((row[start], item))
                    yield row[start], item, similarity(item, region), common, answer

    for item, start, end in near_stretches(at, starts, row, weighted, [Placed(*group) for group in groups]):
        if (row[start], item) in in_order:
            continue
        region = at[start:end]
        places, size, last_places, last, _ = passages[item]
        text = region.tolist()
        held = set(filter(places.__contains__, text))
        if len(held) >= likely * len(places) and rarity[list(held)].sum() >= sure * rarity[list(places)].sum():
            yield (row[start], item, similarity(item, region), common_subsequence(places, size, text) / size,
                   common_subsequence(last_places, last, text) / last)


def leak_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_leaks(documents(spark, sf_dir), read(spark, sf_dir, "benchmark"))
