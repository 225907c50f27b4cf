"""Passages that occur more than once, anywhere in the corpus, found and cut out exactly.

A window of ``LENGTH`` bytes repeats if the same bytes start at another place. In a suffix
array, its places form one interval of suffixes with a common prefix of that length. A
suffix array of the whole corpus would be many times its size, so it is built in
independent pieces: every window is dealt by its anchor, the short run of bytes inside it
with the least hash. Equal windows have equal anchors, and an anchor seen once needs no
further look. Per anchor, the windows are sorted by a hash of their bytes instead of
the bytes; equal windows stand together all the same. The result is what repeated windows
cover in each text; it does not say which places hold the same passage.

An anchor in very many texts is not gathered: its windows are dealt one by one, after each
task has settled those that repeat within its own texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.llm.texts import Block, SpanHash, blocks, documents, mix

LENGTH = 200
ANCHOR = 50
CROWD = 2000


class Windows(NamedTuple):
    """Runs of windows with the same anchor: hash of the anchor, first and last window start, row."""

    anchor: np.ndarray
    first: np.ndarray
    last: np.ndarray
    row: np.ndarray


def over_stretches(choose: np.ufunc, values: np.ndarray) -> np.ndarray:
    """Least or greatest value of each stretch that is as long as a window has possible anchors."""
    covered, width = 1, LENGTH - ANCHOR + 1
    while covered < width:
        step = min(covered, width - covered)
        values = choose(values[:-step], values[step:])
        covered += step
    return values


def anchor_places(block: Block, hashed: SpanHash) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every place that is the anchor of some window."""
    found = anchored_windows(block, hashed)
    least = np.zeros(len(block.data) + LENGTH, np.uint64)
    size = found.last - found.first + 1
    windows = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(found.first, size)
    least[windows + LENGTH - ANCHOR] = np.repeat(found.anchor, size)
    # A place is an anchor if its hash equals the greatest of the least hashes of the windows around it.
    at = np.arange(max(0, len(block.data) - ANCHOR + 1))
    own = hashed(at, at + ANCHOR)
    places = np.flatnonzero(over_stretches(np.maximum, least)[:len(own)] == own)
    return own[places], np.searchsorted(block.bounds, places, "right") - 1


def anchored_windows(block: Block, hashed: SpanHash) -> Windows:
    """All windows that lie within one text, joined to runs that share an anchor."""
    if len(block.data) < LENGTH:
        return Windows(*(np.zeros(0, t) for t in (np.uint64, np.int64, np.int64, np.int64)))
    at = np.arange(len(block.data) - ANCHOR + 1)
    least = over_stretches(np.minimum, hashed(at, at + ANCHOR))
    whole = np.zeros(len(least) + 1, bool)
    row = np.repeat(np.arange(len(block.bounds) - 1), np.diff(block.bounds))[:len(least)]
    whole[:-1] = np.arange(len(least)) + LENGTH <= block.bounds[1:][row]
    changed = np.r_[True, (least[1:] != least[:-1]) | (row[1:] != row[:-1])]
    first = np.flatnonzero(whole[:-1] & (changed | ~np.r_[False, whole[:-2]]))
    last = np.flatnonzero(whole[:-1] & np.r_[changed[1:] | ~whole[1:-1], True])
    return Windows(least[first], first, last, row[first])


def shared_anchors(keyed: DataFrame) -> DataFrame:
    """For each distinct text (key) its anchors that other texts have too, or that it has twice; crowded ones apart."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch):
                anchor, row = anchor_places(block, SpanHash(block.data))
                order = np.lexsort((anchor, row))
                anchor, row = anchor[order], row[order]
                new = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])]) if len(row) else order
                twice = new[np.diff(np.r_[new, len(row)]) > 1]
                keys = batch.column("key").to_numpy()[block.first:block.last]
                # An anchor that a text has twice is listed again under the inverted key, as if another text had it.
                yield pa.RecordBatch.from_arrays([pa.array(anchor[np.r_[new, twice]].view(np.int64)),
                                                  pa.array(np.r_[keys[row[new]], ~keys[row[twice]]])], ["anchor", "key"])

    # Both uses below read the same columns and rows, so that Spark finds and shuffles the anchors once.
    placed = keyed.select("text", "key").mapInArrow(run, "anchor long, key long").filter("anchor is not null and key is not null")
    placed = placed.repartition("anchor")
    # Copies of one text have one key, so they do not count as sharing.
    shared = placed.groupBy("anchor").agg(F.min("key").alias("a"), F.max("key").alias("b"), F.count("*").alias("n")
                                          ).filter("a <> b").select("anchor", (F.col("n") > CROWD).alias("crowded"))
    return placed.join(shared, "anchor").groupBy("key").agg(
        F.collect_set(F.when(~F.col("crowded"), F.col("anchor"))).alias("shared"),
        F.collect_set(F.when(F.col("crowded"), F.col("anchor"))).alias("crowded"))


def repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:]] = same
    out[order[:-1]] |= same
    return out


def deal(texts: DataFrame) -> DataFrame:
    """Rows route, key, first, last, bytes: what must be compared with others of the same route.

    With bytes: the windows that start at ``first`` to ``last``. Without: one window whose hash is the
    route, or (``settled``) windows that are already known to repeat.
    """
    schema = "route long, key long, first long, last long, bytes binary, settled boolean"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy()
            sets = [batch.column(c).flatten().to_numpy().view(np.uint64) for c in ("shared", "crowded")]
            ends = [np.r_[0, np.cumsum(batch.column(c).value_lengths().to_numpy())] for c in ("shared", "crowded")]
            for block in blocks(batch):
                hashed = SpanHash(block.data)
                found = anchored_windows(block, hashed)
                # An anchor counts for its own text only: compare both together.
                own = mix(found.anchor) ^ found.row.astype(np.uint64)
                member = []
                for values, end in zip(sets, ends):
                    part = slice(end[block.first], end[block.last])
                    rows = np.repeat(np.arange(block.last - block.first), np.diff(end[block.first:block.last + 1]))
                    member.append(np.isin(own, mix(values[part]) ^ rows.astype(np.uint64)))
                start, stop, row = found.first[member[0]], found.last[member[0]], found.row[member[0]]
                yield rows_of(found.anchor[member[0]], keys[block.first + row], start - block.bounds[row], stop - block.bounds[row],
                              [block.data[a:b + LENGTH].tobytes() for a, b in zip(start, stop)], False)

                start, stop, row = found.first[member[1]], found.last[member[1]], found.row[member[1]]
                size = stop - start + 1
                row = np.repeat(row, size)
                at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(start, size)
                route = hashed(at, at + LENGTH)
                known = repeated(route)
                begin = at - block.bounds[row]
                sent = np.unique(route, return_index=True)[1]  # one of each, as evidence for other tasks
                yield rows_of(route[sent], keys[block.first + row[sent]], begin[sent], begin[sent], None, False)
                first, last = joined(at[known], row[known], 1)
                owner = row[known][first]
                yield rows_of(keys[block.first + owner].view(np.uint64), keys[block.first + owner], begin[known][first], begin[known][last], None, True)

    def rows_of(route, key, first, last, content, settled) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(route.view(np.int64)), pa.array(key), pa.array(first), pa.array(last),
             pa.nulls(len(key), pa.binary()) if content is None else pa.array(content, pa.binary()), pa.array(np.full(len(key), settled))],
            ["route", "key", "first", "last", "bytes", "settled"])

    return texts.select("text", "key", "shared", "crowded").mapInArrow(run, schema)


def joined(at: np.ndarray, row: np.ndarray, gap: int) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the first and last of each run of ascending places no more than ``gap`` apart in one row."""
    if not len(at):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    cut = np.flatnonzero((np.diff(at) > gap) | (row[1:] != row[:-1]))
    return np.r_[0, cut + 1], np.r_[cut, len(at) - 1]


def repeated_spans(dealt: DataFrame) -> DataFrame:
    """Key, begin, end of stretches covered by repeated windows. Stretches may overlap."""
    def settle(table: pa.Table) -> pa.RecordBatch:
        route, key, first, last = (table.column(c).to_numpy() for c in ("route", "key", "first", "last"))
        done = table.column("settled").to_numpy()
        content = table.column("bytes").combine_chunks()
        single = np.asarray(content.is_null()) & ~done
        # Windows that were sent one by one repeat if the same route came from elsewhere.
        again = np.zeros(len(route), bool)
        again[single] = repeated(route[single])
        out = [(key[done | again], first[done | again], last[done | again] + LENGTH)]
        sliced = np.flatnonzero(~single & ~done)
        batch = pa.RecordBatch.from_arrays([content.take(pa.array(sliced)).cast(pa.large_binary())], ["bytes"])
        data = np.frombuffer(batch.column(0).buffers()[2] or b"", np.uint8)
        bounds = np.r_[0, np.cumsum(last[sliced] - first[sliced] + LENGTH)]
        size = last[sliced] - first[sliced] + 1
        piece = np.repeat(np.arange(len(sliced)), size)
        offset = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        at = bounds[piece] + offset
        if len(at):
            found = np.flatnonzero(repeated(SpanHash(data)(at, at + LENGTH)))
            a, b = joined(at[found], piece[found], LENGTH)
            owner = sliced[piece[found][a]]
            out.append((key[owner], first[owner] + offset[found][a], first[owner] + offset[found][b] + LENGTH))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], ["key", "begin", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:  # sorted by route: hold back the last route until it is complete
            route = batch.column("route").to_numpy()
            if not len(route):
                continue
            whole = int(np.searchsorted(route, route[-1]))
            if held and (whole or held[-1].column("route")[-1].as_py() != route[0]):
                yield settle(pa.Table.from_batches([*held, batch.slice(0, whole)]))
                held = []
            elif whole:
                yield settle(pa.Table.from_batches([batch.slice(0, whole)]))
            held.append(batch.slice(whole))
        if held:
            yield settle(pa.Table.from_batches(held))

    return dealt.repartition("route").sortWithinPartitions("route").mapInArrow(run, "key long, begin long, end long")


def removable(docs: DataFrame) -> DataFrame:
    """For each text with repeated passages (key, a hash of the text) the spans of bytes to remove."""
    keyed = docs.select("text", F.xxhash64("text").alias("key")).filter(F.octet_length("text") >= LENGTH)
    # Of copies, one text takes part in the search; all are removed whole.
    sizes = keyed.groupBy("key").agg(F.count("*").alias("copies"), F.max(F.octet_length("text")).alias("size"))
    copies = sizes.filter("copies > 1").select("key", F.lit(0).cast("long").alias("begin"), F.col("size").cast("long").alias("end"))
    once = keyed.dropDuplicates(["key"]).join(shared_anchors(keyed), "key")
    return repeated_spans(deal(once)).unionByName(copies).groupBy("key").agg(
        F.sort_array(F.collect_set(F.struct("begin", "end"))).alias("spans"))


def cut_repeats(docs: DataFrame, keep: list[str] | None, with_text: bool) -> DataFrame:
    """Each document (as ``row``) with n_bytes, n_removed, n_spans, kept_sha256 and, if wanted, what is left of its text.

    Every byte covered by a window that also starts elsewhere goes, in all its places. Null texts are
    empty. Where a cut would split a character, the character's other bytes go from ``left`` too.
    """
    marked = docs.select(F.struct(*(keep or ["*"])).alias("row"), "text", F.xxhash64("text").alias("key")).join(removable(docs), "key", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column("text").cast(pa.binary()), batch.column("spans")):
                data, kept, at, removed, cuts = text.as_py() or b"", [], 0, 0, 0
                for span in spans.as_py() or ():
                    begin, end = span["begin"], span["end"]
                    if begin > at or not cuts:
                        kept.append(data[at:begin])
                        cuts += 1
                        removed += end - begin
                    else:
                        removed += max(0, end - at)
                    at = max(at, end)
                left = b"".join([*kept, data[at:]])
                out.append((len(data), removed, cuts, hashlib.sha256(left).hexdigest(), left.decode("utf-8", "ignore") if with_text else None))
            columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()))]
            if out:
                yield pa.RecordBatch.from_arrays([batch.column("row"), *columns], ["row", "n_bytes", "n_removed", "n_spans", "kept_sha256", "left"])

    kind = marked.schema["row"].dataType.simpleString()
    return marked.select("row", "text", "spans").mapInArrow(
        run, f"row {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, left string")


def repeat_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document repeats, and a digest of the rest."""
    return cut_repeats(documents(spark, sf_dir), ["doc_id"], False).select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
