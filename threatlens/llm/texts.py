"""Texts as UTF-8 byte arrays: cut into words and hashed many documents at a time.

Inside a task the texts of an Arrow batch already lie end to end in one buffer.
The helpers here work on that buffer in blocks of about two megabytes, so the
cost of a call is shared by hundreds of documents and memory stays bounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.session import ensure_checkpoint_dir, new_version_path, prepare
from threatlens.sources.tables import read

BLOCK_BYTES = 1 << 21

# A word is a run of characters other than space, tab, line feed, vertical tab, form feed and return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

# Bytes with A-Z folded to a-z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


class Block(NamedTuple):
    """Consecutive rows of a batch: their bytes end to end and the offset at which each row starts."""

    first: int
    last: int
    data: np.ndarray
    bounds: np.ndarray


def open_session(spark: SparkSession) -> SparkSession:
    """The session with the settings and the checkpoint folder that these jobs need."""
    ensure_checkpoint_dir(prepare(spark))
    spark.conf.set("spark.sql.execution.arrow.pyspark.enabled", "true")  # model tables reach the driver as columns
    return spark


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read(open_session(spark), sf_dir, "documents")


def stored(rows: DataFrame) -> DataFrame:
    """The rows, computed once and read back from the shared folder. Large tables take less room so than in a checkpoint."""
    path = new_version_path(rows.sparkSession, "stored")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def held_out(doc_id: Column, folds: int) -> Column:
    """Whether a document belongs to the part that models do not learn from; a null id is learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def blocks(batch: pa.RecordBatch, column: str = "text", size: int = BLOCK_BYTES) -> Iterator[Block]:
    """The batch's texts in blocks of about ``size`` bytes; a longer text is a block of its own, a null is empty."""
    texts = batch.column(column).cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield Block(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def words(data: np.ndarray, bounds: np.ndarray, between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word starts and ends, and the index of each row's first word (with the total at the end).

    ``between`` says which bytes separate words.
    """
    space = between[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    before, after = cut.copy(), cut
    before[1:] |= space
    after[:-1] |= space
    starts = np.flatnonzero(before[:-1] & ~space)
    return starts, np.flatnonzero(after[1:] & ~space) + 1, np.searchsorted(starts, bounds)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class SpanHash:
    """64-bit hashes of any spans of a byte array, from one running sum over it.

    Equal bytes hash equally wherever they stand. ``fold`` maps bytes to those that they count as.
    """

    def __init__(self, data: np.ndarray, fold: np.ndarray | None = None):
        values = mix(np.arange(1, 257, dtype=np.uint64))
        if fold is not None:
            values = values[fold]
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * powers(BASE, len(data)), out=self.sums[1:])
        self.back = powers(INVERSE, len(data) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts] + (ends - starts).astype(np.uint64))


def distinct_counts(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and how often (or with what summed count) each occurs."""
    if counts is None:
        return np.unique(keys, return_counts=True)
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


def positions(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Index of each key in a sorted table, -1 where it is absent."""
    if not len(table):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, at, -1)


def annotate(docs: DataFrame, keep: list[str] | None, measure, schema: str) -> DataFrame:
    """Each document's columns as one struct ``row``, beside columns computed from its text.

    ``measure`` takes a Block and returns one array per column of ``schema``. ``keep`` names the
    columns to carry along (None: all); as they travel inside ``row``, no name can clash.
    """
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch):
                columns = [c if isinstance(c, pa.Array) else pa.array(c) for c in measure(block)]
                row = batch.column("row").slice(block.first, block.last - block.first)
                yield pa.RecordBatch.from_arrays([row, *columns], ["row", *names])

    carried = docs.select(F.struct(*(keep or ["*"])).alias("row"), "text")
    return carried.mapInArrow(run, f"row {carried.schema['row'].dataType.simpleString()}, {schema}")
