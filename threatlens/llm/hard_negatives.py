"""Hard negatives for contrastive training: rows of another label that come close to an anchor's positives.

Anchors are scored against all rows in blocks, and a block sends on only what can still matter: first each
anchor's best rows of its own label, then, once these positives are known, the best rows of other labels below
each of them. What is left goes through one shuffle that deals it by anchor and sorts it by (anchor, descending
score, id). A single pass over each partition opens a window at every positive and emits the negatives that fall
into it, holding no more than the few open windows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256
LARGEST = 1024  # of a component
PLACES = 17  # low bits of a key: the row's place in its block, beside the score
NEVER = np.iinfo(np.int64).min


class Choice(NamedTuple):
    """Positives per anchor, negatives per positive, and the percentages of a positive's score between which negatives lie."""

    positives: int = 5
    negatives: int = 3
    low: int = 50
    high: int = 95


def usable_rows(rows: DataFrame) -> DataFrame:
    """id, label, vector (components times 256, rounded down) and anchor of all rows that can take part.

    A null id, label or vector, and a component that is null, not finite or beyond 1,024, put a row aside. Of rows
    with the same id the smallest by label and vector counts; it is an anchor if any of them is.
    """
    good = F.forall("vector", lambda x: F.coalesce(F.abs(x) <= LARGEST, F.lit(False)))
    scaled = F.transform("vector", lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    kept = rows.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & good)
    row = F.min(F.struct(F.col("label").cast("long").alias("label"), scaled.alias("vector"))).alias("row")
    one = kept.groupBy(F.col("id").cast("long").alias("id")).agg(row, F.max(F.coalesce("anchor", F.lit(False))).alias("anchor"))
    return one.select("id", "row.label", "row.vector", "anchor")


def best(keys: np.ndarray, n: int) -> np.ndarray:
    return np.partition(keys, -n, axis=1)[:, -n:] if keys.shape[1] > n else keys


def score_block(anchors: pa.Table, rows: pa.Table, choice: Choice) -> pa.Table:
    """The rows of one block that each anchor may need: positives, or negatives where ``scores`` tells its positives' scores."""
    found = [np.zeros((0, 3), np.int64)]
    rows = rows.sort_by([("id", "descending")])  # a later place wins a tie: the smaller id
    length = [np.diff(t["vector"].combine_chunks().offsets.to_numpy()) for t in (anchors, rows)]
    for dim in np.intersect1d(*length):
        mine, others = (t.take(np.flatnonzero(n == dim)) for t, n in zip((anchors, rows), length))
        (a_id, a_label), (r_id, r_label) = ([t[c].to_numpy() for c in ("id", "label")] for t in (mine, others))
        a, r = (t["vector"].combine_chunks().flatten().to_numpy().astype(float).reshape(len(t), dim) for t in (mine, others))
        known = np.stack(mine["scores"].to_numpy()) if "scores" in mine.column_names else None
        for i in range(0, len(a), 256):
            part = slice(i, i + 256)
            kept = [np.zeros((len(a[part]), 0), np.int64)] * (1 if known is None else choice.positives)
            for k in range(0, len(r), 4096):
                here = slice(k, k + 4096)
                score = (a[part] @ r[here].T).astype(np.int64)
                key = score << PLACES | np.arange(k, k + score.shape[1])
                same = a_label[part, None] == r_label[here]
                if known is None:
                    fits = [same & (a_id[part, None] != r_id[here])]
                else:
                    fits = [~same & (choice.low * p <= 100 * score) & (100 * score <= choice.high * p) for p in known[part].T[:, :, None]]
                n = choice.positives if known is None else choice.negatives
                kept = [best(np.concatenate([old, best(np.where(fit, key, NEVER), n)], 1), n) for old, fit in zip(kept, fits)]
            at, keys = np.broadcast_arrays(np.arange(len(a[part]))[:, None], np.concatenate(kept, 1))
            pairs = np.unique(np.stack([at[keys != NEVER], keys[keys != NEVER]], 1), axis=0)
            place = pairs[:, 1] & (1 << PLACES) - 1
            found.append(np.stack([a_id[part][pairs[:, 0]], pairs[:, 1] >> PLACES, r_id[place]], 1))
    return pa.table(list(np.concatenate(found).T), ["anchor", "score", "id"])


def in_blocks(anchors: DataFrame, rows: DataFrame, across: int, down: int, choice: Choice) -> DataFrame:
    """Every anchor against every row: anchor, score and id of the rows that may matter to it.

    Anchors are dealt into ``across`` blocks, rows into ``down``, and each pair of blocks is one group.
    """
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.withColumn("a", block(across)).withColumn("r", every(down)).groupBy("a", "r")
    right = rows.withColumn("r", block(down)).withColumn("a", every(across)).groupBy("a", "r")
    return left.cogroup(right).applyInArrow(lambda a, r: score_block(a, r, choice), "anchor long, score long, id long")


def windows(batches: Iterator[pa.RecordBatch], choice: Choice) -> Iterator[pa.RecordBatch]:
    """Rows by anchor and descending score, positives first among equals: the negatives of each positive."""
    anchor, opened = None, []
    for batch in batches:
        out = []
        for a, score, positive, row in zip(*(c.to_pylist() for c in batch.columns)):
            if a != anchor:
                anchor, opened = a, []
            if positive:
                opened.append([row, score, 0])
                continue
            for window in opened:
                p, at_least, taken = window
                if taken < choice.negatives and choice.low * at_least <= 100 * score <= choice.high * at_least:
                    window[2] += 1
                    out.append((a, p, taken + 1, row, at_least, score))
        columns = list(zip(*out)) or [()] * 6
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                         ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])


def mine(rows: DataFrame, choice: Choice = Choice()) -> DataFrame:
    """The first negatives below each positive of each anchor: anchor_id, positive_id, rank, negative_id and both scores.

    ``rows`` has id, label, vector and anchor (boolean). A score is the integer inner product of two vectors whose
    components were multiplied by 256 and rounded down; vectors of different lengths don't meet. An anchor's positives
    are the best other rows of its label, its negatives the best rows of other labels whose score is a given share of the
    positive's. Ties go to the smaller id. An anchor without positives, or a positive without negatives, has no row.
    """
    usable = usable_rows(rows).checkpoint()
    total, n_anchors = usable.agg(F.count("*"), F.count_if("anchor")).first()
    # Enough blocks for all cores, and more where a block would outgrow its places.
    spread = 2 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    down = max(1, math.ceil(total / (1 << PLACES - 1)), min(spread, total // 1024))
    across = max(1, math.ceil(n_anchors / 16384))
    # New names for the columns, so that Spark can tell the two sides of a cogroup apart.
    anchors = usable.filter("anchor").select(*(F.col(c).alias(c) for c in ("id", "label", "vector")))
    others = usable.drop("anchor")

    order = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    positives = in_blocks(anchors, others, across, down, choice).withColumn("rank", F.row_number().over(order))
    positives = positives.filter(F.col("rank") <= choice.positives).select("anchor", "score", F.lit(True).alias("positive"), "id").checkpoint()
    # Scores below zero have no negatives, so -1 fills up short lists.
    listed = F.concat(F.collect_list("score"), F.array_repeat(F.lit(-1).cast("long"), choice.positives))
    scores = positives.groupBy(F.col("anchor").alias("id")).agg(F.slice(listed, 1, choice.positives).alias("scores"))
    negatives = in_blocks(anchors.join(scores, "id"), others, across, down, choice)
    rest = positives.unionByName(negatives.withColumn("positive", F.lit(False)))
    dealt = rest.repartition("anchor").sortWithinPartitions("anchor", F.desc("score"), F.desc("positive"), "id")
    return dealt.mapInArrow(lambda batches: windows(batches, choice),
                            "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
