"""Toxicity of documents by a support vector machine over a subsequence string kernel.

The kernel counts the three-letter subsequences that two words share, gaps allowed at a
discount, so an insult with letters put in or left out stays close to the insult. A
Nyström approximation maps words to their kernel values with a set of landmark words.
Labels belong to documents, not words: training alternates between fitting the machine
and choosing, in each toxic document, the words that most likely made it so.

The learned function is linear in the subsequences, so it folds into one table of weights
per letter triple. Scoring a text is then a few table look-ups per letter.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.llm.texts import LOWER, SPACE, Block, annotate, blocks, documents, held_out
from threatlens.sources.tables import read

BITS = 6
DECAY = 0.6
ALONE = 0.3  # share of a text's odds that its worst word decides alone
# Letters skipped after the first and after the second letter of a subsequence.
GAPS = [(0, 0), (0, 1), (1, 0), (0, 2), (1, 1), (2, 0)]

# Letter codes: 0 white space, 1-26 letters, 27 digits, 28 and up the last bytes of characters beyond ASCII.
# -1 drops a byte: punctuation inside words, and the first bytes of characters beyond ASCII.
CODES = np.full(256, -1, np.int8)
CODES[SPACE] = 0
CODES[97:123] = np.arange(1, 27)
CODES[48:58] = 27
CODES[128:192] = 28 + np.arange(64) % 36


def letters(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letter codes of all words, a 0 before and after each; where each word starts; each row's first word."""
    codes = CODES[LOWER[block.data]]
    used = np.flatnonzero(codes >= 0)
    codes = codes[used].astype(np.int32)
    rows = np.searchsorted(used, block.bounds)
    # A 0 stands before every row; runs of 0 shrink to one.
    codes = np.insert(codes, rows, 0)
    rows = rows + np.arange(len(rows))
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != 0) | (codes[:-1] != 0)
    at = np.cumsum(keep) - 1
    codes = codes[keep]
    starts = np.flatnonzero(codes[:-1] == 0)
    return codes, starts, np.searchsorted(starts, at[rows])


def triples(codes: np.ndarray, gaps: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Letter triples with the given gaps, and whether each lies within one word."""
    second, third = 1 + gaps[0], 2 + sum(gaps)
    n = max(0, len(codes) - third)
    inside = np.ones(n, bool)
    for k in range(1, third):
        inside &= codes[k:k + n] != 0
    return (codes[:n] << (2 * BITS)) | (codes[second:second + n] << BITS) | codes[third:third + n], inside


def word_scores(codes: np.ndarray, starts: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Sum of the table's weights over each word's subsequences, over the length of its feature vector."""
    total = np.zeros(len(codes), np.float32)
    for gaps in GAPS:
        key, inside = triples(codes, gaps)
        total[:len(key)] += np.where(inside, table[key], 0) * np.float32(DECAY ** sum(gaps))
    if not len(starts):
        return np.zeros(0)
    return np.add.reduceat(total, starts) / norms(np.diff(np.r_[starts, len(codes) - 1]))


def norms(lengths: np.ndarray) -> np.ndarray:
    """Length of a word's feature vector when no subsequence occurs twice; ``lengths`` counts letters and one end."""
    squares = sum(np.maximum(lengths - 1 - sum(g), 0) * DECAY ** (2 * sum(g)) for g in GAPS)
    return np.sqrt(np.maximum(squares, 1))


class Machine:
    """The trained table of weights per letter triple, and the weights that turn a text's worst words into odds."""

    def __init__(self, texts: pd.DataFrame, landmarks: int = 200, turns: int = 3, negatives: int = 20_000):
        self.table, self.line = np.zeros(1 << (3 * BITS), np.float32), np.array([0.0, 0.0, 0.0, -10.0])
        # Words are numbered in a fixed order, so the same texts always give the same machine.
        texts = texts.sort_values(["text", "toxic"])
        toxic = texts["toxic"].to_numpy(bool)
        if not toxic.any() or toxic.all():
            return
        vocabulary, of_row = distinct_words(texts["text"])
        in_toxic, in_clean = (np.bincount(np.concatenate([w for w, t in zip(of_row, toxic) if t == side]), minlength=len(vocabulary))
                              for side in (True, False))
        typical = np.log((in_toxic + 0.1) / toxic.sum()) - np.log((in_clean + 1) / (~toxic).sum())
        margin = np.zeros(len(vocabulary))
        draw = np.random.default_rng(0)
        clean = np.flatnonzero(in_clean)
        for _ in range(turns):
            # What made a text toxic: the words most typical of toxic texts and worst to the machine so far.
            worst = np.concatenate([w[np.argsort(-(typical + margin)[w])[:3]] for w, t in zip(of_row, toxic) if t])
            bad, times = np.unique(worst[typical[worst] > 1], return_counts=True)
            if not len(bad):
                return
            hard = clean[np.argsort(-margin[clean])[:negatives // 4]]
            good = np.setdiff1d(np.r_[hard, draw.choice(clean, min(len(clean), negatives))], bad)
            marks = np.r_[bad[np.argsort(-times)[:landmarks // 2]], draw.choice(good, landmarks // 2)]
            self.table, shift = train([vocabulary[i] for i in marks], [vocabulary[i] for i in np.r_[bad, good]],
                                      np.r_[np.ones(len(bad)), -np.ones(len(good))],
                                      np.r_[times / times.sum(), np.full(len(good), 1 / len(good))])
            margin = word_scores(*packed(vocabulary), self.table) + shift
        scores = word_scores(*packed(vocabulary), self.table)
        first = np.cumsum([0, *map(len, of_row)])
        worst = worst_words(scores[np.concatenate(of_row)], first)
        # Insults often come with other telling words. Part of the odds is the worst word's alone, so that one insult is enough.
        alone = logistic_line(worst[:, :1], toxic)
        self.line = (1 - ALONE) * logistic_line(worst, toxic) + ALONE * np.array([alone[0], 0, 0, alone[1]])

    def arrays(self) -> tuple[np.ndarray, np.ndarray]:
        return self.table, self.line


def worst_words(scores: np.ndarray, first: np.ndarray, most: int = 3) -> np.ndarray:
    """The highest word scores of each text, best first; -1 stands in where a text has fewer words."""
    rows = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((-scores, rows))
    place = np.arange(len(scores)) - first[rows]
    out = np.full((len(first) - 1, most), -1.0)
    leading = place < most
    out[rows[leading], place[leading]] = scores[order[leading]]
    return out


def packed(vocabulary: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Words as one array of letter codes with a 0 around each, and where each starts."""
    codes = np.frombuffer(b"\0" + b"\0".join(vocabulary) + b"\0", np.uint8).astype(np.int32)
    return codes, np.cumsum([0, *(len(w) + 1 for w in vocabulary[:-1])])


def feature_table(word: bytes) -> np.ndarray:
    """A word's subsequences as a table over all letter triples, of about unit length."""
    codes, _ = packed([word])
    table = np.zeros(1 << (3 * BITS), np.float32)
    for gaps in GAPS:
        key, inside = triples(codes, gaps)
        np.add.at(table, key[inside], np.float32(DECAY ** sum(gaps)))
    return table / norms(np.array([len(codes) - 1]))[0]


def train(marks: list[bytes], vocabulary: list[bytes], target: np.ndarray, weight: np.ndarray,
          penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """A linear machine with squared hinge loss on Nyström features, folded into weights per triple; its offset."""
    # A table is large, so each is made anew when needed instead of holding all of them.
    codes, starts = packed(marks)
    values, vectors = np.linalg.eigh(np.stack([word_scores(codes, starts, feature_table(w)) for w in marks]))
    strong = values > 1e-4 * values.max()
    project = vectors[:, strong] / np.sqrt(values[strong])
    codes, starts = packed(vocabulary)
    x = np.stack([word_scores(codes, starts, feature_table(w)) for w in marks], 1) @ project
    x = np.c_[x, np.ones(len(x))]
    solution = np.zeros(x.shape[1])
    ridge = penalty * np.eye(x.shape[1])
    for _ in range(20):  # Newton steps over the words inside the margin
        active = target * (x @ solution) < 1
        a = x[active] * weight[active, None]
        solution = np.linalg.solve(a.T @ x[active] + ridge, a.T @ target[active])
    return sum(feature_table(w) * np.float32(b) for w, b in zip(marks, project @ solution[:-1])), solution[-1]


def logistic_line(x: np.ndarray, positive: np.ndarray, steps: int = 50) -> np.ndarray:
    """Weights and offset of the log odds that best explain the labels, by Newton's method with a small penalty."""
    x = np.c_[x, np.ones(len(x))]
    line = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(x.shape[1])
        line = line + np.linalg.solve(hessian, x.T @ (positive - p) - 1e-2 * line)
    return line


def distinct_words(texts: pd.Series) -> tuple[list[bytes], list[np.ndarray]]:
    """All distinct words as letter codes, and the indices of those in each text."""
    index: dict[bytes, int] = {}
    of_row = []
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
    for block in blocks(batch):
        codes, starts, first = letters(block)
        found = codes.astype(np.uint8).tobytes()[1:].split(b"\0")
        of_row += [np.array([index.setdefault(w, len(index)) for w in sorted(set(found[a:b]))], np.int64) for a, b in zip(first, first[1:])]
    return list(index), of_row


def labelled_texts(docs: DataFrame, labels: DataFrame, most: int) -> pd.DataFrame:
    """Up to about ``most`` toxic and ``most`` other labelled texts that are not held out, chosen by a hash of their id."""
    known = labels.filter(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id"), 5)).select("doc_id", "toxic").distinct()
    counts = known.groupBy("toxic").count()
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003.0
    chosen = known.join(F.broadcast(counts), "toxic").filter(draw * F.col("count") < most).limit(3 * most)
    return docs.join(F.broadcast(chosen), "doc_id").filter("text is not null").select("toxic", "text").limit(3 * most).toPandas()


def toxic_scores(docs: DataFrame, machine: Machine, keep: list[str] | None) -> DataFrame:
    """Each document (as ``row``) with the probability that it is toxic, judged by its worst words.

    Texts without words, null ones included, count as having harmless ones.
    """
    shared = docs.sparkSession.sparkContext.broadcast(machine.arrays())

    def run(block: Block) -> list[np.ndarray]:
        table, line = shared.value
        codes, starts, first = letters(block)
        odds = worst_words(word_scores(codes, starts, table), first) @ line[:-1] + line[-1]
        return [1 / (1 + np.exp(-np.clip(odds, -30, 30)))]

    return annotate(docs, keep, run, "score double")


def toxicity_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every document, learned from at most about 3,000 labelled texts."""
    docs = documents(spark, sf_dir).select("doc_id", "text")
    machine = Machine(labelled_texts(docs, read(spark, sf_dir, "labels"), 1500))
    return toxic_scores(docs, machine, ["doc_id"]).select(
        "row.doc_id", held_out(F.col("row.doc_id"), 5).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
