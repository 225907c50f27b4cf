"""Language identification by error-correcting output codes.

Every language has a codeword of plus and minus ones. One binary classifier per
position, over the frequencies of short byte runs, predicts that position for a
text. The language whose codeword fits the predictions at the least weighted loss
wins; positions whose classifier erred more often in training weigh less.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.llm.texts import LOWER, SPACE, Block, annotate, blocks, documents, held_out

FEATURES = 1 << 12


def run_frequencies(block: Block) -> np.ndarray:
    """One row per text: unit-length square roots of the frequencies of hashed three-byte runs."""
    data = np.where(SPACE[block.data], 32, LOWER[block.data]).astype(np.uint32)
    runs = np.zeros(len(data), np.uint32)
    runs[:-2] = ((data[:-2] * 0x01000193 ^ data[1:-1]) * 0x01000193 ^ data[2:]) * np.uint32(0x9E3779B1) >> np.uint32(20)
    out = np.zeros((len(block.bounds) - 1, FEATURES), np.float32)
    for i, (start, end) in enumerate(zip(block.bounds[:-1], block.bounds[1:])):
        if end - start > 2:
            out[i] = np.bincount(runs[start:end - 2], minlength=FEATURES)
            out[i] = np.sqrt(out[i] / (end - start - 2))
    return out


def codewords(n: int) -> np.ndarray:
    """A codeword per language: every split of up to four languages, else the random code with the widest gaps."""
    if n <= 4:
        splits = np.arange(1, max(2, 1 << (n - 1)))
        return np.where(splits[None, :] >> np.arange(n)[:, None] & 1, 1, -1)
    draw = np.random.default_rng(0)
    length = int(10 * np.ceil(np.log2(n)))
    codes = [draw.choice([-1, 1], (n, length)) for _ in range(200)]
    # Two codewords agree in (length + product) / 2 places.
    return min(codes, key=lambda c: np.max(c @ c.T - 2 * length * np.eye(n)))


class Model:
    """Linear classifiers for the positions of the codewords, and how far each is to be trusted."""

    def __init__(self, texts: pd.DataFrame, rounds: int = 300, rate: float = 20.0, penalty: float = 1e-5):
        self.langs = sorted(texts["lang"].unique())
        self.codes = codewords(max(1, len(self.langs)))
        self.weights = np.zeros((FEATURES, self.codes.shape[1]), np.float32)
        self.trust = np.ones(self.codes.shape[1])
        if len(self.langs) < 2:
            return
        column = pa.array(texts["text"], pa.string())
        x = np.concatenate([run_frequencies(b) for b in blocks(pa.RecordBatch.from_arrays([column], ["text"]))])
        label = np.searchsorted(self.langs, texts["lang"])
        target = self.codes[label].astype(np.float32)
        each = (1 / np.bincount(label)[label] / len(self.langs)).astype(np.float32)[:, None]
        step = np.zeros_like(self.weights)
        for _ in range(rounds):  # logistic regression by gradient descent with momentum, languages weighing alike
            pull = each * target / (1 + np.exp(target * (x @ self.weights)))
            step = 0.9 * step + x.T @ pull - penalty * self.weights
            self.weights += rate * step
        wrong = (each * (target * (x @ self.weights) <= 0)).sum(0)
        self.trust = np.log((1 - wrong + 1e-2) / (wrong + 1e-2)).clip(0.1)


def decode(block: Block, weights: np.ndarray, codes: np.ndarray, trust: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text the index of the codeword at the least loss, and its share of the soft votes."""
    votes = run_frequencies(block) @ weights
    loss = (trust * np.logaddexp(0, -votes[:, None, :] * codes)).sum(2)
    share = np.exp(loss.min(1, keepdims=True) - loss)
    return loss.argmin(1), share.max(1) / share.sum(1)


def training_texts(docs: DataFrame, most: int) -> pd.DataFrame:
    """About ``most`` labelled documents in all, as many of each language, chosen by a hash of their id and length."""
    known = docs.filter(~held_out(F.col("doc_id"), 5) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = known.groupBy("lang").count()
    counts = counts.crossJoin(counts.agg(F.count("*").alias("langs")))  # one row: the number of languages
    draw = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(1_000_003)) / 1_000_003.0
    chosen = known.join(F.broadcast(counts), "lang").filter(draw * F.col("count") * F.col("langs") < most)
    return chosen.select("lang", "text").limit(2 * most).toPandas()


def identify(docs: DataFrame, model: Model, sure: float = 0.6) -> DataFrame:
    """Each document (as ``row``) with lang_pred, score and ambiguous.

    A text that is null or has no letter gets ``und`` and score 0, as does every text when no
    language was learned. A score under ``sure`` marks the choice as ambiguous.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.codes, model.trust))

    def run(block: Block) -> list:
        best, share = decode(block, *shared.value)
        return [pa.array(best.astype(np.int32)), share.astype(float)]

    kept = docs.select(*(c for c in docs.columns if c != "text"), F.col("text").rlike(r"\p{L}").alias("has_letter"), "text")
    known = F.coalesce(F.col("row.has_letter"), F.lit(False)) & F.lit(len(model.langs) > 0)
    names = F.array(*(F.lit(lang) for lang in model.langs or ["und"]))
    return (annotate(kept, ["doc_id", "has_letter"], run, "best int, share double")
            .select("row", F.when(known, names[F.col("best")]).otherwise("und").alias("lang_pred"),
                    F.when(known, F.col("share")).otherwise(0.0).alias("score"))
            .withColumn("ambiguous", F.col("score") < sure))


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from at most 4,000 labelled texts."""
    docs = documents(spark, sf_dir).select("doc_id", "lang", "text")
    return identify(docs, Model(training_texts(docs, 2000))).select(
        "row.doc_id", held_out(F.col("row.doc_id"), 5).alias("held_out"), "lang_pred", "score", "ambiguous")
