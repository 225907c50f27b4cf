"""Isolation forest (Liu, Ting and Zhou, ICDM 2008) as a Spark estimator.

Fitting is distributed in three steps:

1. Sampling. Each (row, tree) pair gets a seeded hash in [0, 1); a tree's
   sample is the ``m`` rows with the smallest hashes. Pairs are pre-filtered
   at a rate that keeps about ``3m`` candidates per tree, so only about
   ``trees * 3m`` rows are shuffled however large the input; a tree that
   falls short is re-drawn exactly without the pre-filter.
2. Growing. ``groupBy(tree).applyInPandas`` grows one tree per group of at
   most ``m`` rows.
3. Threshold. Training rows are scored, and the linearly interpolated
   ``1 - contamination`` quantile is read off a distributed sort.

The fitted model is a node table (at most ``trees * (2m - 1)`` rows) plus a
threshold; scoring broadcasts it to an Arrow-batched NumPy traversal.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threatlens.functions.ordering import with_position

EULER_GAMMA = 0.5772156649

NODE_SCHEMA = T.StructType([
    T.StructField("tree", T.IntegerType()),
    T.StructField("node", T.IntegerType()),
    T.StructField("feature", T.IntegerType()),
    T.StructField("split", T.DoubleType()),
    T.StructField("left", T.IntegerType()),
    T.StructField("right", T.IntegerType()),
    T.StructField("size", T.LongType()),
    T.StructField("depth", T.IntegerType()),
])


def average_path(n: float) -> float:
    """c(n): expected path length of an unsuccessful search in a binary tree of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1.0) + EULER_GAMMA) - 2.0 * (n - 1.0) / n


def grow_tree(x: np.ndarray, tree: int, seed: int, max_depth: int) -> list[tuple]:
    """Grow one isolation tree on the rows of ``x``; returns node rows in NODE_SCHEMA order."""
    rng = np.random.default_rng([seed, tree])
    nodes: list[list] = []

    def build(idx: np.ndarray, depth: int) -> int:
        node_id = len(nodes)
        nodes.append([tree, node_id, -1, 0.0, -1, -1, int(len(idx)), depth])
        if depth >= max_depth or len(idx) <= 1:
            return node_id
        varying = np.flatnonzero(x[idx].min(0) < x[idx].max(0))
        if not len(varying):
            return node_id
        feature = int(rng.choice(varying))
        col = x[idx, feature]
        lo, hi = float(col.min()), float(col.max())
        split = float(rng.uniform(lo, hi))
        left = idx[col < split]
        right = idx[col >= split]
        nodes[node_id][2] = feature
        nodes[node_id][3] = split
        nodes[node_id][4] = build(left, depth + 1)
        nodes[node_id][5] = build(right, depth + 1)
        return node_id

    build(np.arange(x.shape[0]), 0)
    return [tuple(n) for n in nodes]


@dataclass
class Forest:
    """Node arrays of all trees, padded to one width, plus the score normaliser."""

    feature: np.ndarray
    split: np.ndarray
    left: np.ndarray
    right: np.ndarray
    leaf_path: np.ndarray
    sample_size: int

    @classmethod
    def from_nodes(cls, nodes: pd.DataFrame, sample_size: int) -> "Forest":
        trees = int(nodes["tree"].max()) + 1
        width = int(nodes["node"].max()) + 1
        feature = np.full((trees, width), -1, dtype=np.int64)
        split = np.zeros((trees, width))
        left = np.zeros((trees, width), dtype=np.int64)
        right = np.zeros((trees, width), dtype=np.int64)
        leaf_path = np.zeros((trees, width))
        t, n = nodes["tree"].to_numpy(), nodes["node"].to_numpy()
        feature[t, n] = nodes["feature"].to_numpy()
        split[t, n] = nodes["split"].to_numpy()
        left[t, n] = nodes["left"].to_numpy()
        right[t, n] = nodes["right"].to_numpy()
        sizes = nodes["size"].to_numpy()
        leaf_path[t, n] = nodes["depth"].to_numpy() + np.array([average_path(s) for s in sizes])
        return cls(feature, split, left, right, leaf_path, sample_size)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Anomaly score 2^(-mean path / c(m)) per row of ``x``."""
        rows = np.arange(x.shape[0])
        total = np.zeros(x.shape[0])
        for t in range(self.feature.shape[0]):
            node = np.zeros(x.shape[0], dtype=np.int64)
            while True:
                f = self.feature[t, node]
                inner = f >= 0
                if not inner.any():
                    break
                go_left = x[rows, np.where(inner, f, 0)] < self.split[t, node]
                nxt = np.where(go_left, self.left[t, node], self.right[t, node])
                node = np.where(inner, nxt, node)
            total += self.leaf_path[t, node]
        mean = total / self.feature.shape[0]
        return np.power(2.0, -mean / average_path(self.sample_size))


def _unit_hash(*cols: Column) -> Column:
    """A seeded hash mapped to [0, 1)."""
    h = F.xxhash64(*cols)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


class IsolationForestModel:
    def __init__(self, nodes: pd.DataFrame, threshold: float, sample_size: int, features: list[str],
                 trees: int, outlier_share: float | None = None):
        self.nodes = nodes
        self.threshold = threshold
        self.sample_size = sample_size
        self.features = list(features)
        self.trees = trees
        self.outlier_share = outlier_share
        self._forest = Forest.from_nodes(nodes, sample_size)

    def score_column(self, spark: SparkSession):
        """A vectorised scoring function over the feature columns, with the forest broadcast once."""
        bc = spark.sparkContext.broadcast(self._forest)

        @F.pandas_udf(T.DoubleType())
        def score(*cols: pd.Series) -> pd.Series:
            x = np.column_stack([c.to_numpy(dtype=float) for c in cols])
            return pd.Series(bc.value.score(x))

        return score

    def transform(self, df: DataFrame, computed_at=None) -> DataFrame:
        """Add ``anomaly_score`` and ``is_outlier`` (score strictly above the threshold)."""
        fn = self.score_column(df.sparkSession)
        out = df.withColumn("anomaly_score", fn(*[F.col(c).cast("double") for c in self.features]))
        out = out.withColumn("is_outlier", F.col("anomaly_score") > F.lit(self.threshold))
        if computed_at is not None:
            from threatlens.timeutil import lit_ts
            out = out.withColumn("computed_at", lit_ts(computed_at))
        return out

    def summary(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(self.trees, self.sample_size, self.features, float(self.threshold), self.outlier_share)],
            "trees int, sample_size int, features array<string>, threshold double, outlier_share double")

    def save(self, spark: SparkSession, path: str) -> str:
        """Write the node table and a one-row metadata table under ``path``."""
        spark.createDataFrame(self.nodes, NODE_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(f"{path}/nodes")
        meta = {"threshold": self.threshold, "sample_size": self.sample_size, "features": self.features,
                "trees": self.trees, "outlier_share": self.outlier_share}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.parquet(f"{path}/meta")
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "IsolationForestModel":
        nodes = spark.read.parquet(f"{path}/nodes").toPandas()
        meta = json.loads(spark.read.parquet(f"{path}/meta").collect()[0]["meta"])
        return cls(nodes, meta["threshold"], meta["sample_size"], meta["features"], meta["trees"],
                   meta.get("outlier_share"))


class IsolationForest:
    def __init__(self, features, trees: int = 100, contamination: float = 0.03, seed: int = 42,
                 max_samples: int = 256, key: str = "ip"):
        self.features = list(features)
        self.trees = trees
        self.contamination = contamination
        self.seed = seed
        self.max_samples = max_samples
        self.key = key

    def _samples(self, df: DataFrame, n: int, m: int, rate: float) -> DataFrame:
        tree_ids = F.sequence(F.lit(0), F.lit(self.trees - 1))
        pairs = df.select(self.key, *self.features, F.explode(tree_ids).alias("tree"))
        pairs = pairs.withColumn("_u", _unit_hash(F.col(self.key), F.col("tree"), F.lit(self.seed)))
        if rate < 1.0:
            pairs = pairs.filter(F.col("_u") < F.lit(rate))
        rank = Window.partitionBy("tree").orderBy("_u", self.key)
        return pairs.withColumn("_r", F.row_number().over(rank)).filter(F.col("_r") <= m)

    def fit(self, df: DataFrame) -> IsolationForestModel | None:
        spark = df.sparkSession
        n = df.count()
        if n == 0:
            return None
        m = min(self.max_samples, n)
        max_depth = int(math.ceil(math.log2(m))) if m > 1 else 0
        rate = min(1.0, 3.0 * m / n + 1e-12) if n > 4 * m else 1.0
        sample = self._samples(df, n, m, rate).checkpoint(eager=True) if rate < 1.0 else self._samples(df, n, m, 1.0)
        if rate < 1.0:
            short = [r["tree"] for r in sample.groupBy("tree").count().filter(F.col("count") < m).collect()]
            if short or sample.select("tree").distinct().count() < self.trees:
                sample = self._samples(df, n, m, 1.0)
        features, seed = self.features, self.seed

        def grow(pdf: pd.DataFrame) -> pd.DataFrame:
            pdf = pdf.sort_values(["_u", "_key"])
            x = pdf[features].to_numpy(dtype=float)
            rows = grow_tree(x, int(pdf["tree"].iloc[0]), seed, max_depth)
            return pd.DataFrame(rows, columns=[f.name for f in NODE_SCHEMA.fields])

        grouped = sample.select("tree", F.col(self.key).alias("_key"), "_u", *features)
        nodes = grouped.groupBy("tree").applyInPandas(grow, NODE_SCHEMA).toPandas()
        nodes = nodes.sort_values(["tree", "node"]).reset_index(drop=True)
        model = IsolationForestModel(nodes, 0.0, m, features, self.trees)
        scored = model.transform(df).select("anomaly_score")
        model.threshold = interpolated_quantile(scored, "anomaly_score", 1.0 - self.contamination, n)
        share = scored.filter(F.col("anomaly_score") > F.lit(model.threshold)).count() / n
        model.outlier_share = share
        return model


def interpolated_quantile(df: DataFrame, col: str, q: float, n: int) -> float:
    """Exact linearly interpolated quantile, from a distributed sort rather than one buffer."""
    pos = q * (n - 1)
    lo_i, hi_i = int(math.floor(pos)), int(math.ceil(pos))
    ranked = with_position(df.select(col), [F.col(col).asc()], "_p")
    vals = {r["_p"] - 1: r[col] for r in ranked.filter(F.col("_p").isin(lo_i + 1, hi_i + 1)).collect()}
    lo, hi = vals[lo_i], vals[hi_i]
    return float(lo + (hi - lo) * (pos - lo_i))
