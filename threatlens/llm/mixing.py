"""Mixing sources to target weights: how many copies of each document a training mix takes.

Entropy balancing looks for document rates that meet every source's token target and
otherwise stay as even as they can. With a rate of at most ``cap`` and every word
counting alike, the solution tilts rates exponentially: the odds of a source's rate are
multiplied by exp(lambda), where lambda solves the source's convex dual. Newton's
iteration finds lambda for all sources side by side. Rates then become whole copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threatlens.llm.texts import WORD_PATTERN, documents

NEWTON_STEPS = 60
HASH_PARTS = 64
PHASES = 16


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, share: float, cap: float, weights: tuple[int, ...]) -> DataFrame:
    """Adds each source's target to source, source_size.

    Sources in order of their names, null last, get the weights in turn and divide ``share`` times all
    words by them. No target exceeds ``cap`` times its source's size; what a full source leaves is
    divided again by weight among the others.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    weighted = sources.withColumn("weight", F.array(*map(F.lit, weights))[turn].cast("double"))
    # Sources fill up in this order; the level is the target per unit of weight of those that do not.
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    full = cap * F.coalesce(F.sum("source_size").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    level = (share * F.sum("source_size").over(every) - full) / open_weight
    levelled = weighted.withColumn("level", level)
    last = F.min(F.when(F.col("level") * F.col("weight") < cap * F.col("source_size"), F.struct(
        F.col("source_size") / F.col("weight"), F.col("level").alias("level")))).over(every)["level"]
    return levelled.withColumn("target", F.least(cap * F.col("source_size"), F.coalesce(last, F.col("level")) * F.col("weight"))
                               ).drop("weight", "level")


def tilted_rate(target: Column, size: Column, cap: float) -> Column:
    """Copies per document: cap / (1 + exp(-lambda)) at the lambda that makes the source's expected words its target.

    The dual, size * cap * log(1 + exp(lambda)) - target * lambda, is convex, and from lambda = 0 Newton's
    steps approach its minimum from one side. A source whose target is its cap ends at the cap itself.
    """
    wanted = target / (size * cap)

    def step(tilt: Column, _: Column) -> Column:
        share = 1 / (1 + F.exp(-tilt))
        return tilt + (wanted - share) / (share * (1 - share) + 1e-300)

    steps = F.sequence(F.lit(1), F.lit(NEWTON_STEPS))
    bounded = F.aggregate(steps, F.lit(0.0), lambda tilt, i: F.greatest(F.lit(-40.0), F.least(F.lit(40.0), step(tilt, i))))
    return F.when(size > 0, cap / (1 + F.exp(-bounded))).otherwise(0.0)


def docs_before(order: Window) -> Column:
    """Documents in the rows before this one."""
    return F.coalesce(F.sum("docs").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def mix_sources(docs: DataFrame, share: float = 1.5, cap: float = 2.0, weights: tuple[int, ...] = (3, 1, 2)) -> DataFrame:
    """Doc_id, source, size, source_size, target, rate, copies and taken for every document.

    A source's documents stand in order of size, and each takes the whole numbers that its rate adds to
    the running sum. So a source misses its target by about one document at most; of several starting
    points of the sum, the one that comes nearest is taken. Reruns agree. The running sum is put together
    from counts per size and hash part, so that no task sees a whole source.
    Null texts have size 0; a null source is a source of its own.
    """
    sized = docs.select("doc_id", F.struct("source").alias("of"), word_count(F.col("text")).alias("size"),
                        F.pmod(F.xxhash64("doc_id"), F.lit(HASH_PARTS)).alias("part")).checkpoint()
    sources = sized.groupBy("of").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sources.select("of", "of.source", "source_size"), share, cap, weights)
    rates = targets.withColumn("rate", tilted_rate(F.col("target"), F.col("source_size"), cap)).drop("source")

    parts = sized.groupBy("of", "size", "part").agg(F.count("*").alias("docs"))
    sizes = parts.groupBy("of", "size").agg(F.sum("docs").alias("docs"))
    sizes = sizes.select("of", "size", docs_before(Window.partitionBy("of").orderBy("size")).alias("smaller"))
    ahead = docs_before(Window.partitionBy("of", "size").orderBy("part"))
    parts = parts.select("of", "size", "part", ahead.alias("ahead")).join(sizes, ["of", "size"])

    place = F.row_number().over(Window.partitionBy("of", "size", "part").orderBy("doc_id")) - 1
    placed = (sized.withColumn("place", place).join(parts, ["of", "size", "part"]).join(F.broadcast(rates), "of")
              .withColumn("place", F.col("place") + F.col("ahead") + F.col("smaller")))
    placed = placed.select("doc_id", "of", "size", "source_size", "target", "rate", "place").checkpoint()
    starts = [i / PHASES for i in range(PHASES)]
    missed = placed.groupBy("of").agg(*(F.abs(F.sum(copies(F.lit(s)) * F.col("size")) - F.first("target")).alias(f"miss_{i}")
                                        for i, s in enumerate(starts)))
    nearest = F.least(*(F.struct(F.col(f"miss_{i}").alias("miss"), F.lit(s).alias("start")) for i, s in enumerate(starts)))
    return (placed.join(F.broadcast(missed.select("of", nearest["start"].alias("start"))), "of")
            .withColumn("copies", copies(F.col("start")))
            .select("doc_id", "of.source", "size", "source_size", "target", "rate", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def copies(start: Column) -> Column:
    """Whole numbers that a document's rate adds to the running sum, which begins at ``start``."""
    return F.floor((F.col("place") + 1) * F.col("rate") + start) - F.floor(F.col("place") * F.col("rate") + start)


def training_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mix of all documents: one and a half times their words, no document more than twice."""
    return mix_sources(documents(spark, sf_dir))
