"""Prepares a training corpus: filters, deduplicates, decontaminates and mixes the documents.

Each stage takes the documents that the one before it kept, and returns them with the same
columns; the last returns the mix, which says how many copies of each document to take.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.llm import leaks, mixing, near_duplicates, quality, repeats
from threatlens.llm.texts import documents, open_session
from threatlens.session import output_root
from threatlens.sources.tables import read


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the word rules or exceed their language's bounds of perplexity."""
    open_session(spark)
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    open_session(spark)
    return near_duplicates.keep_one(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that occur more than once from all texts; n_chars follows the text."""
    open_session(spark)
    cut = repeats.cut_repeats(docs, None, True)
    text = F.when(F.col("n_removed") > 0, F.col("left")).otherwise(F.col("row.text"))
    changed = {"text": text, "n_chars": F.when(F.col("n_removed") > 0, F.length("left")).otherwise(F.col("row.n_chars"))}
    return cut.select(*(changed.get(f.name, F.col("row")[f.name]).cast(f.dataType).alias(f.name) for f in docs.schema))


def remove_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    open_session(spark)
    # Rows are told apart by id and text, in case an id occurs with several texts.
    row = F.xxhash64("doc_id", "text")
    leaked = leaks.find_leaks(docs.select(row.alias("doc_id"), "text"), read(spark, sf_dir, "benchmark"))
    whole = docs.select(F.struct("*").alias("doc"), row.alias("doc_id"))
    return whole.join(leaked.select("doc_id").distinct(), "doc_id", "left_anti").select("doc.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """How many copies of each document the training mix takes."""
    open_session(spark)
    return mixing.mix_sources(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", filter_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", remove_leaks),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written to the shared folder and read again."""
    docs = documents(spark, sf_dir)
    folder = f"{output_root(spark)}/corpus/{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
