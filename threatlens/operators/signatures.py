"""Attack phrases in logged requests: all phrases of the signature table in one pass over each text.

The phrases of one target become one Aho-Corasick automaton, so the time for a request grows with its length,
not with the number of phrases.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import unquote_plus

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TARGETS = {"args": "uri", "uri": "uri", "user_agent": "user_agent"}  # the request column that each target lies in
BLOCK = 50_000  # phrases in one automaton; larger tables take several passes


def arguments(uri: str) -> str:
    """The decoded arguments of a URI's query, one per line of a text that no phrase can span.

    A plus sign is a blank. A percent sign that starts no escape stands for itself.
    """
    return "\0".join(unquote_plus(part) for part in uri.partition("?")[2].split("&"))


def phrase_finder(phrases: list[tuple[int, str]], target: str) -> Column:
    """The numbers of the phrases that the target part of a request holds, upper and lower case alike."""
    numbers: dict[str, list[int]] = {}
    for number, phrase in phrases:
        numbers.setdefault(phrase.lower(), []).append(number)

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import ahocorasick

        machine = ahocorasick.Automaton()
        for phrase, same in numbers.items():
            machine.add_word(phrase, same)
        machine.make_automaton()

        def found(text: str | None) -> list[int]:
            text = (arguments(text or "") if target == "args" else text or "").lower()
            return sorted({n for _, same in machine.iter(text) for n in same})

        for texts in batches:
            yield texts.map(found, na_action=None)

    return find(F.col(TARGETS[target]))


def match_phrases(requests: DataFrame, signatures: DataFrame, threshold: int = 25) -> DataFrame:
    """The enabled signatures that each request matches, their summed score and whether it reaches the threshold.

    A signature counts once per request. Blanks at the ends of a phrase belong to it; null and empty phrases, null
    targets and unknown ones match nothing. The signature table is read to the driver.
    """
    rows = (signatures.filter(F.col("enabled") & F.col("target").isin(*TARGETS) & (F.length("phrase") > 0))
            .select("signature_id", "rule_tag", "target", "phrase", F.coalesce("score", F.lit(0))).orderBy("signature_id", "phrase").collect())
    finders = []
    for target in TARGETS:
        phrases = [(i, r.phrase) for i, r in enumerate(rows) if r.target == target]
        finders += [phrase_finder(phrases[k:k + BLOCK], target) for k in range(0, len(phrases), BLOCK)]
    kept = ["request_id", "timestamp", "remote_addr", "site_id", "uri"]
    if not finders:
        empty = F.array().cast("array<string>")
        return requests.select(*kept, empty.alias("matched_rules"), F.lit(0).cast("long").alias("score"), (F.lit(0) >= threshold).alias("blocked"))
    # One row per signature, looked up by its number.
    names = F.array(*(F.lit(f"{r.signature_id}:{r.rule_tag}") for r in rows))
    scores = F.array(*(F.lit(r[4]).cast("long") for r in rows))
    matched = requests.select(*kept, F.array_sort(F.concat(*finders)).alias("_hits"))
    return matched.select(
        *kept, F.transform("_hits", lambda i: F.get(names, i)).alias("matched_rules"),
        F.aggregate("_hits", F.lit(0).cast("long"), lambda total, i: total + F.get(scores, i)).alias("score")
    ).withColumn("blocked", F.col("score") >= threshold)
