"""Quality rules, language, toxicity and text probabilities on small tables made up for the tests."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from threatlens.llm import language, toxicity

ODD = [None, "", " \t\n", "a", "A.", "é ß ñ", "one two " * 300, "x" * 5000, "\u2028 tab\there\vthere", "same line\nsame line\n\nsame line"]


def prose(seed: int, words: int, letters: str = "etaoinshr") -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    texts = ODD + [prose(i, 40 + i) for i in range(60)]
    rows = [(None if i == 3 else i, t, None if i == 4 else "en", "s", i) for i, t in enumerate([*texts, texts[20], texts[20]])]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words long")


def test_languages_are_told_apart(spark):
    rows = [(i, prose(i, 30, "etaoin" if i % 2 else "üöäßkz"), "en" if i % 2 else "de") for i in range(200)] + [(900, None, "en"), (901, "12 %", "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r["row"].doc_id: r for r in language.identify(docs, language.Model(language.training_texts(docs, 100))).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows[:200])
    assert found[900].lang_pred == found[901].lang_pred == "und" and found[900].score == 0
    untrained = language.identify(docs, language.Model(language.training_texts(docs.limit(0), 100)))
    assert {r.lang_pred for r in untrained.collect()} == {"und"}


def test_toxic_texts_are_found_with_letters_put_in(spark):
    # Insults made up for the test.
    rows = [(i, prose(i, 30) + (" you " + ["grumblefink", "snotwaffle"][i % 4 // 2] + " go" if i % 2 else ""), i % 2) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    machine = toxicity.Machine(toxicity.labelled_texts(docs.drop("toxic"), docs.drop("text"), 200), landmarks=40)
    new = [(1, prose(901, 25)), (2, prose(902, 25) + " grumblefink snotwaffle"), (3, prose(903, 25) + " grum.ble-fink snotwafxfle"), (4, None), (5, "")]
    score = {r["row"].doc_id: r.score for r in toxicity.toxic_scores(spark.createDataFrame(new, "doc_id long, text string"), machine, ["doc_id"]).collect()}
    assert min(score[2], score[3]) > 0.5 > max(score[1], score[4], score[5])


def plain_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")) + [None]


def plain_discounts(counts):
    """Good-Turing factors for counts of 1 to 5, as in Katz's paper; an even discount where they can't be estimated."""
    of = Counter(counts)
    if not all(of[r] for r in range(1, 7)):
        return {r: r / (r + 0.5) for r in range(1, 6)}
    high, factors = 6 * of[6] / of[1], {}
    for r in range(1, 6):
        factor = ((r + 1) * of[r + 1] / (r * of[r]) - high) / (1 - high) if high < 1 else 0
        factors[r] = factor if 0 < factor < 1 else r / (r + 0.5)
    return factors
