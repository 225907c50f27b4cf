"""Token counts against the tokenizer's own library, on texts made up for the tests."""

import os
import random

import pytest
import sentencepiece
from threatlens.llm import token_counts

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR names no folder with the model")


def texts() -> list[str]:
    draw = random.Random(7)
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    pieces = [library.id_to_piece(i) for i in range(259, 32000)]
    return ["", " ", "a", "\0 \n\t", "</s><s> <0x0A> ▁▁x", "日本語🙂é\U0010ffff" * 9, *(" " * n + "w" + "\n" * n for n in range(1, 40)),
            "a" * 30_000, "=" * 5_000, "ab" * 4_000, "one two " * 20_000,
            *("".join(draw.choices(pieces, k=draw.randint(1, 9))) for _ in range(1500)),
            *("".join(draw.choices("aeinrst hT.1", k=draw.randint(1, 60))) for _ in range(1500))]


def test_counts_equal_the_library(spark):
    cases = texts()
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    rows = [(i, t, "x") for i, t in enumerate([*cases, cases[2]])] + [(-1, None, None), (None, "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(3)
    found = {r["row"].doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, token_counts.Vocabulary(MODEL)).collect()}
    assert found.pop(-1) == (0, 0) and found.pop(None) == (1, 1)
    assert found == {i: (len(t.encode()), len(library.encode(t))) for i, t, _ in rows[:-2]}
    assert token_counts.count_tokens(docs.limit(0), token_counts.Vocabulary(MODEL)).count() == 0


def test_states_may_be_dropped_between_texts():
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    machine = token_counts.Transducer(token_counts.Vocabulary(MODEL))
    for text in ("some words here", "und noch welche", "some words here"):
        symbols = machine.words.classes[[ord(c) for c in " " + text]]
        assert machine.count(symbols)[len(symbols)] == len(library.encode(text))
        machine.clear()
