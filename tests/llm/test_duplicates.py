"""Near duplicates, repeated passages, benchmark leaks and the pipeline against brute force on small texts."""

import hashlib
import random

import corpus_pipeline
import numpy as np
import pytest
from threatlens.llm import leaks, near_duplicates, repeats


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("etaoinshrdluéß", k=draw.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    shared, near = prose(1, 60), prose(2, 200)
    return [None, "", "a", "ab" * 150, prose(3, 90), prose(3, 90), shared, "x" + shared + prose(4, 30), prose(5, 30) + shared + "y",
            near, near + " end", "start " + near, prose(6, 3000), *(prose(i, 70) for i in range(10, 40)), *(f"{i} {shared}" for i in range(12))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")


@pytest.mark.parametrize("part", [near_duplicates.PART, 2])
def test_groups_join_all_close_fingerprints(spark, monkeypatch, part):
    monkeypatch.setattr(near_duplicates, "PART", part)
    draw = np.random.default_rng(0)
    centres = draw.integers(0, 1 << 63, 30, np.uint64)
    prints = [0, *(int(c) ^ sum(1 << int(b) for b in draw.choice(64, draw.integers(0, 4), replace=False)) for c in centres for _ in range(8))]
    rows = spark.createDataFrame([((i,), p - (p >> 63 << 64)) for i, p in enumerate(prints)], "row struct<doc_id: long>, fingerprint long")
    found = {r.fingerprint & (1 << 64) - 1: r.component_id for r in near_duplicates.groups(rows).collect()}
    label = list(range(len(prints)))
    for _ in prints:
        label = [min(label[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    assert [found[p] for p in prints] == label


@pytest.mark.parametrize("crowd", [repeats.CROWD, 2])
def test_repeated_bytes_are_cut_everywhere(docs, texts, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    data = [(t or "").encode() for t in texts]
    places: dict[bytes, int] = {}
    for d in data:
        for i in range(len(d) - 199):
            places[d[i:i + 200]] = places.get(d[i:i + 200], 0) + 1
    for r in repeats.cut_repeats(docs, ["doc_id"], False).collect():
        d = data[r["row"].doc_id]
        gone = {j for i in range(len(d) - 199) if places[d[i:i + 200]] > 1 for j in range(i, i + 200)}
        left = bytes(b for j, b in enumerate(d) if j not in gone)
        assert (r.n_removed, r.kept_sha256) == (len(gone), hashlib.sha256(left).hexdigest())


def test_leaks_are_found_and_clean_texts_left(spark, docs):
    items = [(0, prose(100, 30)), (1, prose(101, 50)), (2, None), (3, "")]
    changed = items[1][1].split()
    changed[5:8] = ["quite", "different"]
    held = [(900, prose(7, 50) + " " + items[0][1].upper().replace("SS", "ß") + ". " + prose(8, 20)), (901, " ".join(changed)), (902, None)]
    added = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in held], docs.schema)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = leaks.find_leaks(docs.unionByName(added), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(900, 0), (901, 1)}
    assert leaks.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_short_items_of_frequent_words_flag_no_clean_text(spark):
    draw = random.Random(8)
    common = prose(300, 40).split()
    texts = [" ".join(draw.choices(common, k=120)) for _ in range(200)]
    items = [common[0], " ".join(common[:2]), *(" ".join(draw.sample(common, 5)) for _ in range(9)), "", None]
    texts += [f"{texts[0]} ({items[-3]}), {texts[1]}"]
    found = leaks.find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                             spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(200, 10)]


def test_items_are_found_with_their_words_in_another_order(spark):
    draw = random.Random(4)
    items = [prose(400 + i, 40) for i in range(20)]
    mixed = [" ".join(draw.sample(item.split(), 40)) for item in items]
    half = [" ".join(draw.sample(item.split(), 20)) for item in items]
    rows = [(i, f"{prose(500 + i, 7 * i)} {text} {prose(600 + i, 60)}") for i, text in enumerate(mixed + half)]
    found = leaks.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                             spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(20)]


def test_every_copy_is_found_among_thousands_of_items_and_in_long_ones(spark):
    draw = random.Random(5)
    common = prose(200, 3000).split()
    text = lambda n: " ".join(common[int(len(common) * draw.random() ** 3)] for _ in range(n))
    items = [text(300 if i % 10 == 0 else 40) for i in range(3000)]
    copied = range(0, 3000, 5)
    docs = spark.createDataFrame([(i, f"{text(draw.randint(0, 90))} {items[i]} {text(50)}") for i in copied], "doc_id long, text string")
    # Paraphrases: every third word is another one, up to the answer.
    changed = [(-i, " ".join(w if k % 3 or k > 28 else f"new{k}" for k, w in enumerate(items[i].split()))) for i in range(1, 3000, 10)]
    docs = docs.union(spark.createDataFrame(changed, docs.schema))
    found = leaks.find_leaks(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert {(i, i) for i in copied} <= {(r.doc_id, r.item_id) for r in found if r.common == 1}
    assert {(i, -i) for i, _ in changed} <= {(r.doc_id, r.item_id) for r in found}


def test_pipeline_keeps_clean_documents_once(spark, docs, tmp_path):
    benchmark = spark.createDataFrame([(0, prose(12, 70))], "item_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    ids = [r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    assert len(ids) == len(set(ids)) and 15 not in ids and {13, 14, 16, 17, 30} <= set(ids)
    assert len({9, 10, 11} & set(ids)) == 1 and len({4, 5} & set(ids)) == 1


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert near_duplicates.keep_one(none).count() == 0
    assert repeats.cut_repeats(none, None, True).count() == 0
