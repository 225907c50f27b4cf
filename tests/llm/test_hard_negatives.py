"""Hard negatives against plain ranking, on small random vectors."""

import math
import random

from threatlens.llm import hard_negatives

SCHEMA = "id long, label int, vector array<double>, anchor boolean, score string"


def plain(rows):
    kept = {}
    for i, label, vector, anchor, _ in rows:
        if None not in (i, label, vector) and all(x is not None and abs(x) <= 1024 for x in vector):
            kept[i] = (label, [math.floor(256 * x) for x in vector], anchor)
    for a, (label, vector, anchor) in kept.items():
        if not anchor:
            continue
        ranked = sorted((-sum(map(int.__mul__, vector, v)), i, other) for i, (other, v, _) in kept.items() if len(v) == len(vector))
        for p, i, _ in [r for r in ranked if r[2] == label and r[1] != a][:5]:
            fits = [r for r in ranked if r[2] != label and 50 * -p <= 100 * -r[0] <= 95 * -p][:3]
            yield from ((a, i, rank, n, -p, -s) for rank, (s, n, _) in enumerate(fits, 1))


def test_negatives_match_plain_ranking(spark):
    draw = random.Random(3)
    rows = [(i, draw.randrange(4), [draw.choice((0.0, 0.25, 0.5, 1.0, -0.3)) for _ in range(3 if i % 9 else 2)], i % 3 == 0, "x") for i in range(-5, 400)]
    rows += [(500, None, [1.0, 1.0, 1.0], True, None), (501, 1, None, True, None), (502, 1, [1.0, None, 1.0], True, None), (None, 1, [1.0] * 3, True, None),
             (503, 1, [math.nan, 1.0, 1.0], True, None), (504, 2, [math.inf, 1.0, 1.0], True, None), (505, 1, [], True, None), (506, 9, [1.0] * 3, None, None),
             (507, 77, [1.0] * 3, True, None), rows[20], rows[20]]
    found = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) > 500 and sorted(map(tuple, found)) == sorted(plain(rows))


def test_no_rows_and_no_anchors(spark):
    assert hard_negatives.mine(spark.createDataFrame([], SCHEMA)).count() == 0
    assert hard_negatives.mine(spark.createDataFrame([(1, 1, [1.0], False, ""), (2, 2, [1.0], False, "")], SCHEMA)).count() == 0
