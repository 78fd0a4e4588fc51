"""Hard negatives against all scores in Python's own integers."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from monthwise.llm import hard_negatives
from monthwise.llm.hard_negatives import mine_hard_negatives, strassen


def brute(rows, anchors, positives=5, negatives=5, percent=80, scale=256):
    usable = {}
    for i, vector, label in rows:
        if None in (i, vector, label) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        usable[i] = min(usable.get(i, (label, vector)), (label, vector))
    whole = {i: [math.floor(x * scale) for x in vector] for i, (_, vector) in usable.items()}
    found = []
    for a in filter(anchors, usable):
        def score(i, a=a):
            return sum(x * y for x, y in zip(whole[a], whole[i]))

        ranked = sorted(usable, key=lambda i: (-score(i), i))
        same = [i for i in ranked if i != a and usable[i][0] == usable[a][0]][:positives]
        for p in same:
            near = [i for i in ranked if usable[i][0] != usable[a][0] and percent * score(p) <= 100 * score(i) <= 100 * score(p)]
            found += [(a, p, r + 1, i, score(p), score(i)) for r, i in enumerate(near[:negatives])]
    return sorted(found)


def mined(spark, rows, anchors, **options):
    vectors = spark.createDataFrame([(*row, "x") for row in rows], "id long, embedding array<double>, label int, anchor_id string")
    return sorted(map(tuple, mine_hard_negatives(vectors, anchors, **options).collect()))


def test_strassen_is_exact_for_odd_sides_and_large_numbers():
    rng = np.random.default_rng(1)
    for n, k, m in ((1, 1, 1), (33, 64, 70), (50, 17, 131), (64, 3, 64), (65, 100, 35)):
        for top in (300, 1 << 28):
            a, b = rng.integers(-top, top, (n, k)), rng.integers(-top, top, (k, m))
            assert (strassen(a, b) == a @ b).all()
    a, b = (rng.integers(-(1 << 40), 1 << 40, (40, 40)).astype(object) for _ in range(2))
    assert (strassen(a, b) == a @ b).all()


def test_negatives_equal_all_scores_in_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 40)
    rng = random.Random(2)
    rows = []
    for i in range(300):
        centre = i % 4
        rows.append((i, [rng.choice([0.0, 0.25, 0.5]) + (j == centre) for j in range(20)], rng.choice([centre, centre, 0, 0])))
    expected = brute(rows, lambda i: i % 10 == 0)
    assert len(expected) > 300
    assert mined(spark, rows, F.col("id") % 10 == 0) == expected


def test_odd_vectors(spark):
    inf, nan = float("inf"), float("nan")
    rows = [
        (None, [1.0, 1.0], 1), (0, [1.0, 1.0], 1), (1, [1.0, 0.5], 1), (2, [1.0, 0.5], 2), (3, [1.0, 0.5], 2), (3, [1.0, 0.5], 2),
        (4, [1.0], 2), (5, [], 2), (6, None, 2), (7, [1.0, None], 2), (8, [1.0, inf], 2), (9, [nan, 1.0], 2), (10, [1.0, 1.0], None),
        (11, [-1.0, -1.0], 1), (12, [1.4], 3), (20, [2.0], 9),
    ]
    assert mined(spark, rows, F.lit(True)) == brute(rows, lambda i: True)
    assert mined(spark, [], F.lit(True)) == []
    assert mined(spark, rows[:1], F.lit(True)) == []


def test_scores_beyond_64_bits_count_as_the_nearest(spark):
    rows = [(0, [1e300], 1), (1, [1e200], 1), (2, [1e250], 2), (3, [1.0], 2)]
    top = 2**63 - 1
    assert mined(spark, rows, F.col("id") == 0) == [(0, 1, 1, 2, top, top), (0, 1, 2, 3, top, top)]
