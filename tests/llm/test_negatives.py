"""Hard negatives against brute force, and the exactness of the multiplication."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from slotcast.llm import negatives
from slotcast.llm.negatives import mine_hard_negatives, multiply

SCHEMA = "vec_id long, label int, embedding array<float>, score string"


@pytest.mark.parametrize("shape,limit", [((200, 130, 301), 500), ((97, 64, 99), 2**31), ((1, 5, 1), 9), ((60, 60, 0), 9)])
def test_products_are_exact(shape, limit):
    rng = np.random.default_rng(5)
    a, b = rng.integers(-limit, limit, shape[:2]), rng.integers(-limit, limit, shape[1:])
    assert (multiply(a, b) == a @ b).all()


def brute_force(rows, positives=5, negatives=10):
    good = {}
    for i, label, v, _ in rows:
        if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v):
            good[i] = label, [math.floor(256 * float(np.float32(x))) for x in v]
    found = set()
    for a in (i for i in good if i % 10 == 0):
        score = {i: sum(x * y for x, y in zip(good[a][1], v)) for i, (_, v) in good.items() if i != a}
        ranked = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in ranked if good[i][0] == good[a][0]][:positives]:
            fits = [i for i in ranked if good[i][0] != good[a][0] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            found |= {(a, p, r + 1, n, score[p], score[n]) for r, n in enumerate(fits[:negatives])}
    return found


@pytest.mark.parametrize("tile", [4096, 37])
def test_hard_negatives_match_brute_force(spark, monkeypatch, tile):
    rng = random.Random(2)
    vector = lambda n: [rng.choice((-0.5, 0.1, 0.25, 0.3, 0.7)) for _ in range(n)]
    rows = [(i, rng.choice((0, 0, 1, 2)), vector(6), "clash") for i in range(400)]
    rows += [(500 + i, 1, v, None) for i, v in enumerate((None, [], [float("nan")] * 6, [float("inf")] + vector(5), [None] + vector(5), vector(3)))]
    rows += [(600, None, vector(6), None), (610, 9, vector(6), None), (None, 1, vector(6), None)] + rows[:30]
    monkeypatch.setattr(negatives, "CANDIDATE_ROWS", tile)
    monkeypatch.setattr(negatives, "ANCHOR_ROWS", tile)
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(rows)


def test_no_rows_no_negatives(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
