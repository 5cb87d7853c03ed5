"""Hard negatives against brute force over whole numbers."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<double>, label long"


def brute_force(rows, asks, positives=5, negatives=5):
    whole = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows}
    found = set()
    for anchor in filter(asks, whole):
        vector, label = whole[anchor]
        scores = {i: sum(a * b for a, b in zip(vector, v)) for i, (v, _) in whole.items() if i != anchor}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for good in [i for i in order if whole[i][1] == label][:positives]:
            bad = [i for i in order if whole[i][1] != label and 80 * scores[good] <= 100 * scores[i] <= 100 * scores[good]]
            found |= {(anchor, good, rank, i, scores[good], scores[i]) for rank, i in enumerate(bad[:negatives], 1)}
    return found


def mined(spark, rows, asks):
    return {tuple(r) for r in mining.hard_negatives(spark.createDataFrame(rows, SCHEMA), asks).collect()}


@pytest.fixture(scope="module")
def embeddings():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 12))
    near = [(centres[i % 6] + 0.3 * rng.normal(size=12)).tolist() for i in range(500)]
    copies = [near[0]] * 150  # one large group of equal vectors, with many ties
    return [(i, v, i % 7 % 4) for i, v in enumerate(near + copies)]


def test_equal_to_brute_force(spark, embeddings):
    assert mined(spark, embeddings, F.col("vec_id") % 9 == 0) == brute_force(embeddings, lambda i: i % 9 == 0)


def test_small_blocks_and_steps_give_the_same(spark, embeddings, monkeypatch):
    for name, value in {"BLOCK_VALUES": 200, "STEP": 16, "TOGETHER": 3}.items():
        monkeypatch.setattr(mining, name, value)
    assert mined(spark, embeddings, F.col("vec_id") % 50 == 0) == brute_force(embeddings, lambda i: i % 50 == 0)


def test_walks_end_early(embeddings):
    ids, labels = (np.array([r[i] for r in embeddings]) for i in (0, 2))
    vectors = np.floor(256 * np.array([r[1] for r in embeddings]))
    walkers = mining.Walkers(ids[:5], labels[:5], vectors[:5], True, np.full(5, mining.NONE + 1), np.full(5, -1 - mining.NONE))
    best, seen = (np.full((5, 3), mining.NONE), np.zeros((5, 3), np.int64)), []
    products, mining.STEP = mining.products, 16
    try:
        mining.products = lambda a, b: seen.append(len(a) * len(b)) or products(a, b)
        mining.walk(walkers, best, ids, labels, vectors)
    finally:
        mining.products, mining.STEP = products, 512
    assert sum(seen) < 0.7 * 5 * len(ids)


def test_odd_rows(spark):
    sound = [(1, [1.0, 2.0], 0), (2, [1.0, 1.9], 0), (3, [1.0, 1.8], 1), (4, [0.0, 0.0], 1), (5, [], 0), (6, [-1.0, -2.0], 1), (7, [1.0], 1), (8, [0.0, 0.0, 5.0], 0)]
    odd = [(10, None, 0), (11, [1.0, None], 1), (12, [float("nan"), 1.0], 1), (13, [1.0, float("-inf")], 1), (14, [1.0, 2.0], None), (None, [1.0, 1.9], 1), (15, [1e300, 1.0], 1)]
    padded = [(i, v + [0.0] * (3 - len(v)), label) for i, v, label in sound]
    assert mined(spark, sound * 2 + odd, F.lit(True)) == brute_force(padded, lambda i: True)
    assert mined(spark, [(1, [0.5], 0), (1, [1.0], 1), (2, [1.0], 1), (3, [1.0], 2)], F.col("vec_id") == 2) == {(2, 1, 1, 3, 65536, 65536)}


def test_large_components_stay_exact(spark):
    rows = [(i, [float(1_000_003 + 7 * i), float(999_983 - 5 * i)], i % 2) for i in range(12)]
    assert mined(spark, rows, F.lit(True)) == brute_force(rows, lambda i: True)


def test_none(spark):
    assert mined(spark, [], F.lit(True)) == set()
    assert mined(spark, [(1, [1.0], 0)], F.lit(True)) == set()
    assert mined(spark, [(1, [1.0], 0), (2, [1.0], 0)], F.lit(None).cast("boolean")) == set()
