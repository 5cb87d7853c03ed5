"""Nearest neighbours against brute force."""

import numpy as np
from pyspark.sql import functions as F

from quarry.llm import neighbours


def brute_force(rows, asks, k):
    ids, x = np.array([i for i, _ in rows]), np.array([v for _, v in rows], float)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    want = {}
    for i in np.flatnonzero([asks(i) for i in ids]):
        score = np.round(unit @ unit[i], 12)
        order = [j for j in np.lexsort((ids, -score)) if ids[j] != ids[i]][:k]
        want[int(ids[i])] = [(int(ids[j]), float(score[j])) for j in order]
    return want


def found(df):
    got = {}
    for r in df.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 12)))
        assert r["rank"] == len(got[r.query_id])
    return got


def test_recall_and_exact_scores(spark):
    rows = [(i, x) for i, x in enumerate(np.random.default_rng(1).normal(size=(3000, 48)).tolist())]
    got = found(neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 30 == 0))
    want = brute_force(rows, lambda i: i % 30 == 0, 5)
    assert set(got) == set(want)
    assert sum(len(set(got[q]) & set(want[q])) for q in want) >= 0.9 * 5 * len(want)
    assert len(found(neighbours.nearest(spark.createDataFrame(rows[:400], "vec_id long, embedding array<double>"), F.col("vec_id") == 0, axes=2, probes=64))[0]) == 5


def test_ties_odd_vectors_and_full_buckets(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PART", 8)
    rng = np.random.default_rng(2)
    rows = [(i, [1.0, 2.0, 3.0]) for i in range(60)] + [(100 + i, x) for i, x in enumerate(rng.normal(size=(20, 3)).tolist())]
    odd = [(200, None), (201, [0.0, 0.0, 0.0]), (202, [1.0, None, 3.0]), (203, [float("nan"), 1.0, 1.0]), (204, [float("inf"), 1.0, 1.0]), (205, []), (None, [1.0, 2.0, 3.0])]
    df = spark.createDataFrame(rows + rows[:3] + odd, "vec_id long, embedding array<double>").withColumn("score", F.lit(1))
    got = found(neighbours.nearest(df, F.lit(True), probes=6))
    assert got == brute_force(rows, lambda i: True, 5)


def test_queries_that_meet_too_few_are_compared_with_all(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PART", 100)
    rng = np.random.default_rng(5)
    schema = "vec_id long, embedding array<double>"
    few = [(i, x) for i, x in enumerate(rng.normal(size=(10, 64)).tolist())]
    assert found(neighbours.nearest(spark.createDataFrame(few, schema), F.lit(True), tables=2)) == brute_force(few, lambda i: True, 5)
    centre = rng.normal(size=64)
    lone = [(i, x) for i, x in enumerate([(-centre).tolist(), *(centre + 0.001 * rng.normal(size=(400, 64))).tolist()])]
    assert found(neighbours.nearest(spark.createDataFrame(lone, schema), F.col("vec_id") == 0, tables=2)) == brute_force(lone, lambda i: i == 0, 5)


def test_fewer_than_k_and_none(spark):
    schema = "vec_id long, embedding array<double>"
    assert found(neighbours.nearest(spark.createDataFrame([(1, [1.0]), (2, [2.0])], schema), F.lit(True))) == {1: [(2, 1.0)], 2: [(1, 1.0)]}
    assert neighbours.nearest(spark.createDataFrame([], schema), F.lit(True)).count() == 0
