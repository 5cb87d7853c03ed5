"""Mine hard negatives: rows that look like an anchor's positives but bear another label.

The search is exact.  Anchors of similar direction form a cluster, and each cluster
shares one list of candidates, sorted by how large their inner product with any of its
members can be: the candidate's length times the cosine of its angle to the cluster's
centre, less the cluster's radius.  Each member walks that list and stops where no later
candidate can still count.

Candidates stay where they are stored: anchors go to them in blocks of bounded size, and
only the few best rows of each task are shuffled, so no label or vector can be too common.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Vector components of the anchors that are searched for in one pass over the table.
BLOCK_VALUES = 1 << 22
#: Candidates that a member compares itself with between two looks at the bound.
STEP = 512
#: Members of a cluster that walk its list together.
TOGETHER = 1024
#: Scores must fit a 64-bit integer, so vectors must be shorter than this.
MAX_LENGTH = float(1 << 30)
#: Covers the rounding errors of angles.
SLACK = 1e-6
NONE = np.iinfo(np.int64).min


class Walkers:
    """What is looked for: for each row the best candidates by inner product with
    ``vectors``, of the same label or of others, that score from ``low`` to ``high``."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, same: bool, low: np.ndarray, high: np.ndarray):
        self.ids, self.labels, self.vectors, self.same, self.low, self.high = ids, labels, vectors, same, low, high
        self.lengths = np.linalg.norm(vectors, axis=1)
        self.unit = vectors / np.maximum(self.lengths, 1e-300)[:, None]
        self.clusters = _clusters(self.unit, self.lengths > 0)


def _clusters(unit: np.ndarray, directed: np.ndarray, rounds: int = 4) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """(centre, members, greatest angle to the centre) by spherical k-means; about as
    many clusters as members in each."""
    centres = unit[np.linspace(0, len(unit) - 1, max(1, round(len(unit) ** 0.5))).astype(int)]
    for _ in range(rounds):
        nearest = (unit @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, unit)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 0, sums / np.maximum(size, 1e-300), centres)
    nearest = (unit @ centres.T).argmax(axis=1)
    found = []
    for i in np.unique(nearest):
        members = np.flatnonzero(nearest == i)
        angles = np.arccos(np.clip(unit[members] @ centres[i], -1, 1))[directed[members]]
        found.append((centres[i], members, float(angles.max(initial=0))))
    return found


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of rows of whole numbers."""
    longest = np.linalg.norm(a, axis=1).max(initial=0) * np.linalg.norm(b, axis=1).max(initial=0)
    if longest < 1 << 52:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def walk(walkers: Walkers, best: tuple[np.ndarray, np.ndarray], ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
    """Let the candidates, sorted by id, into ``best``: scores and ids of the best so far."""
    lengths = np.linalg.norm(vectors, axis=1)
    unit = vectors / np.maximum(lengths, 1e-300)[:, None]
    for centre, members, radius in walkers.clusters:
        angles = np.arccos(np.clip(unit @ centre, -1, 1))
        bounds = lengths * np.cos(np.clip(angles - radius - SLACK, 0, np.pi))
        shared = np.argsort(-bounds, kind="stable")
        for first in range(0, len(members), TOGETHER):
            walking = members[first:first + TOGETHER]
            for at in range(0, len(shared), STEP):
                most = walkers.lengths[walking] * bounds[shared[at]]
                needed = np.maximum(best[0][walking, -1], walkers.low[walking])
                goes_on = most + np.abs(most) * SLACK + 1 >= needed
                walking, needed = walking[goes_on], needed[goes_on]
                if not len(walking):
                    break
                part = np.sort(shared[at:at + STEP])
                scores = products(walkers.vectors[walking], vectors[part])
                counts = (labels[part] == walkers.labels[walking, None]) == walkers.same
                counts &= (ids[part] != walkers.ids[walking, None]) & (scores >= needed[:, None]) & (scores <= walkers.high[walking, None])
                _keep(best, walking, np.where(counts, scores, NONE), ids[part])


def _keep(best: tuple[np.ndarray, np.ndarray], rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
    k, every = best[0].shape[1], np.arange(len(rows))
    found = [best[0][rows]], [best[1][rows]]
    for _ in range(min(k, scores.shape[1])):
        place = scores.argmax(axis=1)  # the first of equal scores, so the smallest id
        found[0].append(scores[every, place][:, None])
        found[1].append(ids[place][:, None])
        scores[every, place] = NONE
    merged = np.concatenate(found[0], axis=1), np.concatenate(found[1], axis=1)
    # -NONE would overflow; the bitwise complement turns the order round without.
    order = np.lexsort((merged[1], ~merged[0]), axis=1)[:, :k]
    best[0][rows], best[1][rows] = (np.take_along_axis(x, order, 1) for x in merged)


def _search(rows: DataFrame, walkers: Walkers, k: int) -> DataFrame:
    """(walker, rank, id, score): the ``k`` best rows for each walker."""
    width = walkers.vectors.shape[1]

    def of_frames(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = np.full((len(walkers.ids), k), NONE), np.zeros((len(walkers.ids), k), np.int64)
        for frame in frames:
            frame = frame.sort_values("id")
            walk(walkers, best, frame["id"].to_numpy(), frame["label"].to_numpy(), _matrix(frame["vector"], width))
        walker, place = np.nonzero(best[0] != NONE)
        yield pd.DataFrame({"walker": walker, "id": best[1][walker, place], "score": best[0][walker, place]})

    found = rows.mapInPandas(of_frames, "walker long, id long, score long")
    order = Window.partitionBy("walker").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """One row each, cut or filled with zeros to ``width``."""
    out = np.zeros((len(vectors), width))
    sizes = vectors.str.len().to_numpy()
    for size in np.unique(sizes):
        same = np.flatnonzero(sizes == size)
        out[same, :size] = np.stack(vectors.to_numpy()[same])[:, :width]
    return out


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least: tuple[int, int] = (4, 5), scale: float = 256.0,
                   id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Components are multiplied by ``scale`` and rounded down, so scores are inner products
    of whole numbers, the same in any order of summation.  An anchor's positives are its
    ``positives`` best other rows of its label.  For each of them, the negatives are the
    ``negatives`` best rows of other labels that score no more than it, and at least the
    share ``least`` (numerator, denominator) of it.  Ties go to the smaller id.

    Rows with a null id, label or vector, or a component that is null or not finite, take
    no part; neither do vectors whose scaled length reaches ``MAX_LENGTH``.  Of rows with
    the same id the one with the greatest label, then vector, counts.  A shorter vector
    counts as filled with zeros, and an empty one as all zeros.  A positive without
    negatives gives no row.
    """
    array = F.col(f"`{vector_col}`").cast("array<double>")
    whole = F.transform(array, lambda x: F.when(F.abs(x) * scale < MAX_LENGTH, F.floor(x * F.lit(scale)).cast("double")))
    length = F.sqrt(F.aggregate(whole, F.lit(0.0), lambda total, x: total + x * x))
    rows = (vectors.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{label_col}`").cast("long").alias("label"), whole.alias("vector"),
                           length.alias("length"), F.coalesce(is_anchor, F.lit(False)).alias("asks"))
            .where(f"id is not null and label is not null and length < {MAX_LENGTH}").drop("length"))
    one = rows.groupBy("id").agg(F.max(F.struct("label", "vector", "asks")).alias("row"))
    rows = materialize(one.select("id", "row.*"), "hard_negatives")
    anchors = rows.where("asks")
    values = anchors.agg(F.sum(F.greatest(F.size("vector"), F.lit(1)))).first()[0] or 0
    blocks = -(-values // BLOCK_VALUES)
    found = [_of_block(rows, anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == i).toPandas(), positives, negatives, least) for i in range(blocks)]
    if not any(found):
        return rows.sparkSession.createDataFrame([], RESULT)
    return reduce(DataFrame.union, filter(None, found))


RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def _of_block(rows: DataFrame, anchors: pd.DataFrame, positives: int, negatives: int, least: tuple[int, int]) -> DataFrame | None:
    if anchors.empty:
        return None
    matrix = _matrix(anchors["vector"], max(1, int(anchors["vector"].str.len().max())))
    ids, labels, candidates = anchors["id"].to_numpy(), anchors["label"].to_numpy(), rows.select("id", "label", "vector")
    anyone = np.full(len(ids), NONE + 1), np.full(len(ids), np.iinfo(np.int64).max)
    good = _search(candidates, Walkers(ids, labels, matrix, True, *anyone), positives).toPandas()
    good = good[good["score"] >= 0]  # below zero no score is both at most it and at least a share of it
    if good.empty:
        return None
    at, score = good["walker"].to_numpy(), good["score"].to_numpy()
    low = -(-score * least[0] // least[1])
    bad = _search(candidates, Walkers(ids[at], labels[at], matrix[at], False, low, score), negatives)
    pairs = rows.sparkSession.createDataFrame(pd.DataFrame({"walker": np.arange(len(at)), "anchor_id": ids[at], "positive_id": good["id"].to_numpy(), "positive_score": score}))
    result = bad.join(pairs, "walker").select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
    return materialize(result, "hard_negatives")
