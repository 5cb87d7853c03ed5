"""Approximate nearest neighbours by cosine, with cross-polytope hashing.

A random rotation (three rounds of random signs and a fast Hadamard transform) turns
every unit vector, and its nearest signed axis is its bucket.  Each of several tables
has its own rotation.  A query also looks into the buckets of its next nearest axes;
all vectors met there are ranked by their exact cosine.  A query that meets too few is
compared with all vectors.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import materialize, read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: With these, 95 % or more of the true neighbours are found even among vectors of 64
#: random components, where the nearest are hardly nearer than the rest.
TABLES = 12
PROBES = 8
#: Axes that make up one bucket; two or more suit tables of many millions of vectors.
AXES = 1
#: Vectors of one bucket compared in one place.
PART = 4096
_SCORES_AT_ONCE = 1 << 20


def rotate(vectors: np.ndarray, seed: int) -> np.ndarray:
    """The vectors under the pseudo-random rotation ``seed``, padded to a power of two."""
    size = 1 << max(0, (vectors.shape[1] - 1).bit_length())
    out = np.zeros((len(vectors), size))
    out[:, :vectors.shape[1]] = vectors
    signs = np.random.default_rng(seed)
    for _ in range(3):
        out *= signs.choice([-1.0, 1.0], size)
        half = 1
        while half < size:
            pairs = out.reshape(len(out), -1, 2, half)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), size)
            half *= 2
        out /= np.sqrt(size)
    return out


def buckets(vectors: np.ndarray, table: int, probes: int, axes: int = AXES) -> np.ndarray:
    """The ``probes`` nearest buckets of each vector in a table, nearest first."""
    best, keys = np.zeros((len(vectors), 1)), np.zeros((len(vectors), 1), np.int64)
    for axis in range(axes):
        turned = rotate(vectors, table * axes + axis)
        turned = np.concatenate([turned, -turned], axis=1)
        near = np.argsort(-turned, axis=1, kind="stable")[:, :probes]
        sums = (best[:, :, None] + np.take_along_axis(turned, near, 1)[:, None, :]).reshape(len(vectors), -1)
        keys = (keys[:, :, None] * turned.shape[1] + near[:, None, :]).reshape(len(vectors), -1)
        first = np.argsort(-sums, axis=1, kind="stable")[:, :probes]
        best, keys = np.take_along_axis(sums, first, 1), np.take_along_axis(keys, first, 1)
    return keys


def nearest(vectors: DataFrame, is_query, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
            tables: int = TABLES, probes: int = PROBES, axes: int = AXES) -> DataFrame:
    """(query_id, rank, ``id_col``, score): the ``k`` nearest found for each row where the
    condition ``is_query`` holds, among all rows but those of its own id.

    Ties go to the smaller id.  Rows without an id, and vectors that are null, zero, empty
    or hold a null or non-finite component, take no part; vectors are compared with those
    of the same length only.  Of repeated ids each vector competes, and the nearest counts.

    Of equal vectors only the ``k + 1`` smallest ids can be among anyone's nearest, so the
    index keeps no more of them.  Full buckets are cut into parts.  Fewer than ``k`` are
    found only where there are no more.
    """
    array = F.col(f"`{vector_col}`").cast("array<double>")
    sound = F.forall(array, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(array, lambda x: x != 0)
    rows = vectors.where(sound).select(F.col(f"`{id_col}`").cast("long").alias("id"), array.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")).where("id is not null").distinct()
    rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    index = rows.select("id", "vector").withColumn("rank", rank).where(F.col("rank") <= k + 1).drop("rank")
    placed = materialize(_placed(index, tables, 1, axes).union(_placed(rows.where("asks").select("id", "vector"), tables, probes, axes)), "neighbours")
    near = materialize(_best(placed, k), "neighbours")
    full = near.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    short = materialize(rows.where("asks").join(full, "id", "left_anti").select(F.size("vector").cast("string").alias("bucket"), "asks", "id", "vector"), "neighbours")
    if not short.isEmpty():
        every = index.select(F.size("vector").cast("string").alias("bucket"), F.lit(False).alias("asks"), "id", "vector")
        every = materialize(every.join(short.select("bucket").distinct(), "bucket", "left_semi").union(short), "neighbours")
        near = near.join(full.withColumnRenamed("id", "query_id"), "query_id", "left_semi").union(_best(every, k))
    return near.select("query_id", "rank", F.col("id").alias(id_col), "score")


def _best(placed: DataFrame, k: int) -> DataFrame:
    """(query_id, id, score, rank): the nearest that each query meets in its buckets."""
    sizes = placed.where("not asks").groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / PART).cast("int").alias("parts"))
    dealt = placed.join(sizes, "bucket").withColumn("part", F.explode(
        F.when(F.col("asks"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array(F.pmod(F.hash("id"), "parts")))))
    met = (dealt.select("bucket", "part", "asks", "id", "vector").repartition("bucket", "part").sortWithinPartitions("bucket", "part", "asks")
           .mapInPandas(lambda frames: _ranked(frames, k), "query_id long, id long, score double"))
    best = met.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _placed(rows: DataFrame, tables: int, probes: int, axes: int) -> DataFrame:
    """A row for each bucket of each vector; more than one probe means a query."""

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for size, same in frame.groupby(frame["vector"].str.len()):
                unit = np.stack(same["vector"].to_numpy())
                unit = unit / np.abs(unit).max(axis=1, keepdims=True)
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                for table in range(tables):
                    keys = buckets(unit, table, probes, axes)
                    for probe in range(keys.shape[1]):
                        yield pd.DataFrame({"bucket": [f"{size}/{table}/{key}" for key in keys[:, probe]], "asks": asks, "id": same["id"].to_numpy(), "vector": same["vector"].to_numpy()})

    asks = probes > 1
    return rows.mapInPandas(place, "bucket string, asks boolean, id long, vector array<double>")


def _ranked(frames: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """Each query's nearest in each part of a bucket.  The part's vectors come first (at
    most a few thousand) and are held while its queries stream by."""
    key, held_ids, held = None, [], []
    for frame in frames:
        for own, rows in frame.groupby(["bucket", "part"], sort=False):
            if own != key:
                key, held_ids, held = own, [], []
            asks = rows["asks"].to_numpy(bool)
            if not asks.all():
                held_ids.append(rows["id"].to_numpy()[~asks])
                held.append(np.stack(rows["vector"].to_numpy()[~asks]))
            if asks.any() and held:
                held_ids, held = [np.concatenate(held_ids)], [np.concatenate(held)]
                ids, vectors = rows["id"].to_numpy()[asks], np.stack(rows["vector"].to_numpy()[asks])
                step = max(1, _SCORES_AT_ONCE // len(held[0]))
                for at in range(0, len(ids), step):
                    yield _nearest_held(ids[at:at + step], vectors[at:at + step], held_ids[0], held[0], k)


def _nearest_held(ids: np.ndarray, queries: np.ndarray, held_ids: np.ndarray, held: np.ndarray, k: int) -> pd.DataFrame:
    """Candidates are chosen by a matrix product and scored pair by pair, in the same
    order of operations whatever the place, so that equal vectors score the same."""
    rough = _unit(queries) @ _unit(held).T
    rough[ids[:, None] == held_ids] = -np.inf
    least = np.partition(rough, -min(k, rough.shape[1]), axis=1)[:, [-min(k, rough.shape[1])]]
    query, other = np.nonzero((rough >= least - 1e-9) & np.isfinite(rough))
    return pd.DataFrame({"query_id": ids[query], "id": held_ids[other], "score": cosines(queries[query], held[other])})


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row by row; scaled first, so that very large or small components neither
    overflow nor vanish."""
    a, b = (np.ldexp(x, -np.frexp(np.abs(x).max(axis=1, keepdims=True))[1]) for x in (a, b))
    return (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest of all embeddings for every fiftieth id."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
