"""Score documents for training by co-training two classifiers.

One classifier sees a document's text, the other only its metadata (source,
language, length).  Both start from the labelled rows.  In each round, what one of
them is sure about in an unlabelled pool becomes training data for the other.  A
last, small model, fitted on labelled rows that neither has seen, calibrates the
two views and combines them into one probability.

Both views are logistic models over hashed yes/no features, fitted on a bounded
sample; scoring is one pass over all documents.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from math import log2
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from quarry.llm.batches import slices
from quarry.session import materialize, read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROUNDS = 3
#: Rows that the models are fitted on: labelled ones, and the unlabelled pool.
MAX_LABELLED = 8_000
MAX_POOL = 5_000
#: Probability from which one classifier's opinion teaches the other.
CONFIDENT = 0.97
#: Documents at or over this probability are kept.
KEEP_FROM = 0.5
FEATURES = 1 << 18
EPOCHS = 12
BATCH = 256
SCORES = ("text_score", "metadata_score", "quality_score")
SYMBOL = re.compile(r"[^\w\s.,;:'\"()-]|_")


def text_features(text: str) -> np.ndarray:
    """Hashes of the distinct words, without case, and of bands of how repetitive,
    upper-case and symbol-ridden the writing is."""
    words = text.split()
    distinct = set(text.lower().split())
    n = max(1, len(words))
    bands = (f"\0repeated {round(10 * (1 - len(distinct) / n))} {n.bit_length()}", f"\0upper {round(10 * sum(map(str.isupper, words)) / n)}",
             f"\0symbols {min(10, round(5 * len(SYMBOL.findall(text)) / n))}")
    return np.fromiter((crc32(x.encode()) % FEATURES for x in (*distinct, *bands)), np.int32, len(distinct) + len(bands))


def metadata_features(length: int, values: tuple) -> np.ndarray:
    """Hashes of each metadata value with its position, and of the length's band."""
    keys = [f"{i} {value}" for i, value in enumerate(values)] + [f"length {round(2 * log2(length + 1))}"]
    return np.array([crc32(x.encode()) % FEATURES for x in keys], np.int32)


class Rows:
    """Feature rows end to end, with where each begins."""

    def __init__(self, rows: list[np.ndarray]):
        self.sizes = np.array([len(x) for x in rows], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.features = np.concatenate([*rows, np.zeros(0, np.int32)])

    def sums(self, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(weights[self.features], self.starts) if len(self.sizes) else np.zeros(0)


def fit_view(rows: list[np.ndarray], labels: np.ndarray, seed: int = 0) -> np.ndarray:
    """Weights of a logistic model (the last one is the bias).

    Each feature counts in proportion to the square of its log-odds between the
    classes, so a rare telling word outweighs many chance ones.  Fitted by AdaGrad
    over small batches and averaged over the second half of the steps.
    """
    with_bias = [np.append(x, np.int32(FEATURES)) for x in rows]
    every = Rows(with_bias)
    good = np.bincount(every.features, np.repeat(labels, every.sizes), FEATURES + 1) + 1
    bad = np.bincount(every.features, np.repeat(1 - labels, every.sizes), FEATURES + 1) + 1
    odds = np.log(good / good[-1]) - np.log(bad / bad[-1])
    scale = np.sign(odds) * odds ** 2
    scale[-1] = 1
    weights, seen, mean, steps = np.zeros(FEATURES + 1), np.full(FEATURES + 1, 1e-2), np.zeros(FEATURES + 1), 0
    rng = np.random.default_rng(seed)
    for epoch in range(EPOCHS):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), BATCH):
            part = order[at:at + BATCH]
            batch = Rows([with_bias[i] for i in part])
            error = sigmoid(batch.sums(weights * scale)) - labels[part]
            touched, place = np.unique(batch.features, return_inverse=True)
            slope = scale[touched] * np.bincount(place, np.repeat(error, batch.sizes)) / len(part) + 1e-4 * weights[touched]
            seen[touched] += slope ** 2
            weights[touched] -= 0.1 * slope / np.sqrt(seen[touched])
        if 2 * epoch >= EPOCHS:
            mean += weights * scale
            steps += 1
    return mean / steps


def logits(rows: list[np.ndarray], weights: np.ndarray) -> np.ndarray:
    return Rows(rows).sums(weights) + weights[-1]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def calibrate(views: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Newton's method for a logistic model on the views' logits; with a weak prior."""
    x = np.column_stack([views, np.ones(len(views))])
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = sigmoid(x @ weights)
        weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(weights)), x.T @ (p - labels) + 0.01 * weights)
    return weights


class CoTrained:
    """The two views' weights and how to combine their logits.

    text, metadata: feature rows; label: 1, 0 or nan; held: rows kept for calibration.
    """

    def __init__(self, text: list[np.ndarray], metadata: list[np.ndarray], label: np.ndarray, held: np.ndarray, rounds: int):
        known = ~np.isnan(label)
        fit, held = np.flatnonzero(known & ~held), np.flatnonzero(known & held)
        if len(np.unique(label[fit])) < 2 or len(np.unique(label[held])) < 2:
            fit = held = np.flatnonzero(known)
        pool = np.flatnonzero(~known)
        features = {"text": text, "metadata": metadata}
        taught = {view: (fit, label[fit]) for view in features}
        for turn in range(rounds + 1):
            self.weights = {view: fit_view([features[view][i] for i in rows], labels, turn) for view, (rows, labels) in taught.items()}
            for view, other in (("text", "metadata"), ("metadata", "text")):
                opinion = sigmoid(logits([features[other][i] for i in pool], self.weights[other]))
                sure = np.abs(opinion - 0.5) >= CONFIDENT - 0.5
                taught[view] = np.append(fit, pool[sure]), np.append(label[fit], opinion[sure].round())
        self.combine = calibrate(np.column_stack([logits([features[v][i] for i in held], self.weights[v]) for v in features]), label[held])

    def scores(self, text: list[np.ndarray], metadata: list[np.ndarray]) -> tuple[np.ndarray, ...]:
        views = [logits(text, self.weights["text"]), logits(metadata, self.weights["metadata"])]
        return *map(sigmoid, views), sigmoid(np.column_stack(views) @ self.combine[:-1] + self.combine[-1])


def score_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    metadata_cols: tuple[str, ...] = ("source", "lang"), carry: list[str] | None = None, rounds: int = ROUNDS,
                    max_labelled: int = MAX_LABELLED, max_pool: int = MAX_POOL) -> DataFrame:
    """The columns ``carry`` of ``docs`` (all by default) with text_score, metadata_score
    and quality_score, the probability that the document is good.  They replace
    columns of the same names.

    ``labels`` holds ``id_col`` and good (0 or 1; the smaller one where an id has
    both).  The models are fitted on about ``max_labelled`` labelled and ``max_pool``
    unlabelled documents, picked by a hash of the id; every document is scored.  Null
    texts count as empty and null metadata is a value of its own.  Where the labels
    lack one of the two classes, every score is the known class's (0 or 1), or null
    without any labels.
    """
    carry = [c for c in (docs.columns if carry is None else carry) if c not in SCORES]
    inputs = [F.col(f"`{id_col}`").alias("_id"), F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("_text"),
              F.struct(*[F.col(f"`{c}`").cast("string").alias(f"m{i}") for i, c in enumerate(metadata_cols)]).alias("_metadata")]
    sample = _sample(docs.select(*inputs), labels.select(F.col(f"`{id_col}`").alias("_id"), F.col("good").cast("double").alias("label")),
                     max_labelled, max_pool).toPandas().sort_values("_id", ignore_index=True)
    known = sample["label"].dropna().unique()
    if len(known) < 2:
        return docs.select(*[F.col(f"`{c}`") for c in carry], *[F.lit(float(known[0]) if len(known) else None).cast("double").alias(c) for c in SCORES])
    model = CoTrained(sample["text"].tolist(), sample["metadata"].tolist(), sample["label"].to_numpy(float), sample["held"].to_numpy(bool), rounds)

    # A carried text is read where it is, so that it travels once.
    place = carry.index(text_col) if text_col in carry and dict(docs.dtypes)[text_col] == "string" else None

    def with_text(batch: pa.RecordBatch) -> pa.RecordBatch:
        text = batch.column(2) if place is None else batch.column(1).field(place).fill_null("")
        return pa.RecordBatch.from_arrays([text, *batch.columns[:2]], names=["text", "metadata", "row"])

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(map(with_text, batches), 0):
            text, metadata = _encode(batch.column(0), batch.column(1))
            arrays = [pa.array(x) for x in model.scores(text, metadata)]
            yield pa.RecordBatch.from_arrays([batch.column(2), *arrays], names=["row", *SCORES])

    # Carried columns travel in one struct, so that their names can't clash with others.
    row = F.struct(*[F.col(f"`{c}`") for c in carry]) if carry else F.lit(0)
    rows = docs.select(inputs[2].alias("metadata"), row.alias("row"), *([inputs[1]] if place is None else []))
    scored = rows.mapInArrow(of_batches, StructType([rows.schema["row"], *[StructField(c, DoubleType()) for c in SCORES]]))
    return scored.select(*[F.col(f"row.`{c}`").alias(c) for c in carry], *SCORES)


def _encode(texts: pa.Array, metadata: pa.Array) -> tuple[list[np.ndarray], list[np.ndarray]]:
    rows = zip(texts, metadata.to_pylist())
    pairs = [(text_features(text := x.as_py()), metadata_features(len(text), tuple(values.values()))) for x, values in rows]
    return [x for x, _ in pairs], [x for _, x in pairs]


def _sample(rows: DataFrame, known: DataFrame, max_labelled: int, max_pool: int) -> DataFrame:
    """Features of a bounded sample, a fifth of it held for calibration.  It is chosen
    by id and counts alone; texts are read for it only."""
    known = known.where("_id is not null and label is not null").groupBy("_id").agg(F.min("label").alias("label"))
    ids = materialize(rows.select("_id").where("_id is not null").distinct().join(known, "_id", "left"), "quality_ids")
    count = ids.agg(F.count("label").alias("labelled"), F.count_if(F.isnull("label")).alias("pool")).first()
    share = F.when(F.isnull("label"), max_pool / max(count["pool"], max_pool)).otherwise(max_labelled / max(count["labelled"], max_labelled))
    place = F.pmod(F.xxhash64("_id", F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    chosen = ids.where(place < share).withColumn("held", F.pmod(F.xxhash64("_id", F.lit("held")), F.lit(5)) == 0)
    picked = rows.dropDuplicates(["_id"]) if count["labelled"] + count["pool"] < rows.count() else rows
    picked = picked.join(F.broadcast(chosen), "_id").select("_id", "label", "held", "_text", "_metadata")

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 3):
            encoded = [pa.array(x, pa.list_(pa.int32())) for x in _encode(batch.column(3), batch.column(4))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *encoded], names=["_id", "label", "held", "text", "metadata"])

    kinds = dict(picked.dtypes)
    return picked.mapInArrow(of_batches, f"_id {kinds['_id']}, label double, held boolean, text array<int>, metadata array<int>")


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled documents are good if of high quality and not toxic."""
    good = (F.coalesce("quality", F.lit(0)) == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    return read_table(spark, data_dir, "labels").where("quality is not null or toxic is not null").select("doc_id", good.cast("int").alias("good"))


def is_kept() -> F.Column:
    """Whether a scored document is good enough; without labels all are."""
    return F.coalesce("quality_score", F.lit(1.0)) >= KEEP_FROM


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's scores, and whether it is good enough to train on."""
    scored = score_documents(read_table(spark, data_dir, "documents"), training_labels(spark, data_dir), carry=["doc_id"])
    return scored.withColumn("keep", is_kept())
