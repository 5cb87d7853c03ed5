"""Co-trained quality scores on made-up documents with a known signal."""

import random

import pytest

from quarry.llm import quality

RNG = random.Random(11)
GOOD, BAD = [f"good{i}" for i in range(60)], [f"spam{i}" for i in range(8)]


def document(i):
    good = RNG.random() < 0.6
    words = RNG.choices(GOOD, k=40) + ([] if good else RNG.choices(BAD, k=2))
    RNG.shuffle(words)
    source = RNG.choice(["a", "b"] if good == (RNG.random() < 0.95) else ["x", "y"])
    return i, " ".join(words), source, "en", int(good)


ROWS = [document(i) for i in range(1500)]
SCHEMA = "doc_id long, text string, source string, lang string, quality_score int"


def test_held_out_accuracy_of_each_view(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    labels = spark.createDataFrame([(i, good) for i, *_, good in ROWS if i % 3 == 0], "doc_id long, good int")
    scored = quality.score_documents(docs, labels).collect()
    assert sorted(r.doc_id for r in scored) == list(range(1500))
    truth = {i: good for i, *_, good in ROWS}
    held = [r for r in scored if r.doc_id % 3]
    right = {c: sum((r[c] >= 0.5) == truth[r.doc_id] for r in held) / len(held) for c in quality.SCORES}
    assert right["metadata_score"] > 0.9 and right["text_score"] > 0.97 and right["quality_score"] > 0.97
    assert abs(sum(r.quality_score for r in held) / len(held) - sum(truth[r.doc_id] for r in held) / len(held)) < 0.05


def test_odd_rows_and_few_labels(spark):
    odd = [(5000, None, None, None, 1), (5001, "", "a", None, 1), (None, "good1 good2", None, "en", None), (5002, "spam1 " * 100_000, "x", "en", 2), (0, *ROWS[0][1:])]
    docs = spark.createDataFrame(ROWS[:60] + odd, SCHEMA)
    labels = spark.createDataFrame([(i, good) for i, *_, good in ROWS[:60]] + [(0, None), (None, 1), (99999, 1)], "doc_id long, good int")
    scored = quality.score_documents(docs, labels, carry=["doc_id"]).collect()
    assert len(scored) == 65 and all(0 <= r.quality_score <= 1 for r in scored)


@pytest.mark.parametrize("labels, score", [([], None), ([(1, 1), (2, 1)], 1.0), ([(1, 0)], 0.0)])
def test_one_class_or_none(spark, labels, score):
    docs = spark.createDataFrame(ROWS[:5], SCHEMA)
    scored = quality.score_documents(docs, spark.createDataFrame(labels, "doc_id long, good int")).collect()
    assert [r.quality_score for r in scored] == [score] * 5


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert quality.score_documents(none, spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, good int")).count() == 0
