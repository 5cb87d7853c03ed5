"""Benchmark decontamination on made-up items, with copies edited in known ways."""

import random

import numpy as np

from quarry.llm import decontamination as dc

RNG = random.Random(3)
VOCABULARY = ["".join(RNG.choices("abcdefghij", k=5)) for _ in range(3000)]
ITEMS = [" ".join(RNG.choices(VOCABULARY, k=n)) for n in (12, 30, 40, 60, 25)]


def prose(n):
    return " ".join(RNG.choices(VOCABULARY, k=n))


def edited(text, every):
    words = text.split()
    for i in range(every - 1, len(words), every):
        words[i] = ["changed", f"added {words[i]}", ""][i // every % 3]
    return " ".join(words)


def plain_score(item, passage):
    table, best = [[0] * (len(passage) + 1)], 0
    for a in item:
        row = [0]
        for j, b in enumerate(passage, 1):
            row.append(max(0, table[-1][j - 1] + (2 if a == b else -1), table[-1][j] - 1, row[-1] - 1))
        table.append(row)
        best = max(best, *row)
    return best / (2 * len(item))


def test_alignment_matches_the_textbook():
    rng = np.random.default_rng(1)
    items = [rng.integers(1, 6, n) for n in (1, 5, 9, 20, 13)]
    passages = [rng.integers(0, 6, n) for n in (1, 30, 4, 25, 13)]
    want = [plain_score(a.tolist(), b.tolist()) for a, b in zip(items, passages)]
    assert np.allclose(dc.alignment_scores(items, passages), want)


def test_copies_are_found_and_clean_documents_are_not(spark, monkeypatch):
    monkeypatch.setattr(dc, "ITEMS_PER_PASS", 3)
    phrase = " ".join(ITEMS[1].split()[:4])
    texts = [prose(300), f"{prose(100)} {ITEMS[0]} {prose(50)}", ITEMS[1].upper().replace(" ", ", "), f"{prose(20)}\n{edited(ITEMS[2], 6)}\n{prose(20)}",
             edited(ITEMS[3], 8), None, "", "short", f"{prose(30_000)} {ITEMS[4]}", f"{ITEMS[0]} {prose(40)} {ITEMS[4]}", f"{prose(50)} {phrase} {prose(50)}"]
    hot = [(100 + i, f"{prose(5)} {ITEMS[1]}") for i in range(300)]
    docs = spark.createDataFrame([*enumerate(texts), (1, texts[1]), (None, ITEMS[0]), *hot], "doc_id long, text string")
    items = spark.createDataFrame([*enumerate(ITEMS), (9, ITEMS[4]), (20, None), (21, ""), (22, "too short"), (0, ITEMS[0])], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.score for r in dc.contaminated(docs, items).collect()}
    exact = {(1, 0), (2, 1), (8, 4), (8, 9), (9, 0), (9, 4), (9, 9), (None, 0)} | {(i, 1) for i, _ in hot}
    assert set(got) == exact | {(3, 2), (4, 3)}
    assert all(got[x] == 1 for x in exact) and 0.5 <= got[3, 2] < 1 and 0.5 <= got[4, 3] < 1


def test_every_copy_that_scores_enough_is_found(spark):
    """Whatever the edits and the other documents, as when each pair is aligned."""
    items = [prose(n) for n in (7, 8, 12, 16, 33, 50)]
    texts = []
    for item in items:
        words = item.split()
        middle = len(words) // 2
        texts += [item, " ".join([*words[:middle], "changed", *words[middle + 1:]]), " ".join(f"{word} added" for word in words)]
        texts += [f"{prose(40)} " + " ".join("changed" if i % n == n - 1 else word for i, word in enumerate(words)) + f" {prose(200)}" for n in (2, 3, 4)]
    got = {(r.doc_id, r.item_id): r.score for r in dc.contaminated(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"),
                                                                   spark.createDataFrame([*enumerate(items)], "item_id long, text string")).collect()}
    scores = {(i, j): plain_score(item.split(), text.split()) for i, text in enumerate(texts) for j, item in enumerate(items)}
    assert got == {x: score for x, score in scores.items() if score >= 0.5}
    assert {(1, 0), (2, 0), (7, 1), (8, 1), (10, 1), (11, 1)} <= set(got)


def test_empty_tables(spark):
    docs, none = spark.createDataFrame([(1, ITEMS[0])], "doc_id long, text string"), "text string"
    assert dc.contaminated(docs, spark.createDataFrame([], f"item_id long, {none}")).count() == 0
    assert dc.contaminated(docs.limit(0), spark.createDataFrame([(1, ITEMS[0])], f"item_id long, {none}")).count() == 0
