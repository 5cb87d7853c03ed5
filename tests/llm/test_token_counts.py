"""Unigram token counts against trying every segmentation."""

import os
import random

from quarry.llm import token_counts as tc

RNG = random.Random(8)
PIECES = {"".join(RNG.choices("ab", k=RNG.randint(1, 4))): -RNG.random() * 9 for _ in range(14)} | {tc.WORD_START: -3.0, tc.WORD_START + "a": -2.5, "c": -1.0}


def every_segmentation(text):
    """(score, -pieces) of the best way to cut the text."""
    if not text:
        return 0.0, 0
    letter = 1 if text[0] == tc.WORD_START else len(text[0].encode())
    options = [(letter * tc.BYTE_SCORE, letter, 1)] + [(PIECES[text[:n]], 1, n) for n in range(1, len(text) + 1) if text[:n] in PIECES]
    rests = [(score, count, every_segmentation(text[n:])) for score, count, n in options]
    return max((round(score + rest[0], 9), rest[1] - count) for score, count, rest in rests)


def test_counts_match_every_segmentation(spark, monkeypatch):
    monkeypatch.setattr(tc, "MAX_NODES", 50)
    words = ["".join(RNG.choices("abcé", k=RNG.randint(1, 9))) for _ in range(60)] + ["😀a", "x"]
    texts = [" ".join(RNG.choices(words, k=30)) for _ in range(20)] + [None, "", " \n ", words[0], "a" * 50_000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(3, texts[3], 0), (None, "c", 0)], "doc_id long, text string, n_tokens int")
    got = sorted((r.doc_id is None, r.doc_id or 0, r.n_words, r.n_tokens) for r in tc.count_tokens(docs, PIECES).collect() if r.doc_id != 24)
    cost = lambda t: -sum(every_segmentation(tc.WORD_START + w)[1] for w in (t or "").split())
    want = [(False, i, len((t or "").split()), cost(t)) for i, t in [*enumerate(texts[:-1]), (3, texts[3])]] + [(True, 0, 1, cost("c"))]
    assert got == sorted(want)


def test_public_vocabulary():
    scores = tc.piece_scores(os.path.join(os.environ["TOKENIZER_DIR"], tc.VOCABULARY_FILE))
    trie = tc.CountTrie(scores)
    assert len(scores) > 30_000 and trie.total("the of and".split()) == 3 and trie.total(["zqxjkvzqxjkv"]) > 4


def test_empty_table(spark):
    assert tc.count_tokens(spark.createDataFrame([], "doc_id long, text string"), PIECES).count() == 0
