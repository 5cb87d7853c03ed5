"""Repeated passages against a plain search for every string of 400 bytes."""

import random
from collections import Counter

from quarry.llm import repeats

RNG = random.Random(9)


def prose(n):
    return "".join(RNG.choices("abcdefgh é", k=n))


def plain(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + 400] for t in data for i in range(len(t) - 399))
    out = []
    for t in data:
        gone = bytearray(len(t))
        for i in range(len(t) - 399):
            if seen[t[i:i + 400]] > 1:
                gone[i:i + 400] = b"\1" * 400
        spans = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(t)))
        out.append((len(t), sum(gone), spans, bytes(b for b, x in zip(t, gone) if not x)))
    return out


def test_every_string_compared_gives_the_same(spark, monkeypatch):
    passage, exact = prose(900), "x" + "".join(RNG.choices("mnopq", k=398)) + "y"
    copy = prose(1500)
    texts = [prose(50) + passage + prose(70), passage[100:700] + prose(300), prose(10) + passage[:399] + "#", exact, "a" + exact + "b", exact[1:] + "z", exact[:-1],
             copy, copy, copy[:700] + "!" + copy[700:], None, "", "short", "ab" * 700, "c" * 400, "c" * 401, passage + prose(30) + passage, prose(3000)]
    texts += [prose(RNG.randrange(300)) + passage[RNG.randrange(400):][:RNG.randrange(380, 500)] + prose(RNG.randrange(300)) for _ in range(60)]
    docs = spark.createDataFrame([(i if i != 5 else None, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    got = sorted((5 if r.doc_id is None else r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(docs).collect())
    assert got == [(i, *x) for i, x in enumerate(plain(texts))]


def test_long_texts_are_read_in_blocks(monkeypatch):
    monkeypatch.setattr(repeats, "_BLOCK", 1000)
    text = prose(5000).encode()
    starts = [(int(a), int(b)) for _, first, last, _ in repeats.anchored_runs(text) for a, b in zip(first, last)]
    assert starts[0][0] == 0 and starts[-1][1] == len(text) - 400 and all(b + 1 == c for (_, b), (c, _) in zip(starts, starts[1:]))


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
