"""Licence notices on made-up texts, against a plain comparison of every pair."""

import re
import textwrap
import time

from quarry.llm import licenses

TEXTS = ["Some prose. Licensed under the Apache License, Version 2.0. More prose here.", "x\nReleased*** under the MIT license!\ny", "LICENSED UNDER CC BY-NC 4.0.",
         "We licensed the song. Under the bridge. Version 2.0 is out.", None, "", "word", "Licensed under CC BY-SA 4.0. Licensed under CC BY-SA 4.0. Released under the MIT License.",
         " ".join(licenses.NOTICES[2][1].split()[3:]), "filler " * 50_000 + ". This program is free software; you can redistribute it and modify it under the terms of the GNU General Public License as published "
         "by the Free Software Foundation; either version 2 of the License, or any later version."]


def pairs(sentence):
    words = re.findall(r"[^\W_]+", sentence.lower())
    return set(zip(words, words[1:]))


def plain_search(text):
    found = {}
    for sentence in re.split(r"[.!?]+[^\w.!?\n]+|\n", text or ""):
        own = pairs(sentence)
        scores = [(-2 * len(own & pairs(notice)) / (len(own) + len(pairs(notice))), name) for name, notice in licenses.NOTICES]
        score, name = min(scores)
        if -score >= 0.8 - 1e-9:
            best, n = found.get(name, (0, 0))
            found[name] = max(best, round(-score, 9)), n + 1
    return found


def test_every_pair_compared_gives_the_same(spark):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)] + [(None, TEXTS[0], "")], "doc_id long, text string, license string")
    got = {}
    for r in licenses.license_notices(docs, spark.createDataFrame(licenses.NOTICES, "license string, notice string")).collect():
        got.setdefault(r.doc_id, {})[r.license] = round(r.score, 9), r.n_notices
    want = {i: found for i, t in enumerate(TEXTS) if (found := plain_search(t))} | {None: plain_search(TEXTS[0])}
    assert got == want and set(want) == {0, 1, 2, 7, 8, 9, None}


def test_wrapped_notices_are_found_whole(spark):
    long = [(name, notice) for name, notice in licenses.NOTICES if len(notice) > 100]
    docs, want = [], {}
    for name, notice in long:
        for width, mark in ((72, ""), (80, " * "), (40, "# ")):
            lines = "\n".join(mark + line for line in ["Made by some people", *textwrap.wrap(notice, width), "and some code"])
            want[len(docs)] = name, 1.0, 1
            docs.append((len(docs), f"A title\n\n{lines}\n"))
    two = "\n".join(["Licensed under the MIT License", *textwrap.wrap(long[-1][1].rstrip(".:"), 60), "Licensed under CC BY 4.0"])
    got = licenses.license_notices(spark.createDataFrame([*docs, (-1, two)], "doc_id long, text string"), spark.createDataFrame(licenses.NOTICES, "license string, notice string")).collect()
    assert {r.doc_id: (r.license, r.score, r.n_notices) for r in got if r.doc_id >= 0} == want and len(got) == len(want) + 3
    assert {r.license for r in got if r.doc_id < 0} == {"MIT", long[-1][0], "CC-BY-4.0"}


def test_long_lists_of_short_lines(spark):
    """A notice among 50,000 lines of one word, and one with each word on its own line."""
    words, notice = "\n".join(f"word{i % 997}" for i in range(25_000)), "Licensed under the MIT License"
    split = licenses.NOTICES[6][1].rstrip(".").replace(" ", "\n")
    docs = spark.createDataFrame([(1, f"{words}\n{notice}\n{words}"), (2, f"{words}\n{split}\n{words}"), (3, f"{notice}\n" * 5000)], "doc_id long, text string")
    started = time.monotonic()
    rows = licenses.license_notices(docs, spark.createDataFrame(licenses.NOTICES, "license string, notice string")).collect()
    assert {tuple(r) for r in rows} == {(1, "MIT", 1.0, 1), (2, licenses.NOTICES[6][0], 1.0, 1), (3, "MIT", 1.0, 5000)}
    assert time.monotonic() - started < 60


def test_empty_tables(spark):
    templates = spark.createDataFrame(licenses.NOTICES, "license string, notice string")
    docs = spark.createDataFrame([(1, TEXTS[0])], "doc_id long, text string")
    assert licenses.license_notices(docs.limit(0), templates).count() == 0
    assert licenses.license_notices(docs, templates.limit(0)).count() == 0
