"""Captures judged by dated lists, against a plain walk through the entries."""

import random
from datetime import datetime, timedelta

from quarry.llm import url_lists

RNG = random.Random(6)
START = datetime(2024, 1, 1)
DOMAINS = ["example.com", "a.example.com", "b.a.example.com", "other.org", "com", "hot.net"]
ENTRIES = [(RNG.choice(["ads", "spam"]), RNG.choice(DOMAINS), START + timedelta(days=RNG.randrange(700)), RNG.random() < 0.6) for _ in range(80)]
URLS = ["https://b.a.Example.com:8080/x?y", "http://user@a.example.com/", "https://example.com.", "ftp://hot.net/file", "http://www.other.org#top", "no url", "", None, "https://clean.io/http://hot.net/"]


def plain_verdict(url, at):
    host = {0: "b.a.example.com", 1: "a.example.com", 2: "example.com", 3: "hot.net", 4: "www.other.org", 8: "clean.io"}.get(URLS.index(url))
    options = []
    for name, domain in {(name, domain) for name, domain, *_ in ENTRIES}:
        past = [(when, listed) for n, d, when, listed in ENTRIES if (n, d) == (name, domain) and at and when <= at]
        if host and past and max(past)[1] and (host == domain or host.endswith("." + domain)):
            options.append((-len(domain), name, domain, max(past)[0]))
    return (True, *min(options)[1:]) if options else (False, None, None, None)


def test_verdicts_match_a_plain_walk(spark):
    rows = [(i, RNG.choice(URLS), START + timedelta(days=RNG.randrange(-20, 900), seconds=RNG.choice([0, 1]))) for i in range(600)]
    rows += [(600, URLS[3], None), rows[0], rows[0]] + [(700 + i, URLS[3], START + timedelta(days=400)) for i in range(500)]
    captures = spark.createDataFrame([(*r, "clash") for r in rows], "id long, url string, fetched_at timestamp, list_name string")
    entries = spark.createDataFrame(ENTRIES + [("ads", None, START, True), ("ads", "hot.net", None, True)], "list_name string, domain string, effective_at timestamp, listed boolean")
    got = [(r.id, r.is_listed, r.list_name, r.listed_domain, r.listed_since) for r in url_lists.judge_captures(captures, entries).collect()]
    assert sorted(got, key=str) == sorted([(i, *plain_verdict(url, at)) for i, url, at in rows], key=str)


def test_empty_tables(spark):
    captures = spark.createDataFrame([(URLS[3], START)], "url string, fetched_at timestamp")
    entries = spark.createDataFrame(ENTRIES, "list_name string, domain string, effective_at timestamp, listed boolean")
    assert url_lists.judge_captures(captures.limit(0), entries).count() == 0
    assert [r.is_listed for r in url_lists.judge_captures(captures, entries.limit(0)).collect()] == [False]
