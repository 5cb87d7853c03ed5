"""SimHash near-duplicates against brute force on small made-up rows."""

import numpy as np
import pytest
import xxhash

from quarry.llm import simhash
from quarry.llm.components import connected_components


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, radius):
    """prints: (id, fp) rows; the smallest id reachable, by flooding."""
    label = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, (_, a) in enumerate(prints):
            for j, (_, b) in enumerate(prints):
                if (a ^ b).bit_count() <= radius and label[j] > label[i]:
                    label[j], changed = label[i], True
    ids = {}
    for (doc, _), k in zip(prints, label):
        if doc is not None:
            ids[k] = min(doc, ids.get(k, doc))
    return [ids.get(k) for k in label]


def test_documents_match_brute_force(spark):
    base = "one two three four five six seven eight nine ten " * 30
    texts = [base, base + "eleven", base.upper(), None, "", " \t\n", "two words", "Two\x0bWords", "é É ß", "single",
             base.replace("seven", "SEVEN"), "x" * 200_000, "a b c d\x1ce f", base + "twelve thirteen fourteen"]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(2, texts[2], "clash"), (None, base, "clash"), (None, "lone text", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string")
    got = sorted((r.doc_id is None, r.doc_id or 0, r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect())
    prints = [(i, plain_fingerprint(t)) for i, t, _ in rows]
    want = sorted((i is None, i or 0, f"{fp:016x}", c) for (i, fp), c in zip(prints, plain_components(prints, 3)))
    assert got == want


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("radius", [0, 1, 3, 6])
def test_close_pairs_match_brute_force(radius):
    rng = np.random.default_rng(radius)
    seeds = rng.integers(0, 1 << 63, 12, dtype=np.uint64)
    fp = seeds[rng.integers(0, 12, 700)]
    for _ in range(4):
        fp = fp ^ np.where(rng.random(700) < 0.6, np.uint64(1) << rng.integers(0, 64, 700).astype(np.uint64), np.uint64(0))
    bounds = np.array([0, 1, 3, 200, 201, 650, 700])
    got = {(int(i), int(j)) for a, b in simhash.close_pairs(fp, bounds, radius) for i, j in zip(a, b)}
    want = {(i, j) for low, high in zip(bounds, bounds[1:]) for i in range(low, high) for j in range(i + 1, high)
            if (int(fp[i]) ^ int(fp[j])).bit_count() <= radius}
    assert got == want


def test_full_buckets_are_cut_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL", 16)
    rng = np.random.default_rng(5)
    centre = int(rng.integers(0, 1 << 62))
    fp = sorted({centre ^ (1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(0, 63, (400, 2))} | set(range(0, 1 << 20, 1 << 14)))
    links = simhash.linked_fingerprints(spark.createDataFrame([(x,) for x in fp], "fp long"))
    found = {r.node: r.component for r in connected_components(links).collect()}
    want = plain_components([(x, x) for x in fp], 3)
    assert [found.get(x, x) for x in fp] == want


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(1000, x) for x in range(200, 400)] + [(7, 7), (None, 3), (500, 501), (501, 500)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {i: 1 for i in range(1, 61)} | {x: 200 for x in [*range(200, 400), 1000]} | {500: 500, 501: 500}
    assert got == want


def test_few_links_take_few_files(spark):
    kept = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", 40)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        found = connected_components(spark.range(1, 400).selectExpr("id as a", "id % 7 as b"))
        assert found.count() == 400
        assert len(found.inputFiles()) <= 5
    finally:
        for key, value in kept.items():
            spark.conf.set(key, value)
