"""The prefix tree against a count of every beginning of every conversation."""

import random
from collections import defaultdict

import pytest

from quarry.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force(rows, more=()):
    """{turns: (smallest id, conversations, children, leaves, saved)} of each beginning."""
    talks = {i: [] for i in more}
    for i, turn, role, text in rows:
        talks.setdefault(i, []).append((turn is not None, turn or 0, role or "", text or ""))
    members = defaultdict(list)
    for i, turns in talks.items():
        said = tuple(x[2:] for x in sorted(turns))
        for depth in range(len(said) + 1):
            members[said[:depth]].append(i)
    below = {p: [q for q in members if q[:len(p)] == p] for p in members}
    found = {}
    for p, ids in members.items():
        children = sum(len(q) == len(p) + 1 for q in below[p])
        leaves = sum(not any(len(r) > len(q) for r in below[q]) for q in below[p])
        saved = sum((len(members[q]) - 1) * len(q[-1][1]) for q in below[p] if q)
        found[p] = len(p), min(ids), len(ids), children, leaves, saved
    return found


def check(spark, rows, more=()):
    conversations = spark.createDataFrame([(i,) for i in more], "conv_id long")
    nodes, ends = trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), conversations)
    nodes, ends = nodes.collect(), ends.collect()
    want = brute_force(rows, more)
    assert sorted(tuple(r)[2:] for r in nodes) == sorted(want.values())
    by_key = {r.node: r for r in nodes}
    assert len(by_key) == len(nodes) and all((r.parent is None) == (r.depth == 0) for r in nodes)
    assert all(by_key[r.parent].depth == r.depth - 1 and by_key[r.parent].n_convs >= r.n_convs for r in nodes if r.depth)
    lengths = {i: 0 for i in more}
    for i, *_ in rows:
        lengths[i] = lengths.get(i, 0) + 1
    assert {r.conv_id: by_key[r.node].depth for r in ends} == lengths


@pytest.fixture(scope="module")
def talks():
    """Made-up chats: few distinct turns, a common first one, some that begin others."""
    rng = random.Random(4)
    rows = []
    for i in range(400):
        turns = ["hello"] * (i % 3 > 0) + [rng.choice(["a", "bb", "ccc", "dddd"]) for _ in range(rng.randrange(6))]
        rows += [(i, at, "user" if at % 2 else "system", text) for at, text in enumerate(turns)]
    return rows + [(i, 0, "user", f"only {i}") for i in range(400, 700)]


def test_equal_to_brute_force(spark, talks):
    check(spark, talks, range(390, 720))


def test_many_small_trees_give_the_same(spark, talks, monkeypatch):
    monkeypatch.setattr(trie, "PER_TASK", 40)
    check(spark, talks)


def test_odd_rows(spark):
    rows = [(1, None, "user", "first"), (1, 0, None, "x"), (1, 1, "user", None), (2, 0, "user", "first"), (2, 0, "user", "first"), (3, 5, "", "é" * 100_000), (4, 0, "1:a", "")]
    check(spark, rows, [9])
    nodes, ends = trie.prefix_trie(spark.createDataFrame([(None, 0, "user", "a")], SCHEMA))
    assert nodes.count() == ends.count() == 0


def test_long_conversation(spark):
    check(spark, [(i, at, "user", str(at)) for i in (1, 2) for at in range(300 + i)])


def test_layouts_grow_and_keep_their_children():
    children, seen = trie.Sparse(), []
    for n, byte in enumerate(random.Random(1).sample(range(256), 256), 1):
        children = children.put(byte, n)
        seen.append(byte)
        if n in (16, 17, 48, 49, 256):
            assert [b for b, _ in children.items()] == sorted(seen) and all(children.get(b) == i for i, b in enumerate(seen, 1))
            assert type(children) is (trie.Sparse if n <= 16 else trie.Indexed if n <= 48 else trie.Full)
    assert trie.Sparse().get(3) is None and trie.Indexed().get(3) is None
