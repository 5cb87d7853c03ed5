"""The prefix tree of conversations: what many of them begin with, and what sharing saves.

A turn is named by a fixed-width id, a digest of its role and text, so a conversation is
a byte string and those that begin alike share a prefix.  The distinct strings are dealt
to tasks by range, so a beginning that very many share is split like any other.  Each
task builds an adaptive radix tree: paths without branches are compressed, and a node's
layout grows with its number of children.  Only depths that are whole turns give nodes.

Neighbouring tasks share the nodes above their border, at most the turns of each task's
first and last conversation.  These few are merged at the end.
"""

from __future__ import annotations

import sys
from bisect import bisect_left
from collections.abc import Iterator
from hashlib import md5

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Bytes of a turn's id.
WIDTH = 16
#: Distinct conversations whose tree one task holds in memory.
PER_TASK = 20_000
#: Children that fit each layout of a node but the last.
SPARSE, INDEXED = 16, 48


class Sparse:
    """Up to 16 children: their bytes in order, and the children beside them."""

    def __init__(self):
        self.bytes, self.nodes = bytearray(), []

    def get(self, byte: int):
        at = bisect_left(self.bytes, byte)
        return self.nodes[at] if at < len(self.bytes) and self.bytes[at] == byte else None

    def put(self, byte: int, node):
        at = bisect_left(self.bytes, byte)
        if at < len(self.bytes) and self.bytes[at] == byte:
            self.nodes[at] = node
            return self
        if len(self.nodes) == SPARSE:
            return _grown(Indexed(), self).put(byte, node)
        self.bytes.insert(at, byte)
        self.nodes.insert(at, node)
        return self

    def items(self):
        return zip(self.bytes, self.nodes)


class Indexed:
    """Up to 48 children: a table of 256 places in a short list."""

    def __init__(self):
        self.places, self.nodes = bytearray(256), []

    def get(self, byte: int):
        place = self.places[byte]
        return self.nodes[place - 1] if place else None

    def put(self, byte: int, node):
        place = self.places[byte]
        if place:
            self.nodes[place - 1] = node
        elif len(self.nodes) == INDEXED:
            return _grown(Full(), self).put(byte, node)
        else:
            self.nodes.append(node)
            self.places[byte] = len(self.nodes)
        return self

    def items(self):
        return ((byte, self.nodes[place - 1]) for byte, place in enumerate(self.places) if place)


class Full:
    """A child for each byte."""

    def __init__(self):
        self.nodes = [None] * 256

    def get(self, byte: int):
        return self.nodes[byte]

    def put(self, byte: int, node):
        self.nodes[byte] = node
        return self

    def items(self):
        return ((byte, node) for byte, node in enumerate(self.nodes) if node is not None)


def _grown(larger, smaller):
    for byte, node in smaller.items():
        larger = larger.put(byte, node)
    return larger


class Node:
    """The bytes from its parent's end to ``end`` of ``path``; conversations that stop here."""

    __slots__ = ("path", "sizes", "end", "children", "count", "least")

    def __init__(self, path: bytes, sizes, end: int):
        self.path, self.sizes, self.end, self.children, self.count, self.least = path, sizes, end, Sparse(), 0, None


def _common(a: bytes, b: bytes, start: int, end: int) -> int:
    """Where ``a`` and ``b``, alike before ``start``, first differ; at most ``end``."""
    while start < end:
        middle = (start + end + 1) // 2
        if a[start:middle] == b[start:middle]:
            start = middle
        else:
            end = middle - 1
    return start


class RadixTree:
    def __init__(self):
        self.root = Node(b"", (), 0)
        self.first = self.last = None

    def add(self, path: bytes, sizes, count: int, least: int) -> None:
        """``count`` conversations of this path, the smallest id being ``least``."""
        self.first = path if self.first is None else min(self.first, path)
        self.last = path if self.last is None else max(self.last, path)
        node = self.root
        while node.end < len(path):
            byte = path[node.end]
            child = node.children.get(byte)
            if child is None:
                child = Node(path, sizes, len(path))
                node.children = node.children.put(byte, child)
            else:
                differs = _common(path, child.path, node.end, min(len(path), child.end))
                if differs < child.end:
                    fork = Node(path, sizes, differs)
                    fork.children = fork.children.put(child.path[differs], child)
                    node.children = node.children.put(byte, fork)
                    child = fork
            node = child
        node.count += count
        node.least = least if node.least is None else min(node.least, least)

    def turns(self) -> Iterator[tuple]:
        """A row of ``PART`` for each depth of whole turns on each path.

        Rows at the tree's first and last path are open: more of them may lie in other
        trees, so they count only what hangs below them in rows that aren't open.
        """
        order, keys, stack = [], {id(self.root): [""]}, [(self.root, None)]
        while stack:
            node, parent = stack.pop()
            order.append((node, parent))
            if parent is not None:
                key, own = keys[id(parent)][-1], []
                for turn in range(parent.end // WIDTH, node.end // WIDTH):
                    own.append(key)
                    key = chained(key, node.path[turn * WIDTH:(turn + 1) * WIDTH].hex())
                keys[id(node)] = [*own, key]
            stack.extend((child, node) for _, child in node.children.items())
        below = {}
        for node, parent in reversed(order):
            # Of all rows further down: the topmost ones, the childless ones, what they save.
            children = leaves = saved = 0
            count, least = node.count, node.least
            for _, child in node.children.items():
                part = below.pop(id(child))
                children, leaves, saved, count = children + part[0], leaves + part[1], saved + part[2], count + part[3]
                least = part[4] if least is None else min(least, part[4])
            own = keys.pop(id(node))
            shared = max((_common(node.path, edge, 0, min(node.end, len(edge))) for edge in (self.first, self.last)), default=0)
            top = 0 if parent is None else parent.end // WIDTH + 1
            for depth in range(node.end // WIDTH, top - 1, -1):
                is_open = depth <= shared // WIDTH
                size = node.sizes[depth - 1] if depth else 0
                if not is_open:
                    leaves, saved = leaves if children else 1, saved + (count - 1) * size
                yield own[depth - top + (parent is not None)], own[depth - top] if depth else None, depth, least, count, children, leaves, saved, int(size), is_open
                children, leaves, saved = (0, 0, 0) if is_open else (1, leaves, saved)
            below[id(node)] = children, leaves, saved, count, least


def chained(key: str, turn: str) -> str:
    """The key of a prefix, from that of the prefix without its last turn."""
    return md5((key + turn).encode()).hexdigest()


PART = ("node string, parent string, depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_chars long, "
        "size long, is_open boolean")
NODES = ["node", "parent", "depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_chars"]


def paths(turns: DataFrame, conversations: DataFrame, id_col: str = "conv_id", order_col: str = "turn",
          content_cols: tuple[str, ...] = ("role", "text"), size_col: str = "text") -> DataFrame:
    """(conv_id, node, path, sizes): each conversation's turn ids end to end, the code
    points of each turn's ``size_col``, and the key of the node where it ends."""
    text = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) for c in content_cols]
    content = F.concat(*[x for t in text for x in (F.length(t).cast("string"), F.lit(":"), t)])
    size = F.length(F.coalesce(F.col(f"`{size_col}`").cast("string"), F.lit("")))
    ids = turns.select(F.col(f"`{id_col}`").cast("long").alias("conv_id"), F.struct(
        F.col(f"`{order_col}`").alias("at"), F.substring(F.sha2(content, 256), 1, 2 * WIDTH).alias("id"), size.alias("size")).alias("turn"))
    none = conversations.select(F.col(f"`{id_col}`").cast("long").alias("conv_id"), F.lit(None).cast(ids.schema["turn"].dataType).alias("turn"))
    each = ids.union(none).where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    key = F.aggregate("turns", F.lit(""), lambda key, turn: F.md5(F.concat(key, turn["id"])))
    return each.select("conv_id", key.alias("node"), F.unhex(F.array_join(F.transform("turns", lambda x: x["id"]), "")).alias("path"),
                       F.transform("turns", lambda x: x["size"]).alias("sizes"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, **columns) -> tuple[DataFrame, DataFrame]:
    """The nodes of the prefix tree, and (conv_id, node): where each conversation ends.

    Each distinct beginning of a conversation is a node, from the root without turns (key
    ''): node and parent (keys), depth in turns, conv_id (the smallest that begins so),
    n_convs, n_children, n_leaves (childless nodes from here down) and saved_chars: code
    points that need not be stored again from here down if each node's last turn is stored once.

    ``columns`` are those of :func:`paths`.  Turns go by ``order_col``, null first; equal
    ones by digest, and repeated rows are turns of their own.  Null contents count as
    empty.  ``conversations`` adds ids that may lack turns; rows with a null id take no
    part.  Without conversations there are no nodes.  One conversation's turn ids, some 20
    bytes each, must fit in a row.
    """
    none = turns.limit(0) if conversations is None else conversations
    whole = materialize(paths(turns, none, **columns), "conversation_paths")
    distinct = materialize(whole.groupBy("node").agg(F.first("path").alias("path"), F.first("sizes").alias("sizes"),
                                                     F.count(F.lit(1)).alias("count"), F.min("conv_id").alias("least")), "conversation_paths")
    parts = -(-distinct.count() // PER_TASK)
    if parts == 0:
        return distinct.sparkSession.createDataFrame([], PART).select(*NODES), whole.select("conv_id", "node")
    found = materialize(distinct.drop("node").repartitionByRange(parts, "path").mapInPandas(_rows_of_tree, PART), "conversation_nodes")
    shared = (found.where("is_open").groupBy("node", "parent", "depth", "size")
              .agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in NODES[4:]], F.lit(True).alias("is_open")))
    # At most twice a conversation's turns for each task above.
    merged = shared.select(*found.columns).coalesce(1).sortWithinPartitions(F.desc("depth")).mapInPandas(_merged, PART)
    return found.where("not is_open").union(merged).select(*NODES), whole.select("conv_id", "node")


def _rows_of_tree(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    tree, rows = RadixTree(), []
    for frame in frames:
        for path, sizes, count, least in zip(frame["path"], frame["sizes"], frame["count"], frame["least"]):
            tree.add(bytes(path), sizes, count, least)
    if tree.first is None:
        return
    for row in tree.turns():
        rows.append(row)
        if len(rows) == 10_000:
            yield _frame(rows)
            rows = []
    yield _frame(rows)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=[column.split()[0] for column in PART.split(", ")])


def _merged(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Open rows, deepest first, with what hangs below them in other open rows."""
    below = {}
    for frame in frames:
        rows = []
        for row in frame.itertuples(index=False):
            children, leaves, saved = (a + b for a, b in zip(below.pop(row.node, (0, 0, 0)), (row.n_children, row.n_leaves, row.saved_chars)))
            leaves, saved = leaves if children else 1, saved + (row.n_convs - 1) * row.size
            if row.depth:
                above = below.get(row.parent, (0, 0, 0))
                below[row.parent] = above[0] + 1, above[1] + leaves, above[2] + saved
            rows.append((*row[:5], children, leaves, saved, row.size, True))
        yield _frame(rows)
