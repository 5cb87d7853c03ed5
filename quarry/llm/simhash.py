"""Near-duplicate documents by SimHash fingerprints and bit-sliced comparison.

A document's fingerprint has a bit set where over half of its word shingles'
64-bit hashes have it set.  Documents are linked when their fingerprints differ
in at most ``max_bits`` bits, and linked documents form components.

Fingerprints within that distance agree on at least two of ``max_bits + 2``
blocks of their bits, so only fingerprints that share two blocks are compared.
Comparison is bit-sliced: bit planes are stored vertically, 64 fingerprints to a
machine word, distances of 64 pairs grow at once in carry-save counters, and a
word is abandoned as soon as all its pairs exceed the radius.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.session import materialize, read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 3
#: Fingerprints compared in one place; fuller buckets are cut into pairs of parts.
CELL = 4096
_HASHES_AT_ONCE = 1 << 15
_WORDS_AT_ONCE = 1 << 15


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit fingerprint of a UTF-8 text.  Letters A-Z count as
    a-z and words end at ASCII white space.  A text of fewer words than a shingle
    is one shingle; a text without words (or null) has fingerprint zero."""
    from xxhash import xxh64_intdigest

    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths).tolist()
    ends = ends[min(shingle_words, len(words)) - 1:].tolist()
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(ends), _HASHES_AT_ONCE):
        part = ends[at:at + _HASHES_AT_ONCE]
        shingles = map(joined.__getitem__, map(slice, starts[at:at + len(part)], part))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(part))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(ends), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, fp) for every row, fp being the fingerprint's bits as a signed long."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (fingerprint(text.as_py(), shingle_words) for text in batch.column(1))
            fp = np.fromiter(found, np.uint64, batch.num_rows).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fp)], names=["id", "fp"])

    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").cast("binary").alias("text"))
    return rows.mapInArrow(of_batches, "id long, fp long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: ``id_col``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id reachable over links.

    A null text counts as empty, and documents without words are linked to each
    other like any others.  Repeated rows give repeated result rows.  A row
    without an id takes part in linking but never names a component; a component
    without any id has a null component_id.
    """
    prints = materialize(fingerprints(docs, id_col, text_col, shingle_words), "simhash")
    nodes = prints.groupBy("fp").agg(F.min("id").alias("first_id"))
    member = connected_components(linked_fingerprints(nodes.select("fp"), max_bits))
    named = (nodes.join(member, nodes["fp"] == member["node"], "left")
             .select("fp", "first_id", F.coalesce("component", "fp").alias("component")))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = named.join(smallest, "component").select("fp", "component_id")
    return prints.join(found, "fp").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def linked_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect exactly those of the distinct fingerprints
    ``fp`` that lie within ``max_bits`` bits of each other, directly or in steps.
    A bucket's links are reduced to a spanning forest where they are found."""
    if not 0 <= max_bits <= 16:
        raise ValueError("max_bits must lie between 0 and 16")
    edges = np.linspace(0, 64, max_bits + 3).astype(int).tolist()
    blocks = [(low, high - low) for low, high in zip(edges, edges[1:])]

    def bits(block: tuple[int, int]) -> F.Column:
        return F.shiftrightunsigned("fp", block[0]).bitwiseAND(F.lit((1 << block[1]) - 1).cast("long"))

    keys = F.array(*[F.xxhash64(F.lit(n), bits(x), bits(y)) for n, (x, y) in enumerate(combinations(blocks, 2))])
    rows = prints.select("fp", F.explode(keys).alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / CELL).cast("int")
    own = F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")
    cells = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                        lambda other: F.least("own", other) * F.col("parts") + F.greatest("own", other))
    dealt = (rows.join(shared, "bucket").withColumn("parts", parts).withColumn("own", own)
             .select("bucket", F.explode(cells).alias("cell"), "fp"))
    return (dealt.repartition("bucket", "cell").sortWithinPartitions("bucket", "cell")
            .mapInPandas(lambda frames: _forests(frames, max_bits), "a long, b long"))


def _forests(frames: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    """Links of each cell.  Rows come sorted by cell; the last cell of a frame
    waits for the next frame, which may continue it."""
    rest = None
    for frame in frames:
        frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        cell = (frame["bucket"].to_numpy(), frame["cell"].to_numpy())
        new = np.flatnonzero((cell[0][1:] != cell[0][:-1]) | (cell[1][1:] != cell[1][:-1])) + 1
        whole = int(new[-1]) if len(new) else 0
        rest = frame.iloc[whole:]
        if whole:
            yield _forest(frame["fp"].to_numpy()[:whole], np.concatenate([[0], new]), max_bits)
    if rest is not None and len(rest):
        yield _forest(rest["fp"].to_numpy(), np.array([0, len(rest)]), max_bits)


def _forest(fp: np.ndarray, bounds: np.ndarray, max_bits: int) -> pd.DataFrame:
    label = np.arange(len(fp))
    for a, b in close_pairs(fp.view(np.uint64), bounds, max_bits):
        _unite(label, a, b)
    child = np.flatnonzero(label != np.arange(len(fp)))
    return pd.DataFrame({"a": fp[child], "b": fp[label[child]]})


def _unite(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of a[i] and b[i]; label points to each set's smallest index."""
    while len(a):
        x, y = label[a], label[b]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(label, up := label[label]):
            label[:] = up
        apart = label[a] != label[b]
        a, b = a[apart], b[apart]


def close_pairs(fp: np.ndarray, bounds: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (i, j), i < j, of fingerprints in the same group that differ in
    at most ``max_bits`` bits.  ``bounds`` holds the groups' ends, 0 first."""
    n = len(fp)
    words = -(-n // 64)
    planes = np.zeros((64, 8 * (2 * words + 2)), np.uint8)
    planes[:, :-(-n // 8)] = np.packbits(np.unpackbits(fp.view(np.uint8).reshape(n, 8), axis=1, bitorder="little").T,
                                         axis=1, bitorder="little")
    planes = planes.view(np.uint64)
    left = np.zeros(64 * words, np.int64)  # members of its group after each position
    left[:n] = np.repeat(bounds[1:], np.diff(bounds)) - 1 - np.arange(n)
    left = left.reshape(words, 64)
    shifts = left.max(axis=1)
    ends = np.cumsum(shifts)
    for start in range(0, int(ends[-1]) if words else 0, _WORDS_AT_ONCE):
        at = np.arange(start, min(start + _WORDS_AT_ONCE, int(ends[-1])))
        word = np.searchsorted(ends, at, side="right")
        shift = at - (ends[word] - shifts[word]) + 1
        alive = np.packbits(left[word] >= shift[:, None], axis=1, bitorder="little").view(np.uint64)[:, 0]
        word, shift, alive = _within(planes, word, shift, alive, max_bits)
        row, bit = np.nonzero(np.unpackbits(alive.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        first = word[row] * 64 + bit
        yield first, first + shift[row]


def _within(planes: np.ndarray, word: np.ndarray, shift: np.ndarray, alive: np.ndarray,
            max_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compare each word of 64 fingerprints with those ``shift`` places on, and
    keep the bits of ``alive`` whose pairs are within the radius.

    The counters start so that a carry out of the last one means a distance over
    the radius; two planes enter at a time through a full adder."""
    levels = max(1, max_bits.bit_length())
    start = (1 << levels) - 1 - max_bits
    ones = np.uint64(0xFFFFFFFFFFFFFFFF)
    count = [np.full(len(word), ones if start >> k & 1 else 0, np.uint64) for k in range(levels)]
    skip, right = np.divmod(shift, 64)
    right = right.astype(np.uint64)
    for plane in range(0, 64, 2):
        x, y = (p[word] ^ (p[word + skip] >> right | p[word + skip + 1] << np.uint64(1) << np.uint64(63) - right)
                for p in planes[plane:plane + 2])
        half = x ^ y
        carry = x & y | half & count[0]
        count[0] ^= half
        for level in count[1:]:
            level_carry = level & carry
            level ^= carry
            carry = level_carry
        alive = alive & ~carry
        if plane % 8 == 6:
            keep = np.flatnonzero(alive)
            if 2 * len(keep) < len(alive) or plane == 62:
                word, shift, alive, skip, right = word[keep], shift[keep], alive[keep], skip[keep], right[keep]
                count = [level[keep] for level in count]
    return word, shift, alive


def document_fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: doc_id, fingerprint, component_id."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
