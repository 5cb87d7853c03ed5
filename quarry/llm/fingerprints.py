"""Fingerprints by which documents can be told to share text.

Text is cut where a rolling gear hash of the last bytes has a certain form, so an edit
moves only the cuts beside it.  Cutting is normalised: short of the usual size the form is
rarer, beyond it more common, which keeps pieces near that size.  The fingerprint is the
set of the pieces' digests and sizes, and containment is the share of one document's
pieces, weighted by size, that another one has.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from hashlib import md5
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Bytes of the shortest, the usual and the longest piece.
LEAST, USUAL, MOST = 8, 32, 128
#: Leading zero bits of the hash that allow a cut before and after the usual size.
RARE, COMMON = 7, 3
#: Bytes of text hashed at once, unless one text is longer.
AT_ONCE = 1 << 19
#: Hexadecimal digits of a piece in a fingerprint: its digest, then its size.
DIGITS = 10

GEAR = np.array([int.from_bytes(md5(bytes([byte])).digest()[:4]) for byte in range(256)], np.uint32)
#: The golden ratio's fraction, an odd number: a piece's digest weighs its bytes by its powers.
GOLDEN = 0x9E3779B97F4A7C15
#: Its inverse in 64 bits, which turns a power into the one before.
INVERSE = np.uint64(pow(GOLDEN, -1, 1 << 64))


def gear_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of the last 32 bytes at each byte, none from before its text's start.
    ``starts`` and ``ends`` are those of the texts, none of them empty."""
    hashes = GEAR[data]
    for step in (1, 2, 4, 8, 16):
        hashes[step:] += hashes[:-step] << np.uint32(step)
    # Take back what the first bytes of a text got from the text before.
    starts, ends = starts[1:], ends[1:]
    before = hashes[starts - 1]
    for place in range(31):
        inside = starts + place < ends
        hashes[starts[inside] + place] -= before[inside] << np.uint32(place + 1)
    return hashes


def _next(hits: np.ndarray, far: int) -> np.ndarray:
    """For each byte, the first cut that is not before it: behind a hit or ``far`` away."""
    places = np.append(hits + 1, far).astype(np.int32)
    return np.repeat(places, np.diff(places, prepend=np.int32(-1)))


def cuts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where pieces begin, in order; ``starts`` and ``ends`` are those of the texts."""
    starts, ends = starts[ends > starts], ends[ends > starts]
    hashes = gear_hashes(data, starts, ends)
    common = np.flatnonzero(hashes < 1 << 32 - COMMON)
    rare = common[hashes[common] < 1 << 32 - RARE]
    del hashes
    # The end of a piece depends on its beginning only, so it is found for all bytes at once.
    size, far = len(data), len(data) + MOST
    upto = np.minimum(_next(common, far)[USUAL:size + USUAL], np.arange(MOST, far, dtype=np.int32))
    early = _next(rare, far)[LEAST:size + LEAST]
    np.copyto(upto, early, where=early < np.arange(USUAL, size + USUAL, dtype=np.int32))
    upto, found = memoryview(upto), []
    for at, end in zip(starts.tolist(), ends.tolist()):
        while at < end:
            found.append(at)
            at = upto[at]
    return np.array(found, np.int64)


def pieces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, piece) for each distinct piece of each text, in order: its digest and size."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if offsets[0] == offsets[-1]:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    starts, ends = offsets[:-1] - offsets[0], offsets[1:] - offsets[0]
    begins = cuts(data, starts, ends)
    sizes = np.diff(begins, append=len(data)).astype(np.uint64)
    # Each byte is weighed by its place in ``data``; a piece's sum is then brought back to its own places.
    weighed = np.cumprod(np.full(len(data), GOLDEN, np.uint64))
    weighed *= GEAR[data] + np.uint64(1)
    digests = np.add.reduceat(weighed, begins) * INVERSE ** begins.astype(np.uint64)
    digests = (digests ^ digests >> np.uint64(29)) * np.uint64(GOLDEN) >> np.uint64(32)
    owners = np.searchsorted(ends, begins, "right")
    return _distinct(owners, digests << np.uint64(8) | sizes)


def _distinct(owners: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((values, owners))
    owners, values = owners[order], values[order]
    new = np.append(True, (owners[1:] != owners[:-1]) | (values[1:] != values[:-1]))[:len(owners)]
    return owners[new], values[new]


def _parts(*columns: pa.Array) -> Iterator[list[pa.Array]]:
    """The columns' rows in parts of ``AT_ONCE`` bytes, unless one row is longer."""
    sizes = sum(pc.fill_null(pc.binary_length(c), 0).to_numpy(zero_copy_only=False).astype(np.int64) for c in columns)
    firsts = np.flatnonzero(np.diff(np.cumsum(sizes + 1) // AT_ONCE)) + 1
    for first, last in pairwise([0, *firsts.tolist(), len(sizes)]):
        yield [c.slice(first, last - first) for c in columns]


def _fingerprints(texts: pa.Array) -> pa.Array:
    found = []
    for part, in _parts(texts):
        owners, values = pieces(part)
        digits = values.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 3:].tobytes().hex()
        at = DIGITS * np.searchsorted(owners, np.arange(len(part) + 1))
        found += [digits[a:b] for a, b in pairwise(at.tolist())]
    return pa.array(found, pa.string())


def _parsed(prints: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = [x or "" for x in prints.to_pylist()]
    owners = np.repeat(np.arange(len(texts)), [len(x) // DIGITS for x in texts])
    padded = np.zeros((len(owners), 8), np.uint8)
    padded[:, 3:] = np.frombuffer(bytes.fromhex("".join(texts)), np.uint8).reshape(-1, DIGITS // 2)
    return owners, padded.view(">u8").ravel().astype(np.uint64)


def _shares(prints: pa.Array, others: pa.Array) -> np.ndarray:
    (own, mine), (other, theirs) = _parsed(prints), _parsed(others)
    owners, values = np.append(own, other), np.append(mine, theirs)
    order = np.lexsort((values, owners))
    owners, values = owners[order], values[order]
    both = np.flatnonzero((owners[1:] == owners[:-1]) & (values[1:] == values[:-1]))
    shared, total = (np.bincount(o, (v & np.uint64(255)).astype(float), len(prints)) for o, v in ((owners[both], values[both]), (own, mine)))
    neither = (total == 0) & (np.bincount(other, minlength=len(prints)) == 0)
    return np.where(neither, 1.0, shared / np.maximum(total, 1))


def _containment(prints: pa.Array, others: pa.Array) -> pa.Array:
    return pa.array(np.concatenate([_shares(*part) for part in _parts(prints, others)]))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text: for each distinct piece 8 hexadecimal digits of its
    digest and 2 of its size in bytes, in order.

    Equal texts have equal fingerprints, and null or empty ones the empty one.  It is
    about a quarter as long as the text.
    """
    return F.arrow_udf(_fingerprints, "string")(text)


def containment(fingerprint: Column, other: Column) -> Column:
    """The share, from 0 to 1, of a document that another one holds too, by their
    fingerprints.  A text without pieces is held by another such text only."""
    return F.arrow_udf(_containment, "double")(fingerprint, other)
