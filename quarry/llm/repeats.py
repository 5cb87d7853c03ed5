"""Remove long passages that occur more than once in a corpus.

Every string of ``SPAN`` bytes that starts in two places is a repeat.  Each such string
holds an anchor, the short string of least hash within it, so equal strings hold equal
anchors, at the same place.  Texts around anchors seen once drop out early.  The others
meet by anchor and are laid over each other there, and a Burrows-Wheeler order of all of
them is kept from the last column to the first: the order of suffixes at a column follows
from the order at the next by one stable deal on the column's bytes, and so do their common
prefixes.  No suffix is ever sorted as a whole.  Where neighbours share ``SPAN`` bytes or
more, the strings are repeats.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import materialize, read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPAN = 400
ANCHOR = 64
#: Anchor positions that a string of SPAN bytes has room for, less one.
REACH = SPAN - ANCHOR
#: Bits of the table of repeated anchors that every task holds.  Anchors that share a bit
#: with one of them are compared in vain, and nothing is lost.
TABLE_BITS = 1 << 27
_BLOCK = 1 << 22
_TOGETHER = 8192
_BASE, _INVERSE = 0x5851F42D4C957F2D, pow(0x5851F42D4C957F2D, -1, 1 << 64)


def anchored_runs(text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each stretch of starts whose strings share an anchor: the anchor's hash, the
    first and the last start, and the anchor's position."""
    for low in range(0, max(0, len(text) - SPAN + 1), _BLOCK):
        part = np.frombuffer(text, np.uint8, min(_BLOCK + SPAN - 1, len(text) - low), low).astype(np.uint64) + np.uint64(1)
        power, back = _powers(len(part))
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(part * power)])
        gram = (total[ANCHOR:] - total[:-ANCHOR]) * back[:len(part) - ANCHOR + 1]
        gram = (gram ^ gram >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
        gram ^= gram >> np.uint64(29)
        place = _leftmost_least(gram)
        ends = np.append(np.flatnonzero(np.diff(place)), len(place) - 1)
        starts = np.append(0, ends[:-1] + 1)
        yield gram[place[ends]], starts + low, ends + low, place[ends] + low


_POWERS: list[np.ndarray] = []


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _POWERS or len(_POWERS[0]) < n:
        size = 1 << (n - 1).bit_length()
        _POWERS[:] = [np.cumprod(np.append(np.uint64(1), np.full(size, base, np.uint64))) for base in (_BASE, _INVERSE)]
    return _POWERS[0][:n], _POWERS[1][:n]


def _leftmost_least(gram: np.ndarray) -> np.ndarray:
    """Position of the least hash among each REACH + 1 in a row."""
    width, n = REACH + 1, len(gram)
    low = np.uint64((1 << 23) - 1)
    keys = np.full(-(-n // width) * width, 0xFFFFFFFFFFFFFFFF, np.uint64)
    keys[:n] = gram & ~low | np.arange(n, dtype=np.uint64)
    keys = keys.reshape(-1, width)
    before = np.minimum.accumulate(keys, axis=1).ravel()
    after = np.minimum.accumulate(keys[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(after[:n - REACH], before[REACH:n]) & low).astype(np.int64)


def repeated_starts(texts: list[bytes], at: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Which strings of SPAN bytes in the texts occur in another text of the same group.

    ``at`` is the anchor's place in each text, and equal groups are adjacent.  Column k of
    the result stands for the start REACH - k bytes before the anchor."""
    n, width = len(texts), REACH + SPAN
    columns = np.zeros((n, width), np.uint16)
    for row, (text, place) in enumerate(zip(texts, at)):
        columns[row, REACH - place:REACH - place + len(text)] = np.frombuffer(text, np.uint8)
        columns[row, REACH - place:REACH - place + len(text)] += 1
    columns = np.ascontiguousarray(columns.T)
    found = np.zeros((REACH + 1, n), bool)
    order, common, own = np.arange(n), np.zeros(n + 1, np.int64), group.astype(np.int64) * 257
    for column in range(width - 1, -1, -1):
        letters = columns[column][order]
        keys = own[order] + letters
        if (keys[1:] < keys[:-1]).any():
            deal = np.argsort(keys, kind="stable")
            order, keys, letters = order[deal], keys[deal], letters[deal]
            between = np.minimum.reduceat(common, np.column_stack([deal[:-1] + 1, deal[1:] + 1]).ravel())[::2]
        else:
            between = common[1:n]
        common = np.zeros(n + 1, np.int64)
        common[1:n] = np.where((keys[1:] == keys[:-1]) & (letters[1:] > 0), between + 1, 0)
        if column <= REACH:
            found[column, order] = (common[:-1] >= SPAN) | (common[1:] >= SPAN)
    return found.T


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, n_bytes, n_removed, n_spans, kept) for every row: ``kept`` is the UTF-8
    text without the bytes that any repeated string of SPAN bytes covers, and n_spans counts
    the removed stretches.

    Repeats count within a document too, never across documents, and are judged on the input.
    Null and empty texts have nothing to remove; repeated rows repeat each other.  ``kept`` is
    binary, as a cut may fall inside a character.
    """
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).cast("binary")
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), text.alias("text"), F.xxhash64(text).alias("k1"), F.xxhash64(text, F.lit("second")).alias("k2"))
    long = rows.where(F.octet_length("text") >= SPAN)
    table = docs.sparkSession.sparkContext.broadcast(_repeated_anchors(long.select("text")))

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k1, k2, value in zip(*(batch.column(i) for i in range(3))):
                body = value.as_py()
                for anchor, first, last, place in anchored_runs(body):
                    slot = (anchor & np.uint64(TABLE_BITS - 1)).astype(np.int64)
                    use = np.flatnonzero(table.value[slot >> 3] >> (slot & 7).astype(np.uint8) & 1)
                    if len(use):
                        anchor, first, last, place = anchor[use].view(np.int64), first[use], last[use], place[use]
                        texts = [body[a:b + SPAN] for a, b in zip(first.tolist(), last.tolist())]
                        yield pa.RecordBatch.from_arrays([pa.array([k1.as_py()] * len(use)), pa.array([k2.as_py()] * len(use)), *map(pa.array, (anchor, first, place - first)),
                                                          pa.array(texts, pa.binary())], names=["k1", "k2", "anchor", "first", "at", "part"])

    parts = long.select("k1", "k2", "text").mapInArrow(around, "k1 long, k2 long, anchor long, first long, at long, part binary")
    parts = materialize(parts.withColumn("p1", F.xxhash64("part")).withColumn("p2", F.xxhash64("part", F.lit("second"))), "repeats")
    once = parts.groupBy("anchor", "at", "p1", "p2").agg(F.count(F.lit(1)).alias("copies"), F.first("part").alias("part"))
    marks = once.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(_marked, "p1 long, p2 long, marks binary")
    where = parts.select("k1", "k2", "first", "at", "p1", "p2").distinct().join(marks, ["p1", "p2"])
    found = where.groupBy("k1", "k2").agg(F.collect_list(F.struct((F.col("first") + F.col("at") - REACH).alias("start"), "marks")).alias("found"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [_without(text.as_py(), marks.as_py() or []) for text, marks in zip(batch.column(1), batch.column(2))]
            columns = [pa.array(x, kind) for x, kind in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))] if out else []
            if out:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = rows.join(found, ["k1", "k2"], "left").select("id", "text", "found")
    return joined.mapInArrow(cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id_col)


def _repeated_anchors(texts: DataFrame) -> np.ndarray:
    """A table of bits, as bytes, with those of all anchors that occur twice or more."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [run[0] for text in batch.column(0) for run in anchored_runs(text.as_py())]
            if found:
                anchor, count = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), pa.array(count)], names=["anchor", "n"])

    counts = texts.mapInArrow(anchors, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1")
    slots = counts.select((F.col("anchor").bitwiseAND(F.lit(TABLE_BITS - 1).cast("long")) + 1).alias("slot"))
    bitmaps = slots.groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    table = np.zeros(TABLE_BITS // 8, np.uint8)
    for row in bitmaps.toLocalIterator():
        part = np.frombuffer(row["bits"], np.uint8)
        table[(row["bucket"] - 1) * 4096:][:len(part)] = part
    return table


def _marked(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The repeated starts of each distinct text around an anchor, as bits.  Rows come
    sorted by anchor; the last anchor of a frame may go on in the next."""
    rest = None
    for frame in frames:
        frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        anchor = frame["anchor"].to_numpy()
        whole = int(np.searchsorted(anchor, anchor[-1]))
        rest = frame.iloc[whole:]
        yield from _marks(frame.iloc[:whole])
    if rest is not None:
        yield from _marks(rest)


def _marks(frame: pd.DataFrame) -> Iterator[pd.DataFrame]:
    group = np.unique(frame["anchor"].to_numpy(), return_inverse=True)[1]
    ends = np.append(np.flatnonzero(np.diff(group)) + 1, len(group)) if len(group) else []
    low = 0
    for end, after in zip(ends, [*ends[1:], None]):
        if after is None or after - low > _TOGETHER:
            some = frame.iloc[low:end]
            found = repeated_starts(some["part"].tolist(), some["at"].to_numpy(), group[low:end])
            for row in np.flatnonzero(some["copies"].to_numpy() > 1):
                at = REACH - int(some["at"].iloc[row])
                found[row, at:at + len(some["part"].iloc[row]) - SPAN + 1] = True
            keep = found.any(axis=1)
            yield pd.DataFrame({"p1": some["p1"][keep], "p2": some["p2"][keep], "marks": [x.tobytes() for x in np.packbits(found[keep], axis=1)]})
            low = end


def _without(text: bytes, found: list[dict]) -> tuple[int, int, int, bytes]:
    if not found:
        return len(text), 0, 0, text
    starts = np.zeros(REACH + len(text) + 8 * SPAN, bool)
    for x in found:
        marks = np.unpackbits(np.frombuffer(x["marks"], np.uint8))
        starts[REACH + x["start"]:][:len(marks)] |= marks.astype(bool)
    total = np.concatenate([np.zeros(SPAN, np.int64), np.cumsum(starts[REACH:REACH + len(text)])])
    removed = total[SPAN:] > total[:-SPAN]
    spans = int(removed[0]) + int((removed[1:] & ~removed[:-1]).sum())
    return len(text), int(removed.sum()), spans, np.frombuffer(text, np.uint8)[~removed].tobytes()


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is repeated, with a digest of what is left."""
    found = remove_repeats(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
