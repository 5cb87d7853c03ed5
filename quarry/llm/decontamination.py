"""Find training documents that hold benchmark items, copied or edited.

The score of a document and an item is that of their best alignment (Smith-Waterman
over words), so it says how much of the item the document holds.  Only passages that
share too few words and word pairs with an item to reach the least score are not
aligned with it; no copy is lost by that.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable, Iterator
from itertools import islice, repeat
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import materialize, read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_WORDS = 4
MIN_SCORE = 0.5
#: Items looked up in one pass over the documents; more items take more passes.
ITEMS_PER_PASS = 20_000
MATCH, MISMATCH, GAP = 2, -1, -1
_ALIGNED_AT_ONCE = 512
_WORDS_AT_ONCE = 1 << 15
WORD = re.compile(r"\w+")


def contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_id_col: str = "item_id", item_text_col: str = "text",
                 min_words: int = MIN_WORDS, min_score: float = MIN_SCORE) -> DataFrame:
    """(``id_col``, ``item_id_col``, score, first_word, last_word) for every document
    and item whose best alignment scores ``min_score`` or more, where 1 is an exact
    copy of the whole item.  The word positions bound the passage searched.

    Case and punctuation don't count.  Null texts count as empty.  Items of fewer
    than ``min_words`` words match nothing.  Repeated items are reported each; a repeated
    document id is reported once per item, with its best score.
    """
    spark = docs.sparkSession
    texts = materialize(items.select(F.col(f"`{item_id_col}`").cast("long").alias("item"), F.col(f"`{item_text_col}`").alias("text"))
                        .where("text is not null")
                        .groupBy("text").agg(F.sort_array(F.collect_set("item")).alias("ids"), F.count_if(F.isnull("item")).alias("nameless"))
                        .withColumn("part", F.pmod(F.xxhash64("text"), F.lit(1 << 30))), "benchmark_items")
    passes = max(1, -(-texts.count() // ITEMS_PER_PASS))
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text")).where("text is not null")
    found = None
    for turn in range(passes):
        some = texts.where(F.col("part") % passes == turn).toPandas()
        part = _search(rows, Items(some["text"].tolist(), min_words, min_score), min_score)
        names = spark.createDataFrame([(i, [int(x) for x in ids] + [None] * (n > 0)) for i, (ids, n) in enumerate(zip(some["ids"], some["nameless"]))],
                                      "item int, names array<long>")
        part = part.join(names, "item").select("id", F.explode("names").alias("name"), "score", "first_word", "last_word")
        found = part if found is None else found.union(part)
    return found.select(F.col("id").alias(id_col), F.col("name").alias(item_id_col), "score", "first_word", "last_word")


class Items:
    """Benchmark items as word numbers, grouped by length.  Words outside the items
    share the number 0."""

    def __init__(self, texts: list[str], min_words: int, min_score: float):
        words = [WORD.findall(text.lower()) for text in texts]
        self.number = {word: n for n, word in enumerate(sorted(set().union(*words)), 1)} if words else {}
        self.words = [np.fromiter(map(self.number.__getitem__, x), np.int64, len(x)) for x in words]
        uses = np.bincount(np.concatenate([*map(np.unique, self.words), np.zeros(0, np.int64)]), minlength=len(self.number) + 1)
        groups = {}
        for item, x in enumerate(self.words):
            if len(x) >= max(1, min_words):
                # Each word of a passage that matches nothing costs half a match.
                span = max(1, ceil(len(x) * (MATCH + 1 - MATCH * min_score)))
                groups.setdefault((span - 1).bit_length(), []).append(item)
        self.groups = [Group(bits, np.array(members), self.words, uses, min_score) for bits, members in sorted(groups.items())]

    def passages(self, texts: Iterable[str]) -> Iterator[tuple[int, int, int, int, np.ndarray]]:
        """(text, item, first word, last word, word numbers) for each stretch of the
        texts that may hold an item.  Long texts are searched in overlapping pieces."""
        overlap = 1 << self.groups[-1].bits if self.groups else 0
        held, size = [], 0
        for at, text in enumerate(texts):
            words = WORD.findall(text.lower())
            numbers = np.fromiter(map(self.number.get, words, repeat(0)), np.int64, len(words))
            for start in range(0, max(1, len(numbers) - overlap), _WORDS_AT_ONCE):
                held.append((at, start, numbers[start:start + _WORDS_AT_ONCE + overlap]))
                size += len(held[-1][2]) + 64
                if size >= _WORDS_AT_ONCE:
                    yield from self._passages(held)
                    held, size = [], 0
        if held:
            yield from self._passages(held)

    def _passages(self, held: list[tuple[int, int, np.ndarray]]) -> Iterator[tuple[int, int, int, int, np.ndarray]]:
        for group in self.groups:
            for piece, item, first, last in group.passages([x for *_, x in held]):
                text, start, numbers = held[piece]
                yield text, item, start + first, start + last, numbers[first:last]


class Group:
    """Items whose copies span at most 2 ** ``bits`` words, so that every copy lies in
    two adjacent cells of that many words.

    A copy of m matches and e edits has at most e + 1 runs of matches, hence m - e - 1
    or more word pairs in common with the item.  As its score is 2 m - e, words and
    pairs in common add up to that score less 1.  Without a common pair, nearly all
    words are there, and so is one of the item's few rarest.
    """

    def __init__(self, bits: int, members: np.ndarray, words: list[np.ndarray], uses: np.ndarray, min_score: float):
        self.bits, self.members, self.base = bits, members, len(uses)
        own = [words[i] for i in members]
        self.sizes = np.array([len(x) for x in own])
        self.least = np.ceil(MATCH * min_score * self.sizes - 1 - 1e-9).astype(np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.width = min(8 << bits, 4096)  # equal columns only let more through
        self.columns = np.concatenate(own) % self.width
        self.copy = np.concatenate([_copies(x) for x in own])
        keys, items, places = [], [], []
        for item, x in enumerate(own):
            rarest = np.argsort(uses[x], kind="stable")[:max(0, len(x) - max(1, self.least[item]) + 1)]
            keys += [x[:-1] * self.base + x[1:], np.unique(x[rarest]) * self.base]
            items.append(np.full(len(keys[-2]) + len(keys[-1]), item))
            places += [np.arange(1, len(x)), np.zeros(len(keys[-1]), np.int64)]
        keys, items, places = map(np.concatenate, (keys, items, places))
        order = np.argsort(keys, kind="stable")
        self.keys, starts, self.copies = np.unique(keys[order], return_index=True, return_counts=True)
        self.first, self.item, self.place = starts, items[order], places[order]

    def passages(self, texts: list[np.ndarray]) -> Iterator[tuple[int, int, int, int]]:
        """(text, item, first word, last word)"""
        lengths = np.array([len(x) for x in texts])
        numbers, text = np.concatenate(texts), np.repeat(np.arange(len(texts)), lengths)
        # An empty cell after each text keeps it apart from the next.
        cells = np.maximum(1, (lengths + (1 << self.bits) - 1) >> self.bits)
        start = np.cumsum(cells + 1) - cells - 1
        cell = start[text] + ((np.arange(len(numbers)) - (np.cumsum(lengths) - lengths)[text]) >> self.bits)
        owner = np.repeat(np.arange(len(texts)), cells + 1)
        nth = np.arange(len(owner)) - start[owner]
        begins = (nth == 0) | (nth < cells[owner] - 1)

        known = np.flatnonzero(numbers)
        paired = known[:-1][(np.diff(known) == 1) & (np.diff(text[known]) == 0)]
        keys = np.concatenate([numbers[known] * self.base, numbers[paired] * self.base + numbers[paired + 1]])
        entry = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        hit = self.keys[entry] == keys
        entry, at = entry[hit], cell[np.concatenate([known, paired])[hit]]
        copies = self.copies[entry]
        posting = _ranges(self.first[entry], copies)
        at = np.repeat(at, copies)
        wide = self.sizes.max() + 1
        met = self.item[posting] * wide + self.place[posting]
        every = len(self.sizes) * wide
        met = np.unique(np.concatenate([(at * every + met)[begins[at]], ((at - 1) * every + met)[begins[at - 1]]]))
        pair, which = np.unique(met // wide, return_inverse=True)
        if not len(pair):
            return
        common = np.bincount(which, met % wide > 0).astype(np.int64)
        block, item = np.divmod(pair, len(self.sizes))

        counts = np.bincount(cell[known] * self.width + numbers[known] % self.width, minlength=len(owner) * self.width)
        sizes = self.sizes[item]
        word = _ranges(self.starts[item], sizes)
        column = np.repeat(block * self.width, sizes) + self.columns[word]
        there = counts[column] + counts[column + self.width] >= self.copy[word]
        common += np.add.reduceat(there, np.cumsum(sizes) - sizes, dtype=np.int64)
        for n in np.flatnonzero(common >= self.least[item]):
            own, first = owner[block[n]], int(nth[block[n]]) << self.bits
            yield int(own), int(self.members[item[n]]), first, min(int(lengths[own]), first + (2 << self.bits))


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, end to end."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _copies(words: np.ndarray) -> np.ndarray:
    """For each word, how many times it has occurred so far."""
    order = np.argsort(words, kind="stable")
    out = np.empty(len(words), np.int64)
    out[order] = np.arange(len(words)) - np.searchsorted(words[order], words[order]) + 1
    return out


def _search(rows: DataFrame, items: Items, min_score: float) -> DataFrame:
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passages = items.passages(text.as_py() for text in batch.column(1))
            while some := list(islice(passages, _ALIGNED_AT_ONCE)):
                some.sort(key=lambda x: len(x[4]))
                text, item, first, last, words = zip(*some)
                scores = alignment_scores([items.words[i] for i in item], words)
                good = np.flatnonzero(scores >= min_score)
                columns = batch.column(0).take(pa.array(np.array(text)[good])), np.array(item, np.int32)[good], scores[good], np.array(first)[good], np.array(last)[good]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["id", "item", "score", "first_word", "last_word"])

    aligned = rows.mapInArrow(of_batches, "id long, item int, score double, first_word long, last_word long")
    best = F.max(F.struct("score", (-F.col("first_word")).alias("first"), "last_word")).alias("best")
    return aligned.groupBy("id", "item").agg(best).select(
        "id", "item", "best.score", (-F.col("best.first")).alias("first_word"), "best.last_word")


def alignment_scores(items: list[np.ndarray], passages: list[np.ndarray]) -> np.ndarray:
    """Smith-Waterman score of each pair, over the score of an exact copy.  All
    pairs advance together, a row of the item at a time."""
    height, width, n = max(map(len, items)), max(map(len, passages)), len(items)
    rows = np.full((n, height), -1, np.int32)
    columns = np.full((n, width), -2, np.int32)
    for k, (item, passage) in enumerate(zip(items, passages)):
        rows[k, :len(item)] = item
        columns[k, :len(passage)] = passage
    slope = GAP * np.arange(width + 1, dtype=np.int32)
    above, best = np.zeros((n, width + 1), np.int32), np.zeros(n, np.int32)
    for i in range(height):
        here = np.maximum(above + GAP, 0)
        here[:, 1:] = np.maximum(here[:, 1:], above[:, :-1] + np.where(columns == rows[:, i:i + 1], MATCH, MISMATCH))
        above = np.maximum.accumulate(here - slope, axis=1) + slope  # gaps along the passage
        best = np.maximum(best, above.max(axis=1))
    return best / (MATCH * np.array([len(item) for item in items]))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items: doc_id, item_id, score and place."""
    return contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
