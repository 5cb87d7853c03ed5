"""Pack documents into training sequences of a fixed number of tokens.

Documents become pieces of at most ``capacity`` tokens.  Which lengths share a
sequence is decided on the histogram of piece lengths alone, which has at most
``capacity`` rows whatever the corpus: a linear program over configurations
(multisets of lengths that fit one sequence) is solved by multiplicative
weights, where a knapsack program prices the configurations, and its solution is
rounded to whole sequences.  What rounding leaves over is packed largest first.
The plan then says for the k-th piece of each length where it goes.
"""

from __future__ import annotations

import os
import re
import struct
import sys
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from string import punctuation
from threading import Timer
from types import ModuleType
from typing import TYPE_CHECKING

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.batches import give_back_memory, slices
from quarry.session import materialize, read_table

if TYPE_CHECKING:
    from tokenizers import Tokenizer

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CAPACITY = 4096
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
#: New words after which a Python worker forgets those it has not met since the last time.
REMEMBERED_WORDS = 1 << 18
#: How long a Python worker without such tasks keeps its words.
KEPT_SECONDS = 5
#: Pieces of one length that are numbered in one place.
NUMBERED_TOGETHER = 1_000_000
PRICING_ROUNDS = 24
#: New words whose encodings, which take far more room than their ids, are held at once.
_WORDS_AT_ONCE = 1_000
#: Latin letters but for the dotted capital I, which becomes two characters in lower case.
_LETTERS = "".join(x for x in map(chr, range(0x250)) if x.isalpha() and x not in "ªºİ")
_ONLY_LETTERS = re.compile(f"[{_LETTERS}]+")


def token_pieces(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Tokenize every text, add ``end_id`` and cut it every ``capacity`` tokens.

    Returns ``id_col``, piece (from 0), start (tokens before it), length and
    ids_crc32 (of the ids as little-endian 32-bit numbers).  A null text counts as
    empty and gives one piece that holds the end token only.

    The tokenizer must drop white space and never join tokens over it, as
    word-level tokenizers do: each distinct word is then encoded once per Python worker.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with encoder_of_worker(definition) as encode:
            for some in slices(batches, 1):
                yield _pieces(some.column(0), encode(some.column(1).to_pylist()), id_col, capacity, end_id)

    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias(id_col), F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"))
    return rows.mapInArrow(of_batches, f"`{id_col}` long, piece int, start long, length long, ids_crc32 long")


@contextmanager
def encoder_of_worker(definition: str) -> Iterator[WordEncoder]:
    """The encoder that this Python worker keeps from task to task, with the words it knows.
    Once no task has used it for a while, it makes room for the worker's other work.

    Tasks bring this module along, so its own variables don't outlive them; a module that
    the worker has registered does.
    """
    kept = vars(sys.modules.setdefault("quarry_worker_state", ModuleType("quarry_worker_state")))
    if "timer" in kept:
        kept.pop("timer").cancel()
    known, encoder = kept.pop("encoder", (None, None))
    if known != definition:
        encoder = WordEncoder(definition)
    try:
        yield encoder
    finally:
        kept["encoder"] = definition, encoder
        kept["timer"] = timer = Timer(KEPT_SECONDS, _forget, (kept,))
        timer.daemon = True
        timer.start()


def _forget(kept: dict) -> None:
    kept.pop("encoder", None)
    give_back_memory()


class WordEncoder:
    """Token ids of texts, as bytes of little-endian 32-bit numbers.

    Arrow splits the texts, finds their distinct words and puts the words' ids together.
    Most words are Latin letters with marks such as commas after them, and most new ones
    differ from a known word in capitals or marks only.  Where the tokenizer lower-cases the
    letters and cuts the marks off, letters and marks are encoded once each, and many
    letters in one text, which takes a fraction of the time of an encoding for each word.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(definition)
        #: The same model for letters in lower case, which need no other preparation.
        self.of_letters = Tokenizer(self.tokenizer.model)
        self.of_letters.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.cuts_plainly = cuts_plainly(self.tokenizer, self.of_letters)
        self.ends_word = _ends_word(self.tokenizer) if self.cuts_plainly else None
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def __call__(self, texts: list[str]) -> Iterator[bytes]:
        spaced = [text.replace("\n", " ").replace("\t", " ").replace("\r", " ") for text in texts]
        words = pc.split_pattern(pa.array(spaced, pa.large_string()), " ")
        numbered = words.values.dictionary_encode()
        distinct = numbered.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > REMEMBERED_WORDS:
            self.older, self.known = self.known, {}
        new = self.unknown(distinct)
        if self.cuts_plainly:
            new = self.learn_plain(new)
        for at in range(0, len(new), _WORDS_AT_ONCE):
            self.learn(new[at:at + _WORDS_AT_ONCE])
        ids = pa.array([self.known[word] for word in distinct], pa.large_binary()).take(numbered.indices)
        return iter(pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), pa.scalar(b"", ids.type)).to_pylist())

    def unknown(self, words: Iterable[str]) -> list[str]:
        known, older, new = self.known, self.older, []
        for word in words:
            if word not in known:
                if word in older:
                    known[word] = older[word]
                else:
                    new.append(word)
        return new

    def learn(self, words: list[str]) -> None:
        for word, found in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False)):
            self.known[word] = _as_bytes(found.ids)

    def learn_plain(self, words: list[str]) -> list[str]:
        """Learn the words that are letters with or without marks after them; return the others."""
        plain = {word: letters.lower() for word in words if _ONLY_LETTERS.fullmatch(letters := word.rstrip(punctuation))}
        new = self.unknown(set(plain.values()))
        for at in range(0, len(new), _WORDS_AT_ONCE):
            self.learn_letters(new[at:at + _WORDS_AT_ONCE])
        self.learn(self.unknown({word[len(letters):] for word, letters in plain.items()}))
        known = self.known
        for word, letters in plain.items():
            if word != letters:
                known[word] = known[letters] + known[word[len(letters):]]
        return [word for word in words if word not in plain]

    def learn_letters(self, words: list[str]) -> None:
        """Encode all words as one text, or each alone if the tokens don't show where each ends."""
        found = np.array(self.of_letters.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, "<u4")
        ends = np.flatnonzero(self.ends_word[found]) + 1
        if len(ends) != len(words):
            return self.learn(words)
        ids, start = found.tobytes(), 0
        for word, end in zip(words, (4 * ends).tolist()):
            self.known[word] = ids[start:end]
            start = end


def cuts_plainly(tokenizer: Tokenizer, of_letters: Tokenizer) -> bool:
    """Whether the tokenizer lower-cases Latin letters, keeps them together as ``of_letters``
    does, cuts marks after them off, and has no added token that could be part of such words."""
    normalizer, cutter = tokenizer.normalizer, tokenizer.pre_tokenizer
    if normalizer is None or cutter is None:
        return False

    def pieces(text: str) -> list[str]:
        return [piece for piece, _ in cutter.pre_tokenize_str(normalizer.normalize_str(text))]

    whole = [piece for piece, _ in of_letters.pre_tokenizer.pre_tokenize_str(_LETTERS.lower())]
    return (all(pieces(_LETTERS + marks) == [*whole, *pieces(marks)] for marks in ["", *punctuation, punctuation])
            and all(re.search(f"[^{_LETTERS}][{_LETTERS}]", token.content) for token in tokenizer.get_added_tokens_decoder().values()))


def _ends_word(tokenizer: Tokenizer) -> np.ndarray:
    """For every token id, whether the model uses it at the end of words only."""
    suffix, vocabulary = getattr(tokenizer.model, "end_of_word_suffix", None), tokenizer.get_vocab()
    ends = np.zeros(1 + max(vocabulary.values()), bool)
    if suffix:
        ends[[number for token, number in vocabulary.items() if token.endswith(suffix)]] = True
    return ends


def _as_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _pieces(keys: pa.Array, texts: Iterator[bytes], id_col: str, capacity: int, end_id: int) -> pa.RecordBatch:
    from zlib import crc32

    end, step, rows = np.array([end_id], "<u4").tobytes(), 4 * capacity, []
    for row, ids in enumerate(texts):
        ids += end
        rows += [(row, at // step, at // 4, len(part := ids[at:at + step]) // 4, crc32(part)) for at in range(0, len(ids), step)]
    row, piece, start, length, crc = np.array(rows, np.int64).reshape(-1, 5).T
    return pa.RecordBatch.from_arrays([keys.take(pa.array(row)), pa.array(piece.astype(np.int32)), *map(pa.array, (start, length, crc))],
                                      names=[id_col, "piece", "start", "length", "ids_crc32"])


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to rows with a ``length`` between 1 and
    ``capacity``: sequences hold at most ``capacity`` tokens and have no gaps.

    Pieces of one length are interchangeable, so each gets a number among them
    and takes that place in the plan.  Numbering is spread over as many groups as
    the fullest length needs.
    """
    pieces = materialize(pieces, "packing")
    histogram = pieces.groupBy("length").count().toPandas()
    places = Places(plan_sequences(dict(zip(histogram["length"], histogram["count"])), capacity))
    groups = 1 + int(histogram["count"].max() if len(histogram) else 0) // NUMBERED_TOGETHER
    keys = [F.col(f"`{c}`") for c in pieces.columns]
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*keys), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    first = (dealt.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("_n"))
             .select("length", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first")))
    own = F.row_number().over(Window.partitionBy("length", "_group").orderBy(*keys)) - 1
    numbered = dealt.withColumn("_own", own).join(first, ["length", "_group"])

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            number = frame.pop("_number").to_numpy()
            frame["sequence_id"], frame["offset"] = places.of(frame["length"].to_numpy(), number)
            yield frame

    rows = numbered.select(*keys, (F.col("_first") + F.col("_own")).alias("_number"))
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    return rows.mapInPandas(place, schema)


class Places:
    """Where the k-th piece of a length goes.  Each run of pieces fills the same
    place of consecutive sequences."""

    def __init__(self, plan: list[tuple[list[int], int]]):
        runs, used, sequence = [], {}, 0
        for members, times in plan:
            offset = 0
            for length in members:
                number = used.get(length, 0)
                runs.append((length, number, sequence, offset))
                used[length] = number + times
                offset += length
            sequence += times
        runs = np.array(sorted(runs), np.int64).reshape(-1, 4)
        self.length, self.number, self.sequence, self.offset = (np.ascontiguousarray(x) for x in runs.T)
        self.bounds = np.searchsorted(self.length, np.arange(self.length[-1] + 2 if len(runs) else 1))

    def of(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        run = np.empty(len(length), np.int64)
        order = np.argsort(length, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(length[order])) + 1) if len(order) else []:
            low, high = self.bounds[length[rows[0]]:length[rows[0]] + 2]
            run[rows] = low - 1 + np.searchsorted(self.number[low:high], number[rows], side="right")
        return self.sequence[run] + number - self.number[run], self.offset[run]


def plan_sequences(histogram: dict[int, int], capacity: int, rounds: int = PRICING_ROUNDS) -> list[tuple[list[int], int]]:
    """(lengths in one sequence, number of such sequences), using up the histogram."""
    lengths = np.array(sorted(histogram), np.int64)
    left = np.array([histogram[x] for x in lengths.tolist()], np.int64)
    if len(lengths) and not 1 <= lengths[0] <= lengths[-1] <= capacity:
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    plan = []
    solution = fractional_plan(lengths, left, capacity, rounds) if len(lengths) else {}
    for members, share in sorted(solution.items(), key=lambda x: (-x[1], x[0])):
        kind, copies = np.unique(members, return_counts=True)
        times = min(int(share), int((left[kind] // copies).min()))
        if times:
            left[kind] -= times * copies
            plan.append((lengths[list(members)].tolist(), times))
    return plan + _largest_first(lengths, left, capacity)


def fractional_plan(lengths: np.ndarray, counts: np.ndarray, capacity: int, rounds: int) -> dict[tuple[int, ...], float]:
    """How often to use each configuration (indexes of lengths), in fractions.

    Every round prices the lengths, and one knapsack table gives for each length
    the most valuable configuration that holds it.  Lengths used more often than
    they occur get cheaper by a factor, the others dearer.  The mean over the
    rounds is the solution.
    """
    weight = (lengths / capacity) ** 0.05
    total: dict[tuple[int, ...], float] = {}
    for turn in range(rounds):
        best = _fill(lengths, lengths * weight, capacity)
        used, found = np.zeros(len(lengths)), []
        for own in range(len(lengths)):
            members, room = [own], capacity - int(lengths[own])
            while (more := best[room]) >= 0:
                members.append(int(more))
                room -= int(lengths[more])
            kind, copies = np.unique(members, return_counts=True)
            found.append((tuple(sorted(members, reverse=True)), kind, copies))
            used[kind] += counts[own] * copies
        for own, (members, kind, copies) in enumerate(found):
            share = counts[own] * (counts[kind] / used[kind]).min()
            total[members] = total.get(members, 0) + share / rounds
        weight *= np.exp(-np.clip(np.log(used / counts), -1, 1) / (4 + turn))
    return total


def _fill(lengths: np.ndarray, values: np.ndarray, capacity: int) -> np.ndarray:
    """For each room, the length to put in first for the greatest value, or -1."""
    best, first = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(int(lengths[0]), capacity + 1):
        n = fitting[room]
        value = best[room - lengths[:n]] + values[:n]
        first[room] = value.argmax()
        best[room] = value[first[room]]
    return first


def _largest_first(lengths: np.ndarray, left: np.ndarray, capacity: int) -> list[tuple[list[int], int]]:
    """Fill sequences with the largest pieces that still fit, many alike at once."""
    plan, lengths, left = [], lengths.tolist(), left.tolist()
    rest = [i for i in range(len(lengths)) if left[i]]
    while rest:
        members, room, at, times = [], capacity, len(rest) - 1, None
        while at >= 0 and room >= lengths[rest[0]]:
            i = rest[at]
            if copies := min(room // lengths[i], left[i]):
                members.append((i, copies))
                room -= copies * lengths[i]
            at -= 1
        times = min(left[i] // copies for i, copies in members)
        for i, copies in members:
            left[i] -= times * copies
        plan.append(([lengths[i] for i, copies in members for _ in range(copies)], times))
        rest = [i for i in rest if left[i]]
    return plan


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of all documents with their place: doc_id, piece, start, length,
    ids_crc32, sequence_id, offset."""
    return pack(token_pieces(docs, tokenizer_path, capacity=capacity), capacity)


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens.  The tokenizer file
    defaults to the 49k word vocabulary in the folder ``TOKENIZER_DIR`` names."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(read_table(spark, data_dir, "documents"), path)
