"""Content-defined pieces against a byte-by-byte version, and what edits do to them."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from quarry.llm import fingerprints as prints

RNG = random.Random(6)
WORDS = ["".join(RNG.choices("abcdefghijé ", k=RNG.randrange(2, 9))) for _ in range(500)]


def prose(words):
    return " ".join(RNG.choices(WORDS, k=words))


TEXTS = ["", "a", prose(3), prose(40), prose(3000), "x" * 5000, prose(200), "", "end"]


def piece_by_piece(text):
    """One byte after the other, as the rule is written."""
    data, start, found = text.encode(), 0, []
    while start < len(data):
        end = min(start + prints.MOST, len(data))
        for cut in range(start + prints.LEAST, end):
            value = sum(int(prints.GEAR[data[cut - 1 - i]]) << i for i in range(min(32, cut))) % (1 << 32)
            if value >> 32 - (prints.RARE if cut < start + prints.USUAL else prints.COMMON) == 0:
                end = cut
                break
        found.append(data[start:end])
        start = end
    return found


def test_pieces_follow_the_rule():
    data = "".join(TEXTS).encode()
    ends = np.cumsum([len(x.encode()) for x in TEXTS])
    begins = prints.cuts(np.frombuffer(data, np.uint8), np.append(0, ends[:-1]), ends)
    want = [piece for text in TEXTS for piece in piece_by_piece(text)]
    assert [data[a:b] for a, b in zip(begins, np.append(begins[1:], len(data)))] == want
    owners, _ = prints.pieces(pa.array(TEXTS))
    assert np.bincount(owners, minlength=len(TEXTS)).tolist() == [len(set(piece_by_piece(x))) for x in TEXTS]


def test_neighbouring_short_texts_are_cut_on_their_own():
    texts = [None, ""] + [prose(RNG.randrange(12)) for _ in range(400)] + [" " * 300, None]
    known = [x or "" for x in texts]
    owners, _ = prints.pieces(pa.array(texts))
    assert np.bincount(owners, minlength=len(texts)).tolist() == [len(set(piece_by_piece(x))) for x in known]
    assert prints._fingerprints(pa.array(texts)).to_pylist() == [prints._fingerprints(pa.array([x]))[0].as_py() for x in known]


def test_a_known_fingerprint_stays_the_same():
    text = "Fingerprints are stored, so a text's own must not change between versions of this module."
    assert prints._fingerprints(pa.array(["before", text]))[1].as_py() == "a761a8a120ae88b7e51dea3494141c"


def test_containment_takes_little_memory_at_once():
    some = prints._fingerprints(pa.array([prose(300) for _ in range(50)] * 40))
    tracemalloc.start()
    shares = prints._containment(some, some)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert shares.to_pylist() == [1.0] * 2000 and peak < 8 * prints.AT_ONCE


def test_batches_make_no_difference(monkeypatch):
    whole = prints._fingerprints(pa.array([*TEXTS, None])).to_pylist()
    monkeypatch.setattr(prints, "AT_ONCE", 300)
    assert prints._fingerprints(pa.array([*TEXTS, None])).to_pylist() == whole
    assert [prints._fingerprints(pa.array([x]))[0].as_py() for x in TEXTS] == whole[:-1] and whole[-1] == ""
    assert prints._fingerprints(pa.array([], pa.string())).to_pylist() == []


def shares(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string")
    return [r[0] for r in df.select(prints.containment(prints.fingerprint(F.col("a")), prints.fingerprint(F.col("b")))).collect()]


def test_containment_survives_shifts_and_edits(spark):
    text, other = prose(2000), prose(2000)
    half = len(text) // 2
    same, shifted, edited, inside, outside, foreign = shares(spark, [
        (text, text), (text, "shift " + text), (text, text[:half] + other[:half]), (text[half:], text), (text, text[half:]), (text, other)])
    # A text that begins elsewhere is cut alike after its first few pieces, some 2 % here.
    assert same == 1 and shifted > 0.95 and inside > 0.95 and foreign < 0.02
    assert abs(edited - 0.5) < 0.05 and abs(outside - 0.5) < 0.05


def test_empty_texts(spark):
    assert shares(spark, [("", None), ("", "some text"), ("some text", ""), (None, None)]) == [1, 0, 0, 1]
    assert shares(spark, []) == []
