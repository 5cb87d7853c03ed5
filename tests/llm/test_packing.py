"""Sequence packing: token ids against the tokenizer itself, and whole, gapless sequences."""

import os
import time
import weakref
import zlib

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm import packing
from quarry.llm.batches import slices

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)

TEXTS = ["The Cat's whiskers, don't\tthey?\r\nYes!", "ÉCOLE école ﬁn İstanbul ΣΑΣ", "a b c\x1cd \x0b e\x0cf \x85",
         "<|endoftext|> in<|startoftext|>side  double  space ", "你好世界 emoji 👩‍👩‍👧 x̀", "", None, "   \n", "word " * 9000, "z" * 30_000, "same", "same"]


def test_pieces_hold_the_tokenizers_ids(spark):
    from tokenizers import Tokenizer

    tokenizer, want = Tokenizer.from_file(TOKENIZER), []
    for doc, text in enumerate(TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want += [(doc, n, n * 4096, len(part := ids[n * 4096:][:4096]), zlib.crc32(part.tobytes())) for n in range(-(-len(ids) // 4096))]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, length int")
    rows = packing.pack_documents(docs, TOKENIZER).collect()
    assert sorted(tuple(r)[:5] for r in rows) == want
    check_sequences([(r.sequence_id, r.offset, r.length) for r in rows], 4096)


def test_plain_words_skip_the_whole_encoding():
    from tokenizers import Tokenizer

    with open(TOKENIZER, encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    asked, learn = [], encoder.learn
    encoder.learn = lambda words: learn(asked.extend(words) or words)
    text = "The cat, THE CAT... isn't (here)! It's' <|ENDOFTEXT|> x<|endoftext|>. a1. İ. é, don't's?! _a_ %. ok% Σ."
    want = Tokenizer.from_file(TOKENIZER).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(next(encoder([text])), "<u4").tolist() == want
    assert not {"The", "cat,", "THE", "CAT...", "ok%"} & set(asked)


def test_accented_words_skip_the_whole_encoding_and_forms_of_a_word_share_one():
    from tokenizers import Tokenizer

    with open(TOKENIZER, encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    asked, learn = [], encoder.learn
    encoder.learn = lambda words: learn(asked.extend(words) or words)
    texts = ["École, ÉCOLE école... Straße!", "", "señor (señor) Ŝipo; ŉ ǅ école?", "école e\u0301cole Ÿ ÿ, İİ ªº"]
    tokenizer = Tokenizer.from_file(TOKENIZER)
    want = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder(texts)] == want
    assert set(asked) == {"", ",", "...", "!", ";", "?", "(señor)", "e\u0301cole", "İİ", "ªº"}


def test_worker_lets_its_words_go(monkeypatch):
    monkeypatch.setattr(packing, "KEPT_SECONDS", 0.2)
    with open(TOKENIZER, encoding="utf-8") as file:
        definition = file.read()
    with packing.encoder_of_worker(definition) as encoder:
        pass
    with packing.encoder_of_worker(definition) as again:
        assert again is encoder
    gone = weakref.ref(encoder)
    del encoder, again
    time.sleep(1)
    assert gone() is None


def test_slices_hold_all_rows_and_little_text():
    texts = ["a" * 300_000] * 20 + ["", "b" * 3_000_000, ""]
    parts = [x.column(0).to_pylist() for x in slices(iter([pa.RecordBatch.from_pydict({"text": texts})]), 0)]
    assert sum(parts, []) == texts
    assert all(len(part) == 1 or sum(map(len, part[1:])) <= 1 << 20 for part in parts)


def check_sequences(places, capacity):
    ends = {}
    for sequence, offset, length in sorted(places):
        assert offset == ends.get(sequence, 0)
        ends[sequence] = offset + length
    assert max(ends.values(), default=0) <= capacity
    return len(ends)


def test_hot_lengths_repeated_rows_and_no_id(spark, monkeypatch):
    monkeypatch.setattr(packing, "NUMBERED_TOGETHER", 50)
    lengths = [7] * 900 + [100] * 40 + [61] * 77 + list(range(1, 100))
    rows = [(None if i % 50 == 0 else i // 2, n) for i, n in enumerate(lengths)]
    packed = packing.pack(spark.createDataFrame(rows, "doc_id long, length long"), 100).collect()
    assert sorted(r.length for r in packed) == sorted(lengths)
    assert check_sequences([(r.sequence_id, r.offset, r.length) for r in packed], 100) <= 1.02 * sum(lengths) / 100 + 1


def test_empty_table(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_plan_uses_up_the_histogram(seed):
    rng = np.random.default_rng(seed)
    histogram = {int(n): int(c) for n, c in zip(rng.choice(np.arange(1, 257), 80, replace=False), rng.integers(1, 5000, 80))}
    plan = packing.plan_sequences(histogram, 256)
    left = dict(histogram)
    for members, times in plan:
        assert sum(members) <= 256
        for length in members:
            left[length] -= times
    assert not any(left.values())
    lengths = np.array(sorted(histogram))
    greedy = packing._largest_first(lengths, np.array([histogram[n] for n in lengths.tolist()]), 256)
    assert sum(times for _, times in plan) <= 1.003 * sum(times for _, times in greedy)


def test_rounded_program_beats_largest_first_where_pairs_must_match():
    """Made-up lengths that only fill a sequence in the right threes: taking the
    largest first strands the middle ones."""
    histogram = {51: 600, 27: 600, 26: 600, 23: 600, 22: 600, 25: 600}
    assert sum(times for _, times in packing.plan_sequences(histogram, 100)) < 1080
    lengths = np.array(sorted(histogram))
    assert sum(times for _, times in packing._largest_first(lengths, np.full(6, 600), 100)) == 1100
