"""Count the tokens that a unigram model needs for each document.

A word's best segmentation is the one whose pieces have the greatest summed log
probability.  Each task puts the distinct words it meets in one trie.  The best score and
its number of pieces are computed when a node is made, so once for each prefix that words
share, and a word's count is kept where it ends.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

VOCABULARY_FILE = "piece_bpe_32k.model"
WORD_START = "▁"
#: Nodes and counted words that a task holds before it starts either anew.
MAX_NODES = 1 << 20
#: Log probability of each byte of a character outside the vocabulary.
BYTE_SCORE = -14.0


def piece_scores(vocabulary_path: str) -> dict[str, float]:
    """Log probabilities of a vocabulary's pieces.  A public vocabulary lists them by rank
    without frequencies, so they follow Zipf's law: the n-th has a share of 1/n."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=vocabulary_path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    total = log(sum(1 / n for n in range(1, len(pieces) + 1)))
    return {piece: -log(n) - total for n, piece in enumerate(pieces, 1)}


class CountTrie:
    """Piece counts of words; a node is a number, and the root is 0."""

    def __init__(self, scores: dict[str, float]):
        # Every ending of a piece, so that a search backwards stops where no piece goes on.
        self.endings = {piece[start:]: None for piece in scores for start in range(len(piece))} | scores
        self.count: dict[str, int] = {}
        self.clear()

    def clear(self) -> None:
        self.child: dict[int, int] = {}
        self.best, self.pieces = [0.0], [0]

    def insert(self, word: str) -> None:
        """Store the word's count; ties between segmentations go to fewer pieces."""
        text, path, node, endings = WORD_START + word, [0], 0, self.endings
        for end, letter in enumerate(text, 1):
            key = node << 21 | ord(letter)
            node = self.child.get(key)
            if node is None:
                size = 1 if letter == WORD_START else len(letter.encode())
                best, pieces = self.best[path[-1]] + size * BYTE_SCORE, self.pieces[path[-1]] + size
                for start in range(end - 1, -1, -1):
                    ending = text[start:end]
                    if ending not in endings:
                        break
                    score = endings[ending]
                    if score is not None:
                        score += self.best[path[start]]
                        count = self.pieces[path[start]] + 1
                        if score > best or score == best and count < pieces:
                            best, pieces = score, count
                node = self.child[key] = len(self.best)
                self.best.append(best)
                self.pieces.append(pieces)
            path.append(node)
        self.count[word] = self.pieces[node]

    def total(self, words: list[str]) -> int:
        for word in set(words):
            if word not in self.count:
                self.insert(word)
        total = sum(map(self.count.__getitem__, words))
        if len(self.best) > MAX_NODES:
            self.clear()
        if len(self.count) > MAX_NODES:
            self.count = {}
        return total


def count_tokens(docs: DataFrame, scores: dict[str, float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, n_words, n_tokens) for every row.  Words end at white space.  A character
    that no piece covers counts as its UTF-8 bytes.  Null and empty texts have none."""
    shared = docs.sparkSession.sparkContext.broadcast(scores)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = CountTrie(shared.value)
        for batch in batches:
            counts = np.zeros((batch.num_rows, 2), np.int64)
            for row, text in enumerate(batch.column(1)):
                words = (text.as_py() or "").split()
                counts[row] = len(words), trie.total(words)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts[:, 0]), pa.array(counts[:, 1])], names=["id", "n_words", "n_tokens"])

    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    return rows.mapInArrow(of_batches, "id long, n_words long, n_tokens long").withColumnRenamed("id", id_col)


def document_token_counts(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Words and tokens of every document.  The vocabulary defaults to the 32k pieces in the
    folder ``TOKENIZER_DIR`` names."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return count_tokens(read_table(spark, data_dir, "documents"), piece_scores(path))
