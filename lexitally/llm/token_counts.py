"""Count the pieces of a tokenizer without writing them out.

Spaces become ``▁`` and one is put before a text.  No piece of the vocabulary
has a ``▁`` after another character, so a text falls into words that are
segmented independently; each distinct word is segmented once per slice of
work, in the way the vocabulary file was trained for.

Pair merges (BPE) are applied in the order of their ranks.  For unigram scores
an Aho-Corasick automaton lists the vocabulary's matches in a word, and dynamic
programming carries the best score and its number of pieces.  Of equal scores
the one found from the earlier start wins, as in the tokenizer itself.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from lexitally.llm.wordscan import mix, scan_words, separators, text_slices
from lexitally.sources.tables import read_table

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
# Words remembered by a task before it starts afresh.
MEMORY = 1_000_000
_BLANK = separators((0x20, 0x20))


def default_vocabulary() -> str:
    """The piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def read_pieces(path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a vocabulary file, without control, unknown and byte pieces."""
    model = SentencePieceProcessor(model_file=path)
    ordinary = (i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    return [(model.id_to_piece(i), model.get_score(i)) for i in ordinary]


def _check_words(pieces: list[tuple[str, float]]) -> None:
    if any(SPACE in piece.lstrip(SPACE) for piece, _ in pieces):
        raise ValueError("the vocabulary has pieces that span words")


class PieceCounter:
    """Number of pieces of words under a unigram vocabulary with bytes for unknown characters."""

    def __init__(self, pieces: list[tuple[str, float]]):
        _check_words(pieces)
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min((score for _, score in pieces), default=0.0) - UNKNOWN_PENALTY
        self.known: dict[int, int] = {}

    def pieces(self, word: str) -> int:
        """Pieces of the best segmentation; an unknown character counts its bytes."""
        scores, counts, single = [0.0], [0], False
        best, n = None, 0

        def close(end: int) -> None:
            nonlocal best, n, single
            if not single:
                score = scores[end] + self.unknown
                if best is None or score > best:
                    best, n = score, counts[end] + len(word[end].encode())
            scores.append(best)
            counts.append(n)
            best, n, single = None, 0, False

        at = 0
        for end, (length, score) in self.automaton.iter(word) if len(self.automaton) else ():
            while at < end:
                close(at)
                at += 1
            score += scores[end + 1 - length]
            single = single or length == 1
            if best is None or score > best:
                best, n = score, counts[end + 1 - length] + 1
        while at < len(word):
            close(at)
            at += 1
        return counts[-1]

    def sizes(self, words: list[str]) -> list[int]:
        """Pieces of each word; words start with a ▁."""
        return [self.pieces(word) for word in words]

    def count(self, column: pa.Array) -> np.ndarray:
        """Pieces of each text of a column."""
        out = []
        # A text's own ▁ is the same to the tokenizer as a space.
        for texts in text_slices(pc.replace_substring(column, SPACE, " ")):
            words = scan_words(texts, _BLANK)
            first = np.concatenate([[True], np.diff(words.rows) > 0]) if len(words.rows) else np.zeros(0, bool)
            before = np.where(first, texts.offsets[words.rows] - 1, np.concatenate([[0], words.ends[:-1]])[:len(first)])
            spaces = words.starts - before
            keys, place, inverse = np.unique(mix(words.hashes + spaces.astype(np.uint64)), return_index=True, return_inverse=True)
            if len(self.known) > MEMORY:
                self.known.clear()
            new = [(key, at) for key, at in zip(keys.tolist(), place.tolist()) if key not in self.known]
            shown = [SPACE * int(spaces[at]) + texts.data[words.starts[at]:words.ends[at]].tobytes().decode() for _, at in new]
            self.known.update(zip((key for key, _ in new), self.sizes(shown)))
            counts = np.array([self.known[key] for key in keys.tolist()], np.int64)
            total = np.bincount(words.rows, weights=counts[inverse], minlength=len(texts)).astype(np.int64)
            last = texts.offsets[:-1] - 1
            last[words.rows] = words.ends
            trailing = np.where(np.diff(texts.offsets) > 0, texts.offsets[1:] - last, 0)
            rows = np.flatnonzero(trailing)
            total[rows] += np.array(self.sizes([SPACE * n for n in trailing[rows].tolist()]), np.int64)
            out.append(total)
        return np.concatenate(out) if out else np.zeros(0, np.int64)


class MergeCounter(PieceCounter):
    """Number of pieces of words under a vocabulary of ranked pair merges."""

    def __init__(self, model: bytes):
        self.tokenizer = SentencePieceProcessor(model_proto=model)
        self.known = {}
        self.lead = len(self.tokenizer.encode("x"))

    def pieces(self, word: str) -> int:
        return self.sizes([word])[0]

    def sizes(self, words: list[str]) -> list[int]:
        # Behind another word, the tokenizer adds no ▁ to those that a word starts with.
        return [len(ids) - self.lead for ids in self.tokenizer.encode(["x" + word for word in words], num_threads=1)]


def counter_for(vocabulary: str) -> Callable[[], PieceCounter]:
    """Maker of the counter that segments as a vocabulary file says; it holds all that tasks need of the file."""
    with open(vocabulary, "rb") as file:
        model = file.read()
    kind = ModelProto.FromString(model).trainer_spec.model_type
    pieces = read_pieces(vocabulary)
    if kind == TrainerSpec.UNIGRAM:
        return partial(PieceCounter, pieces)
    if kind == TrainerSpec.BPE:
        _check_words(pieces)
        return partial(MergeCounter, model)
    raise ValueError("the vocabulary has neither unigram scores nor pair merges")


def token_count(text: Column | str, vocabulary: str | None = None) -> Column:
    """Tokens of a text.  Null and empty texts have none.

    The vocabulary file is read once by the session and sent to the tasks.
    """
    make = counter_for(vocabulary or default_vocabulary())
    counters: list[PieceCounter] = []

    @F.arrow_udf(LongType())
    def count(column: pa.Array) -> pa.Array:
        if not counters:
            counters.append(make())
        return pa.array(counters[0].count(column))

    return count(text)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document."""
    docs = read_table(spark, data_dir, "documents", spread=False)
    return docs.select("doc_id", token_count("text").alias("n_tokens"))
