"""Align the tokens of two tokenizers and weigh each link by how often it occurs in the corpus.

Both tokenizers cut the same bytes.  Where a token of each ends at one byte, the
two are linked, and these ends cut a text into groups.  Of two linked tokens one
ends with the other, so the vocabularies alone tell which pairs can be linked: a
few hundred thousand, however large the corpus.  A minimal perfect hash numbers
them.  A first pass counts the links of every task in a dense vector, and the
vectors are summed as a tree; a second pass aligns the texts again and looks the
counts up.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lexitally.llm.perfect_hash import PerfectHash
from lexitally.llm.word_memory import WordMemory
from lexitally.llm.wordscan import Texts, span_hashes, text_slices
from lexitally.session import materialize
from lexitally.sources.tables import read_table

SPACE = "▁".encode()
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
COUNT_PARTS = 16
# Tasks whose counts are added up in one step.
FAN_IN = 32

_OUT = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups string"


@dataclass
class Vocabularies:
    """Two vocabularies over bytes: ranked byte merges (A) and pieces of pair merges (B)."""

    ranks: dict[bytes, int]
    model: bytes

    def __post_init__(self):
        pieces = self.pieces()
        tokens = [pieces.id_to_piece(i) for i in range(pieces.vocab_size())]
        self.a = [b""] * (max(self.ranks.values()) + 1)
        for token, i in self.ranks.items():
            self.a[i] = token
        self.b = [bytes([int(t[3:5], 16)]) if pieces.is_byte(i) else b"" if pieces.is_control(i) or pieces.is_unknown(i)
                  else t.encode().replace(SPACE, b" ") for i, t in enumerate(tokens)]
        if any(b" " in t.lstrip(b" ") or b"\n" in t[1:] for t in self.b):
            raise ValueError("the second vocabulary has pieces that span words")

    @staticmethod
    def read(ranks: str, pieces: str) -> "Vocabularies":
        """From a file of base64 tokens with their ranks and a SentencePiece model."""
        with open(ranks, "rb") as file:
            own = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        with open(pieces, "rb") as file:
            return Vocabularies(own, file.read())

    def pieces(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)

    def merges(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("merges", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens={})

    def pair(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """One key for a token of each."""
        return a.astype(np.uint64) * np.uint64(len(self.b)) + b.astype(np.uint64)

    def linkable(self) -> np.ndarray:
        """Keys of all pairs of which one token ends with the other."""
        by_bytes = defaultdict(list)
        for i, token in enumerate(self.b):
            by_bytes[token].append(i)
        found = [(i, j) for i, token in enumerate(self.a) for at in range(len(token)) for j in by_bytes.get(token[at:], ())]
        found += [(self.ranks[token[at:]], j) for j, token in enumerate(self.b) for at in range(1, len(token)) if token[at:] in self.ranks]
        return self.pair(*np.array(found, np.int64).reshape(-1, 2).T)


def _cut(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Units that both tokenizers treat alike in any surroundings: starts, ends, and text of each.

    A unit starts at a text's start and at each space or line feed behind a
    character that is no white space.  Behind a character that might be a wide
    space there is no cut.
    """
    data = np.concatenate([np.full(3, 0x20, np.uint8), texts.data])
    here, last = data[3:], data[2:-1]
    wide = (last >= 0x80) & ((data[1:-2] == 0xC2) | (data[:-3] == 0xE1) | (data[:-3] == 0xE2) | (data[:-3] == 0xE3))
    cut = ((here == 0x20) | (here == 0x0A)) & (last > 0x20) & ~wide
    cut[texts.offsets[:-1][texts.offsets[:-1] < len(cut)]] = True
    starts = np.flatnonzero(cut)
    rows = np.searchsorted(texts.offsets, starts, side="right") - 1
    return starts, np.append(starts[1:], len(cut)), rows


class _Units(WordMemory):
    """What is known of each unit: tokens, links and, unless only counts are wanted, groups."""

    def __init__(self, vocabularies: Vocabularies, pairs: PerfectHash, with_groups: bool = True):
        self.vocabularies, self.pairs, self.with_groups = vocabularies, pairs, with_groups
        self.merges, self.pieces = vocabularies.merges(), vocabularies.pieces()
        self.sizes = [np.array([len(t) for t in own]) for own in (vocabularies.a, vocabularies.b)]
        self.lead = [len(self.merges.encode_ordinary("x")), len(self.pieces.encode("x"))]
        super().__init__()

    def forget(self) -> None:
        super().forget()
        self.valid = np.zeros(0, bool)
        self.counts = np.zeros((3, 0), np.int64)
        self.links, self.owners = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.groups: list[str] = []

    def _tokens(self, text: bytes) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of units in a row under both tokenizers; none if the tokens' bytes aren't the text's."""
        # Behind another word, no piece gets a space that the text doesn't have.
        behind = "x" + text.decode()
        a, b = self.merges.encode_ordinary(behind)[self.lead[0]:], self.pieces.encode(behind)[self.lead[1]:]
        own = self.vocabularies
        same = b"".join(map(own.a.__getitem__, a)) == text and b"".join(map(own.b.__getitem__, b)) == text
        return (np.array(a, np.int64), np.array(b, np.int64)) if same else None

    def learn(self, words: list[bytes]) -> None:
        # White space at a text's end has tokens of its own when another unit follows it.
        apart = np.array([SPACE in word or word[-1:].isspace() or word[-1] >= 0x80 and word.decode()[-1].isspace() for word in words])
        joined = self._tokens(b"".join(w for w, alone in zip(words, apart) if not alone))
        if joined is None:
            apart[:] = True
        found = [(np.flatnonzero(~apart), joined)] if not apart.all() else []
        found += [(np.array([i]), self._tokens(words[i])) for i in np.flatnonzero(apart).tolist()]
        valid = np.zeros(len(words), bool)
        for units, tokens in found:
            valid[units] = tokens is not None
        found = [(units, tokens) for units, tokens in found if tokens is not None]
        order = np.concatenate([units for units, _ in found]) if found else np.zeros(0, np.int64)
        a, b = (np.concatenate([tokens[side] for _, tokens in found]) if found else np.zeros(0, np.int64) for side in (0, 1))
        self._align(a, b, order, np.array([len(w) for w in words], np.int64), len(words))
        self.valid = np.concatenate([self.valid, valid])

    def _align(self, a: np.ndarray, b: np.ndarray, order: np.ndarray, lengths: np.ndarray, n: int) -> None:
        """Link the tokens of units that follow one another in ``order``."""
        ends_a, ends_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        unit_ends = np.cumsum(lengths[order])
        ends, at_a, at_b = np.intersect1d(ends_a, ends_b, assume_unique=True, return_indices=True)
        owner = [order[np.searchsorted(unit_ends, e)] for e in (ends_a, ends_b, ends)]
        self.counts = np.concatenate([self.counts, [np.bincount(o, minlength=n) for o in owner]], axis=1)
        self.links = np.concatenate([self.links, self.pairs.find(self.vocabularies.pair(a[at_a], b[at_b]))])
        self.owners = np.concatenate([self.owners, owner[2] + len(self.groups)])
        if not self.with_groups:
            self.groups += [""] * n
            return
        # Tokens in the order of groups, A's before B's, each with the mark that follows it.
        group = np.concatenate([np.searchsorted(ends, ends_a), np.searchsorted(ends, ends_b)])
        last = np.zeros(len(group), bool)
        last[at_a], last[len(a) + at_b] = True, True
        side = np.arange(len(group)) >= len(a)
        place = np.argsort(2 * group + side, kind="stable")
        marks = np.array([",", "|", ",", ";"], object)[2 * side + last][place].tolist()
        shown = [f"{i}{mark}" for i, mark in zip(np.concatenate([a, b])[place].tolist(), marks)]
        bounds = np.searchsorted(group[place], np.searchsorted(ends, unit_ends), side="right").tolist()
        own = [""] * n
        for unit, first, end in zip(order.tolist(), [0, *bounds], bounds):
            own[unit] = "".join(shown[first:end])
        self.groups += own

    def of(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number and text of each unit, and which texts have tokens."""
        starts, ends, rows = _cut(texts)
        number = self.numbers(texts.data, starts, ends, span_hashes(texts.data, starts, ends - starts))
        # A text is at least the space put before it.
        return number, rows, (np.bincount(rows, weights=~self.valid[number], minlength=len(texts)) == 0) & (np.diff(texts.offsets) > 1)


def _spaced(column: pa.Array) -> pa.Array:
    """Texts with a space before each; null counts as empty."""
    column = column.cast(pa.large_string())
    return pc.binary_join_element_wise(pa.scalar("", pa.large_string()), column.fill_null(""), pa.scalar(" ", pa.large_string()))


def _parts(counts: np.ndarray) -> pa.RecordBatch:
    """A count vector in compressed parts, marked with the task that made it."""
    parts = [zlib.compress(part.tobytes(), 1) for part in np.array_split(counts, COUNT_PARTS)]
    return pa.RecordBatch.from_pydict({"part": pa.array(range(COUNT_PARTS), pa.int32()), "counts": pa.array(parts, pa.binary()),
                                       "task": pa.array([TaskContext.get().partitionId()] * COUNT_PARTS, pa.int64())})


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums per part and task number."""
    totals: dict[tuple, np.ndarray] = {}
    for batch in batches:
        for part, counts, task in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
            own = np.frombuffer(zlib.decompress(counts.as_buffer()), np.int64)
            totals[part, task] = totals[part, task] + own if (part, task) in totals else own
    yield pa.RecordBatch.from_pydict({"part": pa.array([p for p, _ in totals], pa.int32()),
                                      "counts": pa.array([zlib.compress(t.tobytes(), 1) for t in totals.values()], pa.binary()),
                                      "task": pa.array([t for _, t in totals], pa.int64())})


_COUNTS = "part int, counts binary, task bigint"


def link_counts(texts: DataFrame, vocabularies: Vocabularies, pairs: PerfectHash) -> np.ndarray:
    """How often each pair is linked in the one text column of ``texts``, by the pair's number."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units, total = _Units(vocabularies, pairs, with_groups=False), np.zeros(len(pairs.keys), np.int64)
        for batch in batches:
            for texts in text_slices(_spaced(batch.column(0))):
                number, rows, valid = units.of(texts)
                times = np.bincount(number[valid[rows]], minlength=len(units.groups))
                total += np.bincount(units.links, weights=times[units.owners], minlength=len(total)).astype(np.int64)
        yield _parts(total)

    sums, tasks = materialize(texts.mapInArrow(count, _COUNTS)), texts.rdd.getNumPartitions()
    while tasks > 1:
        tasks = -(-tasks // FAN_IN)
        sums = (sums.withColumn("task", F.floor(F.col("task") / FAN_IN))
                .repartition(COUNT_PARTS * tasks, "part", "task").mapInArrow(_add_up, _COUNTS))
    parts = {row.part: np.frombuffer(zlib.decompress(row.counts), np.int64) for row in sums.collect()}
    return np.concatenate([parts[i] for i in range(COUNT_PARTS)]) if parts else np.zeros(len(pairs.keys), np.int64)


def align_tokens(docs: DataFrame, vocabularies: Vocabularies, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Token groups and weighed links of every document.

    Returns (doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups).  A
    space goes before every text.  ``groups`` lists ids as ``a1,a2|b1;a3|b2``.  A
    pair's count is how many links of all documents hold it; ``count_sum`` adds
    the counts of a document's links, and ``n_best`` counts the links that are the
    most frequent of their token of B, ties included.  Null and empty texts, and
    texts that B can't spell, have no tokens: zeros and ''.  Repeated rows count
    each; an empty table gives an empty one.
    """
    keys = np.unique(vocabularies.linkable())
    pairs = PerfectHash(keys)
    counts = link_counts(docs.select(text), vocabularies, pairs)
    of_b = (pairs.keys % np.uint64(len(vocabularies.b))).astype(np.int64)
    highest = np.zeros(len(vocabularies.b), np.int64)
    np.maximum.at(highest, of_b, counts)
    best = counts == highest[of_b]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = _Units(vocabularies, pairs)
        for batch in batches:
            for texts in text_slices(_spaced(batch.column(1))):
                number, rows, valid = units.of(texts)
                known = len(units.groups)
                weighed = [np.bincount(units.owners, weights=w[units.links], minlength=known).astype(np.int64) for w in (best, counts)]
                per_unit = [*units.counts, units.counts[2], *weighed]
                sums = [np.where(valid, np.bincount(rows, weights=w[number], minlength=len(texts)), 0).astype(np.int64) for w in per_unit]
                ends = np.searchsorted(rows, np.arange(len(texts)), side="right").tolist()
                shown = [units.groups[i] for i in number.tolist()]
                groups = ["".join(shown[a:b])[:-1] if v else "" for a, b, v in zip([0, *ends], ends, valid.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, len(texts)), *map(pa.array, sums), pa.array(groups, pa.string())],
                    names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])

    return docs.select(F.col(doc_id).cast("long"), text).mapInArrow(align, _OUT)


def default_vocabularies() -> Vocabularies:
    """Byte merges and pieces in the folder that TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    return Vocabularies.read(os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model"))


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alignment figures of every document, its groups as a checksum."""
    aligned = align_tokens(read_table(spark, data_dir, "documents", spread=False), default_vocabularies())
    return aligned.select(*aligned.columns[:-1], F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"))
