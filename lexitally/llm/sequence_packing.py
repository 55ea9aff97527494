"""Cut documents into token pieces and pack them into as few fixed-size sequences as possible.

Every task packs its pieces online by best fit: a piece goes to the open
sequence with the least room that still holds it.  A bitset over amounts of free
space finds that sequence in one step.  Only a fixed number stay open; beyond it
the fullest closes, which has the least to gain from later pieces.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType
from tokenizers import Tokenizer

from lexitally.llm.word_memory import WordMemory
from lexitally.llm.wordscan import WHITE_SPACE, scan_words, text_slices
from lexitally.session import materialize
from lexitally.sources.tables import read_table

SEQUENCE_TOKENS = 2048
OPEN_SEQUENCES = 1024
# Ends every document.
END_ID = 0
# Pieces per packing task: few enough to keep all cores busy, many enough that the
# sequences left open at a task's end don't matter.
LEAST_PIECES, MOST_PIECES = 20_000, 2_000_000

_PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def default_tokenizer() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _byte_letters() -> dict[int, str]:
    """Letter that stands for each byte in a byte-level vocabulary: printable Latin-1 itself, the rest from U+0100 on."""
    itself = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in itself]
    return {b: chr(b) for b in itself} | {b: chr(0x100 + i) for i, b in enumerate(others)}


# A line feed separates the parts while they are spelled.
_SPELLING = {b: letter for b, letter in _byte_letters().items() if b != 0x0A}
# The tokenizer's own way to cut a Latin word into the parts that its merges work on.
_PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\x09-\x0D\x20\x85\xA0\p{L}\p{N}]+")
# Words of smaller bytes only hold letters below U+0240, which need no Unicode composition.
_LATIN = 0xC9


class _WordIds(WordMemory):
    """Token ids of words under a tokenizer that lowers letters and whose tokens never span white space.

    Latin words are lowered and cut into parts all at once, and only the merges
    are left to the tokenizer; that takes a third of the time.  Other words, and
    those that may hold a special token, go through it whole.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.merges = Tokenizer.from_str(json.dumps(json.loads(tokenizer) | {"normalizer": None, "pre_tokenizer": None, "added_tokens": []}))
        # Every part's last token, and no other, ends in the vocabulary's mark for it.
        mark = self.merges.model.end_of_word_suffix
        self.closing = np.zeros(self.merges.get_vocab_size(), bool)
        self.closing[[i for token, i in self.merges.get_vocab().items() if token.endswith(mark)]] = True
        super().__init__()

    def forget(self) -> None:
        super().forget()
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def learn(self, words: list[bytes]) -> None:
        plain = np.array([max(word) < _LATIN and b"<|" not in word for word in words])
        whole = self.tokenizer.encode_batch_fast([w.decode() for w, p in zip(words, plain) if not p], add_special_tokens=False)
        ids, owner = self._latin_ids([w for w, p in zip(words, plain) if p])
        others = [e.ids for e in whole]
        owner = np.concatenate([np.flatnonzero(plain)[owner], np.repeat(np.flatnonzero(~plain), [len(o) for o in others])])
        ids = np.concatenate([ids, np.fromiter(chain.from_iterable(others), np.uint32)])
        self.ids = np.concatenate([self.ids, ids[np.argsort(owner, kind="stable")]])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.bincount(owner, minlength=len(words)))])

    def _latin_ids(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words in a row, and the word that each is of."""
        parts = [_PARTS.findall(word) for word in b"\n".join(words).decode().lower().split("\n")] if words else []
        spelled = "\n".join(chain.from_iterable(parts)).encode().decode("latin-1").translate(_SPELLING).split("\n") if any(parts) else []
        distinct = {part: i for i, part in enumerate(dict.fromkeys(spelled))}
        found = np.array(self.merges.encode_batch_fast([list(distinct)], is_pretokenized=True, add_special_tokens=False)[0].ids, np.uint32)
        sizes = np.diff(np.flatnonzero(self.closing[found]), prepend=-1)
        number = np.fromiter(map(distinct.__getitem__, spelled), np.int64, len(spelled))
        own, first = sizes[number], (np.cumsum(sizes) - sizes)[number]
        ids = found[np.repeat(first - np.cumsum(own) + own, own) + np.arange(int(own.sum()))]
        return ids, np.repeat(np.repeat(np.arange(len(words)), [len(p) for p in parts]), own)

    def of(self, texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each text closed by ``END_ID``, and where each text's ids start."""
        words = scan_words(texts, WHITE_SPACE)
        number = self.numbers(texts.data, words.starts, words.ends, words.hashes)
        first, sizes = self.ends[number], self.ends[number + 1] - self.ends[number]
        before = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(first - before[:-1], sizes) + np.arange(before[-1])]
        closes = before[np.searchsorted(words.rows, np.arange(len(texts)), side="right")]
        return np.insert(ids, closes, END_ID), np.concatenate([[0], closes + np.arange(1, len(texts) + 1)])


def token_pieces(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = SEQUENCE_TOKENS,
                 tokenizer: str | None = None) -> DataFrame:
    """Token ids of every document in pieces of at most ``size``: (doc_id, piece, start, length, ids).

    ``ids`` holds unsigned 32-bit little-endian numbers and ends each document with
    0.  Only longer documents are cut; all but the last piece are full.  Null and
    empty texts have the closing id alone; repeated rows each get their pieces.
    The tokenizer file is read by the session and sent to the tasks; its tokens
    must not span white space.
    """
    with open(tokenizer or default_tokenizer(), encoding="utf-8") as file:
        rules = file.read()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        words = _WordIds(rules)
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                ids, starts = words.of(texts)
                lengths = np.diff(starts)
                pieces = -(-lengths // size)
                row = np.repeat(np.arange(len(texts)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * size
                length = np.minimum(lengths[row] - start, size)
                offsets = np.append(starts[row] + start, starts[-1]).astype(np.int64) * 4
                raw = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(row), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row + texts.first)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), raw.cast(pa.binary())],
                    names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col(doc_id).cast("long"), text).mapInArrow(cut, _PIECES)


class OpenSequences:
    """Sequences that still take pieces; bit f of ``free`` is set while one of them has room for f tokens."""

    def __init__(self, size: int, limit: int):
        self.size, self.limit = size, limit
        self.free, self.open, self.made = 0, 0, 0
        self.by_room: dict[int, list[int]] = defaultdict(list)

    def _take(self, room: int) -> int:
        """Remove and return a sequence with so much room."""
        own = self.by_room[room]
        sequence = own.pop()
        if not own:
            self.free ^= 1 << room
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """Sequence of a piece and its offset there."""
        fits = self.free >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            sequence = self._take(room)
        else:
            room, sequence = self.size, self.made
            self.made += 1
        left = room - length
        if left:
            if self.open == self.limit:
                self._take((self.free & -self.free).bit_length() - 1)
            self.by_room[left].append(sequence)
            self.free |= 1 << left
            self.open += 1
        return sequence, self.size - room


def pack(pieces: DataFrame, length: str = "length", size: int = SEQUENCE_TOKENS, limit: int = OPEN_SEQUENCES) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset`` in a sequence of ``size`` tokens; columns of these names are replaced.

    Pieces are dealt to tasks, and taken there, in the order of a hash of their
    place in the table, so every task sees the same mixture of lengths and packs
    alike when it is run again.  That takes a stored table for ``pieces``.  Lengths run from
    1 to ``size``; others, null included, raise ``ValueError``.  Repeated rows are
    packed one by one; an empty table gives an empty one.
    """
    spark, n = pieces.sparkSession, pieces.count()
    pieces = pieces.drop("sequence_id", "offset")
    tasks = max(1, n // MOST_PIECES, min(n // LEAST_PIECES, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    place, names = pieces.columns.index(length), [*pieces.columns, "sequence_id", "offset"]

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = OpenSequences(size, limit)
        first = TaskContext.get().partitionId() << 40
        for batch in batches:
            columns = batch.column(1).flatten()
            lengths = columns[place].to_pylist()
            if not all(n is not None and 0 < n <= size for n in lengths):
                raise ValueError(f"every piece must have 1 to {size} tokens")
            found = np.array([sequences.place(n) for n in lengths], np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found[:, 0] + first), pa.array(found[:, 1])], names=names)

    mixed = pieces.select(F.xxhash64(F.monotonically_increasing_id()).alias("order"), F.struct(*pieces.columns).alias("piece"))
    dealt = mixed.repartition(tasks, "order").sortWithinPartitions("order")
    schema = StructType([*pieces.schema.fields]).add("sequence_id", LongType()).add("offset", LongType())
    return dealt.mapInArrow(fill, schema)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document's pieces lie in the packed sequences, with a checksum of their ids."""
    pieces = token_pieces(read_table(spark, data_dir, "documents", spread=False))
    return pack(materialize(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")))
