"""Token pieces against the tokenizer on whole texts, and packed sequences against what they must keep."""

from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from lexitally.llm.sequence_packing import OpenSequences, default_tokenizer, pack, token_pieces

# Made up: letters that lower or compose in odd ways, special tokens inside texts, odd white space.
TEXTS = [
    None, "", "  \n", "One two, THREE's don't!", "İstanbul ΣΑΣ ß ẞ É é ﬁ ǅ ŉ", "a<|endoftext|>b <|startoftext|> <|x", "日本語 текст　wide x y\u0085z",
    "\x00 \x1c\x1f 12345 8.9", "same same", "same same", "hello WORLD " * 40, "###$$$ ‰ ﻿",
]


def test_pieces_hold_the_tokenizers_ids(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "id long, body string, piece int").repartition(2)
    found = defaultdict(list)
    for row in sorted(token_pieces(docs, "id", "body", size=7).collect()):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert (row.piece, row.start, row.length) == (len(found[row.doc_id]) // 7, len(found[row.doc_id]), len(ids))
        found[row.doc_id] += ids
    tokenizer = Tokenizer.from_file(default_tokenizer())
    assert found == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(TEXTS)}


def test_sequences_are_gapless_and_few(spark):
    lengths = np.random.default_rng(3).integers(1, 101, 3000).tolist()
    rows = pack(spark.createDataFrame([(n, "x", 5) for n in lengths], "n long, offset string, k int"), "n", size=100, limit=16).collect()
    assert sorted(r.n for r in rows) == sorted(lengths)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.n))
    for own in sequences.values():
        ends = np.cumsum([n for _, n in sorted(own)]).tolist()
        assert [offset for offset, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 100
    assert len(sequences) <= 1.08 * sum(lengths) / 100


def test_tightest_sequence_is_filled_and_the_fullest_closes():
    sequences = OpenSequences(10, 2)
    assert [sequences.place(n) for n in (6, 7, 3, 4)] == [(0, 0), (1, 0), (1, 7), (0, 6)]
    # Sequences with 1 and 3 tokens of room are open; a third one closes the first of them.
    assert [sequences.place(n) for n in (9, 7, 8, 1)] == [(2, 0), (3, 0), (4, 0), (4, 8)]


def test_refuses_lengths_that_fit_nowhere(spark):
    with pytest.raises(Exception, match="1 to 10 tokens"):
        pack(spark.createDataFrame([(11,)], "length long"), size=10).collect()
    assert pack(spark.createDataFrame([], "length long"), size=10).collect() == []
