"""Aligned tokens against both tokenizers run on whole texts and compared byte by byte."""

import os
from collections import Counter
from itertools import groupby

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lexitally.llm.perfect_hash import PerfectHash
from lexitally.llm.token_alignment import align_tokens, default_vocabularies

# Made up: white space, marks and scripts that tokenizers treat in odd ways.
TEXTS = [
    None, "", " ", "  ", "\n", "a", "It's  here;\r\nnow\r\n", "tab\there \t x\n\n  y ", "wide　 space   x  y\u0085 z",
    "日本語 テスト。 한국어 текст", "▁marked text", "x ▁", "<|endoftext|> </s><s> <unk>", "\x00 \x1c \x1f z", "emoji 👩‍👩‍👧 é É 'LL 're's",
    "12345 67 8.9e-10 $$$ ###!!! " * 3, "same words same words", "same words same words", "{\r\n\t}\r x;\r\n", " lead", "trail   ", "x" * 300 + " y",
]


def brute_force(texts):
    folder = os.environ["TOKENIZER_DIR"]
    first, second = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    first.encode_special_tokens = True
    vocabularies = default_vocabularies()

    def ends(ids, tokens):
        return dict(zip(np.cumsum([len(tokens[i]) for i in ids]).tolist(), ids))

    aligned, counts = [], Counter()
    for text in texts:
        a, b = first.encode(" " + (text or ""), add_special_tokens=False).ids, second.encode(text or "")
        spelled = [b"".join(tokens[i] for i in ids) for ids, tokens in ((a, vocabularies.a), (b, vocabularies.b))]
        if not text or spelled != [f" {text}".encode()] * 2:
            aligned.append(None)
            continue
        own = ends(a, vocabularies.a), ends(b, vocabularies.b)
        both = sorted(own[0].keys() & own[1].keys())
        links = [(own[0][e], own[1][e]) for e in both]
        counts.update(links)
        sides = [[",".join(str(side[e]) for e in es) for _, es in groupby(sorted(side), lambda e: sum(x < e for x in both))] for side in own]
        aligned.append((len(a), len(b), links, ";".join(map("|".join, zip(*sides)))))
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    return [(0, 0, 0, 0, 0, 0, "") if x is None else
            (x[0], x[1], len(x[2]), len(x[2]), sum(counts[p] == best[p[1]] for p in x[2]), sum(counts[p] for p in x[2]), x[3]) for x in aligned]


def test_agrees_with_whole_texts(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "id long, body string, n_a string").repartition(3)
    rows = align_tokens(docs, default_vocabularies(), "id", "body").collect()
    assert [tuple(r)[1:] for r in sorted(rows)] == brute_force(TEXTS)


def test_table_of_no_rows(spark):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), default_vocabularies()).collect() == []


def test_perfect_hash_numbers_its_keys_and_no_others():
    keys = np.random.default_rng(1).choice(10 ** 6, 5000, replace=False).astype(np.uint64)
    table = PerfectHash(keys)
    assert sorted(table.find(keys).tolist()) == list(range(5000))
    others = np.setdiff1d(np.arange(10 ** 4, dtype=np.uint64), keys)
    assert (table.find(others) == -1).all()
    assert len(PerfectHash(keys[:0]).find(keys)) == 5000
