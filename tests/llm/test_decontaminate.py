"""Benchmark matches against a search of every window in every document."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from lexitally.llm.decontaminate import benchmark_matches, remove_benchmark
from lexitally.llm.fm_index import FMIndex

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def expected(text, items, size):
    words = WORD.findall(lowered(text))
    hit, found = set(), set()
    for item, phrase in items:
        own = WORD.findall(lowered(phrase))
        n = min(size, len(own))
        for i in range(len(own) - n + 1) if n else ():
            for at in range(len(words) - n + 1):
                if words[at:at + n] == own[i:i + n]:
                    hit.update(range(at, at + n))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(1)
    for _ in range(100):
        symbols = np.append(rng.integers(0, 4, rng.integers(1, 80)), 0)
        index, size = FMIndex(symbols, 5), int(rng.integers(1, 5))
        patterns = rng.integers(1, 5, (20, size))
        for pattern, low, high in zip(patterns, *index.search(patterns)):
            want = [i for i in range(len(symbols) - size + 1) if (symbols[i:i + size] == pattern).all()]
            assert sorted(index.locate(np.arange(low, high))) == want


def test_matches_agree_with_a_full_search(spark):
    rng = random.Random(5)

    def prose(n):
        return "".join(rng.choice(["a", "B", "é", "İ", "d1"]) + rng.choice([" ", ", ", "\n"]) for _ in range(n))

    items = [(1, prose(9)), (10, prose(6)), (2, "Only two"), (3, None), (4, "... !"), (2, prose(7)), (5, "É ß")]
    texts = [None, "", "only, TWO!", "É ß", *(prose(rng.randrange(60)) for _ in range(150)), "x " * 50_000 + items[0][1]]
    texts += [f"start {items[0][1]} end"] * 20
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("items", F.lit(1))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = docs.select("doc_id", benchmark_matches("text", benchmark, window=5).alias("m")).collect()
    assert {r.doc_id: (r.m.n_words, r.m.n_hit, r.m["items"]) for r in rows} == {
        i: expected(t, items, 5) for i, t in enumerate(texts)}


def test_passages_are_cut_out_and_the_rest_stays(spark):
    passage = "One two, three four five six seven eight nine ten eleven"
    texts = [f"É before. {passage}! After {passage.upper()}", "nothing here", None, "", passage]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    clean = remove_benchmark(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r.doc_id: r.text for r in clean.collect()} == {0: "É before. ! After ", 1: "nothing here", 2: None, 3: "", 4: ""}


def test_an_empty_benchmark_matches_nothing(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert docs.select(benchmark_matches("text", none).alias("m")).first().m.n_hit == 0
    assert remove_benchmark(docs.limit(0), none).count() == 0
