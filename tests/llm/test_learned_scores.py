"""Held-out accuracy of the learned language and quality scores on made-up texts."""

import random

import pytest

from lexitally.llm import language_id, quality_neighbours


def test_held_out_texts(spark):
    rng = random.Random(1)
    parts = {"x": ["the", "ing", "and"], "y": ["der", "ung", "sch"]}
    say = lambda lang, mark: " ".join("".join(rng.choices(parts[lang], k=3)) + mark for _ in range(30))
    rows = [(i, say(lang := "xy"[i % 2], "***" if i % 3 == 0 else ""), lang, int(i % 3 > 0)) for i in range(240)]
    docs = spark.createDataFrame([*rows, (900, None, None, None), (901, "12 !", "x", None)], "doc_id long, text string, lang string, label int")
    trees = language_id.train(docs.where("doc_id < 160"))
    model = quality_neighbours.train(docs.where("doc_id < 160"))
    for r in docs.where("doc_id >= 160").select("*", language_id.language_of("text", trees).alias("p"), quality_neighbours.quality_of("text", model).alias("q")).collect():
        assert 0 <= r.q <= 1 and 0 <= r.p.score <= 1
        assert r.p.lang == (r.lang if r.doc_id < 900 else "und")
        assert r.doc_id >= 900 or (r.q >= 0.5) == bool(r.label)


@pytest.mark.parametrize("flaw", ["keywords", "disorder"])
def test_low_quality_that_lies_in_the_words(spark, flaw):
    """Made-up sentences against keyword lists and disordered words of the same lengths, without punctuation."""
    rng = random.Random(5)
    kinds = [["the", "one", "her"], ["cat", "dog", "man", "fox"], ["saw", "met", "fed", "hit"], ["our", "his", "any"], ["cow", "hen", "pig", "ram"]]
    adverts = ["buy", "win", "hot", "bet", "vip", "pro", "max", "top", "now", "fun"]

    def say(good):
        words = [rng.choice(kind) for _ in range(12) for kind in kinds]
        if not good:
            words = rng.choices(adverts, k=len(words)) if flaw == "keywords" else rng.sample(words, len(words))
        return " ".join(words)

    docs = spark.createDataFrame([(i, say(i % 2), i % 2) for i in range(300)], "doc_id long, text string, label int")
    model = quality_neighbours.train(docs.where("doc_id < 200"))
    held_out = docs.where("doc_id >= 200").select("label", quality_neighbours.quality_of("text", model).alias("q")).collect()
    assert sum((r.q >= 0.5) == bool(r.label) for r in held_out) >= 95
