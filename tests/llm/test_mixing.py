"""Raking against numpy, and the shares of a sample."""

import numpy as np
import pyarrow as pa

from lexitally.llm.mixing import _profiles, mix_documents, rake


def test_rates_meet_all_margins(spark):
    rng = np.random.default_rng(2)
    rows = [(f"s{i}" if i else None, f"l{j}", float(rng.integers(50, 500))) for i in range(4) for j in range(3)]
    cells = spark.createDataFrame(rows, "source string, lang string, tokens double")
    shares = {"source": [0.3, 0.3, 0.2, 0.2], "lang": [0.4, 0.35, 0.25]}
    targets = {"source": spark.createDataFrame([(f"s{i}" if i else None, x) for i, x in enumerate(shares["source"])], "source string, share double"),
               "lang": spark.createDataFrame([(f"l{i}", x) for i, x in enumerate(shares["lang"])], "lang string, share double")}
    got = rake(cells, targets, keep_share=0.3, rounds=8).toPandas()
    got["kept"] = got["tokens"] * got["rate"]
    table, goal = np.array([r[2] for r in rows]).reshape(4, 3) * 0.3, sum(r[2] for r in rows) * 0.3
    for _ in range(8):
        table *= (np.array(shares["source"]) * goal / table.sum(axis=1))[:, None]
        table *= np.array(shares["lang"]) * goal / table.sum(axis=0)
    kept = {(r.source, r.lang): r.kept for r in got.itertuples()}
    assert np.allclose([kept[s, l] for s, l, _ in rows], table.ravel())
    assert got["rate"].between(0, 1).all()


def test_a_dominant_source_loses_weight(spark):
    rows = [(i, f"word{i} " * 20 + f"common {i % 7}", "big" if i % 10 else f"small{i % 3}", "en") for i in range(3000)]
    rows += [(5000, None, None, None), (5001, "", "big", None), (None, "a b", "big", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    sample = mix_documents(docs).toPandas()
    assert list(sample.columns) == [*docs.columns, "mix"]
    assert 0.4 < len(sample) / len(rows) < 0.6
    assert (sample["source"] == "big").mean() < 0.85
    assert mix_documents(docs.limit(0)).count() == 0


def test_characters_count_where_words_have_no_spaces():
    texts = ["two words", "日本語の文", "GPT模型 is", "", None, "élan vital", " 日 本 "]
    assert _profiles(pa.array(texts, pa.string()))[0].tolist() == [2, 5, 4, 0, 0, 2, 2]


def test_columns_of_the_caller_stay(spark):
    names = ["_source", "_lang", "_Topic", "_rate", "topic", "rate", "tokens"]
    rows = [(i, f"word{i % 9} and more", f"s{i % 2}", "en", *range(7)) for i in range(60)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", "lang", *names])
    sample = mix_documents(docs, keep_share=0.9)
    assert sample.columns == [*docs.columns, "mix"]
    assert {tuple(r)[4:11] for r in sample.collect()} == {tuple(range(7))}
