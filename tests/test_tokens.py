"""Tokenizers: whitespace tokens and line tokens, including awkward characters."""

import pytest
from pyspark.sql import functions as F

from lexitally.functions.text import hash_bucket, line_tokens, whitespace_tokens

CASES = [
    ("", [], []),
    ("\n", [], [""]),
    ("a", ["a"], ["a"]),
    ("a\n", ["a"], ["a"]),
    ("a\n\n", ["a"], ["a", ""]),
    ("a\r\nb\rc\n", ["a", "b", "c"], ["a", "b", "c"]),
    (" A a,\tb\x0cc\x0bd e\xa0f ", ["A", "a,", "b", "c\x0bd", "e\xa0f"], [" A a,\tb\x0cc\x0bd e\xa0f "]),
    ("x​y  Ünḯ", ["x​y", "Ünḯ"], ["x​y  Ünḯ"]),
]


@pytest.mark.parametrize("text,words,lines", CASES)
def test_tokenizers(spark, text, words, lines):
    df = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = df.select(whitespace_tokens("text").alias("w"), line_tokens("text").alias("l")).first()
    assert row.w == words
    assert row.l == lines


def test_hash_bucket_matches_known_split(spark):
    # Held-out ids below 100 with seed 42 and fraction 0.1.
    ids = spark.range(100).select(F.col("id").alias("doc_id"))
    held = sorted(r.doc_id for r in ids.where(hash_bucket("doc_id", 42) < 1000).collect())
    assert held == [22, 26, 30, 38, 42, 51, 59, 87, 91]
