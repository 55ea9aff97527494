"""Quality rules against a plain statement of each measure, and the verdict on hosts."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from lexitally.llm.host_rules import judge_documents, keep_good_documents, text_measures

WORD = re.compile("[^\x20\x09-\x0D]+")


def measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    covered = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
    seen, repeats = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeats += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), repeats, len(covered))


def test_measures_agree_with_plain_python(spark):
    rng = random.Random(3)
    pieces = ["a", "b", "é#", "x" * 70, "\n", "\n", "\t", "  ", "c d e f g h i j k", "\x00", "日本|"]
    texts = [None, "", " \n\t ", "one", "x" * 300_000, "a b c d e f g h " * 2000]
    texts += ["".join(rng.choice(pieces) + rng.choice(["", " "]) for _ in range(rng.randrange(80))) for _ in range(300)]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    got = {r.id: tuple(r.m) for r in df.select("id", text_measures("text").alias("m")).collect()}
    assert got == {i: measures(t) for i, t in enumerate(texts)}


def test_a_bad_host_takes_its_good_documents_with_it(spark):
    good = " ".join(f"w{i}" for i in range(30))
    rows = [(i, "short", "bad") for i in range(200)] + [(900, good, "bad")]
    rows += [(1000 + i, good, f"h{i % 5}") for i in range(300)] + [(2000, "short", "h1"), (2001, good, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("host", F.lit(1))
    judged = {r.doc_id: r.rules for r in judge_documents(df).collect()}
    assert not judged[900].base_failed and not judged[900].kept
    assert judged[1000].kept and judged[2001].kept and not judged[2000].kept
    kept = keep_good_documents(df)
    assert kept.columns == df.columns and kept.count() == 301


def test_an_empty_table_gives_an_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string, source string")
    assert judge_documents(df).count() == 0


def test_columns_of_the_caller_stay(spark):
    names = ["rules", "_host", "_Rejected", "host", "failed"]
    good = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, good, "a", *range(5)), (2, "short", None, *range(5))], ["doc_id", "text", "source", *names])
    assert [tuple(r) for r in keep_good_documents(docs).collect()] == [(1, good, "a", *range(5))]
