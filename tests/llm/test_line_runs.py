"""Repeated passages against a search of every run of lines."""

import random

from lexitally.llm.line_runs import keep_first_copies, remove_later_copies


def expected(texts, min_words):
    """Lines that lie in a run of enough words which also occurs earlier."""
    docs = [[(i, line) for i, line in enumerate((t or "").split("\n")) if line.split()] for t in texts]
    seen, gone = set(), set()
    for d, lines in enumerate(docs):
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = tuple(line for _, line in lines[start:end])
                if sum(len(line.split()) for line in run) >= min_words:
                    if run in seen:
                        gone.update((d, i) for i, _ in lines[start:end])
                    seen.add(run)
    return {d: "\n".join(x for i, x in enumerate(t.split("\n")) if (d, i) not in gone) if t else t for d, t in enumerate(texts)}


def test_later_copies_go_and_the_rest_stays(spark):
    rng = random.Random(8)
    pool = ["a b", "c", "d e f", "g h i j k l m", "  ", ""]
    texts = [None, "", "\n\n"] + ["\n".join(rng.choice(pool) for _ in range(rng.randrange(1, 14))) for _ in range(40)]
    texts += [texts[5], "a b\n" * 30, " ".join(f"w{i}" for i in range(20))] * 2
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, doc int")
    got = {r.doc_id: r.text for r in remove_later_copies(df.repartition(4), min_words=8).collect()}
    assert got == expected(texts, 8)


def test_emptied_documents_are_dropped(spark):
    passage = "\n".join(" ".join(f"w{i}{k}" for k in range(20)) for i in range(3))
    rows = [(1, passage, "x"), (2, f"own line\n{passage}\nend", "y"), (3, passage, "z"), (4, None, None), (5, "", "e"), (4, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = keep_first_copies(df)
    assert kept.columns == df.columns
    assert sorted((r.doc_id, r.text) for r in kept.where("text is not null").collect()) == [(1, passage), (2, "own line\nend"), (5, "")]
    assert kept.where("text is null").count() == 2
    assert keep_first_copies(df.limit(0)).count() == 0


def test_columns_of_the_caller_stay(spark):
    passage = "\n".join(" ".join(f"w{i}{k}" for k in range(20)) for i in range(3))
    names = ["lines", "_doc", "_Runs", "doc", "start"]
    docs = spark.createDataFrame([(1, passage, *range(5)), (2, f"own\n{passage}", *range(5))], ["doc_id", "text", *names])
    assert sorted(tuple(r) for r in keep_first_copies(docs).collect()) == [(1, passage, *range(5)), (2, "own", *range(5))]
