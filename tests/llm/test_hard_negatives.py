"""Hard negatives against all scores computed one by one."""

import math
import random

import pytest
from pyspark.sql import functions as F

from lexitally.llm import hard_negatives as mining
from lexitally.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, rank string"


def brute_force(rows, is_anchor):
    known = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
             if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]

    def first(anchor, wanted, n):
        scored = [(-sum(x * y for x, y in zip(anchor[1], v)), i) for i, v, label in known if i != anchor[0] and (label == anchor[2]) == wanted]
        return [(-s, i) for s, i in sorted(scored)][:n]

    out = []
    for anchor in (row for row in known if is_anchor(row[0])):
        others = first(anchor, False, None)
        for p, positive in first(anchor, True, 5):
            near = [(s, i) for s, i in others if 50 * p <= 100 * s <= 95 * p][:3]
            out += [(anchor[0], positive, rank + 1, i, p, s) for rank, (s, i) in enumerate(near)]
    return sorted(out)


def exact(x):
    """A number near x that a 32-bit float holds exactly."""
    return math.floor(x * 4096) / 4096


def vectors(rng, n, width=12):
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(6)]
    rows = []
    for i in range(n):
        centre, size = rng.choice(centres), rng.choice([0.2, 1, 1, 3])
        rows.append((i, [exact((c + rng.gauss(0, 0.5)) * size / 4) for c in centre], rng.randrange(4)))
    same = rows[10][1]
    rows += [(n + i, same, i % 3) for i in range(40)]
    return rows + [(n + 50, None, 1), (n + 51, same, None), (n + 52, [math.nan] * width, 1), (n + 53, [None] * width, 1),
                   (n + 54, [math.inf] + same[1:], 2), (n + 55, [0.0] * width, 2), (n + 56, same[:3], 2), (n + 57, [], 1)]


@pytest.mark.parametrize("bucket,chunk,cost", [(2048, 8192, 8), (16, 10, 1)])
def test_agrees_with_all_scores(spark, monkeypatch, bucket, chunk, cost):
    monkeypatch.setattr(mining, "BUCKET_ROWS", bucket)
    monkeypatch.setattr(mining, "CHUNK", chunk)
    monkeypatch.setattr(mining, "CANDIDATE_COST", cost)
    rows = vectors(random.Random(5), 400)
    df = spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA).repartition(3)
    got = sorted(tuple(r) for r in hard_negatives(df, F.col("vec_id") % 9 == 1).collect())
    want = brute_force(rows, lambda i: i % 9 == 1)
    assert len(want) > 300 and got == want


def test_tables_without_anchors_or_rows(spark):
    df = spark.createDataFrame([(1, [0.5], 1, "", "")], SCHEMA)
    assert hard_negatives(df, F.col("vec_id") > 5).collect() == []
    assert hard_negatives(df.limit(0), F.lit(True)).collect() == []
