"""Approximate jobs stay within their stated error of the exact values."""

from pyspark.sql import functions as F

from lexitally.functions.text import whitespace_tokens
from lexitally.operators import corpus as corpus_ops
from lexitally.plans import corpus_jobs, request_jobs
from lexitally.plans.common import corpus, split_corpus
from lexitally.sources.tables import read_table

from conftest import data_dir

SCALE = "sf0.01"


def test_class_vocabulary_within_two_percent(spark):
    exact = {r.label: r.n_terms for r in corpus_jobs.class_stats(spark, data_dir(SCALE)).collect()}
    est = {r.label: r.n_terms_estimate for r in corpus_jobs.approx_class_vocabulary(spark, data_dir(SCALE)).collect()}
    assert set(est) == set(exact)
    for label, n in exact.items():
        assert abs(est[label] - n) <= 0.02 * n


def test_class_vocabulary_in_any_order_of_rows(spark, tmp_path):
    rows = spark.range(30_000).select(F.col("id").alias("doc_id"), F.lit(1).alias("revision"), F.lit("a").alias("label"),
                                      F.concat(F.lit("w"), "id", F.lit(" v"), "id").alias("text"), F.lit(False).alias("is_test"),
                                      F.lit("s").alias("source"), F.timestamp_seconds("id").alias("added_at"))
    found = set()
    for name, ordered in (("up", rows.orderBy("doc_id")), ("down", rows.orderBy(F.desc("doc_id"))), ("mixed", rows.repartition(7))):
        ordered.write.parquet(str(tmp_path / name / "labelled_docs.parquet"))
        found.add(corpus_jobs.approx_class_vocabulary(spark, str(tmp_path / name)).first().n_terms_estimate)
    assert len(found) == 1 and abs(found.pop() - 60_000) < 1200


def test_heavy_terms_bounds(spark):
    train = split_corpus(spark, data_dir(SCALE)).where(~F.col("is_test"))
    counts = {r.term: r.n for r in train.select(F.explode(whitespace_tokens("text")).alias("term"))
              .groupBy("term").count().withColumnRenamed("count", "n").collect()}
    total = sum(counts.values())
    got = {r.term: r.n_estimate for r in corpus_jobs.approx_heavy_terms(spark, data_dir(SCALE)).collect()}
    assert {t for t, n in counts.items() if n >= 0.001 * total} <= set(got)
    for t, est in got.items():
        assert counts[t] >= 0.0009 * total
        assert counts[t] <= est <= counts[t] + 0.0001 * total


def test_token_quantiles_rank_bounds(spark):
    docs = corpus_ops.labelled(corpus(spark, data_dir(SCALE)))
    lengths = {}
    for r in docs.select("label", F.size(whitespace_tokens("text")).alias("n")).collect():
        lengths.setdefault(r.label, []).append(r.n)
    for r in corpus_jobs.approx_token_quantiles(spark, data_dir(SCALE)).collect():
        xs = sorted(lengths[r.label])
        m = len(xs)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            lo, hi = max(1, int((q - 0.01) * m)), min(m, -int(-(q + 0.01) * m // 1))
            assert v in xs[lo - 1:hi], (r.label, q, v)


def test_daily_distinct_within_two_percent(spark):
    rows = read_table(spark, data_dir(SCALE), "score_requests").where(F.col("sent_at").isNotNull())
    exact = {r.day: r.n for r in rows.groupBy(F.to_date("sent_at").alias("day"))
             .agg(F.count_distinct("request_id").alias("n")).collect()}
    est = {r.day: r.n_estimate for r in request_jobs.approx_daily_distinct_requests(spark, data_dir(SCALE)).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - n) <= 0.02 * n for d, n in exact.items())
