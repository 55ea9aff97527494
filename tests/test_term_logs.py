"""Scoring ships sums per document and class, never a document's terms, and rare terms count like common ones."""

import math

import pytest
from pyspark.sql import functions as F

from lexitally.operators import term_logs
from lexitally.operators.model import fit
from lexitally.operators.model_set import fit_together, held_out_parts
from lexitally.plans.study_jobs import pulling_terms

WORDS = ["the", "the", "a", "goal", "match", "vote", "law", "rain", "sun", "only1", "only2"]


@pytest.fixture()
def docs(spark):
    rows = [(i, "abc"[i % 3], " ".join(WORDS[(i * j) % (3 + 4 * (i % 3))] for j in range(i % 9)), i % 4 == 0) for i in range(60)]
    return spark.createDataFrame(rows, "doc_id long, label string, text string, is_test boolean")


def test_terms_of_documents_are_not_shuffled(docs):
    plan = fit(docs).predict(docs.where("is_test"))._jdf.queryExecution().executedPlan().toString()
    assert [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "term#" in line] == []


def test_documents_get_their_sums_without_a_shuffle(docs):
    plan = fit(docs).predict(docs.where("is_test"))._jdf.queryExecution().executedPlan().toString()
    assert [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "doc_id#" in line] == []


def test_sums_of_many_classes_share_rows(spark):
    docs = spark.createDataFrame([(i, f"label{i:02}", "the " * (i + 1), False) for i in range(40)], "doc_id long, label string, text string, is_test boolean")
    read = docs.select("doc_id", F.split("text", " ").alias("_terms"))
    sums = fit(docs).term_logs().documents(read, ["doc_id"])
    assert sums.count() == 40 and sums.agg(F.max(F.size("_seen"))).first()[0] == 40


def test_documents_that_share_an_id_keep_their_rows(docs):
    twice = docs.unionByName(docs)
    assert fit(docs).predict(twice).count() == 120


@pytest.mark.parametrize("room", [0, 700])
def test_rare_terms_count_too(docs, monkeypatch, room):
    def results():
        model = fit(docs)
        wrong = docs.withColumn("predicted", F.lit("a")).where("label != 'a'").drop("is_test")
        parted = docs.withColumn("trains", F.array(~F.col("is_test"), F.col("is_test")))
        models = fit_together(parted, parted, 2, ("class", "global"))
        found = [model.score(docs).withColumn("log_score", F.round("log_score", 9)),
                 pulling_terms(model, wrong).withColumn("pull", F.round("pull", 9)),
                 models.predict(docs), models.predict(held_out_parts(parted))]
        return model.term_logs().rare, [sorted(df.collect()) for df in found]

    rare, expected = results()
    assert rare is None and all(expected)
    monkeypatch.setattr(term_logs, "COMMON_BYTES", room)
    rare, found = results()
    assert rare.count() > 0
    assert found == expected


def test_counts_of_many_models_take_little_room(docs, monkeypatch):
    parted = docs.withColumn("trains", F.array(*[F.col("doc_id") % 40 != i for i in range(40)]))
    monkeypatch.setattr(term_logs, "COMMON_BYTES", 6000)
    assert fit_together(parted, parted, 40).term_logs().rare is None


def test_counts_beyond_32_bits(spark):
    counts = spark.createDataFrame([("a", "the", [2 ** 40, 3]), ("b", "the", [0, 1])], "label string, term string, n array<bigint>")
    logs = term_logs.term_logs(counts, term_logs.class_places(counts), n_parts=2)
    docs = spark.createDataFrame([(1, ["the", "new"])], "doc_id long, _terms array<string>")
    assert logs.documents(docs, ["doc_id"]).first()["_seen"] == pytest.approx([math.log1p(n) for n in (2 ** 40, 3, 0, 1)])
