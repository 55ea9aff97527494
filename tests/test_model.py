"""The model on a five-document example whose scores can be checked by hand.

Documents 1-4 train two classes; document 5 is held out.  The expected
scores come from the smoothed formula evaluated by hand.
"""

import math

import pytest
from pyspark.sql import functions as F

from lexitally.operators.model import Model, fit

DOCS = [
    (1, "china", "Chinese Beijing Chinese", False),
    (2, "china", "Chinese Chinese Shanghai", False),
    (3, "china", "Chinese Macao", False),
    (4, "other", "Tokyo Japan Chinese", False),
    (5, "china", "Chinese Chinese Chinese Tokyo Japan", True),
]
SCHEMA = "doc_id long, label string, text string, is_test boolean"


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame(DOCS, SCHEMA)


def scores(model, df, tokenizer="whitespace"):
    return {(r.doc_id, r.label): r.log_score for r in model.score(df, tokenizer).collect()}


@pytest.mark.parametrize("scope,vocab,d_china,d_other,s_china,s_other,winner", [
    ("train", "class", 12, 6, -7.454720, -6.591674, "other"),
    ("all", "class", 19, 6, -7.149692, -6.591674, "other"),
    ("train", "global", 14, 9, -8.225473, -8.618999, "china"),
])
def test_modes(spark, docs, scope, vocab, d_china, d_other, s_china, s_other, winner):
    model = fit(docs, count_scope=scope, vocabulary=vocab)
    classes = {r.label: r for r in model.classes.collect()}
    assert classes["china"].denominator == d_china
    assert classes["other"].denominator == d_other
    assert classes["china"].log_prior == pytest.approx(math.log(2 / 3))
    test = docs.where("is_test")
    s = scores(model, test)
    assert s[(5, "china")] == pytest.approx(s_china, abs=1e-6)
    assert s[(5, "other")] == pytest.approx(s_other, abs=1e-6)
    assert model.predict(test).first().predicted == winner
    # One word per line scores the same under the line tokenizer.
    lines = test.withColumn("text", F.regexp_replace("text", " ", "\n"))
    s2 = scores(model, lines, "line")
    assert s2[(5, "china")] == pytest.approx(s_china, abs=1e-6)


@pytest.mark.parametrize("text,tokenizer,s_china,s_other,winner", [
    (None, "whitespace", -0.405465, -1.098612, "china"),
    ("", "line", -0.405465, -1.098612, "china"),
    ("Paris", "whitespace", -2.890372, -2.890372, "china"),
    ("Chinese Chinese Chinese Tokyo Japan", "line", -2.890372, -2.890372, "china"),
    ("Macao\n\n", "whitespace", -2.197225, -2.890372, "china"),
    ("Macao\n\n", "line", -4.682131, -4.682131, "china"),
])
def test_scoring_edge_cases(spark, docs, text, tokenizer, s_china, s_other, winner):
    model = fit(docs)
    probe = spark.createDataFrame([(9, text)], "doc_id long, text string")
    s = scores(model, probe, tokenizer)
    assert s[(9, "china")] == pytest.approx(s_china, abs=1e-6)
    assert s[(9, "other")] == pytest.approx(s_other, abs=1e-6)
    assert model.predict(probe, tokenizer).first().predicted == winner


def test_laws(spark, docs):
    model = fit(docs)
    priors = [r.log_prior for r in model.classes.collect()]
    assert sum(math.exp(p) for p in priors) == pytest.approx(1.0)
    sums = (model.term_likelihoods().groupBy("label")
            .agg(F.sum(F.exp("log_likelihood")).alias("s")).collect())
    for r in sums:
        assert r.s == pytest.approx(1.0)


def test_class_without_training_text_is_not_a_candidate(spark):
    rows = DOCS + [(6, "empty", "", False), (7, "held", "x y", True)]
    model = fit(spark.createDataFrame(rows, SCHEMA))
    classes = {r.label: r for r in model.classes.collect()}
    assert classes["empty"].denominator == 0 and classes["held"].n_train == 0
    # Both still count in K: N = 5 training documents, K = 4 classes.
    assert classes["china"].log_prior == pytest.approx(math.log(4 / 9))
    labels = {r.label for r in model.score(spark.createDataFrame([(9, "x")], "doc_id long, text string")).collect()}
    assert labels == {"china", "other"}


def test_fit_fails_when_no_class_can_be_predicted(spark):
    only_test = spark.createDataFrame([(1, "a", "x", True), (2, "b", "", False)], SCHEMA)
    with pytest.raises(ValueError):
        fit(only_test).validate()


def test_holdout_edit_leaves_default_model_unchanged(spark, docs):
    edited = docs.withColumn("text", F.when(F.col("is_test"), F.lit("totally different words")).otherwise(F.col("text")))
    a = sorted(tuple(r) for r in fit(docs).term_counts.collect())
    b = sorted(tuple(r) for r in fit(edited).term_counts.collect())
    assert a == b


def test_save_and_load_round_trip(spark, docs, tmp_root):
    model = fit(docs)
    path = model.save(f"{tmp_root}/model")
    with pytest.raises(FileExistsError):
        model.save(path)
    loaded = Model.load(spark.newSession(), path)
    assert sorted(tuple(r) for r in loaded.classes.collect()) == sorted(tuple(r) for r in model.classes.collect())
    test = docs.where("is_test")
    assert loaded.predict(test).collect() == model.predict(test).collect()
    assert loaded.split.count() == 5
