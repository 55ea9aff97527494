"""One-pass experiments against brute force: one separate fit per fold, seed or fraction."""

import pytest
from pyspark.sql import functions as F

from lexitally.functions.text import hash_bucket
from lexitally.operators import metrics
from lexitally.operators.model import fit
from lexitally.plans import experiment_jobs
from lexitally.plans.common import holdout_pairs, split_corpus

from conftest import data_dir

SCALE = "sf0.001"


def brute(model_docs, test_docs):
    model = fit(model_docs)
    predicted = model.predict(test_docs)
    pairs = test_docs.select("doc_id", "label").join(predicted, "doc_id", "left")
    table = metrics.contingency(pairs, model.classes)
    n_correct = pairs.where(F.col("label") == F.col("predicted")).count()
    return pairs.count(), n_correct, metrics.micro_average(table).first().f1, metrics.macro_average(table).first().f1


def test_kfold_matches_separate_fits(spark):
    docs = split_corpus(spark, data_dir(SCALE)).drop("is_test").withColumn(
        "fold", (hash_bucket("doc_id", 42) % 5).cast("int")).cache()
    got = {r.fold: r for r in experiment_jobs.kfold_cross_validation(spark, data_dir(SCALE)).collect()}
    for f in range(5):
        split = docs.withColumn("is_test", F.col("fold") == f)
        n, ok, micro, macro = brute(split, split.where("is_test"))
        assert (got[f].n_test, got[f].n_correct) == (n, ok)
        assert got[f].micro_f1 == pytest.approx(micro) if micro is not None else got[f].micro_f1 is None
        assert got[f].macro_f1 == pytest.approx(macro) if macro is not None else got[f].macro_f1 is None


def test_repeated_seeds_match_separate_fits(spark):
    docs = split_corpus(spark, data_dir(SCALE)).drop("is_test").cache()
    got = {r.seed: r for r in experiment_jobs.repeated_holdout_seeds(spark, data_dir(SCALE)).collect()}
    assert sorted(got) == list(range(1, 11))
    for seed in (1, 7):
        split = docs.withColumn("is_test", hash_bucket("doc_id", seed) < 1000)
        n, ok, _, _ = brute(split, split.where("is_test"))
        assert (got[seed].n_test, got[seed].n_correct) == (n, ok)


def test_learning_curve_matches_separate_fits(spark):
    docs = split_corpus(spark, data_dir(SCALE)).withColumn("b", hash_bucket("doc_id", 7)).cache()
    got = {round(r.fraction, 1): r for r in experiment_jobs.learning_curve(spark, data_dir(SCALE)).collect()}
    assert sorted(got) == [round(0.1 * k, 1) for k in range(1, 11)]
    for k in (3, 10):
        chosen = docs.where(F.col("is_test") | (F.col("b") < 1000 * k))
        n, ok, micro, _ = brute(chosen, chosen.where("is_test"))
        assert got[k / 10].n_correct == ok
        assert got[k / 10].n_train == chosen.where(~F.col("is_test")).count()


def test_default_pairs_cover_every_held_out_document(spark):
    docs = split_corpus(spark, data_dir(SCALE))
    pairs = holdout_pairs(fit(docs), docs)
    assert pairs.count() == docs.where("is_test").count()
    assert pairs.where(F.col("predicted").isNull()).count() == 0
