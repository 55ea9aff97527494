"""Tables that are updated by key, and output that appears whole or not at all."""

import os

import pytest
from pyspark.sql import functions as F

from lexitally.operators.model import fit
from lexitally.operators.requests import upsert_request_labels
from lexitally.plans import tree_jobs
from lexitally.plans.corpus_jobs import update_corpus
from lexitally.plans.request_jobs import update_request_labels
from lexitally.sources.publishing import KeyedTable, publish

from helpers import assert_same_rows

EXPORT = "doc_id long, revision int, label string, text string, is_test boolean, source string, added_at timestamp"


def files_of(path):
    return sorted(os.path.join(folder, name) for folder, _, names in os.walk(path) for name in names)


def test_corpus_table_keeps_higher_revisions_and_ignores_repeats(spark, tmp_root):
    table = KeyedTable(spark, f"{tmp_root}/corpus")
    first = spark.createDataFrame([(1, 2, "a", "x", None, "s", None), (2, 1, None, None, None, "s", None)], EXPORT)
    later = spark.createDataFrame([(1, 1, "old", "x", None, "s", None), (2, 2, "b", "y", True, "s", None), (3, 1, "c", "", None, "s", None)], EXPORT)
    assert update_corpus(table, first).count() == 2
    expected = [(1, 2, "a", "x", None, "s", None), (2, 2, "b", "y", True, "s", None), (3, 1, "c", "", None, "s", None)]
    assert_same_rows(update_corpus(table, later).collect(), expected)
    before = files_of(tmp_root)
    assert_same_rows(update_corpus(table, later).collect(), expected)
    assert_same_rows(update_corpus(table, first).collect(), expected)
    assert files_of(tmp_root) == before and table.version() == 2


def test_reviews_table(spark, tmp_root):
    table = KeyedTable(spark, f"{tmp_root}/reviews")
    batch = spark.createDataFrame([(1, "a", "r", 5), (1, "b", "r", 9), (1, "b", "r", 9)], "request_id long, label string, reviewer string, t long")
    batch = batch.select("request_id", "label", "reviewer", F.timestamp_seconds("t").alias("labelled_at"))
    for _ in range(2):
        row = update_request_labels(table, batch).first()
        assert (row.label, row.n_reviews, table.version()) == ("b", 2, 1)
    assert upsert_request_labels(None, batch).count() == 2


def test_failed_output_leaves_the_earlier_one(spark, tmp_root):
    path = f"{tmp_root}/out"
    publish(spark, path, lambda folder: spark.range(3).write.parquet(f"{folder}/part"))

    def fail(folder):
        spark.range(9).write.parquet(f"{folder}/part")
        raise RuntimeError("the last write failed")

    with pytest.raises(RuntimeError):
        publish(spark, path, fail, overwrite=True)
    with pytest.raises(FileExistsError):
        publish(spark, path, fail)
    assert spark.read.parquet(f"{path}/part").count() == 3 and os.listdir(tmp_root) == ["out"]
    publish(spark, path, lambda folder: spark.range(5).write.parquet(f"{folder}/part"), overwrite=True)
    assert spark.read.parquet(f"{path}/part").count() == 5
    aside, = (name for name in os.listdir(tmp_root) if name.startswith("out.replaced-"))
    assert spark.read.parquet(f"{tmp_root}/{aside}/part").count() == 3


def test_training_run_is_published_whole(spark, tmp_root, monkeypatch):
    docs = spark.createDataFrame([(f"{c}/{i}.txt", c, f"{c} x{i}") for c in "ab" for i in range(20)], "doc_id string, label string, text string")
    tree_jobs.train_corpus(docs, f"{tmp_root}/run")
    before = files_of(tmp_root)
    monkeypatch.setattr(tree_jobs.Model, "save", lambda *args, **kwargs: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        tree_jobs.train_corpus(docs, f"{tmp_root}/run", mode="overwrite")
    assert files_of(tmp_root) == before


def test_every_visible_file_gets_a_class(spark):
    docs = spark.createDataFrame([(1, "a", "apple apple", False), (2, "b", "pear", False), (3, "b", "pear", False), (4, None, "kiwi", False)],
                                 "doc_id long, label string, text string, is_test boolean")
    model = fit(docs, vocabulary="global")
    assert {r.label for r in model.classes.collect()} == {"a", "b"}
    rows = [("loose.txt", b"apple"), ("b/x.txt", b"apple apple"), ("odd/deep/y.txt", b"pear"), ("empty.txt", b""), (".hidden", b"x"), ("a/_z", b"x")]
    files = spark.createDataFrame([(p, None, len(c), c) for p, c in rows], "path string, modification_time timestamp, length long, content binary")
    assert_same_rows(tree_jobs.classify_files(model, files).collect(),
                     [("loose.txt", None, "a"), ("b/x.txt", "b", "a"), ("odd/deep/y.txt", "odd", "b"), ("empty.txt", None, "b")])
