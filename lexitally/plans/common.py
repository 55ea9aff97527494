"""Shared first steps of the jobs: the split corpus and the default model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.operators.corpus import current_corpus, labelled
from lexitally.operators.model import Model, fit
from lexitally.operators.split import holdout_split
from lexitally.sources.tables import read_table


def corpus(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """The current corpus: latest revision of every document of the export (optionally some columns)."""
    return current_corpus(read_table(spark, data_dir, "labelled_docs"), columns)


SPLIT_COLUMNS = ("doc_id", "label", "text", "is_test", "source")


def split_corpus(spark: SparkSession, data_dir: str, columns=SPLIT_COLUMNS) -> DataFrame:
    """The labelled current corpus with its split: doc_id, label, text, is_test, source.

    Pass ``columns`` without ``text`` for jobs that only count documents.
    """
    wanted = [c for c in SPLIT_COLUMNS if c in columns or c in ("doc_id", "label", "is_test")]
    docs = labelled(corpus(spark, data_dir, wanted)).select(*wanted)
    return holdout_split(docs)


def default_model(split_docs: DataFrame, **options) -> Model:
    return fit(split_docs, **options)


def held_out(split_docs: DataFrame) -> DataFrame:
    return split_docs.where(F.col("is_test"))


def labelled_predictions(model: Model, docs: DataFrame, tokenizer="whitespace", ids=("doc_id",)) -> DataFrame:
    """(model keys..., ids..., label, predicted) of every document.

    The true label rides along as an id column of the scoring, so the
    documents are read once for both sides of the pair and no join is needed.
    """
    renamed = docs.withColumnRenamed("label", "_true_label")
    return (model.predict(renamed, tokenizer, ids=(*ids, "_true_label"))
            .withColumnRenamed("_true_label", "label"))


def holdout_pairs(model: Model, split_docs: DataFrame, tokenizer: str = "whitespace") -> DataFrame:
    """(doc_id, label, predicted) for every held-out document."""
    return labelled_predictions(model, held_out(split_docs), tokenizer).select("doc_id", "label", "predicted")


def lang_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shared multi-language documents of a known ``lang``, which is their label, split by the hash rule."""
    docs = labelled(read_table(spark, data_dir, "documents").select(
        "doc_id", F.col("lang").alias("label"), "text", "source"))
    return holdout_split(docs, caller_split=None)
