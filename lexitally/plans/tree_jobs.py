"""Training, evaluation and document counting over folder-per-class corpus trees.

The jobs here take the corpus as a table of files (``corpus_files``), the
shape Spark's ``binaryFile`` source gives a folder scan; :mod:`lexitally.cli`
runs the same steps on a real folder.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.operators import metrics, stats
from lexitally.operators.model import CLASS_COLUMNS, Model, fit as fit_model, path_exists
from lexitally.operators.split import DEFAULT_SEED, DEFAULT_TEST_FRACTION, holdout_split
from lexitally.plans.common import labelled_predictions, split_corpus
from lexitally.session import materialize, new_work_dir
from lexitally.sources import corpus_tree
from lexitally.sources.count_files import write_count_folders
from lexitally.sources.publishing import publish
from lexitally.sources.tables import read_table

PATH_SPLIT_SCHEMA = "doc_id string, label string, is_test boolean"


def corpus_file_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corpus_files")


def read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of the corpus tree: (doc_id = path, label = first folder, text)."""
    return corpus_tree.document_rows(corpus_file_table(spark, data_dir)).select("doc_id", "label", "text")


def list_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document files of the tree labelled by parent folder, contents never read."""
    return corpus_tree.listing_rows(corpus_file_table(spark, data_dir))


def count_documents(files: DataFrame) -> DataFrame:
    return stats.class_doc_counts(corpus_tree.listing_rows(files))


def write_document_counts(counts: DataFrame, out: str, mode: str = "errorifexists") -> None:
    """Write ``label<TAB>count`` lines sorted by label into one text file under ``out``."""
    (counts.select(F.concat_ws("\t", "label", F.col("n_docs").cast("string")).alias("value"), "label")
     .repartition(1).sortWithinPartitions("label").select("value")
     .write.mode(mode).text(out))


def count_corpus_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files per parent folder, written as label<TAB>count text and returned."""
    counts = count_documents(corpus_file_table(spark, data_dir))
    write_document_counts(counts, new_work_dir(spark, "filecount"))
    return counts


def train_corpus(docs: DataFrame, out: str, count_scope: str = "train", vocabulary: str = "class",
                 mode: str = "errorifexists", seed: int = DEFAULT_SEED,
                 test_fraction: float = DEFAULT_TEST_FRACTION) -> Model:
    """Split (by path), count and save a model of tree documents (doc_id, label, text).

    Writes under ``out``: the split manifest, document counts and per-class
    term counts as ``key<TAB>count`` text, and the model as Parquet tables.
    All of it appears at once: a failing step leaves ``out`` as it was.  An
    existing ``out`` is refused unless ``mode='overwrite'``, which moves it aside.
    """
    spark = docs.sparkSession
    if mode != "overwrite" and path_exists(spark, out):
        raise FileExistsError(f"{out} exists; pass mode='overwrite' to replace it")
    split = holdout_split(docs, seed=seed, test_fraction=test_fraction, caller_split=None)
    model = fit_model(split, count_scope=count_scope, vocabulary=vocabulary).validate()
    doc_counts = stats.class_doc_counts(split).select(F.col("label").alias("key"), F.col("n_docs").alias("n"))

    def write(folder: str) -> None:
        split.select("doc_id", "label", "is_test").write.parquet(f"{folder}/split")
        write_count_folders(doc_counts, model.term_counts, f"{folder}/counts")
        model.save(f"{folder}/model")

    publish(spark, out, write, overwrite=mode == "overwrite")
    return Model.load(spark, f"{out.rstrip('/')}/model")


def classify_files(model: Model, files: DataFrame) -> DataFrame:
    """Proposed class of every visible file of a tree, unfiled ones included: (doc_id, folder, predicted)."""
    proposed = model.predict(corpus_tree.unfiled_rows(files))
    return proposed.select("doc_id", corpus_tree.top_folder("doc_id").alias("folder"), "predicted")


def classify_corpus_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classification entry point: propose a class for every file with a model saved earlier, and write it down."""
    saved = fit_model(split_corpus(spark, data_dir), vocabulary="global").save(new_work_dir(spark, "model"))
    session = spark.newSession()
    proposed = materialize(classify_files(Model.load(session, saved), corpus_file_table(session, data_dir)))
    proposed.select("doc_id", "predicted").write.parquet(new_work_dir(spark, "proposed-classes"))
    return proposed


def evaluate_corpus(model: Model, docs: DataFrame, tokenizer: str = "whitespace") -> tuple[DataFrame, DataFrame]:
    """(pairs, contingency) for the documents of the model's test manifest that still exist."""
    test_ids = model.split.where(F.col("is_test")).select("doc_id")
    test = docs.join(test_ids, "doc_id", "left_semi")
    pairs = labelled_predictions(model, test, tokenizer).select("doc_id", "label", "predicted")
    return pairs, metrics.contingency(pairs, model.classes)


def train_corpus_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training entry point: split, count and save a model of the tree; returns the saved classes."""
    docs = read_corpus(spark, data_dir)
    model = train_corpus(docs, new_work_dir(spark, "tree-train"))
    return model.classes.select(*CLASS_COLUMNS)


def evaluate_corpus_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluation entry point: reload the saved model and report macro and micro averages."""
    out = new_work_dir(spark, "tree-train")
    train_corpus(read_corpus(spark, data_dir), out)
    model = Model.load(spark.newSession(), f"{out}/model")
    docs = read_corpus(model.classes.sparkSession, data_dir)
    _, table = evaluate_corpus(model, docs)
    table.write.parquet(f"{out}/contingency")
    return metrics.averages_from_table(table)


def train_evaluate_faithful(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate in the original job's mode: counts over all documents, one token per line."""
    out = new_work_dir(spark, "tree-faithful")
    docs = read_corpus(spark, data_dir)
    model = train_corpus(docs, out, count_scope="all")
    pairs, _ = evaluate_corpus(model, docs, tokenizer="line")
    return pairs.select("doc_id", "label", "predicted")


def reference_random_split_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The original evaluation: an unseeded random 10% holdout drawn anew each run.

    Held-out documents are also counted into the term counts and each line is
    scored as one token, as the original job did.  Each run draws a fresh
    seed for the hash split, so runs differ from each other while every stage
    of one run (and any recomputed task) sees the same split.
    """
    docs = read_corpus(spark, data_dir)
    split = holdout_split(docs, seed=secrets.randbelow(2**31), caller_split=None)
    model = fit_model(split, count_scope="all")
    test = split.where(F.col("is_test"))
    pairs = labelled_predictions(model, test, "line").select("doc_id", "label", "predicted")
    return metrics.averages_report(pairs, model.classes)
