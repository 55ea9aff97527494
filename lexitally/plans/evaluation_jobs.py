"""Evaluation jobs: contingency, averages and error analysis of held-out predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.ratios import ratio
from lexitally.operators import metrics, stats
from lexitally.operators.model import Model, fit as fit_model
from lexitally.operators.model_set import fit_together, held_out_parts
from lexitally.operators.split import holdout_split
from lexitally.plans.common import held_out, holdout_pairs, labelled_predictions, lang_documents, split_corpus
from lexitally.sources.tables import read_table


def _default_pairs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Model, DataFrame]:
    docs = split_corpus(spark, data_dir)
    model = fit_model(docs)
    return holdout_pairs(model, docs), model, docs


def contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-vs-rest table of every class for the held-out predictions."""
    pairs, model, _ = _default_pairs(spark, data_dir)
    return metrics.contingency(pairs, model.classes)


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support of each class."""
    pairs, model, _ = _default_pairs(spark, data_dir)
    return metrics.per_class_metrics(metrics.contingency(pairs, model.classes))


def macro_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Macro precision and recall, and F1 as the harmonic mean of the two."""
    pairs, model, _ = _default_pairs(spark, data_dir)
    return metrics.macro_average(metrics.contingency(pairs, model.classes))


def micro_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Micro precision, recall and F1 from the summed cells."""
    pairs, model, _ = _default_pairs(spark, data_dir)
    return metrics.micro_average(metrics.contingency(pairs, model.classes))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out documents per (true, predicted) pair that occurs."""
    pairs, _, _ = _default_pairs(spark, data_dir)
    return metrics.confusion_matrix(pairs)


def wrong_with_gap(model: Model, docs: DataFrame) -> DataFrame:
    """Documents (doc_id, label, text, source) the model gets wrong, with the score gap to their label.

    gap = log_score of the predicted class minus that of the true class; it is
    NULL when the true class has no score (a class that cannot be predicted).
    """
    # The true label and the feed ride along as one id column of the scoring, so the documents
    # are read once; packed in a struct, a NULL feed still matches itself in the join.
    carried = docs.select("doc_id", F.struct("label", "source").alias("_carry"), "text")
    ranked = model.scores_per_document(carried, ids=("doc_id", "_carry"))
    best = F.array_min(F.transform("_scores", lambda s: F.struct(
        (-F.round(s["log_score"], 6)).alias("neg"), s["label"].alias("label"), s["log_score"].alias("score"))))
    joined = ranked.select("doc_id", "_carry.label", "_carry.source", "_scores", best.alias("best"))
    true_score = F.filter("_scores", lambda s: s["label"] == F.col("label"))
    return (joined.where(F.col("best.label") != F.col("label"))
            .select("doc_id", "label", F.col("best.label").alias("predicted"), "source",
                    (F.col("best.score") - F.try_element_at(true_score, F.lit(1)).getField("log_score"))
                    .alias("gap")))


def misclassified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wrongly classified held-out documents with the score gap to their true class."""
    docs = split_corpus(spark, data_dir)
    return wrong_with_gap(fit_model(docs), held_out(docs))


def suspect_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training documents whose own label loses to another class under the model they trained.

    A document the fitted model cannot reproduce, even though its own tokens
    are in the counts, is a candidate for a wrong label; the larger the gap,
    the stronger the suspicion.  Every such document is listed.
    """
    docs = split_corpus(spark, data_dir)
    return wrong_with_gap(fit_model(docs), docs.where(~F.col("is_test")))


CALIBRATION_BANDS = 10


def calibration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy per band of the winning class's posterior probability.

    Each held-out document's posterior (softmax of its log scores) for the
    predicted class falls in one of ten equal bands of [0, 1]; per band the
    report gives documents, correct ones, mean confidence and accuracy, so a
    reader can see whether a confidence of 0.9 means nine in ten right.
    Only K-entry arrays per document and a ten-row aggregate are involved.
    """
    docs = split_corpus(spark, data_dir)
    test = held_out(docs)
    scored = fit_model(docs).scores_per_document(test)
    top = F.array_max(F.transform("_scores", lambda s: s["log_score"]))
    best = F.array_min(F.transform("_scores", lambda s: F.struct(
        (-F.round(s["log_score"], 6)).alias("neg"), s["label"].alias("label"), s["log_score"].alias("score"))))
    z = F.aggregate("_scores", F.lit(0.0), lambda acc, s: acc + F.exp(s["log_score"] - F.col("_m")))
    conf = (scored.withColumn("_m", top)
            .select("doc_id", best.alias("best"), (F.exp(best["score"] - F.col("_m")) / z).alias("confidence")))
    rows = (test.select("doc_id", "label").join(conf, "doc_id", "left")
            .where(F.col("confidence").isNotNull())
            .select(F.least(F.floor(F.col("confidence") * CALIBRATION_BANDS), F.lit(CALIBRATION_BANDS - 1))
                    .cast("int").alias("band"),
                    "confidence", (F.col("best.label") == F.col("label")).alias("correct")))
    return (rows.groupBy("band")
            .agg(F.count(F.lit(1)).alias("n_docs"), F.count_if("correct").alias("n_correct"),
                 F.avg("confidence").alias("mean_confidence"))
            .select((F.col("band") / F.lit(float(CALIBRATION_BANDS))).alias("band_low"),
                    ((F.col("band") + 1) / F.lit(float(CALIBRATION_BANDS))).alias("band_high"),
                    "n_docs", "n_correct", "mean_confidence",
                    ratio("n_correct", "n_docs").alias("accuracy")))


def accuracy_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of held-out documents classified correctly per supplying feed."""
    docs = split_corpus(spark, data_dir)
    model = fit_model(docs)
    test = held_out(docs)
    pairs = test.select("doc_id", "label", "source").join(model.predict(test), "doc_id", "left")
    return metrics.accuracy(pairs, by=["source"]).select("source", "n_test", "n_correct", "accuracy")


def constant_guess(split_docs: DataFrame, keys=()) -> DataFrame:
    """Accuracy on held-out documents of always guessing the class with most training documents."""
    k = list(keys)
    counts = stats.split_doc_counts(split_docs, k)
    top = counts.groupBy(*k).agg(F.min(F.struct((-F.col("n_train")).alias("neg"), F.col("label"))).alias("t"))
    top = top.select(*k, F.col("t.label").alias("guess"))
    n_test = counts.groupBy(*k).agg(F.sum("n_test").cast("long").alias("n_test"))
    if k:
        joined = (counts.join(top, k).where(F.col("label") == F.col("guess"))
                  .select(*k, "guess", F.col("n_test").alias("n_correct")).join(n_test, k, "right"))
    else:
        joined = (stats.attach_per_model(counts, top).where(F.col("label") == F.col("guess"))
                  .select("guess", F.col("n_test").alias("n_correct")))
        joined = stats.attach_per_model(n_test, joined)
    return joined.select(*k, F.col("guess").alias("label"), "n_test",
                         F.coalesce("n_correct", F.lit(0)).cast("long").alias("n_correct"),
                         ratio("n_correct", "n_test").alias("accuracy"))


def constant_guess_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of always predicting the commonest training class."""
    return constant_guess(split_corpus(spark, data_dir, ("doc_id", "label", "is_test")))


def classify_documents_lang(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every held-out shared document, from a model fitted on the others."""
    docs = lang_documents(spark, data_dir)
    return holdout_pairs(fit_model(docs), docs)


def evaluate_documents_lang(spark: SparkSession, data_dir: str) -> DataFrame:
    """Macro and micro averages of the language model on the held-out shared documents."""
    docs = lang_documents(spark, data_dir)
    model = fit_model(docs)
    return metrics.averages_report(holdout_pairs(model, docs), model.classes)


def evaluate_binary_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality and toxicity labels under both vocabulary modes, against a constant guess.

    The two targets are parts of one corpus, in which a document appears once
    per target.  Both vocabulary modes share the counts and the sums over them.
    """
    labelled_docs = (read_table(spark, data_dir, "documents").select("doc_id", "text")
                     .join(read_table(spark, data_dir, "labels"), "doc_id"))
    by_target = labelled_docs.select(
        "doc_id", "text",
        F.explode(F.array(
            F.struct(F.lit("quality").alias("target"), F.col("quality").cast("string").alias("label")),
            F.struct(F.lit("toxic").alias("target"), F.col("toxic").cast("string").alias("label")))).alias("t")
    ).select("doc_id", "t.target", "t.label", "text").where(F.col("label").isNotNull())
    docs = holdout_split(by_target, caller_split=None)
    part = F.when(F.col("target") == "quality", 0).otherwise(1)
    docs = docs.withColumn("trains", F.array(*[F.when(part == i, ~F.col("is_test")) for i in range(2)]))
    model = fit_together(docs, docs, 2, ("class", "global"))
    pairs = labelled_predictions(model, held_out_parts(docs.select("doc_id", "label", "text", "trains")))
    report = metrics.averages_report(pairs, model.classes, keys=["part", "vocabulary"])
    report = report.withColumn("target", F.when(F.col("part") == 0, "quality").otherwise("toxic"))
    guess = constant_guess(docs, keys=["target"]).select("target", F.col("accuracy").alias("constant_accuracy"))
    return (report.join(guess, "target", "left")
            .select("target", "vocabulary", "average", "precision", "recall", "f1", "constant_accuracy"))
