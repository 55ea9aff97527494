"""Model-selection experiments: option grid, k-fold, repeated splits and learning curve.

Each experiment fits many models on parts of one corpus.  All of them come from
one pass over the tokens, and every held-out document meets the term table
once, whatever the number of models (see ``operators.model_set``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.text import hash_bucket
from lexitally.operators import metrics
from lexitally.operators.model_set import ModelSet, fit_together, held_out_parts
from lexitally.operators.split import holdout_flag
from lexitally.plans.common import held_out, labelled_predictions, split_corpus

N_FOLDS = 5
SEEDS = list(range(1, 11))
CURVE_STEPS = 10
CURVE_SEED = 7


def fit_parts(spark: SparkSession, data_dir: str, trains: list[Column],
              vocabularies=("class",)) -> tuple[DataFrame, ModelSet]:
    """The labelled corpus with its parts, and the models of the parts.

    ``trains`` tells for each part whether a document (doc_id, is_test) trains
    its model (true), is held out (false) or isn't in it (NULL).
    """
    parts = F.array(*trains)
    docs = split_corpus(spark, data_dir).withColumn("trains", parts)
    members = split_corpus(spark, data_dir, ("label",)).withColumn("trains", parts)
    return docs, fit_together(docs, members, len(trains), vocabularies)


def _summary(table: DataFrame, keys: list[str]) -> DataFrame:
    """Per model: n_test, n_correct, macro averages and micro F1, all from the contingency table."""
    counts = metrics.totals(table, keys).withColumnRenamed("n_evaluated", "n_test")
    macro = metrics.macro_average(table, keys).select(
        *keys, F.col("precision").alias("macro_precision"), F.col("recall").alias("macro_recall"),
        F.col("f1").alias("macro_f1"))
    micro = metrics.micro_average(table, keys).select(*keys, F.col("f1").alias("micro_f1"))
    return counts.join(macro, keys, "full").join(micro, keys, "full")


def option_grid_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out results of all eight combinations of vocabulary, count scope and scoring tokenizer.

    The count scopes are two parts that differ in their counts only: 'all'
    counts the terms of held-out documents too.  Priors come from training
    documents in both.
    """
    docs = split_corpus(spark, data_dir)
    members = split_corpus(spark, data_dir, ("label",)).withColumn("trains", F.array(~F.col("is_test"), ~F.col("is_test")))
    counted = docs.withColumn("trains", F.array(~F.col("is_test"), F.lit(True)))
    model = fit_together(counted, members, 2, ("class", "global"))
    tokenizers = F.explode(F.array(F.lit("whitespace"), F.lit("line"))).alias("tokenizer")
    test = held_out(docs).select("doc_id", "label", "text", tokenizers)
    pairs = labelled_predictions(model, test, tokenizer=F.col("tokenizer"), ids=("tokenizer", "doc_id"))
    keys = ["vocabulary", "part", "tokenizer"]
    table = metrics.contingency(pairs, model.classes.select("vocabulary", "part", "label", tokenizers), keys)
    scope = F.when(F.col("part") == 0, "train").otherwise("all").alias("count_scope")
    return _summary(table, keys).select("vocabulary", scope, "tokenizer", "n_test", "n_correct", "macro_f1", "micro_f1")


def kfold_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold cross-validation of the default model; the caller's split is ignored."""
    fold = hash_bucket("doc_id", 42) % N_FOLDS
    docs, model = fit_parts(spark, data_dir, [fold != f for f in range(N_FOLDS)])
    return _judge_parts(docs, model).select(
        F.col("part").alias("fold"), "n_test", "n_correct", "macro_precision", "macro_recall", "macro_f1", "micro_f1")


def repeated_holdout_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy under ten split seeds; the caller's split is ignored.

    A document is held out under about one seed in ten, so scoring the held-out
    documents of all seeds costs about one pass over the corpus.
    """
    docs, model = fit_parts(spark, data_dir, [~holdout_flag(seed=s) for s in SEEDS])
    return _judge_parts(docs, model).select(
        (F.col("part") + SEEDS[0]).alias("seed"), "n_test", "n_correct", "macro_f1", "micro_f1")


def _judge_parts(docs: DataFrame, model: ModelSet) -> DataFrame:
    """Results of each part's model on the documents that the part holds out."""
    pairs = labelled_predictions(model, held_out_parts(docs))
    return _summary(metrics.contingency(pairs, model.classes.select("part", "label"), ["part"]), ["part"])


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy as the share of training documents used grows from 10% to 100%.

    Training documents fall into ten nested subsets by a second hash bucket.
    """
    bucket = hash_bucket("doc_id", CURVE_SEED)
    docs, model = fit_parts(spark, data_dir, [
        F.when(F.col("is_test"), False).when(bucket * CURVE_STEPS < 10000 * step, True)
        for step in range(1, CURVE_STEPS + 1)])
    pairs = labelled_predictions(model, held_out(docs))
    table = metrics.contingency(pairs, model.classes.select("part", "label"), ["part"])
    n_train = model.classes.groupBy("part").agg(F.sum("n_train").cast("long").alias("n_train"))
    return (_summary(table, ["part"]).join(n_train, "part", "left")
            .select(((F.col("part") + 1) / F.lit(float(CURVE_STEPS))).alias("fraction"),
                    F.coalesce("n_train", F.lit(0)).cast("long").alias("n_train"), "n_correct", "micro_f1"))
