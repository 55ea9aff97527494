"""Studies of the model with one vocabulary size for all classes: what it needs, how it errs, how it would have done."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitally.functions.ratios import ratio
from lexitally.functions.text import week_start, whitespace_tokens
from lexitally.operators import metrics, stats
from lexitally.operators.model import Model, build_classes, fit
from lexitally.operators.model_set import fit_together
from lexitally.operators.ranking import with_positions
from lexitally.operators.selection import term_information
from lexitally.operators.term_logs import class_places
from lexitally.operators.tokens import term_frequencies
from lexitally.plans.common import held_out, holdout_pairs, labelled_predictions, split_corpus
from lexitally.session import materialize
from lexitally.sources.tables import read_table

VOCABULARY_CUTS = (100, 1000, 10_000, 100_000)
EXPLAINED_TERMS = 5


def term_selection_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy when only the most informative terms are kept, for several vocabulary sizes.

    All sizes share one ranking, one table of counts and one scoring.
    """
    docs = split_corpus(spark, data_dir)
    valued = term_information(docs.where("not is_test"))
    ranked = with_positions(valued, [-F.round("information", 9), F.col("term")]).where(F.col("position") <= max(VOCABULARY_CUTS))
    sizes = F.array(*map(F.lit, VOCABULARY_CUTS)).cast("array<bigint>")
    kept = materialize(ranked.select("term", F.explode(F.filter(sizes, lambda n: n >= F.col("position"))).alias("max_terms")))
    key = ["max_terms"]
    counts = materialize(stats.term_counts(docs).join(F.broadcast(kept), "term").select(*key, "label", "term", "n"))
    each = F.explode(sizes).alias("max_terms")
    model = Model(materialize(build_classes(docs.select(each, "label", "is_test"), counts, "global", key)), counts, keys=tuple(key))
    test = held_out(docs)
    terms = test.select("doc_id", F.col("label").alias("true_label"), F.explode(whitespace_tokens("text")).alias("term")).join(F.broadcast(kept), "term")
    predicted = model.predict_terms(test.select(each, "doc_id", F.col("label").alias("true_label")), terms, ["doc_id", "true_label"])
    results = predicted.groupBy(*key).agg(F.count(F.lit(1)).alias("n_test"), F.count_if(F.col("predicted") == F.col("true_label")).alias("n_correct"))
    n_kept = kept.groupBy(*key).agg(F.count(F.lit(1)).alias("n_kept"))
    return (spark.createDataFrame([(n,) for n in VOCABULARY_CUTS], "max_terms long").join(n_kept, key, "left").join(results, key, "left")
            .fillna(0).select(*key, "n_kept", "n_test", "n_correct"))


def explain_misclassified(spark: SparkSession, data_dir: str) -> DataFrame:
    """The terms that pulled each wrongly classified document from its true class to the predicted one."""
    docs = split_corpus(spark, data_dir)
    model = fit(docs, vocabulary="global")
    wrong = labelled_predictions(model, held_out(docs)).where("label != predicted")
    return pulling_terms(model, held_out(docs).select("doc_id", "text").join(wrong, "doc_id"))


def pulling_terms(model: Model, wrong: DataFrame, limit: int = EXPLAINED_TERMS) -> DataFrame:
    """Per document (doc_id, text, label, predicted), the terms whose score favours ``predicted`` most over ``label``.

    A term's pull is the difference of its two log likelihoods times its
    occurrences; only positive ones are listed: (doc_id, rank, term, n_in_doc, pull).
    """
    classes = materialize(class_places(model.classes).join(model.classes, "label").select("label", "place", F.log("denominator").alias("log_d")))
    sides = ("label", "predicted")
    for side in sides:
        wrong = stats.attach_per_model(wrong, classes.select(F.col("label").alias(side), F.struct("place", "log_d").alias(f"{side}_class")), [side])
    tf = term_frequencies(wrong, ["doc_id", *[f"{side}_class" for side in sides]]).withColumnRenamed("n", "n_in_doc")

    def likelihood(side: str) -> Column:
        log = F.get("logs", (F.array_position("places", F.col(f"{side}_class.place")) - 1).cast("int"))
        return F.coalesce(log, F.lit(0.0)) - F.col(f"{side}_class.log_d")

    pulls = model.term_logs().attached(tf).select(
        "doc_id", "term", "n_in_doc", (F.col("n_in_doc") * (likelihood("predicted") - likelihood("label"))).alias("pull"))
    order = Window.partitionBy("doc_id").orderBy(F.desc(F.round("pull", 6)), "term")
    return (pulls.where(F.round("pull", 6) > 0).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)
            .select("doc_id", "rank", "term", "n_in_doc", "pull"))


def class_merge_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of classes whose held-out documents are taken for each other, with their share of both classes' documents."""
    docs = split_corpus(spark, data_dir)
    pairs = materialize(metrics.confusion_matrix(holdout_pairs(fit(docs, vocabulary="global"), docs)))
    support = pairs.groupBy("label").agg(F.sum("n").alias("support"))
    a, b = F.least("label", "predicted"), F.greatest("label", "predicted")
    confused = pairs.where("label != predicted").groupBy(a.alias("label_a"), b.alias("label_b")).agg(
        F.sum(F.when(F.col("label") == a, F.col("n")).otherwise(0)).alias("n_a_as_b"),
        F.sum(F.when(F.col("label") == b, F.col("n")).otherwise(0)).alias("n_b_as_a"))
    for side in ("label_a", "label_b"):
        confused = confused.join(support.select(F.col("label").alias(side), F.col("support").alias(f"{side}_support")), side, "left").fillna(0)
    return confused.select("label_a", "label_b", "n_a_as_b", "n_b_as_a",
                           ratio(F.col("n_a_as_b") + F.col("n_b_as_a"), F.col("label_a_support") + F.col("label_b_support")).alias("confusion"))


def source_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of the full model and of one without each source's training documents.

    All models are parts of one corpus: one part per source, which leaves out the
    source's training documents, and a last one with all of them.
    """
    docs = materialize(split_corpus(spark, data_dir))
    removed = materialize(docs.where("not is_test").groupBy("source").agg(F.count(F.lit(1)).alias("n_removed")))
    sources = [row.source for row in removed.select("source").collect()]
    trains = [F.when(F.col("is_test"), False).when(~F.col("source").eqNullSafe(F.lit(s)), True) for s in sources]
    docs = docs.withColumn("trains", F.array(*trains, ~F.col("is_test")))
    model = fit_together(docs, docs, len(trains) + 1, ("global",))

    results = (labelled_predictions(model, held_out(docs)).groupBy("part")
               .agg(F.count(F.lit(1)).alias("n_test"), _correct().alias("n_correct")))
    results = {row.part: row for row in results.collect()}
    n_test, n_full = (results[len(sources)].n_test, results[len(sources)].n_correct) if results else (0, None)
    without = spark.createDataFrame([(s, results[i].n_correct if results else None) for i, s in enumerate(sources)],
                                    "source string, n_correct_without long").withColumnRenamed("source", "left_out")
    return removed.join(F.broadcast(without), F.col("source").eqNullSafe(F.col("left_out"))).select(
        "source", "n_removed", F.lit(n_test).cast("long").alias("n_test"), F.lit(n_full).cast("long").alias("n_correct_full"), "n_correct_without")


def _correct() -> Column:
    """Correct predictions of a model; null if it could predict nothing."""
    return F.when(F.count("predicted") > 0, F.count_if(F.col("predicted") == F.col("label")))


def active_spans(revisions: DataFrame) -> DataFrame:
    """Weeks in which each revision is a document's latest known one: adds ``first_week`` and ``end_week`` (null: still).

    A revision is known from the week after it was added, until a higher one is.
    """
    known = F.date_add(week_start("added_at"), 7)
    higher = Window.partitionBy("doc_id").orderBy("revision").rowsBetween(1, Window.unboundedFollowing)
    spans = revisions.withColumn("first_week", known).withColumn("end_week", F.min("first_week").over(higher))
    return spans.where(F.col("end_week").isNull() | (F.col("end_week") > F.col("first_week")))


def _revisions(export: DataFrame, *columns: str) -> DataFrame:
    """(doc_id, revision, added_at, columns) of each revision once, copies as their earliest row."""
    first = F.min(F.struct("added_at", *columns)).alias("r")
    return export.groupBy("doc_id", "revision").agg(first).select("doc_id", "revision", "r.*")


def backtest_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of each week's arriving documents under a model of what was known when the week began.

    The weeks are parts of one corpus: a revision trains the models of the weeks
    in which it is the latest known one, and a document is judged in the week it arrived.
    """
    export = read_table(spark, data_dir, "labelled_docs").where("doc_id is not null")
    weeks = [row.week for row in export.select(week_start("added_at").alias("week")).distinct().where("week is not null").orderBy("week").collect()]
    if not weeks:
        return spark.createDataFrame([], "week_start date, n_train bigint, n_evaluated bigint, n_correct bigint, accuracy double")

    def training(*columns: str) -> DataFrame:
        spans = active_spans(_revisions(export, *columns)).where("label is not null")
        known = [(F.col("first_week") <= F.lit(w)) & (F.col("end_week").isNull() | (F.col("end_week") > F.lit(w))) for w in weeks]
        return spans.select(*columns, F.array(*[F.when(k, True) for k in known]).alias("trains"))

    model = fit_together(training("label", "text"), training("label"), len(weeks), ("global",))
    trained = model.classes.groupBy("part").agg(F.sum("n_train").cast("long").alias("n_train"), F.sum("n_tokens").alias("n_tokens")).where("n_tokens > 0")

    starts = F.array(*map(F.lit, weeks))
    arrived = (_revisions(export, "label", "text").groupBy("doc_id").agg(week_start(F.min("added_at")).alias("week"), F.max(F.struct("revision", "label", "text")).alias("r"))
               .where("r.label is not null and week is not null")
               .select("doc_id", "r.label", "r.text", (F.array_position(starts, F.col("week")) - 1).cast("int").alias("part")))
    results = metrics.accuracy(labelled_predictions(model, arrived), ["part"])
    return results.join(trained, "part").select(F.get(starts, F.col("part")).alias("week_start"), "n_train", F.col("n_test").alias("n_evaluated"), "n_correct", "accuracy")
