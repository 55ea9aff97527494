"""Evaluation: contingency tables and macro/micro precision, recall and F1.

All tables are built from (label, predicted) pairs with a few aggregations
whose outputs have one row per class (or per pair of classes), so their size
is bounded by the number of classes, never by the number of documents.
Zero denominators give NULL, never NaN or an error, unless the caller names a
value (``zero_division``) to put in their place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.functions.ratios import f1_score, ratio
from lexitally.operators import stats
from lexitally.operators.stats import per_model
from lexitally.session import materialize


def confusion_matrix(pairs: DataFrame, keys=()) -> DataFrame:
    """Counts of documents per (label, predicted) pair that occurs."""
    return pairs.groupBy(*keys, "label", "predicted").agg(F.count(F.lit(1)).alias("n"))


def contingency(pairs: DataFrame, classes: DataFrame | None = None, keys=()) -> DataFrame:
    """One-vs-rest table (label, tp, fp, fn, tn) for every class.

    The confusion matrix (at most K x K rows per model) is computed once and
    stored in the shared checkpoint folder; the table and every average are
    derived from it, so the predictions behind ``pairs`` are computed once.
    """
    k = list(keys)
    return contingency_from_confusion(materialize(confusion_matrix(pairs, k)), classes, k)


def contingency_from_confusion(cm: DataFrame, classes: DataFrame | None = None, keys=()) -> DataFrame:
    """Contingency table from a confusion matrix (keys..., label, predicted, n).

    Classes are those of ``classes`` (the model's labels) plus every true and
    predicted label of the matrix, so a class never predicted, or with no
    documents, keeps its row.  tn = M - tp - fp - fn with M the number of pairs.
    """
    k = list(keys)
    by_label = cm.groupBy(*k, "label").agg(
        F.sum("n").alias("support"),
        F.sum(F.when(F.col("label") == F.col("predicted"), F.col("n")).otherwise(0)).alias("tp"))
    by_pred = (cm.groupBy(*k, F.col("predicted").alias("label"))
               .agg(F.sum("n").alias("n_predicted")))
    names = by_label.select(*k, "label").unionByName(by_pred.select(*k, "label"))
    if classes is not None:
        names = names.unionByName(classes.select(*k, "label"))
    names = names.where(F.col("label").isNotNull()).distinct()
    table = (names.join(by_label, [*k, "label"], "left").join(by_pred, [*k, "label"], "left")
             .select(*k, "label",
                     F.coalesce("tp", F.lit(0)).cast("long").alias("tp"),
                     (F.coalesce("n_predicted", F.lit(0)) - F.coalesce("tp", F.lit(0))).cast("long").alias("fp"),
                     (F.coalesce("support", F.lit(0)) - F.coalesce("tp", F.lit(0))).cast("long").alias("fn"),
                     F.coalesce("support", F.lit(0)).alias("_support")))
    # Every pair has a true label among the classes, so M is the sum of supports.
    total = F.sum("_support").over(per_model(k))
    return table.select(*k, "label", "tp", "fp", "fn",
                        (total - F.col("tp") - F.col("fp") - F.col("fn")).cast("long").alias("tn"))


def _or_value(measure: F.Column, zero_division: float | None) -> F.Column:
    return measure if zero_division is None else F.coalesce(measure, F.lit(float(zero_division)))


def per_class_metrics(table: DataFrame, keys=(), zero_division: float | None = None) -> DataFrame:
    """Precision, recall, F1 and support of each class of a contingency table."""
    k = list(keys)
    p = _or_value(ratio("tp", F.col("tp") + F.col("fp")), zero_division)
    r = _or_value(ratio("tp", F.col("tp") + F.col("fn")), zero_division)
    return (table.select(*k, "label", p.alias("precision"), r.alias("recall"),
                         (F.col("tp") + F.col("fn")).cast("long").alias("support"))
            .select(*k, "label", "precision", "recall",
                    _or_value(f1_score("precision", "recall"), zero_division).alias("f1"), "support"))


def _mean_or_null(c: str) -> F.Column:
    """Mean over classes, NULL as soon as one class's value is NULL (never skipped)."""
    return F.when(F.count(c) == F.count(F.lit(1)), F.avg(c))


def macro_average(table: DataFrame, keys=(), zero_division: float | None = None) -> DataFrame:
    """Unweighted means of per-class precision and recall; F1 is their harmonic mean.

    F1 here is the harmonic mean of the two means, not the mean of per-class F1.
    Without ``zero_division`` a class never predicted makes the mean precision NULL.
    """
    k = list(keys)
    means = (per_class_metrics(table, k, zero_division).groupBy(*k)
             .agg(_mean_or_null("precision").alias("precision"), _mean_or_null("recall").alias("recall")))
    return means.select(*k, "precision", "recall", _or_value(f1_score("precision", "recall"), zero_division).alias("f1"))


def micro_average(table: DataFrame, keys=()) -> DataFrame:
    """Precision, recall and F1 from the cells summed over classes."""
    k = list(keys)
    sums = table.groupBy(*k).agg(*[F.sum(c).cast("long").alias(c) for c in ("tp", "fp", "fn", "tn")])
    p = ratio("tp", F.col("tp") + F.col("fp"))
    r = ratio("tp", F.col("tp") + F.col("fn"))
    return (sums.select(*k, "tp", "fp", "fn", "tn", p.alias("precision"), r.alias("recall"))
            .withColumn("f1", f1_score("precision", "recall")))


def totals(table: DataFrame, keys=()) -> DataFrame:
    """Per model: n_evaluated (the number of pairs, M) and n_correct (the summed tp)."""
    k = list(keys)
    return table.groupBy(*k).agg(F.sum(F.col("tp") + F.col("fn")).cast("long").alias("n_evaluated"),
                                 F.sum("tp").cast("long").alias("n_correct"))


def averages_from_table(table: DataFrame, keys=(), zero_division: float | None = None) -> DataFrame:
    """Two rows per model, 'macro' and 'micro': precision, recall, f1 and n_evaluated."""
    k = list(keys)
    macro = macro_average(table, k, zero_division).select(*k, F.lit("macro").alias("average"), "precision", "recall", "f1")
    micro = micro_average(table, k).select(*k, F.lit("micro").alias("average"), "precision", "recall", "f1")
    both = macro.unionByName(micro)
    n = totals(table, k).select(*k, "n_evaluated")
    both = both.join(n, k, "left") if k else stats.attach_per_model(both, n)
    return both.select(*k, "average", "precision", "recall", "f1",
                       F.coalesce("n_evaluated", F.lit(0)).cast("long").alias("n_evaluated"))


def averages_report(pairs: DataFrame, classes: DataFrame | None = None, keys=()) -> DataFrame:
    """Macro and micro averages of (label, predicted) pairs; see :func:`averages_from_table`."""
    return averages_from_table(contingency(pairs, classes, keys), keys)


def accuracy(pairs: DataFrame, by=()) -> DataFrame:
    """n_test, n_correct and their ratio per group."""
    return (pairs.groupBy(*by)
            .agg(F.count(F.lit(1)).alias("n_test"),
                 F.count_if(F.col("label") == F.col("predicted")).alias("n_correct"))
            .withColumn("accuracy", ratio("n_correct", "n_test")))
