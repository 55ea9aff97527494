"""How much each term tells about the class of a document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.functions.text import whitespace_tokens
from lexitally.operators import stats
from lexitally.session import materialize


def _part(n: Column, expected: Column, total: Column) -> Column:
    """n / total * ln(n / expected), 0 for n = 0."""
    return F.when(n > 0, n / total * F.log(n / expected)).otherwise(0.0)


def term_information(docs: DataFrame) -> DataFrame:
    """Mutual information between a term's presence in a document and the document's label: (term, information).

    ``docs`` has label and text; every document counts a term once.  Only the
    labels that use a term need a row for it: all others together add one sum.
    """
    labels = materialize(docs.groupBy("label").agg(F.count(F.lit(1)).alias("n_label")))
    held = (docs.select("label", F.explode(F.array_distinct(whitespace_tokens("text"))).alias("term"))
            .groupBy("term", "label").agg(F.count(F.lit(1)).alias("n")))
    held = stats.attach_per_model(held, labels, ["label"])
    total = F.lit(float(labels.agg(F.sum("n_label")).first()[0] or 0))
    per_term = held.groupBy("term").agg(F.sum("n").cast("double").alias("with_term"), F.collect_list(F.struct("n", "n_label")).alias("labels"))
    without = total - F.col("with_term")

    def both(label: Column) -> Column:
        size = label["n_label"].cast("double")
        return (_part(label["n"], F.col("with_term") * size / total, total)
                + _part(size - label["n"], without * size / total, total))

    users = F.aggregate("labels", F.lit(0).cast("long"), lambda sum_, x: sum_ + x["n_label"])
    rest = F.when(users < total, (total - users) / total * F.log(total / without)).otherwise(0.0)
    return per_term.select("term", (F.aggregate("labels", F.lit(0.0), lambda sum_, x: sum_ + both(x)) + rest).alias("information"))
