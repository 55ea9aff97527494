"""Several models over parts of one corpus, fitted in one pass and scored in one term join.

Each document carries ``trains``, an array with one entry per part: true where
it trains that part's model, false where it is held out, NULL where it belongs
to neither.  A term then has one row with an array of counts per class, one
count per part, whatever the number of models.  Documents meet that row once,
and the sums for all parts come from it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.functions.text import tokens_for, whitespace_tokens
from lexitally.operators import stats
from lexitally.operators.model import best_label, class_scores, class_table, classes_of_counts
from lexitally.operators.term_logs import TermLogs, class_places, term_logs
from lexitally.session import materialize


@dataclass
class ModelSet:
    """``classes`` has the columns of a model's classes after ``part`` and ``vocabulary``;
    ``by_term`` has term and ``labels``, an array of (label, n) with n an array of ``n_parts`` counts."""

    classes: DataFrame
    by_term: DataFrame
    n_parts: int
    logs: TermLogs | None = None

    def term_logs(self) -> TermLogs:
        """The terms as scoring needs them, stored on first use."""
        if self.logs is None:
            counts = self.by_term.select("term", F.inline("labels"))
            self.logs = term_logs(counts, class_places(self.classes), n_parts=self.n_parts)
        return self.logs

    def predict(self, docs: DataFrame, tokenizer="whitespace", ids=("doc_id",)) -> DataFrame:
        """Best class of every document under each model: (part, vocabulary, ids..., predicted).

        Documents with a column ``part`` are scored by the models of that part,
        others by all models.  Ids must not be null.
        """
        own_part = "part" in docs.columns
        ids = [*ids, "part"] if own_part else list(ids)
        read = docs.select(*ids, tokens_for("text", tokenizer).alias("_terms"))
        scored = self.term_logs().documents(read, ids, "part" if own_part else None)
        if not own_part:
            scored = scored.select("*", F.explode(F.array(*[F.lit(i) for i in range(self.n_parts)])).alias("part"))
        scored = stats.attach_per_model(scored, class_table(self.classes, ["part", "vocabulary"]), ["part"],
                                        size_of=self.classes)
        part = None if own_part else F.col("part")
        scores = class_scores(lambda place: self.term_logs().seen(place, part))
        return scored.select("part", "vocabulary", *[c for c in ids if c != "part"],
                             best_label(scores).alias("predicted"))


def fit_together(docs: DataFrame, members: DataFrame, n_parts: int, vocabularies=("class",)) -> ModelSet:
    """Fit one model per part and vocabulary mode.

    ``docs`` has label, text and ``trains``; ``members`` the same documents, of
    which only label and ``trains`` are read, so it can come from a scan
    without texts.  Counts and classes are stored once.
    """
    counts = (docs.select("label", "trains", F.explode(whitespace_tokens("text")).alias("term"))
              .groupBy("label", "term")
              .agg(F.array(*[F.count_if(F.get("trains", F.lit(i))) for i in range(n_parts)]).alias("n")))
    by_term = materialize(counts.groupBy("term").agg(F.collect_list(F.struct("label", "n")).alias("labels")))
    long = (by_term.select("term", F.inline("labels"))
            .select("label", "term", F.posexplode("n").alias("part", "n")).where(F.col("n") > 0))
    sizes = by_term.agg(F.array(*[F.count_if(F.exists("labels", lambda entry: entry["n"][i] > 0))
                                  for i in range(n_parts)]).alias("sizes"))
    sizes = sizes.select(F.posexplode("sizes").alias("part", "vocabulary_size"))
    split = members.groupBy("label").agg(F.array(*[
        F.struct(F.count(F.get("trains", F.lit(i))).alias("n_docs"), F.count_if(~F.get("trains", F.lit(i))).alias("n_test"))
        for i in range(n_parts)]).alias("parts"))
    doc_counts = materialize(split.select("label", F.posexplode("parts").alias("part", "own")).where("own.n_docs > 0")
                             .select("part", "label", "own.*", F.expr("own.n_docs - own.n_test").alias("n_train")))
    classes = materialize(reduce(DataFrame.unionByName, [
        classes_of_counts(doc_counts, long, v, ["part"], sizes).withColumn("vocabulary", F.lit(v)) for v in vocabularies]))
    return ModelSet(classes, by_term, n_parts)


def held_out_parts(docs: DataFrame) -> DataFrame:
    """Every document once per part that holds it out: its columns without ``trains``, and ``part``."""
    rest = [c for c in docs.columns if c != "trains"]
    return (docs.select(*rest, F.posexplode("trains").alias("part", "_trains"))
            .where(~F.col("_trains")).drop("_trains"))
