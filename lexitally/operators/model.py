"""The per-class term-count model: fitting, scoring, prediction, saving and loading.

A model is three DataFrames and its options, as counts rather than
probabilities:

* ``classes``: label, n_docs, n_test, n_train, log_prior, n_tokens, n_terms, denominator
* ``term_counts``: label, term, n (long form; never vocabulary x class)
* ``split``: doc_id, label, is_test (the split manifest)

Scores follow the smoothed multinomial model

    score(d, c) = log_prior(c) + sum over tokens w of d of ln((n(c, w) + 1) / D(c))

computed in sparse form: because ln(0 + 1) = 0, only the terms a class has
seen need a lookup, and the unseen charge is folded into one product per
document, ``- L(d) * ln D(c)``.  The lookup meets a stored table with one row per
term, which holds the logs of all classes (see ``operators.term_logs``).
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.text import tokens_for, whitespace_tokens
from lexitally.operators import stats
from lexitally.operators.term_logs import TermLogs, class_places, term_logs
from lexitally.session import materialize

FORMAT_VERSION = 1

CLASSES_SCHEMA = ("label string, n_docs bigint, n_test bigint, n_train bigint, log_prior double, "
                  "n_tokens bigint, n_terms bigint, denominator bigint")
TERM_COUNTS_SCHEMA = "label string, term string, n bigint"
META_SCHEMA = "format_version int, options string"

CLASS_COLUMNS = ["label", "n_docs", "n_test", "n_train", "log_prior", "n_tokens", "n_terms", "denominator"]

VOCABULARIES = ("class", "global")
COUNT_SCOPES = ("train", "all")
TOKENIZERS = ("whitespace", "line")

IS_CANDIDATE = "n_tokens > 0 and denominator > 0"


def class_table(classes: DataFrame, keys=()) -> DataFrame:
    """One row per model: ``_classes``, the array of candidate classes with their constants and places."""
    constants = F.struct("label", "log_prior", F.log("denominator").alias("log_d"), "place")
    return classes.join(class_places(classes), "label", "left").groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.when(F.expr(IS_CANDIDATE), constants))).alias("_classes"))


def class_scores(seen: Callable[[Column], Column]) -> Column:
    """(label, log_score) of each entry of ``_classes`` for a document of ``_len`` tokens.

    ``seen`` gives the sum over the terms that the class at a place has seen, NULL for none.
    """
    return F.transform(F.coalesce("_classes", F.array()), lambda c: F.struct(
        c["label"].alias("label"),
        (c["log_prior"] - F.col("_len") * c["log_d"] + F.coalesce(seen(c["place"]), F.lit(0.0))).alias("log_score")))


def best_label(scores: Column | str) -> Column:
    """The label with the highest score, rounded to 6 places; ties go to the smallest label."""
    return F.array_min(F.transform(scores, lambda s: F.struct(
        (-F.round(s["log_score"], 6)).alias("neg"), s["label"].alias("label")))).getField("label")


@dataclass
class Model:
    classes: DataFrame
    term_counts: DataFrame
    split: DataFrame | None = None
    keys: tuple = ()
    options: dict = field(default_factory=dict)
    logs: TermLogs | None = None

    # ----------------------------------------------------------------- views
    def candidates(self) -> DataFrame:
        """Classes that can be predicted: some training token and a positive denominator."""
        return self.classes.where(IS_CANDIDATE)

    def term_logs(self) -> TermLogs:
        """The terms as scoring needs them, stored on first use."""
        if self.logs is None:
            counts = self.term_counts.select(*self.keys, "label", "term", F.array("n").alias("n"))
            self.logs = term_logs(counts, class_places(self.classes), self.keys)
        return self.logs

    def term_likelihoods(self, with_counts: bool = False) -> DataFrame:
        """ln((n + 1) / D) per seen (label, term), plus the unseen charge -ln D of the class.

        ``with_counts`` keeps the term count ``n`` as a last column.
        """
        k = list(self.keys)
        d = self.candidates().select(*k, "label", F.log(F.col("denominator")).alias("log_d"))
        if stats.fits_broadcast(self.classes):
            d = F.broadcast(d)
        return (self.term_counts.join(d, [*k, "label"])
                .select(*k, "label", "term",
                        (F.log1p(F.col("n")) - F.col("log_d")).alias("log_likelihood"),
                        (-F.col("log_d")).alias("log_unseen"), *(["n"] if with_counts else [])))

    def validate(self) -> "Model":
        """Raise if no class can be predicted.  Checkpoints the (small) classes table first."""
        classes = self.classes.checkpoint(eager=True)
        if classes.where(IS_CANDIDATE).limit(1).count() == 0:
            raise ValueError("no class has a positive denominator: every class is empty or held out")
        self.classes = classes
        return self

    # --------------------------------------------------------------- scoring
    def scores_per_document(self, docs: DataFrame, ids=("doc_id",), tokenizer="whitespace") -> DataFrame:
        """Documents with an array column ``_scores`` of (label, log_score) per candidate class.

        One row per document; the K scores of a document stay in one row, so
        ranking, softmax and top-k need no further shuffle.  Ids must not be null.
        """
        ids = list(ids)
        k = list(self.keys)
        return self._scores(docs.select(*k, *ids, tokens_for("text", tokenizer).alias("_terms")), ids)

    def _scores(self, docs: DataFrame, ids: list[str]) -> DataFrame:
        """Scores of documents (keys, ids, ``_terms``)."""
        k = list(self.keys)
        sums = self.term_logs().documents(docs, ids)
        joined = stats.attach_per_model(sums, class_table(self.classes, k), k, size_of=self.classes)
        return joined.select(*k, *ids, class_scores(self.term_logs().seen).alias("_scores"))

    def score(self, docs: DataFrame, tokenizer="whitespace", ids=("doc_id",)) -> DataFrame:
        """Unnormalised log score of every document for every candidate class.

        ``docs`` holds the model keys, the id columns and ``text``.  Empty or
        NULL text scores its log prior.  One row per document and class.
        """
        k, ids = list(self.keys), list(ids)
        return (self.scores_per_document(docs, ids, tokenizer)
                .select(*k, *ids, F.explode("_scores").alias("_s"))
                .select(*k, *ids, "_s.label", "_s.log_score"))

    def ranked(self, docs: DataFrame, tokenizer="whitespace", ids=("doc_id",)) -> DataFrame:
        """Documents with ``_ranked``: candidate classes best first.

        Order: log score rounded to 6 places, descending, then label ascending in
        code points.  Rounding makes near ties that differ only in summation
        order come out the same on every run.
        """
        k, ids = list(self.keys), list(ids)
        keyed = F.transform("_scores", lambda s: F.struct(
            (-F.round(s["log_score"], 6)).alias("neg"), s["label"].alias("label"),
            s["log_score"].alias("log_score")))
        return self.scores_per_document(docs, ids, tokenizer).select(*k, *ids, F.sort_array(keyed).alias("_ranked"))

    def predict(self, docs: DataFrame, tokenizer="whitespace", ids=("doc_id",)) -> DataFrame:
        """Best class per document, ties to the smallest label: (keys..., ids..., predicted)."""
        return self._best(self.scores_per_document(docs, ids, tokenizer), list(ids))

    def predict_terms(self, docs: DataFrame, terms: DataFrame, ids=("doc_id",)) -> DataFrame:
        """Best class per document from chosen terms only.

        ``docs`` has the keys and ids of every document, ``terms`` the keys, ids
        and ``term`` of each occurrence that counts; others are as if they were
        not in the text.
        """
        own, ids = [*self.keys, *ids], list(ids)
        chosen = docs.select(*own).join(terms.groupBy(*own).agg(F.collect_list("term").alias("_terms")), own, "left")
        return self._best(self._scores(chosen.withColumn("_terms", F.coalesce("_terms", F.array().cast("array<string>"))), ids), ids)

    def _best(self, scored: DataFrame, ids: list[str]) -> DataFrame:
        return scored.select(*self.keys, *ids, best_label("_scores").alias("predicted"))

    # ----------------------------------------------------------- persistence
    def save(self, path: str, mode: str = "errorifexists") -> str:
        """Write classes, term counts, split manifest and options as separate Parquet tables.

        ``mode='errorifexists'`` refuses an existing folder; pass
        ``'overwrite'`` to replace it.  Only a single model (no keys) is saved.
        """
        if self.keys:
            raise ValueError("save a single model; select one key value first")
        spark = self.classes.sparkSession
        path = path.rstrip("/")
        if mode not in ("overwrite", "error", "errorifexists"):
            raise ValueError("mode must be 'overwrite' or 'errorifexists'")
        if mode != "overwrite" and path_exists(spark, path):
            raise FileExistsError(f"model folder {path} exists; pass mode='overwrite' to replace it")
        self.classes.select(*CLASS_COLUMNS).coalesce(1).write.mode("overwrite").parquet(f"{path}/classes")
        self.term_counts.select("label", "term", "n").write.mode("overwrite").parquet(f"{path}/term_counts")
        if self.split is not None:
            self.split.select("doc_id", "label", "is_test").write.mode("overwrite").parquet(f"{path}/split")
        meta = spark.createDataFrame([(FORMAT_VERSION, json.dumps(self.options, sort_keys=True))], META_SCHEMA)
        meta.coalesce(1).write.mode("overwrite").parquet(f"{path}/meta")
        return path

    @staticmethod
    def load(spark: SparkSession, path: str, split_schema: str | None = None) -> "Model":
        """Read a saved model, each table with its declared schema."""
        path = path.rstrip("/")
        meta = spark.read.schema(META_SCHEMA).parquet(f"{path}/meta").collect()
        if not meta or meta[0].format_version != FORMAT_VERSION:
            raise ValueError(f"{path} holds no model of format version {FORMAT_VERSION}")
        options = json.loads(meta[0].options)
        split = None
        if path_exists(spark, f"{path}/split"):
            schema = split_schema or options.get("split_schema", "doc_id bigint, label string, is_test boolean")
            split = spark.read.schema(schema).parquet(f"{path}/split")
        return Model(classes=spark.read.schema(CLASSES_SCHEMA).parquet(f"{path}/classes"),
                     term_counts=spark.read.schema(TERM_COUNTS_SCHEMA).parquet(f"{path}/term_counts"),
                     split=split, options=options)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def build_classes(split_docs: DataFrame, counts: DataFrame, vocabulary: str = "class",
                  keys=(), vocabulary_sizes: DataFrame | None = None) -> DataFrame:
    """The classes table from a split corpus and its term counts; see ``classes_of_counts``."""
    return classes_of_counts(stats.split_doc_counts(split_docs, keys), counts, vocabulary, keys, vocabulary_sizes)


def classes_of_counts(doc_counts: DataFrame, counts: DataFrame, vocabulary: str = "class",
                      keys=(), vocabulary_sizes: DataFrame | None = None) -> DataFrame:
    """The classes table from documents per class (n_docs, n_test, n_train) and term counts.

    ``vocabulary='class'`` smooths with each class's own vocabulary size
    (denominator = n_tokens + n_terms); ``'global'`` with the number of
    distinct terms over all classes of the model (n_tokens + V), counted here
    unless ``vocabulary_sizes`` (keys, vocabulary_size) is given.
    """
    if vocabulary not in VOCABULARIES:
        raise ValueError(f"vocabulary must be one of {VOCABULARIES}, not {vocabulary!r}")
    k = list(keys)
    docs = stats.with_log_prior(doc_counts, k)
    cstats = stats.class_stats(counts, docs, k)
    classes = docs.join(cstats, [*k, "label"], "left")
    if vocabulary == "class":
        denominator = F.col("n_tokens") + F.col("n_terms")
    else:
        sizes = stats.vocabulary_size(counts, k) if vocabulary_sizes is None else vocabulary_sizes
        classes = stats.attach_per_model(classes, sizes, k)
        denominator = F.col("n_tokens") + F.coalesce(F.col("vocabulary_size"), F.lit(0))
    return classes.select(*k, "label", "n_docs", "n_test", "n_train", "log_prior",
                          "n_tokens", "n_terms", denominator.cast("long").alias("denominator"))


def fit(split_docs: DataFrame, count_scope: str = "train", vocabulary: str = "class",
        keys=(), id_col: str = "doc_id") -> Model:
    """Fit a model on documents carrying ``label``, ``text`` and ``is_test``.

    Priors always come from training documents.  ``count_scope='all'`` adds
    held-out documents to the term counts (the original job's behaviour).
    Documents without a label teach nothing and are left out.

    One pass over the texts counts documents and terms: each document adds a
    NULL term, whose counts are the documents per class.  The table of terms
    and the classes are stored in the shared checkpoint folder.
    """
    if count_scope not in COUNT_SCOPES:
        raise ValueError(f"count_scope must be one of {COUNT_SCOPES}, not {count_scope!r}")
    k = list(keys)
    split_docs = split_docs.where(F.col("label").isNotNull())
    tokens = whitespace_tokens("text")
    if count_scope == "train":
        tokens = F.when(~F.col("is_test"), tokens).otherwise(F.array())
    found = (split_docs.select(*k, "label", "is_test",
                               F.explode(F.concat(F.array(F.lit(None).cast("string")), tokens)).alias("term"))
             .groupBy(*k, "term", "label")
             .agg(F.count(F.lit(1)).alias("n"), F.count_if("is_test").alias("n_test")))
    by_term = materialize(found.groupBy(*k, "term")
                          .agg(F.collect_list(F.struct("label", "n", "n_test")).alias("labels")))
    rows = by_term.select(*k, "term", F.inline("labels"))
    counts = rows.where(F.col("term").isNotNull()).select(*k, "label", "term", "n")
    doc_counts = rows.where(F.col("term").isNull()).select(
        *k, "label", F.col("n").alias("n_docs"), "n_test", (F.col("n") - F.col("n_test")).alias("n_train"))
    classes = materialize(classes_of_counts(doc_counts, counts, vocabulary, k))
    split = split_docs.select(*k, id_col, "label", "is_test")
    if id_col != "doc_id":
        split = split.withColumnRenamed(id_col, "doc_id")
    id_type = split.schema["doc_id"].dataType.simpleString()
    return Model(classes=classes, term_counts=counts, split=split, keys=tuple(k),
                 options={"count_scope": count_scope, "vocabulary": vocabulary,
                          "split_schema": f"doc_id {id_type}, label string, is_test boolean"})
