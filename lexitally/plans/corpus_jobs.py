"""Jobs over the labelled corpus export: merging, splitting, tokenizing and counting.

Each job takes the session and a folder of Parquet tables and returns a
DataFrame; nothing is collected.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitally.functions.text import whitespace_tokens
from lexitally.operators import corpus as corpus_ops
from lexitally.operators import stats
from lexitally.operators.model import fit
from lexitally.operators.tokens import term_frequencies
from lexitally.operators.tokens import tokenize as tokenize_docs
from lexitally.operators.tokens import tokenize_lines as tokenize_doc_lines
from lexitally.plans.common import corpus, split_corpus
from lexitally.session import new_work_dir
from lexitally.sources.publishing import KeyedTable
from lexitally.sources.tables import read_table

TOP_TERMS = 20
LABELS_ONLY = ("doc_id", "label", "is_test")


def current_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest revision of every document, merged into a corpus table that later exports can be merged into."""
    return update_corpus(KeyedTable(spark, new_work_dir(spark, "corpus-table")), read_table(spark, data_dir, "labelled_docs"))


def update_corpus(table: KeyedTable, export: DataFrame) -> DataFrame:
    """Merge an export, or a part of one, into a stored corpus table; higher revisions win."""
    return table.upsert(export, corpus_ops.upsert_corpus)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training/held-out flag of every labelled document (caller's flag first, else hash draw)."""
    return split_corpus(spark, data_dir, LABELS_ONLY).select("doc_id", "label", "is_test")


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitespace tokens of every current document: (doc_id, pos, term)."""
    return tokenize_docs(corpus(spark, data_dir))


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line tokens of every current document: (doc_id, pos, term)."""
    return tokenize_doc_lines(corpus(spark, data_dir))


def class_doc_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents per label of the labelled current corpus, held-out ones included."""
    docs = corpus_ops.labelled(corpus(spark, data_dir, ("label",)))
    return stats.class_doc_counts(docs)


def split_doc_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label: n_docs, n_test, n_train and the training total."""
    return stats.split_doc_counts(split_corpus(spark, data_dir, LABELS_ONLY)).select(
        "label", "n_docs", "n_test", "n_train", "n_train_total")


def class_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add-one smoothed log prior of each label from its training documents."""
    return stats.class_priors(split_corpus(spark, data_dir, LABELS_ONLY))


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each whitespace token in each label's training documents."""
    return stats.term_counts(split_corpus(spark, data_dir))


def class_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token total and exact vocabulary size of each label (zeros when it has no training token)."""
    docs = split_corpus(spark, data_dir)
    labels = docs.select("label").distinct()
    return stats.class_stats(stats.term_counts(docs), labels)


def term_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """ln((n + 1) / D) of each seen term per class, with the class's unseen charge."""
    return fit(split_corpus(spark, data_dir)).term_likelihoods()


def corpus_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each problem of the raw export that a training run has to handle.

    Current documents without a label are set aside in a table of their own.
    """
    corpus_ops.quarantine_unlabelled(corpus(spark, data_dir)).write.parquet(new_work_dir(spark, "unlabelled"))
    return corpus_ops.corpus_quality_report(read_table(spark, data_dir, "labelled_docs"))


def corpus_class_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label: documents, empty documents, token-length spread and distinct terms (all documents)."""
    docs = corpus_ops.labelled(corpus(spark, data_dir)).select("doc_id", "label", "text")
    lengths = docs.select("label", F.size(whitespace_tokens("text")).cast("long").alias("len"))
    profile = lengths.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.count_if(F.col("len") == 0).alias("n_empty"),
        F.min("len").alias("min_tokens"),
        F.max("len").alias("max_tokens"),
        F.avg("len").alias("avg_tokens"))
    vocab = (term_frequencies(docs, by=["label"])
             .groupBy("label").agg(F.count(F.lit(1)).alias("n_terms")))
    return (profile.join(vocab, "label", "left")
            .select("label", "n_docs", "n_empty", "min_tokens", "max_tokens", "avg_tokens",
                    F.coalesce("n_terms", F.lit(0)).cast("long").alias("n_terms")))


def top_terms_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent training terms of each label, ties by term.

    ``row_number() <= 20`` lets Spark cut each label to its top twenty inside
    every task before the shuffle, so a class with a huge vocabulary never
    sorts it in one task.
    """
    counts = stats.term_counts(split_corpus(spark, data_dir))
    w = Window.partitionBy("label").orderBy(F.col("n").desc(), F.col("term"))
    return (counts.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= TOP_TERMS)
            .select("label", F.col("rank").cast("int"), "term", "n"))


def discriminative_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class, the twenty seen terms whose likelihood most exceeds their best in another class.

    For a term w seen by class c, the best other class is either another
    class that saw w (the top two seen likelihoods of w cover it) or the
    class with the smallest denominator among those that never saw w, whose
    likelihood is its unseen charge -ln D.  Classes sorted by denominator are
    one K-entry array, so each term needs only its own seen classes (at most
    K rows) plus a scan of that array; no class pair is materialised.
    """
    model = fit(split_corpus(spark, data_dir))
    lik = model.term_likelihoods(with_counts=True)
    by_unseen = (model.candidates()
                 .agg(F.sort_array(F.collect_list(F.struct(
                     F.log(F.col("denominator")).alias("log_d"), F.col("label"))))
                     .alias("_order")))
    per_term = (lik.groupBy("term")
                .agg(F.sort_array(F.collect_list(F.struct(
                    F.col("log_likelihood").alias("l"), F.col("label"), F.col("n"))), asc=False)
                    .alias("seen")))
    per_term = stats.attach_per_model(per_term, by_unseen)
    seen_labels = F.transform("seen", lambda s: s["label"])
    first_unseen = F.filter(F.slice("_order", 1, F.size("seen") + 1),
                            lambda c: ~F.array_contains(seen_labels, c["label"]))
    best_unseen = F.try_element_at(F.transform(first_unseen, lambda c: -c["log_d"]), F.lit(1))
    top1 = F.col("seen")[0]
    top2 = F.try_element_at(F.col("seen"), F.lit(2))
    rows = (per_term.select("term", F.explode("seen").alias("s"), top1.alias("t1"), top2.alias("t2"),
                            best_unseen.alias("u"))
            .select("term", F.col("s.label").alias("label"), F.col("s.n").alias("n"),
                    F.col("s.l").alias("l"),
                    F.greatest(F.when(F.col("t1.label") != F.col("s.label"), F.col("t1.l"))
                               .otherwise(F.col("t2.l")), F.col("u")).alias("other")))
    rows = rows.where(F.col("other").isNotNull()).withColumn("log_ratio", F.col("l") - F.col("other"))
    w = Window.partitionBy("label").orderBy(F.round("log_ratio", 9).desc(), F.col("n").desc(), F.col("term"))
    return (rows.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= TOP_TERMS)
            .select("label", F.col("rank").cast("int"), "term", "n", "log_ratio"))


def vocabulary_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared training terms and Jaccard index for every pair of labels with terms.

    Terms are first grouped by the set of classes that use them, which
    collapses the vocabulary to its distinct class sets; class pairs are then
    generated from each set (at most K entries), and from the K-entry label
    list for the zero rows, never by joining the term table with itself.
    """
    counts = stats.term_counts(split_corpus(spark, data_dir))
    signatures = (counts.groupBy("term").agg(F.sort_array(F.collect_list("label")).alias("labels"))
                  .groupBy("labels").agg(F.count(F.lit(1)).alias("n_terms_with_set")))
    shared = (signatures
              .select(F.posexplode("labels").alias("i", "a"), "labels", "n_terms_with_set")
              .select("a", F.explode(F.slice("labels", F.col("i") + 2, F.size("labels"))).alias("b"),
                      "n_terms_with_set")
              .groupBy(F.col("a").alias("label_a"), F.col("b").alias("label_b"))
              .agg(F.sum("n_terms_with_set").alias("n_shared")))
    sizes = counts.groupBy("label").agg(F.count(F.lit(1)).alias("n_terms"))
    names = sizes.agg(F.sort_array(F.collect_list("label")).alias("labels"))
    all_pairs = (names.select(F.posexplode("labels").alias("i", "label_a"), "labels")
                 .select("label_a", F.explode(F.slice("labels", F.col("i") + 2, F.size("labels")))
                         .alias("label_b")))
    size_a = sizes.select(F.col("label").alias("label_a"), F.col("n_terms").alias("n_a"))
    size_b = sizes.select(F.col("label").alias("label_b"), F.col("n_terms").alias("n_b"))
    out = (all_pairs.join(shared, ["label_a", "label_b"], "left")
           .join(size_a, "label_a").join(size_b, "label_b")
           .withColumn("n_shared", F.coalesce("n_shared", F.lit(0)).cast("long")))
    return out.select("label_a", "label_b", "n_shared",
                      (F.col("n_shared") / (F.col("n_a") + F.col("n_b") - F.col("n_shared")))
                      .alias("jaccard"))


def global_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training term: total occurrences, classes using it, training documents containing it."""
    train = split_corpus(spark, data_dir).where(~F.col("is_test"))
    per_doc = term_frequencies(train, by=["doc_id", "label"])
    per_class = per_doc.groupBy("label", "term").agg(F.sum("n").alias("n"),
                                                    F.count(F.lit(1)).alias("n_docs"))
    return (per_class.groupBy("term")
            .agg(F.sum("n").cast("long").alias("n"),
                 F.count(F.lit(1)).alias("n_classes"),
                 F.sum("n_docs").cast("long").alias("n_docs")))


# Registers per class: a relative standard deviation below 0.7% at every size.
REGISTER_BITS = 16


def approx_class_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct training terms per label, within 2%.

    Each term's hash picks a register, which keeps the longest run of zeros seen;
    maxima are the same in any order of rows.  While enough registers are empty,
    their share tells the number of terms, else the harmonic mean of all does.
    """
    docs = split_corpus(spark, data_dir)
    labels = docs.select("label").distinct()
    registers = 1 << REGISTER_BITS
    terms = docs.where(~F.col("is_test")).select("label", F.explode(whitespace_tokens("text")).alias("term"))
    hashed = terms.select("label", F.xxhash64("term").alias("h"))
    rest = F.shiftrightunsigned("h", REGISTER_BITS)
    zeros = F.when(rest > 0, 64 - REGISTER_BITS - F.floor(F.log2(rest))).otherwise(64 - REGISTER_BITS + 1)
    longest = hashed.groupBy("label", F.col("h").bitwiseAND(registers - 1).alias("register")).agg(F.max(zeros).alias("zeros"))
    sums = longest.groupBy("label").agg((registers - F.count(F.lit(1))).alias("empty"), F.sum(F.pow(F.lit(2.0), -F.col("zeros"))).alias("filled"))
    estimate = F.when(F.col("empty") > registers * math.exp(-4), registers * F.log(registers / F.col("empty"))).otherwise(
        0.7213 / (1 + 1.079 / registers) * registers ** 2 / (F.col("empty") + F.col("filled")))
    return (labels.join(sums.select("label", estimate.alias("n")), "label", "left")
            .select("label", F.coalesce("n", F.lit(0.0)).alias("n_terms_estimate")))


def approx_heavy_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms holding at least 0.1% of all training tokens, with their counts.

    Map-side combining reduces each task's tokens to one row per distinct
    term before the shuffle; the threshold is applied to exact totals, so the
    estimate equals the true count and no heavy term is missed.
    """
    train = split_corpus(spark, data_dir).where(~F.col("is_test"))
    counts = term_frequencies(train, by=[]).withColumnRenamed("n", "n_estimate")
    total = counts.agg(F.sum("n_estimate").alias("total_tokens"))
    return (stats.attach_per_model(counts, total)
            .where(F.col("n_estimate") >= F.col("total_tokens") * F.lit(0.001))
            .select("term", F.col("n_estimate").cast("long")))


def approx_token_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of document length in tokens per label."""
    docs = corpus_ops.labelled(corpus(spark, data_dir))
    lengths = docs.select("label", F.size(whitespace_tokens("text")).cast("long").alias("len"))
    q = lengths.groupBy("label").agg(F.percentile_approx("len", [0.5, 0.9], 1000).alias("q"))
    return q.select("label", F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p90"))


def relabel_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How labels changed: documents per (first label, current label) among relabelled documents.

    A document is relabelled when its export rows hold more than one
    revision.  One aggregation by doc_id (combined map-side, no text read)
    finds its first and latest revision; NULL labels are kept as values, so
    a label that a reviewer withdrew shows as a move to NULL.
    """
    rows = read_table(spark, data_dir, "labelled_docs").select("doc_id", "revision", "label")
    per_doc = (rows.groupBy("doc_id")
               .agg(F.min(F.struct("revision", "label")).alias("first"),
                    F.max(F.struct("revision", "label")).alias("last")))
    return (per_doc.where(F.col("first.revision") < F.col("last.revision"))
            .groupBy(F.col("first.label").alias("old_label"), F.col("last.label").alias("new_label"))
            .agg(F.count(F.lit(1)).alias("n_docs")))
