"""Document and term statistics that make up a fitted model.

Every function takes ``keys``: extra grouping columns that tell several models
apart (a fold, a seed, an option variant).  With keys, one job computes the
statistics of all models together, with the same number of shuffles as for a
single model.  Per-class tables have at most (number of models x number of
classes) rows; the term table is long form (label, term, n), never one cell
per class vocabulary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexitally.operators.tokens import term_frequencies


def _keys(keys) -> list[str]:
    return list(keys or [])


def per_model(keys) -> Window:
    """Window over all rows of one model.  Used only on per-class tables (K rows per model)."""
    return Window.partitionBy(*_keys(keys))


def class_doc_counts(docs: DataFrame, keys=()) -> DataFrame:
    """Documents per class: (label, n_docs)."""
    return docs.groupBy(*_keys(keys), "label").agg(F.count(F.lit(1)).alias("n_docs"))


def split_doc_counts(split_docs: DataFrame, keys=()) -> DataFrame:
    """Per class: n_docs, n_test, n_train = n_docs - n_test, and the model's training total.

    A class whose documents are all held out keeps its row with n_train 0.
    """
    k = _keys(keys)
    counts = (split_docs.groupBy(*k, "label")
              .agg(F.count(F.lit(1)).alias("n_docs"),
                   F.count_if(F.col("is_test")).alias("n_test"))
              .withColumn("n_train", F.col("n_docs") - F.col("n_test")))
    return counts.withColumn("n_train_total", F.sum("n_train").over(per_model(k)).cast("long"))


def with_log_prior(counts: DataFrame, keys=(), n_col: str = "n_train") -> DataFrame:
    """Add ``log_prior = ln((n + 1) / (N + K))`` over the classes of each model."""
    w = per_model(keys)
    total = F.sum(n_col).over(w)
    n_classes = F.count(F.lit(1)).over(w)
    return counts.withColumn("log_prior", F.log((F.col(n_col) + 1) / (total + n_classes)))


def class_priors(split_docs: DataFrame, keys=()) -> DataFrame:
    """Add-one smoothed log prior of each class from its training documents."""
    k = _keys(keys)
    return with_log_prior(split_doc_counts(split_docs, k), k).select(*k, "label", "n_train", "log_prior")


def term_counts(split_docs: DataFrame, count_scope: str = "train", keys=()) -> DataFrame:
    """Occurrences of every whitespace token per class: (label, term, n), n > 0.

    ``count_scope='train'`` counts training documents only; ``'all'`` also
    counts held-out documents, as the original training job did.
    """
    if count_scope not in ("train", "all"):
        raise ValueError(f"count_scope must be 'train' or 'all', not {count_scope!r}")
    docs = split_docs if count_scope == "all" else split_docs.where(~F.col("is_test"))
    return term_frequencies(docs, by=[*_keys(keys), "label"])


def class_stats(counts: DataFrame, labels: DataFrame, keys=()) -> DataFrame:
    """Token total and exact vocabulary size per class; classes without tokens get zeros.

    ``labels`` lists the classes (keys + label) so that no class is lost.
    """
    k = _keys(keys)
    stats = counts.groupBy(*k, "label").agg(F.sum("n").cast("long").alias("n_tokens"),
                                            F.count(F.lit(1)).alias("n_terms"))
    return (labels.select(*k, "label")
            .join(stats, [*k, "label"], "left")
            .select(*k, "label",
                    F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens"),
                    F.coalesce("n_terms", F.lit(0)).cast("long").alias("n_terms")))


def vocabulary_size(counts: DataFrame, keys=()) -> DataFrame:
    """Distinct terms over all classes of each model: (keys..., vocabulary_size)."""
    k = _keys(keys)
    return (counts.select(*k, "term").distinct()
            .groupBy(*k).agg(F.count(F.lit(1)).alias("vocabulary_size")))


# Most entries (rows, or class entries of per-model arrays) a table may hold to be
# sent whole to every executor; a larger one is joined by shuffle instead.
BROADCAST_MAX_ENTRIES = 200_000


def fits_broadcast(entries: DataFrame, max_entries: int = BROADCAST_MAX_ENTRIES) -> bool:
    """Whether ``entries`` has at most ``max_entries`` rows.

    A bounded count (it stops being needed past ``max_entries + 1`` rows); meant
    for stored per-class tables, where it reads a few small files.
    """
    return entries.limit(max_entries + 1).count() <= max_entries


def attach_per_model(df: DataFrame, per_model_df: DataFrame, keys=(), size_of: DataFrame | None = None) -> DataFrame:
    """Add the columns of a one-row-per-model table to every row of ``df``.

    With keys this is an equi-join on the keys, broadcast when ``size_of``
    (default: the table itself; pass the per-class table when the rows carry
    per-class arrays) passes ``fits_broadcast``, else an ordinary shuffle join.
    Without keys the single row becomes a scalar subquery, evaluated once and
    inlined, so no cross join is planned.
    """
    k = _keys(keys)
    value_cols = [c for c in per_model_df.columns if c not in k]
    if k:
        small = fits_broadcast(per_model_df if size_of is None else size_of)
        return df.join(F.broadcast(per_model_df) if small else per_model_df, k, "left")
    packed = per_model_df.select(F.struct(*value_cols).alias("_v")).scalar()
    return df.select("*", *[packed.getField(c).alias(c) for c in value_cols])
