"""The corpus export: merging revisions into current state and validating it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.functions.text import whitespace_tokens

EXPORT_COLUMNS = ["doc_id", "revision", "label", "text", "is_test", "source", "added_at"]


def latest_by_key(rows: DataFrame, key: str | list[str], order: list[str]) -> DataFrame:
    """Keep, per key, the row that is greatest in ``order`` (then in the remaining columns).

    One aggregation by key with partial (map-side) combining: a key repeated
    many times is reduced inside each task before the shuffle, so a hot key
    never brings its copies to a single task.  The result does not depend on
    arrival order.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in rows.columns if c not in keys and c not in order]
    packed = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_latest")
    merged = rows.groupBy(*keys).agg(packed)
    return merged.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in order + rest]).select(*rows.columns)


def current_corpus(export: DataFrame, columns=None) -> DataFrame:
    """One row per ``doc_id``: its highest revision, columns as stored.

    Rows with equal (doc_id, revision) are copies, so repeats count once; a
    late revision 1 never replaces revision 2.  Applying the same rows again
    changes nothing, which makes this the merge step of an idempotent upsert.
    ``columns`` limits the carried columns (doc_id and revision are always
    kept), so a job that needs only labels never reads or shuffles the text.
    """
    wanted = [c for c in EXPORT_COLUMNS if columns is None or c in columns or c in ("doc_id", "revision")]
    # A row without a doc_id names no document.  Filtering it here also makes every
    # read of the corpus in one plan the same subtree, so its shuffle is reused.
    rows = export.select(*wanted).where(F.col("doc_id").isNotNull())
    return latest_by_key(rows, "doc_id", ["revision"])


def upsert_corpus(existing: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of export rows into a corpus table keyed by doc_id, higher revision winning."""
    rows = batch.select(*EXPORT_COLUMNS)
    if existing is not None:
        rows = existing.select(*EXPORT_COLUMNS).unionByName(rows)
    return current_corpus(rows)


def labelled(corpus: DataFrame) -> DataFrame:
    """The labelled current corpus: documents whose current label is not NULL."""
    return corpus.where(F.col("label").isNotNull())


def quarantine_unlabelled(corpus: DataFrame) -> DataFrame:
    """Side table of current documents with a NULL label; they can still be scored."""
    return corpus.where(F.col("label").isNull())


_EDGE_WHITESPACE = "^[ \\t\\n\\r\\f]|[ \\t\\n\\r\\f]$"

QUALITY_ISSUES = ["rows", "repeated_rows", "documents", "relabelled", "null_label", "null_text",
                  "blank_text", "padded_label", "case_variant_label", "caller_split"]


def corpus_quality_report(export: DataFrame) -> DataFrame:
    """Count each kind of problem in a raw export; one row per issue, all always present.

    One shuffle by ``doc_id`` computes every per-document figure (current
    revision, distinct revisions, distinct labels) and a second, over distinct
    current labels only, finds case variants.  Rows equal in (doc_id, revision)
    are copies, so distinct rows are counted as distinct (doc_id, revision)
    pairs and no text is shuffled for it.
    """
    rows = export.select(*EXPORT_COLUMNS)
    per_doc = (rows.groupBy("doc_id")
               .agg(F.count(F.lit(1)).alias("n_rows"),
                    F.count_distinct("revision").alias("n_revisions"),
                    (F.count_distinct("label") + F.max(F.col("label").isNull().cast("int")))
                    .alias("n_labels"),
                    F.max(F.struct("revision", "label", "text", "is_test")).alias("cur")))
    totals = per_doc.agg(
        F.sum("n_rows").alias("rows"),
        F.sum(F.col("n_rows") - F.col("n_revisions")).alias("repeated_rows"),
        F.count(F.lit(1)).alias("documents"),
        F.count_if(F.col("n_labels") > 1).alias("relabelled"),
        F.count_if(F.col("cur.label").isNull()).alias("null_label"),
        F.count_if(F.col("cur.text").isNull()).alias("null_text"),
        F.count_if(F.col("cur.text").isNotNull()
                   & (F.size(whitespace_tokens("cur.text")) == 0)).alias("blank_text"),
        F.count_if(F.col("cur.label").rlike(_EDGE_WHITESPACE)).alias("padded_label"),
        F.count_if(F.col("cur.is_test").isNotNull()).alias("caller_split"),
    )
    variants = (per_doc.where(F.col("cur.label").isNotNull())
                .select(F.col("cur.label").alias("label")).distinct()
                .groupBy(F.lower("label").alias("folded"))
                .agg(F.count(F.lit(1)).alias("n"))
                .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0))
                     .alias("case_variant_label")))
    stacked = totals.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("issue"), F.col(name).cast("long").alias("n"))
        for name in QUALITY_ISSUES if name != "case_variant_label"])).alias("i")).select("i.*")
    return stacked.unionByName(
        variants.select(F.lit("case_variant_label").alias("issue"),
                        F.col("case_variant_label").cast("long").alias("n")))
