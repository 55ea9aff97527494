"""Merging the export into its current state, and validating it."""

import datetime as dt

from lexitally.operators.corpus import corpus_quality_report, current_corpus, upsert_corpus
from lexitally.sources.tables import SCHEMAS

T = dt.datetime(2026, 1, 1)
ROWS = [
    (1, 1, "a", "x y", None, "crawl", T),
    (1, 2, "b", "x y", None, "crawl", T + dt.timedelta(days=3)),
    (1, 1, "a", "x y", None, "crawl", T),            # exact repeat
    (2, 2, "Football", "  ", True, "editor", T),
    (2, 1, "football ", "  ", True, "editor", T + dt.timedelta(days=9)),  # late older revision
    (3, 1, None, None, None, "import", T),
    (4, 1, "football", "z", False, "partner", T),
    (5, 1, "football\t", "", None, "archive", T),
]


def export(spark, rows=ROWS):
    return spark.createDataFrame(rows, SCHEMAS["labelled_docs"])


def test_latest_revision_wins_whatever_the_order(spark):
    cur = {r.doc_id: (r.revision, r.label) for r in current_corpus(export(spark)).collect()}
    assert cur == {1: (2, "b"), 2: (2, "Football"), 3: (1, None), 4: (1, "football"), 5: (1, "football\t")}
    reordered = export(spark, list(reversed(ROWS))).repartition(3)
    assert sorted(tuple(r) for r in current_corpus(reordered).collect()) == \
        sorted(tuple(r) for r in current_corpus(export(spark)).collect())


def test_upsert_is_idempotent(spark):
    once = upsert_corpus(None, export(spark))
    twice = upsert_corpus(once, export(spark))
    assert sorted(tuple(r) for r in once.collect()) == sorted(tuple(r) for r in twice.collect())


def test_quality_report(spark):
    report = {r.issue: r.n for r in corpus_quality_report(export(spark)).collect()}
    assert report == {"rows": 8, "repeated_rows": 1, "documents": 5, "relabelled": 2, "null_label": 1,
                      "null_text": 1, "blank_text": 2, "padded_label": 1, "case_variant_label": 2,
                      "caller_split": 2}
