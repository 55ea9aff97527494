"""Relabel transitions, suspect training labels, the calibration report and discriminative terms
on small built tables.

Each job is checked against a plain-Python version of what it computes.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter, defaultdict

from lexitally.plans.corpus_jobs import discriminative_terms, relabel_transitions
from lexitally.plans.evaluation_jobs import calibration_report, suspect_training_labels
from lexitally.sources.tables import SCHEMAS, table_path

from helpers import assert_same_rows

T0 = dt.datetime(2024, 1, 1)


def write_export(spark, root, rows):
    """Write (doc_id, revision, label, text, is_test, source) rows as a labelled_docs table."""
    full = [(d, r, lab, txt, t, src, T0 + dt.timedelta(minutes=i))
            for i, (d, r, lab, txt, t, src) in enumerate(rows)]
    folder = os.path.join(root, "tables")
    spark.createDataFrame(full, SCHEMAS["labelled_docs"]).write.parquet(table_path(folder, "labelled_docs"))
    return folder


def brute_transitions(rows):
    per_doc = defaultdict(list)
    for d, r, lab, *_ in rows:
        per_doc[d].append((r, lab))
    out = Counter()
    for revs in per_doc.values():
        first, last = min(revs, key=lambda x: x[0]), max(revs, key=lambda x: x[0])
        if first[0] < last[0]:
            out[(first[1], last[1])] += 1
    return [(a, b, n) for (a, b), n in out.items()]


def test_relabel_transitions(spark, tmp_root):
    rows = [
        (1, 1, "a", "x", False, "crawl"), (1, 2, "b", "x", False, "crawl"),
        (2, 1, "a", "x", False, "crawl"), (2, 2, None, "x", False, "crawl"),  # label withdrawn
        (3, 1, "a", "x", False, "crawl"),                                     # never relabelled
        (4, 1, "c", "x", False, "crawl"), (4, 1, "c", "x", False, "crawl"),   # repeated row
        (4, 2, "c", "y", False, "crawl"),                                     # same label again
        (5, 2, "b", "x", False, "crawl"), (5, 1, "a", "x", False, "crawl"),   # late first revision
        (5, 2, "b", "x", False, "crawl"),
        (6, 2, "z", "x", False, "crawl"),                                     # only a second revision
        (7, 1, None, "x", False, "crawl"), (7, 2, "a", "x", False, "crawl"),  # label found later
    ]
    folder = write_export(spark, tmp_root, rows)
    got = relabel_transitions(spark, folder).collect()
    expected = brute_transitions(rows)
    assert_same_rows(got, expected)
    assert sorted(expected, key=str) == sorted(
        [("a", "b", 2), ("a", None, 1), ("c", "c", 1), (None, "a", 1)], key=str)


def brute_scores(train, doc_text):
    """Log score per class: add-one prior and per-class-vocabulary likelihoods."""
    labels = sorted({lab for lab, _ in train})
    n_train = Counter(lab for lab, _ in train)
    counts = defaultdict(Counter)
    for lab, text in train:
        counts[lab].update((text or "").split())
    total = sum(n_train.values())
    scores = {}
    for c in labels:
        denom = sum(counts[c].values()) + len(counts[c])
        if denom == 0:
            continue
        s = math.log((n_train[c] + 1) / (total + len(labels)))
        for w in (doc_text or "").split():
            s += math.log((counts[c][w] + 1) / denom)
        scores[c] = s
    return scores


def best_label(scores):
    return min(scores, key=lambda c: (-round(scores[c], 6), c))


CORPUS = [
    (1, 1, "fruit", "apple banana cherry", False, "crawl"),
    (2, 1, "fruit", "apple banana cherry", False, "editor"),
    (3, 1, "fruit", "banana cherry", False, "crawl"),
    (4, 1, "car", "wheel engine brake", False, "crawl"),
    (5, 1, "car", "wheel engine brake", False, "import"),
    (6, 1, "car", "engine", False, "crawl"),
    (7, 1, "car", "apple banana cherry apple", False, "partner"),  # labelled against its text
    (8, 1, "fruit", "", False, "crawl"),                            # empty text
    (8, 1, "fruit", "", False, "crawl"),                            # repeated row
    (9, 1, "fruit", "apple cherry", True, "crawl"),
    (10, 1, "car", "wheel brake", True, "archive"),
    (11, 1, "car", "apple banana", True, "crawl"),
    (12, 1, "fruit", "engine apple unseen", True, "crawl"),
    (13, 1, "fruit", None, True, "editor"),                         # no text
    (14, 1, None, "apple", True, "crawl"),                          # unlabelled: not in the corpus
    (15, 1, "car", "wheel", False, "crawl"), (15, 2, "fruit", "cherry cherry", False, "crawl"),
]


def current_labelled(rows):
    latest = {}
    for d, r, lab, text, is_test, src in rows:
        if d not in latest or r > latest[d][0]:
            latest[d] = (r, lab, text, is_test, src)
    return {d: v[1:] for d, v in latest.items() if v[1] is not None}


def test_suspect_training_labels(spark, tmp_root):
    folder = write_export(spark, tmp_root, CORPUS)
    docs = current_labelled(CORPUS)
    train = [(lab, text) for lab, text, is_test, _ in docs.values() if not is_test]
    expected = []
    for d, (lab, text, is_test, src) in docs.items():
        if is_test:
            continue
        scores = brute_scores(train, text)
        pred = best_label(scores)
        if pred != lab:
            expected.append((d, lab, pred, src, scores[pred] - scores[lab]))
    got = suspect_training_labels(spark, folder).collect()
    assert_same_rows(got, expected)
    assert 7 in {r[0] for r in expected}


def test_calibration_report(spark, tmp_root):
    folder = write_export(spark, tmp_root, CORPUS)
    docs = current_labelled(CORPUS)
    train = [(lab, text) for lab, text, is_test, _ in docs.values() if not is_test]
    bands = defaultdict(lambda: [0, 0, 0.0])
    for lab, text, is_test, _ in docs.values():
        if not is_test:
            continue
        scores = brute_scores(train, text)
        pred = best_label(scores)
        top = max(scores.values())
        conf = math.exp(scores[pred] - top) / sum(math.exp(s - top) for s in scores.values())
        b = bands[min(int(math.floor(conf * 10)), 9)]
        b[0] += 1
        b[1] += pred == lab
        b[2] += conf
    expected = [(k / 10, (k + 1) / 10, n, ok, total / n, ok / n) for k, (n, ok, total) in bands.items()]
    got = calibration_report(spark, folder).collect()
    assert_same_rows(got, expected)
    assert sum(r["n_docs"] for r in got) == 5


def brute_discriminative(train, top=20):
    counts = defaultdict(Counter)
    for lab, text in train:
        counts[lab].update((text or "").split())
    denom = {c: sum(v.values()) + len(v) for c, v in counts.items()}
    labels = [c for c in counts if denom[c] > 0]
    out = []
    for c in labels:
        rows = []
        for w, n in counts[c].items():
            others = [math.log((counts[o][w] + 1) / denom[o]) for o in labels if o != c]
            if others:
                rows.append((math.log((n + 1) / denom[c]) - max(others), n, w))
        rows.sort(key=lambda r: (-round(r[0], 9), -r[1], r[2]))
        out += [(c, i + 1, w, n, ratio) for i, (ratio, n, w) in enumerate(rows[:top])]
    return out


def test_discriminative_terms(spark, tmp_root):
    words = [f"w{i:02d}" for i in range(30)]
    rows = [
        (1, 1, "a", " ".join(words[:25]) + " w00 w00 w01", False, "crawl"),
        (2, 1, "a", " ".join(words[5:28]), False, "crawl"),
        (3, 1, "b", " ".join(words[10:30]) + " w29 w29", False, "crawl"),
        (4, 1, "b", "w10 w11 shared", False, "crawl"),
        (5, 1, "c", "shared only", False, "crawl"),
        (6, 1, "d", "w03 w04", True, "crawl"),          # only held out: no denominator
        (7, 1, "c", "", False, "crawl"),                # empty text
    ]
    folder = write_export(spark, tmp_root, rows)
    docs = current_labelled(rows)
    train = [(lab, text) for lab, text, is_test, _ in docs.values() if not is_test]
    got = discriminative_terms(spark, folder).collect()
    assert_same_rows(got, brute_discriminative(train))
    assert max(r["rank"] for r in got) == 20
