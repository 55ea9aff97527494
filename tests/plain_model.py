"""The classifier with one vocabulary size for all classes, in plain Python, and small tables to try it on."""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import random
import re
from collections import Counter

LABELS = ["art", "b c", "zoo", "Zoo"]


def tokens(text):
    return re.findall("[^ \t\n\r\f]+", text or "")


class PlainModel:
    """Fitted on (label, tokens) pairs; ``labels`` may name more classes."""

    def __init__(self, docs, labels=()):
        self.n = Counter(label for label, _ in docs)
        self.labels = set(labels) | set(self.n)
        self.counts = {label: Counter() for label in self.labels}
        for label, words in docs:
            self.counts[label].update(words)
        self.vocabulary = {w for c in self.counts.values() for w in c}
        self.d = {label: sum(c.values()) + len(self.vocabulary) for label, c in self.counts.items()}

    def likelihood(self, label, word):
        return math.log((self.counts[label][word] + 1) / self.d[label])

    def ranked(self, words):
        """(score, label), best first."""
        total = sum(self.n.values()) + len(self.labels)
        scores = [(math.log((self.n[c] + 1) / total) + sum(self.likelihood(c, w) for w in words), c) for c in self.labels if self.counts[c]]
        return sorted(scores, key=lambda s: (-round(s[0], 6), s[1]))

    def best(self, words):
        ranked = self.ranked(words)
        return ranked[0][1] if ranked else None


def held_out(doc_id, flag):
    """The caller's flag, else the hash rule of the default split."""
    return flag if flag is not None else int(hashlib.md5(f"42:{doc_id}".encode()).hexdigest()[:8], 16) % 10000 < 1000


def current(export):
    """Labelled current documents: (doc_id, label, tokens, is_test, source)."""
    latest = {}
    for doc_id, revision, label, text, is_test, source, _ in export:
        if doc_id not in latest or revision > latest[doc_id][0]:
            latest[doc_id] = revision, label, tokens(text), held_out(doc_id, is_test), source
    return [(i, *row[1:]) for i, row in sorted(latest.items()) if row[1] is not None]


def example_tables(spark, folder, seed=4):
    """Write small tables with odd rows and return the export, the requests and the reviews."""
    rng = random.Random(seed)
    start = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
    words = {label: [f"{label[0]}{i}" for i in range(8)] for label in LABELS}

    def text(label):
        own = [rng.choice(words[label] if rng.random() < 0.4 else [f"w{i}" for i in range(12)]) for _ in range(rng.randrange(1, 15))]
        return rng.choice([" ", "\n", "\t "]).join(own)

    export = []
    for i in range(120):
        label = rng.choice(LABELS)
        row = (i, 1, None if i % 17 == 0 else label, rng.choice([None, "", " "]) if i % 23 == 0 else text(label),
               [None, None, True, False][i % 4], f"s{i % 3}", start + dt.timedelta(hours=rng.randrange(24 * 45)))
        export += [row] * (1 + (i % 10 == 0))
        if i % 6 == 0:
            export.append((i, 2, rng.choice(LABELS), row[3], *row[4:6], row[6] + dt.timedelta(days=rng.choice([-9, 0, 1, 9, 20]))))
    requests = [(i, "web", rng.choice([None, ""]) if i % 19 == 0 else text(rng.choice(LABELS)), start, start + dt.timedelta(minutes=i)) for i in range(60)]
    requests += [(*row[:4], row[4] + dt.timedelta(days=1)) for row in requests[::7]]
    reviews = [(i, None if i % 10 == 0 else rng.choice(LABELS), "r1", start) for i in range(0, 70, 5)]
    rng.shuffle(export)
    for name, rows, schema in (
            ("labelled_docs", export, "doc_id long, revision int, label string, text string, is_test boolean, source string, added_at timestamp"),
            ("score_requests", requests, "request_id long, channel string, text string, sent_at timestamp, received_at timestamp"),
            ("request_outcomes", reviews, "request_id long, label string, reviewer string, labelled_at timestamp")):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return export, requests, reviews
