"""Studies of the model against the same steps in plain Python."""

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lexitally.operators import term_logs
from lexitally.operators.ranking import with_positions
from lexitally.operators.shares import class_shares
from lexitally.plans import request_jobs, study_jobs
from lexitally.session import materialize

from helpers import assert_same_rows
from plain_model import PlainModel, current, example_tables, tokens


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("studies"))
    return folder, *example_tables(spark, folder)


def split(export):
    docs = current(export)
    labels = {d[1] for d in docs}
    train, test = [(d[1], d[2]) for d in docs if not d[3]], [(d[0], d[1], d[2]) for d in docs if d[3]]
    return train, test, labels


def information(train):
    """Mutual information of each term and the label, over all labels and both cases."""
    n, labels = len(train), Counter(label for label, _ in train)
    out = {}
    for term in {w for _, words in train for w in words}:
        held = Counter(label for label, words in train if term in words)
        total = 0.0
        for label, size in labels.items():
            for joint, side in ((held[label], sum(held.values())), (size - held[label], n - sum(held.values()))):
                total += joint / n * math.log(joint * n / (side * size)) if joint else 0.0
        out[term] = total
    return out


def test_term_selection(spark, tables, monkeypatch):
    monkeypatch.setattr(study_jobs, "VOCABULARY_CUTS", (3, 20, 1000))
    train, test, labels = split(tables[1])
    value = information(train)
    ranked = sorted(value, key=lambda w: (-round(value[w], 9), w))
    expected = []
    for cut in (3, 20, 1000):
        kept = set(ranked[:cut])
        model = PlainModel([(label, [w for w in words if w in kept]) for label, words in train], labels)
        right = sum(model.best([w for w in words if w in kept]) == label for _, label, words in test)
        expected.append((cut, len(kept), len(test), right))
    assert_same_rows(study_jobs.term_selection_evaluation(spark, tables[0]).collect(), expected)


def test_explanations_and_merge_suggestions(spark, tables):
    train, test, labels = split(tables[1])
    model = PlainModel(train, labels)
    pulls, confused = [], defaultdict(lambda: [0, 0])
    for doc_id, label, words in test:
        predicted = model.best(words)
        if predicted == label:
            continue
        own = [(n * (model.likelihood(predicted, w) - model.likelihood(label, w)), w, n) for w, n in Counter(words).items()]
        first = sorted((x for x in own if round(x[0], 6) > 0), key=lambda x: (-round(x[0], 6), x[1]))[:5]
        pulls += [(doc_id, rank + 1, w, n, pull) for rank, (pull, w, n) in enumerate(first)]
        pair = tuple(sorted((label, predicted)))
        confused[pair][pair[0] != label] += 1
    assert len(pulls) > 10
    assert_same_rows(study_jobs.explain_misclassified(spark, tables[0]).collect(), pulls)
    support = Counter(label for _, label, _ in test)
    merged = [(a, b, x, y, (x + y) / (support[a] + support[b])) for (a, b), (x, y) in confused.items()]
    assert_same_rows(study_jobs.class_merge_suggestions(spark, tables[0]).collect(), merged)


def monday(at):
    return at.date() - dt.timedelta(days=at.weekday())


def test_backtest_sees_nothing_from_later_weeks(spark, tables):
    export = tables[1]
    arrived = {}
    for row in export:
        arrived[row[0]] = min(arrived.get(row[0], row[6]), row[6])
    expected = []
    for week in sorted({monday(at) for at in arrived.values()}):
        known = [(d[1], d[2]) for d in current([row for row in export if row[6].date() < week])]
        judged = [(d[1], d[2]) for d in current(export) if monday(arrived[d[0]]) == week]
        if judged and any(words for _, words in known):
            model = PlainModel(known)
            right = sum(model.best(words) == label for label, words in judged)
            expected.append((week, len(known), len(judged), right, right / len(judged)))
    assert len(expected) >= 5
    assert_same_rows(study_jobs.backtest_weekly(spark, tables[0]).collect(), expected)


def test_backtest_stores_a_term_once_for_all_weeks(spark, tables, monkeypatch):
    stored = []
    monkeypatch.setattr(term_logs, "materialize", lambda df: stored.append(materialize(df)) or stored[-1])
    study_jobs.backtest_weekly(spark, tables[0]).collect()
    assert [table.count() for table in stored] == [stored[0].select("term").distinct().count()]


def unreviewed(requests, reviews):
    reviewed = {r[0] for r in reviews}
    return {r[0]: tokens(r[2]) for r in requests if r[0] not in reviewed}


def test_review_queue(spark, tables):
    _, export, requests, reviews = tables
    train, _, labels = split(export)
    model, queues = PlainModel(train, labels), defaultdict(list)
    for request_id, words in unreviewed(requests, reviews).items():
        ranked = model.ranked(words)
        queues[ranked[0][1]].append((round(ranked[0][0] - ranked[1][0], 6), request_id, ranked[0][0] - ranked[1][0]))
    expected = [(i, label, margin, at + 1) for label, own in queues.items() for at, (_, i, margin) in enumerate(sorted(own))]
    assert_same_rows(request_jobs.review_queue(spark, tables[0]).collect(), expected)


def test_request_class_shares(spark, tables):
    _, export, requests, _ = tables
    train, _, labels = split(export)
    model = PlainModel(train, labels)
    texts = [tokens(text) for text in {r[0]: r[2] for r in requests}.values()]
    names = sorted(c for c in model.labels if model.counts[c])
    likelihoods = [{c: math.exp(sum(model.likelihood(c, w) for w in words)) for c in names} for words in texts]
    shares = {c: 1 / len(names) for c in names}
    for _ in range(5000):
        sums = Counter()
        for likelihood in likelihoods:
            mixed = sum(shares[c] * likelihood[c] for c in names)
            sums.update({c: shares[c] * likelihood[c] / mixed for c in names})
        shares = {c: (1 + sums[c]) / (len(texts) + len(names)) for c in names}
    predicted = Counter(model.best(words) for words in texts)
    expected = [(c, predicted[c], shares[c]) for c in names]
    assert_same_rows(request_jobs.request_class_shares(spark, tables[0]).collect(), expected, places=8)


def test_class_shares_of_doubtful_very_long_and_no_texts(spark):
    rows = [([-9000.0, -9001.0, -9900.0],)] * 30 + [([-2.0, -1.9, -2.1],)] * 50 + [([0.0, 0.0, 0.0],)] * 5
    texts = spark.createDataFrame(rows, "likelihoods array<double>").repartition(3).cache()
    assert class_shares(texts.limit(0), 3) == pytest.approx([1 / 3] * 3)
    quick = class_shares(texts, 3)
    logs = [row[0] for row in rows]
    for c in range(3):
        posterior = sum(quick[c] * math.exp(x[c] - max(x)) / sum(q * math.exp(y - max(x)) for q, y in zip(quick, x)) for x in logs)
        assert quick[c] == pytest.approx((1 + posterior) / (len(rows) + 3), rel=1e-8)


def test_self_training_stops_when_labels_settle(spark, tables):
    _, export, requests, reviews = tables
    train, test, labels = split(export)
    unlabelled, model, before, expected = unreviewed(requests, reviews), PlainModel(train, labels), {}, []
    for number in range(11):
        found = {i: model.best(words) for i, words in unlabelled.items()}
        changed = sum(before.get(i) != label for i, label in found.items())
        expected.append((number, changed, len(test), sum(model.best(words) == label for _, label, words in test)))
        if number and not changed:
            break
        before = found
        model = PlainModel(train + [(found[i], words) for i, words in unlabelled.items()], labels)
    assert_same_rows(request_jobs.self_training_requests(spark, tables[0]).collect(), expected)


def test_positions_of_a_group_that_holds_most_rows(spark):
    rows = [(i, "big" if i % 10 else None, i * 7 % 1000) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, kind string, size long").repartition(6)
    expected = []
    for kind in ("big", None):
        own = sorted((size, i) for i, k, size in rows if k == kind)
        expected += [(i, kind, size, at + 1) for at, (size, i) in enumerate(own)]
    assert_same_rows(with_positions(df, [F.col("size"), F.col("id")], by=F.col("kind")).collect(), expected)


def test_filing_needs_a_safe_margin(spark, tables):
    _, export, requests, _ = tables
    train, test, labels = split(export)
    model, judged = PlainModel(train, labels), defaultdict(list)

    def margin(words):
        first, second = model.ranked(words)[:2]
        return first[1], round(first[0] - second[0], 6)

    for _, label, words in test:
        predicted, own = margin(words)
        judged[predicted].append((own, predicted == label))
    safe = {}
    for label, own in judged.items():
        reached = [t for t, _ in own if 10 * sum(ok for m, ok in own if m >= t) >= 9 * sum(m >= t for m, _ in own)]
        safe[label] = min(reached, default=None)
    expected = []
    for request_id, words in {r[0]: tokens(r[2]) for r in requests}.items():
        predicted, own = margin(words)
        limit = safe.get(predicted)
        expected.append((request_id, predicted, own, limit, limit is not None and own >= limit))
    assert len({row[4] for row in expected}) == 2
    assert_same_rows(request_jobs.auto_file_requests(spark, tables[0]).collect(), expected, places=5)


def test_emerging_terms(spark, tmp_path):
    start = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
    example_tables(spark, str(tmp_path / "rest"))
    texts = [(0, "a b"), (0, "a a c"), (0, None), (8, "b new"), (9, "new c"), (9, "a"), (15, "new x"), (16, "x"), (16, "x b"), (None, "x new")]
    rows = [(i, "web", text, None if day is None else start + dt.timedelta(days=day), start) for i, (day, text) in enumerate(texts)]
    spark.createDataFrame(rows * 2, "request_id long, channel string, text string, sent_at timestamp, received_at timestamp").write.parquet(str(tmp_path / "score_requests.parquet"))
    spark.read.parquet(str(tmp_path / "rest/labelled_docs.parquet")).write.parquet(str(tmp_path / "labelled_docs.parquet"))
    weeks = defaultdict(list)
    for day, text in texts:
        if day is not None:
            weeks[monday(start + dt.timedelta(days=day))].append(set(tokens(text)))
    expected, past = [], []
    for week, own in sorted(weeks.items()):
        found = []
        for term in set().union(*own) if past else ():
            a, b = sum(term in t for t in own), sum(term in t for t in past)
            rate = (a + b) / (len(own) + len(past))
            cells = [(a, len(own) * rate), (len(own) - a, len(own) * (1 - rate)), (b, len(past) * rate), (len(past) - b, len(past) * (1 - rate))]
            if a / len(own) > b / len(past):
                surprise = 2 * sum(o * math.log(o / e) for o, e in cells if o)
                found.append((-round(surprise, 6), term, a, b, surprise))
        expected += [(week, rank + 1, term, a, b, s, 0) for rank, (_, term, a, b, s) in enumerate(sorted(found))]
        past += own
    assert_same_rows(request_jobs.emerging_terms_weekly(spark, str(tmp_path)).collect(), expected, places=5)


def test_leaving_out_each_source(spark, tables):
    docs = current(tables[1])
    test, labels = [(d[1], d[2]) for d in docs if d[3]], {d[1] for d in docs}

    def right(train, names):
        model = PlainModel(train, names)
        return sum(model.best(words) == label for label, words in test)

    full = right([(d[1], d[2]) for d in docs if not d[3]], labels)
    expected = []
    for source in {d[4] for d in docs if not d[3]}:
        rest = [d for d in docs if d[3] or d[4] != source]
        expected.append((source, len(docs) - len(rest), len(test), full, right([(d[1], d[2]) for d in rest if not d[3]], {d[1] for d in rest})))
    assert_same_rows(study_jobs.source_ablation(spark, tables[0]).collect(), expected)
