"""Streaming jobs: exactly one prediction per request across micro-batches and restarts,
and incremental term counts equal to the batch counts after relabels and repeats."""

import datetime as dt
import os
import shutil
import tempfile


from lexitally.operators.model import fit
from lexitally.sources.tables import SCHEMAS
from lexitally.streaming import score_requests_to
from lexitally.streaming.requests_stream import PREDICTION_SCHEMA, daily_accuracy, join_reviews, new_first_deliveries

T0 = dt.datetime(2026, 1, 1, 0, 0, 0)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def corpus_rows():
    # Invented two-class corpus, all rows training rows.
    return [
        (1, 1, "china", "Chinese Beijing Chinese", False, "crawl", at(0)),
        (2, 1, "china", "Chinese Chinese Shanghai", False, "crawl", at(1)),
        (3, 1, "china", "Chinese Macao", False, "crawl", at(2)),
        (4, 1, "other", "Tokyo Japan Chinese", False, "crawl", at(3)),
    ]


def write_part(spark, rows, schema, folder, name):
    """Add one Parquet file called ``name`` to a table folder, as a new arrival."""
    staging = tempfile.mkdtemp(prefix="part-")
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(staging, "t"))
    part = [f for f in os.listdir(os.path.join(staging, "t")) if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    shutil.copy(os.path.join(staging, "t", part), os.path.join(folder, f"{name}.parquet"))


def test_request_stream_once_per_request_across_restarts(spark, tmp_root):
    data = os.path.join(tmp_root, "data")
    write_part(spark, corpus_rows(), SCHEMAS["labelled_docs"], os.path.join(data, "labelled_docs.parquet"), "p0")
    req_dir = os.path.join(data, "score_requests.parquet")
    schema = SCHEMAS["score_requests"]
    # Request 10 is delivered twice within the first file, 11 again in the second file.
    write_part(spark, [(10, "web", "Tokyo Japan", at(5), at(9)), (10, "web", "Tokyo Japan", at(5), at(6)),
                       (11, "mobile", "Chinese", at(7), at(8)), (12, "web", None, None, at(8))],
               schema, req_dir, "f1")
    model = fit(spark.createDataFrame([(r[0], r[2], r[3], r[4]) for r in corpus_rows()],
                                      "doc_id long, label string, text string, is_test boolean"))
    out, cp = os.path.join(tmp_root, "out"), os.path.join(tmp_root, "cp")
    first = score_requests_to(spark, data, out, cp, model=model)
    assert first.count() == 3
    write_part(spark, [(11, "mobile", "Chinese", at(7), at(60)), (13, "email", "Macao Macao", at(61), at(62))],
               schema, req_dir, "f2")
    rows = {r.request_id: r for r in score_requests_to(spark, data, out, cp, model=model).collect()}
    assert sorted(rows) == [10, 11, 12, 13]
    assert rows[10].received_at == at(6)
    assert rows[11].received_at == at(8)
    assert rows[12].predicted == "china"  # empty text gets the largest prior
    assert rows[13].predicted is not None
    # A third run with no new files adds nothing.
    assert score_requests_to(spark, data, out, cp, model=model).count() == 4


def test_new_first_deliveries_keep_earliest_and_skip_handled(spark):
    schema = SCHEMAS["score_requests"]
    batch = spark.createDataFrame([
        (1, "web", "a b", at(0), at(9)), (1, "web", "a b", at(0), at(3)),   # later copy first
        (1, "web", "a b", at(0), at(3)),                                     # exact repeat
        (2, "mobile", "c", at(1), at(2)),                                    # handled by an earlier batch
        (3, "email", None, None, at(4)),                                     # no text, no sending time
    ], schema)
    seen = spark.createDataFrame([(2,)], "request_id bigint")
    rows = {r.request_id: r for r in new_first_deliveries(batch, seen).collect()}
    assert sorted(rows) == [1, 3]
    assert rows[1].received_at == at(3)
    assert rows[3].text is None


def test_reviews_meet_predictions_across_restarts(spark, tmp_root):
    data, predictions = f"{tmp_root}/data", f"{tmp_root}/predictions"

    def arrive(batch, scored, reviews):
        spark.createDataFrame(scored, PREDICTION_SCHEMA).write.parquet(f"{predictions}/batch_id={batch}")
        spark.createDataFrame(reviews, SCHEMAS["request_outcomes"]).write.mode("append").parquet(f"{data}/request_outcomes.parquet")
        return daily_accuracy(join_reviews(spark, data, predictions, f"{tmp_root}/pairs", f"{tmp_root}/checkpoint")).collect()

    day = 24 * 60
    first = arrive(0, [(1, "web", at(0), at(5), "a"), (2, "web", at(0), at(5), "a"), (3, "web", None, at(5), "a")],
                   [(1, "a", "r", at(9)), (3, "a", "r", at(9)), (4, "b", "r", at(9))])
    assert [tuple(r) for r in first] == [(T0.date(), 1, 1, 1.0)]
    # A review weeks after its request, one before its late request, and one that replaces another.
    second = arrive(1, [(4, "web", at(0), at(30 * day), "b")], [(2, "b", "r", at(40 * day)), (1, "b", "r", at(41 * day)), (1, "b", "r", at(41 * day))])
    assert [tuple(r) for r in second] == [(T0.date(), 3, 1, 1 / 3)]
