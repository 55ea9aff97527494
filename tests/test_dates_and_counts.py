"""Dates in UTC, strict count lines, and reviews far from their request."""

from pyspark.sql import functions as F

from lexitally import streaming
from lexitally.functions.text import hour_start, utc_date
from lexitally.plans import request_jobs

from conftest import data_dir


def test_dates_do_not_follow_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    df = spark.createDataFrame([(1767229200,)], "s long").select(F.timestamp_seconds("s").alias("t"))
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        row = df.select(utc_date("t").cast("string"), F.unix_seconds(hour_start("t"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tuple(row) == ("2026-01-01", 1767229200)


def test_stream_accuracy_counts_every_reviewed_pair(spark):
    folder = data_dir("sf0.01")
    daily = streaming.streaming_accuracy_daily(spark, folder).agg(F.sum("n_evaluated")).first()[0]
    reviews = request_jobs.current_request_labels(spark, folder).where("label is not null")
    sent = spark.read.parquet(f"{folder}/score_requests.parquet").where("sent_at is not null").select("request_id").distinct()
    assert daily == reviews.join(sent, "request_id").count()
