"""Scoring requests and their reviewed outcomes: deduplication and label merging."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.functions.text import utc_date

REQUEST_COLUMNS = ["request_id", "channel", "text", "sent_at", "received_at"]


def first_deliveries(requests: DataFrame) -> DataFrame:
    """One row per request_id: its earliest delivery.

    Deliveries of one request differ at most in ``received_at``, so the
    earliest row carries the request's channel, text and sending time.  The
    minimum is combined map-side, so a request delivered many times costs one
    row per task in the shuffle.
    """
    first = requests.groupBy("request_id").agg(
        F.min(F.struct("received_at", "channel", "sent_at", "text")).alias("_f"),
        F.count(F.lit(1)).alias("n_deliveries"))
    return first.select("request_id", "_f.channel", "_f.text", "_f.sent_at", "_f.received_at", "n_deliveries")


def current_request_labels(outcomes: DataFrame) -> DataFrame:
    """Current true label per request: the latest review wins.

    Among reviews with the same ``labelled_at`` the smallest label wins (NULL
    last), then the smallest reviewer.  A NULL latest label stays NULL.
    n_reviews counts distinct review rows, so exact repeats count once.
    """
    distinct = outcomes.select("request_id", "label", "reviewer", "labelled_at").distinct()
    order = F.struct((-F.unix_micros("labelled_at")).alias("t"), F.col("label").isNull().alias("null_label"),
                     F.col("label"), F.col("reviewer"), F.col("labelled_at"))
    merged = distinct.groupBy("request_id").agg(F.min(order).alias("_r"), F.count(F.lit(1)).alias("n_reviews"))
    return merged.select("request_id", "_r.label", "_r.reviewer", "_r.labelled_at", "n_reviews")


def upsert_request_labels(existing_reviews: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Reviews table after adding a batch; the current labels follow from :func:`current_request_labels`.

    Keeping the distinct review rows (not only the winner) makes applying a
    batch twice harmless and keeps ``n_reviews`` exact.
    """
    rows = batch.select("request_id", "label", "reviewer", "labelled_at")
    if existing_reviews is not None:
        rows = existing_reviews.select("request_id", "label", "reviewer", "labelled_at").unionByName(rows)
    return rows.distinct()


def late_request_report(requests: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per sending day and channel: requests, late ones, redelivered ones and the largest delay."""
    first = first_deliveries(requests)
    delay = (F.unix_micros("received_at") - F.unix_micros("sent_at")) / F.lit(1e6)
    return (first.select(utc_date("sent_at").alias("day"), "channel", "n_deliveries", delay.alias("delay"))
            .groupBy("day", "channel")
            .agg(F.count(F.lit(1)).alias("n_requests"),
                 F.count_if(F.col("delay") > late_after_seconds).alias("n_late"),
                 F.count_if(F.col("n_deliveries") > 1).alias("n_redelivered"),
                 F.max("delay").alias("max_delay_seconds")))
