"""Streaming classification of requests and the streams derived from its predictions.

Requests are read as a stream of Parquet files with a declared schema and
handled in ``foreachBatch``: scoring needs joins and aggregations that a
streaming plan cannot hold, so each micro-batch is a batch DataFrame scored
against a model saved once and read back, which keeps the model's lineage out
of every batch.  Each request is classified once: within a micro-batch the
earliest delivery of a request wins (one map-side combined aggregation), and
requests already handled by an earlier micro-batch are removed by an anti
join with the ids those batches recorded.  The id table is written per batch
in overwrite mode and read only up to the current batch, so a replayed batch
after a failure yields the same rows again, neither lost nor repeated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.ratios import ratio
from lexitally.functions.text import hour_start, utc_date
from lexitally.operators.model import Model, fit
from lexitally.operators.requests import current_request_labels, first_deliveries
from lexitally.plans.common import split_corpus
from lexitally.session import new_work_dir
from lexitally.sources.tables import SCHEMAS, stream_table
from lexitally.streaming.sinks import read_batches, write_batch

REQUEST_SCHEMA = SCHEMAS["score_requests"]
PREDICTION_SCHEMA = ("request_id bigint, channel string, sent_at timestamp, received_at timestamp, "
                     "predicted string")
LATE_AFTER = "3 hours"


def new_first_deliveries(batch: DataFrame, seen: DataFrame) -> DataFrame:
    """Earliest delivery of each request of ``batch`` that ``seen`` (request_id) does not hold yet."""
    firsts = first_deliveries(batch).select(*[c.split()[0] for c in REQUEST_SCHEMA.split(", ")])
    return firsts.join(seen, "request_id", "left_anti")


def saved_default_model(spark: SparkSession, data_dir: str) -> Model:
    """The default model of the labelled corpus, saved to the shared folder and read back."""
    path = fit(split_corpus(spark, data_dir)).save(new_work_dir(spark, "stream-model"))
    return Model.load(spark, path)


def run_request_stream(spark: SparkSession, data_dir: str, model: Model,
                       handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Run the request stream to the end of the available input, handing each scored batch on.

    ``handle`` receives the batch's first deliveries with their prediction
    (the columns of PREDICTION_SCHEMA) and the batch id.
    """
    requests = stream_table(spark, data_dir, "score_requests")
    seen_table = f"{checkpoint.rstrip('/')}-seen"

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        seen = read_batches(spark, seen_table, "request_id bigint", before=batch_id).select("request_id")
        firsts = new_first_deliveries(batch, seen).persist()
        try:
            write_batch(firsts.select("request_id"), seen_table, batch_id)
            predicted = model.predict(firsts.select("request_id", "text"), ids=("request_id",))
            scored = (firsts.select("request_id", "channel", "sent_at", "received_at")
                      .join(predicted, "request_id", "left"))
            handle(scored, batch_id)
        finally:
            firsts.unpersist()

    query = (requests.writeStream.foreachBatch(score_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def score_requests_to(spark: SparkSession, data_dir: str, output: str, checkpoint: str,
                      model: Model | None = None) -> DataFrame:
    """Classify the request stream into the batch table ``output``; resumable from ``checkpoint``."""
    model = model or saved_default_model(spark, data_dir)
    run_request_stream(spark, data_dir, model,
                       lambda df, bid: write_batch(df, output, bid), checkpoint)
    return read_batches(spark, output, PREDICTION_SCHEMA).drop("batch_id")


def score_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream-classify requests once each; returns the appended prediction table."""
    work = new_work_dir(spark, "request-stream")
    return score_requests_to(spark, data_dir, f"{work}/predictions", f"{work}/checkpoint")


def hourly_prediction_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted classes per sending hour, on-time and late requests counted apart.

    A request is late when its first delivery arrives more than three hours
    after its hour starts (the hour closes two hours after it ends).  Each
    micro-batch writes its late requests to a side table and its per-hour
    counts to a batch table; hours whose closing time has passed the largest
    arrival time seen so far are emitted once to the ``closed`` table.
    """
    work = new_work_dir(spark, "hourly-stream")
    model = saved_default_model(spark, data_dir)
    counts_table, late_table, closed_table = f"{work}/counts", f"{work}/late", f"{work}/closed"
    counts_schema = "window_start timestamp, predicted string, n_requests bigint, n_late bigint, max_received timestamp"

    def handle(scored: DataFrame, batch_id: int) -> None:
        rows = (scored.where(F.col("sent_at").isNotNull())
                .withColumn("window_start", hour_start("sent_at"))
                .withColumn("late", F.col("received_at") > F.col("window_start") + F.expr(f"INTERVAL {LATE_AFTER}")))
        write_batch(rows.where("late"), late_table, batch_id)
        counts = (rows.groupBy("window_start", "predicted")
                  .agg(F.count_if(~F.col("late")).alias("n_requests"), F.count_if("late").alias("n_late"),
                       F.max("received_at").alias("max_received")))
        write_batch(counts, counts_table, batch_id)
        so_far = read_batches(spark, counts_table, counts_schema)
        horizon = so_far.agg(F.max("max_received").alias("h"))  # a global aggregate: exactly one row
        totals = (so_far.groupBy("window_start", "predicted")
                  .agg(F.sum("n_requests").alias("n_requests"), F.sum("n_late").alias("n_late")))
        emitted = read_batches(spark, closed_table, "window_start timestamp", before=batch_id).select("window_start").distinct()
        closed = (totals.join(F.broadcast(horizon), F.col("window_start") + F.expr(f"INTERVAL {LATE_AFTER}")
                              < F.col("h"), "left_semi")
                  .join(emitted, "window_start", "left_anti"))
        write_batch(closed, closed_table, batch_id)

    run_request_stream(spark, data_dir, model, handle, f"{work}/checkpoint")
    counts = read_batches(spark, counts_table, counts_schema)
    return (counts.groupBy("window_start", "predicted")
            .agg(F.sum("n_requests").cast("long").alias("n_requests"), F.sum("n_late").cast("long").alias("n_late"))
            .where((F.col("n_requests") + F.col("n_late")) > 0))


# How long before its request's arrival, and how long after, a review may be given.
EARLIEST_REVIEW, LATEST_REVIEW = "90 days", "180 days"
# How far rows of one stream may be out of order.
DISORDER = "90 days"


def join_reviews(spark: SparkSession, data_dir: str, predictions: str, output: str, checkpoint: str) -> DataFrame:
    """Join the stream of predictions to that of reviews into the batch table ``output``; resumable from ``checkpoint``.

    Both sides wait in the state store for their partner, until the watermarks
    show that no review can come any more.  Returns all pairs so far.
    """
    scored = (spark.readStream.schema(f"{PREDICTION_SCHEMA}, batch_id bigint").option("basePath", predictions).parquet(predictions)
              .select("request_id", "sent_at", "received_at", "predicted").withWatermark("received_at", DISORDER))
    reviews = (stream_table(spark, data_dir, "request_outcomes").withColumnRenamed("request_id", "reviewed_id")
               .withWatermark("labelled_at", DISORDER))
    in_time = F.col("labelled_at").between(F.col("received_at") - F.expr(f"INTERVAL {EARLIEST_REVIEW}"),
                                           F.col("received_at") + F.expr(f"INTERVAL {LATEST_REVIEW}"))
    pairs = scored.join(reviews, (F.col("request_id") == F.col("reviewed_id")) & in_time).drop("reviewed_id")
    query = (pairs.writeStream.foreachBatch(lambda df, bid: write_batch(df, output, bid))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return read_batches(spark, output, PAIR_SCHEMA).drop("batch_id")


PAIR_SCHEMA = ("request_id bigint, sent_at timestamp, received_at timestamp, predicted string, label string, "
               "reviewer string, labelled_at timestamp")


def daily_accuracy(pairs: DataFrame) -> DataFrame:
    """Accuracy per sending day from pairs of predictions and reviews; a request's latest review decides."""
    current = current_request_labels(pairs).where(F.col("label").isNotNull())
    per_request = pairs.select("request_id", "sent_at", "predicted").distinct()
    return (current.select("request_id", "label").join(per_request, "request_id")
            .where(F.col("sent_at").isNotNull())
            .groupBy(utc_date("sent_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_evaluated"),
                 F.count_if(F.col("predicted") == F.col("label")).alias("n_correct"))
            .withColumn("accuracy", ratio("n_correct", "n_evaluated")))


def streaming_accuracy_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily accuracy of stream predictions against the stream of reviewed outcomes."""
    work = new_work_dir(spark, "accuracy-stream")
    score_requests_to(spark, data_dir, f"{work}/predictions", f"{work}/score-checkpoint")
    return daily_accuracy(join_reviews(spark, data_dir, f"{work}/predictions", f"{work}/pairs", f"{work}/pair-checkpoint"))


__all__ = ["score_request_stream", "hourly_prediction_counts_stream", "streaming_accuracy_daily",
           "score_requests_to", "new_first_deliveries"]
