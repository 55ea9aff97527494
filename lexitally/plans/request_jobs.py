"""Jobs over scoring requests and their reviewed outcomes (batch form).

The streaming versions live in :mod:`lexitally.streaming`; these batch jobs
compute the same final results from the tables at rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitally.functions.ratios import ratio
from lexitally.functions.text import utc_date, week_start, whitespace_tokens
from lexitally.operators import metrics, requests as req
from lexitally.operators.model import CLASS_COLUMNS, Model, best_label, fit as fit_model
from lexitally.operators import stats
from lexitally.operators.ranking import with_positions
from lexitally.operators.shares import class_shares
from lexitally.plans.common import held_out, split_corpus
from lexitally.session import materialize, new_work_dir
from lexitally.sources.publishing import KeyedTable
from lexitally.sources.tables import read_table


def request_predictions(spark: SparkSession, data_dir: str, model: Model | None = None) -> DataFrame:
    """Predicted class of every distinct request (first delivery), with its delivery details."""
    model = model or fit_model(split_corpus(spark, data_dir))
    first = req.first_deliveries(read_table(spark, data_dir, "score_requests"))
    predicted = model.predict(first.select(F.col("request_id"), "text"), ids=("request_id",))
    return (first.select("request_id", "channel", "sent_at", "received_at", "n_deliveries")
            .join(predicted, "request_id", "left"))


def current_request_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current reviewed label of every request, the latest review winning."""
    return req.current_request_labels(read_table(spark, data_dir, "request_outcomes"))


def update_request_labels(table: KeyedTable, outcomes: DataFrame) -> DataFrame:
    """Merge a batch of reviews into a stored table of reviews and return the current label of each request."""
    return req.current_request_labels(table.upsert(outcomes, req.upsert_request_labels))


def stored_request_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current reviewed labels by way of a table of reviews that later batches can be merged into."""
    return update_request_labels(KeyedTable(spark, new_work_dir(spark, "reviews")), read_table(spark, data_dir, "request_outcomes"))


def late_request_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sending day and channel: late and redelivered requests and the largest delay."""
    return req.late_request_report(read_table(spark, data_dir, "score_requests"))


def approx_daily_distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct requests per sending day (a HyperLogLog sketch that counts small days exactly)."""
    rows = read_table(spark, data_dir, "score_requests").where(F.col("sent_at").isNotNull())
    return (rows.groupBy(utc_date("sent_at").alias("day"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("request_id", 16)).cast("double").alias("n_estimate")))


def _reviewed_pairs(spark: SparkSession, data_dir: str, model: Model) -> DataFrame:
    labels = current_request_labels(spark, data_dir).where(F.col("label").isNotNull())
    return (request_predictions(spark, data_dir, model)
            .join(labels.select("request_id", "label"), "request_id"))


def evaluate_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Macro and micro averages of request predictions against reviewed labels.

    Classes never seen in training (such as a label only reviewers use) get
    contingency rows, so macro precision is NULL while such a class exists.
    The per-class table is written beside the report.
    """
    model = fit_model(split_corpus(spark, data_dir))
    pairs = _reviewed_pairs(spark, data_dir, model)
    table = metrics.contingency(pairs, model.classes)
    table.write.parquet(new_work_dir(spark, "request-contingency"))
    return metrics.averages_from_table(table)


def feedback_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled split corpus plus one training document per reviewed request.

    A request contributes the text of its first delivery and its current
    label; requests are never held out.
    """
    docs = split_corpus(spark, data_dir).select("doc_id", "label", "text", "is_test")
    labels = current_request_labels(spark, data_dir).where(F.col("label").isNotNull())
    first = req.first_deliveries(read_table(spark, data_dir, "score_requests"))
    reviewed = (first.join(labels.select("request_id", "label"), "request_id")
                .select(F.col("request_id").alias("doc_id"), "label", "text", F.lit(False).alias("is_test")))
    return docs.unionByName(reviewed)


def retrain_with_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit on the labelled corpus plus reviewed requests; save it as a new version beside the old."""
    base = new_work_dir(spark, "models")
    fit_model(split_corpus(spark, data_dir)).save(f"{base}/v1")
    path = fit_model(feedback_documents(spark, data_dir)).save(f"{base}/v2")
    return Model.load(spark, path).classes.select(*CLASS_COLUMNS)


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement and accuracy of the default and the feedback-refitted model on held-out documents."""
    docs = split_corpus(spark, data_dir)
    test = held_out(docs)
    old = fit_model(docs).predict(test).withColumnRenamed("predicted", "old")
    new = fit_model(feedback_documents(spark, data_dir)).predict(test).withColumnRenamed("predicted", "new")
    both = test.select("doc_id", "label").join(old, "doc_id", "left").join(new, "doc_id", "left")
    old_ok = F.coalesce(F.col("old") == F.col("label"), F.lit(False))
    new_ok = F.coalesce(F.col("new") == F.col("label"), F.lit(False))
    return both.agg(F.count(F.lit(1)).alias("n_test"),
                    F.count_if(F.col("old").eqNullSafe(F.col("new"))).alias("n_agree"),
                    F.count_if(old_ok).alias("n_correct_old"),
                    F.count_if(new_ok).alias("n_correct_new"),
                    F.count_if(new_ok & ~old_ok).alias("n_changed_correct"))


def unreviewed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that nobody has reviewed, with the text of their first delivery: (request_id, text)."""
    reviewed = read_table(spark, data_dir, "request_outcomes").select("request_id").distinct()
    first = req.first_deliveries(read_table(spark, data_dir, "score_requests"))
    return first.select("request_id", "text").join(reviewed, "request_id", "left_anti")


def prediction_margins(model: Model, docs: DataFrame, ids: list[str]) -> DataFrame:
    """Best class and how far its log score is ahead, null without a second candidate: (ids, predicted, margin)."""
    first, second = (F.try_element_at("_ranked", F.lit(i)) for i in (1, 2))
    return model.ranked(docs, ids=ids).select(*ids, first["label"].alias("predicted"), (first["log_score"] - second["log_score"]).alias("margin"))


RELIABLE_PERCENT = 90


def safe_margins(judged: DataFrame) -> DataFrame:
    """Per predicted class, the smallest margin from which on 90% are right: (predicted, threshold).

    ``judged`` has label, predicted and margin.  Equal margins are taken together.
    """
    from_here = Window.partitionBy("predicted").orderBy(F.desc("margin"))
    steps = judged.where("margin is not null").groupBy("predicted", "margin").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == F.col("predicted")).alias("right"))
    steps = steps.select("predicted", "margin", F.sum("n").over(from_here).alias("n"), F.sum("right").over(from_here).alias("right"))
    return steps.where(100 * F.col("right") >= RELIABLE_PERCENT * F.col("n")).groupBy("predicted").agg(F.min("margin").alias("threshold"))


def auto_file_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all requests into those that can be filed without review and the rest.

    A class's safe margin is learned from held-out documents.  The margins, the
    filed requests and those left for review are written to tables of their own.
    """
    docs, out = split_corpus(spark, data_dir), new_work_dir(spark, "auto-filed")
    model, rounded = fit_model(docs, vocabulary="global"), F.round("margin", 6)
    judged = prediction_margins(model, held_out(docs).withColumnRenamed("label", "true_label"), ["doc_id", "true_label"])
    safe = materialize(safe_margins(judged.withColumnRenamed("true_label", "label").withColumn("margin", rounded)))
    safe.write.parquet(f"{out}/thresholds")
    first = req.first_deliveries(read_table(spark, data_dir, "score_requests"))
    requests = prediction_margins(model, first, ["request_id"]).withColumn("margin", rounded)
    filed = materialize(stats.attach_per_model(requests, safe, ["predicted"]).select(
        "request_id", "predicted", "margin", "threshold", F.coalesce(F.col("margin") >= F.col("threshold"), F.lit(False)).alias("auto_filed")))
    filed.where("auto_filed").write.parquet(f"{out}/filed")
    filed.where("not auto_filed").write.parquet(f"{out}/to_review")
    return filed


EMERGING_TERMS = 20


def emerging_terms_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms whose use in a week's requests rose most against all earlier weeks, with their training counts."""
    first = req.first_deliveries(read_table(spark, data_dir, "score_requests")).where("sent_at is not null")
    requests = first.select(week_start("sent_at").alias("week_start"), F.array_distinct(whitespace_tokens("text")).alias("terms"))
    earlier = Window.orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1)
    # One row per week: small enough for a window without partitions.
    weeks = materialize(requests.groupBy("week_start").agg(F.count(F.lit(1)).alias("n_week")).withColumn("n_before", F.sum("n_week").over(earlier)))
    used = requests.select("week_start", F.explode("terms").alias("term")).groupBy("term", "week_start").agg(F.count(F.lit(1)).alias("n_requests"))
    before = F.sum("n_requests").over(Window.partitionBy("term").orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1))
    used = stats.attach_per_model(used.withColumn("n_earlier", F.coalesce(before, F.lit(0))), weeks, ["week_start"]).where("n_before > 0")
    a, b, now, then = (F.col(c).cast("double") for c in ("n_requests", "n_earlier", "n_week", "n_before"))
    rate = (a + b) / (now + then)

    def cell(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    surprise = 2 * (cell(a, now * rate) + cell(now - a, now * (1 - rate)) + cell(b, then * rate) + cell(then - b, then * (1 - rate)))
    order = Window.partitionBy("week_start").orderBy(F.desc(F.round("surprise", 6)), "term")
    top = (used.where(a * then > b * now).withColumn("surprise", surprise).withColumn("rank", F.row_number().over(order))
           .where(F.col("rank") <= EMERGING_TERMS))
    trained = stats.term_counts(split_corpus(spark, data_dir)).groupBy("term").agg(F.sum("n").alias("n_trained"))
    return top.join(trained, "term", "left").select("week_start", "rank", "term", "n_requests", "n_earlier", "surprise",
                                                    F.coalesce("n_trained", F.lit(0)).cast("long").alias("n_trained"))


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreviewed requests in the order in which each class's reviewers should see them, least certain first."""
    model = fit_model(split_corpus(spark, data_dir), vocabulary="global")
    margins = prediction_margins(model, unreviewed_requests(spark, data_dir), ["request_id"])
    order = [F.col("margin").isNull().alias("single"), F.round("margin", 6).alias("rounded"), F.col("request_id")]
    return with_positions(margins, order, by=F.col("predicted"), name="queue_pos")


def request_class_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of requests that truly belongs to each class, beside the number predicted as it.

    Counting predictions repeats the training mix and turns every doubt into a
    whole request; the shares take neither from the model, only how well each
    class explains each request's words.
    """
    model = fit_model(split_corpus(spark, data_dir), vocabulary="global")
    classes = model.candidates().select("label", "log_prior").orderBy("label").collect()
    schema = "label string, share double"
    if not classes:
        return spark.createDataFrame([], schema).select("label", F.lit(0).cast("long").alias("n_predicted"), "share")
    first = req.first_deliveries(read_table(spark, data_dir, "score_requests")).select("request_id", "text")
    priors = F.array(*[F.lit(c.log_prior) for c in classes])
    scored = materialize(model.scores_per_document(first, ["request_id"]).select(
        best_label("_scores").alias("label"),
        F.zip_with("_scores", priors, lambda score, prior: score["log_score"] - prior).alias("likelihoods")))
    shares = class_shares(scored.select("likelihoods"), len(classes))
    predicted = scored.groupBy("label").agg(F.count(F.lit(1)).alias("n_predicted"))
    return (spark.createDataFrame([(c.label, share) for c, share in zip(classes, shares)], schema)
            .join(predicted, "label", "left").fillna(0, ["n_predicted"]).select("label", "n_predicted", "share"))


MAX_ROUNDS = 10


def self_training_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy while unreviewed requests, labelled by the model itself, are added to its training.

    Rounds follow one another until no request changes its label.  Each stores its
    predictions, which is all that the next one needs, and the last model is saved.
    """
    # Every round reads the documents, so their revisions are merged only once.
    docs = materialize(split_corpus(spark, data_dir).select("doc_id", "label", "text", "is_test"))
    unlabelled = materialize(unreviewed_requests(spark, data_dir).select(F.col("request_id").alias("doc_id"), "text"))
    scored = unlabelled.select("doc_id", F.lit("").alias("label"), "text", F.lit(False).alias("is_test")).unionByName(held_out(docs))
    scored = materialize(scored.withColumnRenamed("label", "true_label"))
    train, before, rounds = docs, None, []
    for number in range(MAX_ROUNDS + 1):
        model = fit_model(train, vocabulary="global")
        found = materialize(model.predict(scored, ids=("doc_id", "is_test", "true_label")))
        own = found.where("not is_test").select("doc_id", "predicted")
        if before is None:
            n_changed = own.count()
        else:
            n_changed = own.join(before.withColumnRenamed("predicted", "earlier"), "doc_id").where(~F.col("predicted").eqNullSafe(F.col("earlier"))).count()
        test = found.where("is_test").agg(F.count(F.lit(1)), F.count_if(F.col("predicted") == F.col("true_label"))).first()
        rounds.append((number, n_changed, *test))
        if number and not n_changed:
            break
        before = own
        train = docs.unionByName(unlabelled.join(own, "doc_id").select("doc_id", F.col("predicted").alias("label"), "text", F.lit(False).alias("is_test")))
    model.save(new_work_dir(spark, "self-trained"))
    return spark.createDataFrame(rounds, "round int, n_changed bigint, n_test bigint, n_correct bigint")


def class_drift_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly share of each predicted class among requests against its share of training documents.

    Every (week, class) row is produced by expanding each week's row with the
    K-entry class list, so classes with no prediction that week get 0.
    """
    model = fit_model(split_corpus(spark, data_dir))
    preds = (request_predictions(spark, data_dir, model).where(F.col("sent_at").isNotNull())
             .select(F.to_date(F.date_trunc("week", utc_date("sent_at"))).alias("week_start"), "predicted"))
    # Stored, so that the requests are classified once for both counts.
    per_class = materialize(preds.groupBy("week_start", F.col("predicted").alias("label")).agg(
        F.count(F.lit(1)).alias("n_predicted")))
    weekly = per_class.groupBy("week_start").agg(F.sum("n_predicted").alias("n_week"))
    shares = model.classes.select("label", ratio("n_train", F.sum("n_train").over(stats.per_model(())))
                                  .alias("train_share"))
    class_list = shares.agg(F.collect_list(F.struct("label", "train_share")).alias("_classes"))
    grid = (stats.attach_per_model(weekly, class_list)
            .select("week_start", "n_week", F.explode("_classes").alias("c"))
            .select("week_start", "n_week", "c.label", "c.train_share"))
    return (grid.join(per_class, ["week_start", "label"], "left")
            .select("week_start", "label",
                    F.coalesce("n_predicted", F.lit(0)).cast("long").alias("n_predicted"),
                    ratio(F.coalesce("n_predicted", F.lit(0)), "n_week").alias("share"),
                    "train_share"))
