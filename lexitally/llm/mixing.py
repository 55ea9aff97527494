"""Mix a corpus to target shares of its sources, languages and topics.

Documents are counted by cell (source, language, topic).  Iterative proportional
fitting scales the cells' sampling rates margin by margin until the expected
tokens match every margin's target shares; no rate exceeds 1.  Documents are then
kept with their cell's rate, decided by a hash of their id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from lexitally.llm.columns import unused_name
from lexitally.llm.wordscan import WHITE_SPACE, counts_per_row, mix, scan_words, sums_per_text, text_slices
from lexitally.operators.stats import fits_broadcast
from lexitally.session import materialize
from lexitally.sources.tables import read_table

# Share of all tokens to keep, and how strongly shares are evened out (1: as they are, 0: all alike).
KEEP_SHARE = 0.5
EVENNESS = 0.7
ROUNDS = 12
STORED_ROUNDS = 4
TOPICS = 8
TOPIC_ROUNDS = 4
_WIDTH = 64


# First bytes of characters that take three bytes or more.
_WIDE = np.arange(256) >= 0xE0


def _profiles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each text, and a unit vector of how it uses hashed words.

    A word is a token, but where it starts with a wide character, as in scripts
    without spaces, each of its wide characters is one.
    """
    sizes, vectors = [], []
    for texts in text_slices(column):
        words = scan_words(texts, WHITE_SPACE, lower=True)
        hashed = mix(words.hashes)
        sign = 1 - 2 * (hashed & np.uint64(1)).astype(np.float64)
        slot = words.rows * _WIDTH + ((hashed >> np.uint64(8)) % np.uint64(_WIDTH)).astype(np.int64)
        vector = np.bincount(slot, weights=sign, minlength=len(texts) * _WIDTH).reshape(-1, _WIDTH)
        vectors.append(vector / np.maximum(np.linalg.norm(vector, axis=1, keepdims=True), 1))
        narrow = ~_WIDE[texts.data[words.starts]]
        sizes.append(counts_per_row(words.rows[narrow], len(texts)) + sums_per_text(_WIDE[texts.data], texts))
    return (np.concatenate(sizes), np.concatenate(vectors)) if sizes else (np.zeros(0, np.int64), np.zeros((0, _WIDTH)))


@F.arrow_udf(StructType([StructField("n", LongType()), StructField("vector", ArrayType(DoubleType()))]))
def _profile(column: pa.Array) -> pa.Array:
    sizes, vectors = _profiles(column)
    return pa.StructArray.from_arrays([pa.array(sizes), pa.array(list(vectors), pa.list_(pa.float64()))], names=["n", "vector"])


def _nearest(vector: Column | str, centres: np.ndarray) -> Column:
    """Number of the centre most like a vector; 0 without any centre."""
    @F.arrow_udf(LongType())
    def nearest(vectors: pa.Array) -> pa.Array:
        own = vectors.flatten().to_numpy().reshape(-1, _WIDTH)
        return pa.array((own @ centres.T).argmax(axis=1) if len(centres) else np.zeros(len(own), np.int64))

    return nearest(vector)


def learn_topics(vectors: DataFrame, topics: int = TOPICS) -> np.ndarray:
    """Centres of spherical k-means over all profiles (column ``vector``).

    Each round sums the vectors per centre before anything is shuffled.  The
    first centres are the profiles whose hashes come first; only hashes are
    shuffled to find them.
    """
    hashed = F.xxhash64("vector")
    first = [r[0] for r in vectors.select(hashed.alias("hash")).distinct().orderBy("hash").limit(topics).collect()]
    start = vectors.where(hashed.isin(first)).groupBy(hashed.alias("hash")).agg(F.min("vector").alias("vector")).orderBy("hash").collect()
    centres = np.array([r.vector for r in start]).reshape(-1, _WIDTH)
    for _ in range(TOPIC_ROUNDS if len(centres) else 0):
        def sums(batches, centres=centres):
            total = np.zeros_like(centres)
            for batch in batches:
                own = batch.column(0).flatten().to_numpy().reshape(-1, _WIDTH)
                np.add.at(total, (own @ centres.T).argmax(axis=1), own)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(centres))), pa.array(list(total), pa.list_(pa.float64()))],
                                             names=["topic", "total"])

        parts = vectors.select("vector").mapInArrow(sums, "topic bigint, total array<double>")
        added = parts.groupBy("topic").agg(F.array(*(F.sum(F.col("total")[i]) for i in range(_WIDTH))).alias("total")).collect()
        centres = centres.copy()
        for row in added:
            if (norm := np.linalg.norm(row.total)) > 0:
                centres[row.topic] = np.array(row.total) / norm
    return centres


def described(text: Column | str, centres: np.ndarray) -> Column:
    """Struct (topic, n_tokens) of a text; empty and null texts are of topic 0."""
    @F.arrow_udf("struct<topic:bigint,n_tokens:bigint>")
    def describe(column: pa.Array) -> pa.Array:
        sizes, vectors = _profiles(column)
        topic = (vectors @ centres.T).argmax(axis=1) if len(centres) else np.zeros(len(sizes), np.int64)
        return pa.StructArray.from_arrays([pa.array(topic), pa.array(sizes)], names=["topic", "n_tokens"])

    # Not repeatable in name only: the join on the topic would else describe each text a second time.
    return describe.asNondeterministic()(text)


def evened_shares(cells: DataFrame, margin: str, tokens: str = "tokens", power: float = EVENNESS) -> DataFrame:
    """Target shares of a margin: its own shares to a power, scaled to add up to 1 (margin, share)."""
    own = cells.groupBy(margin).agg(F.pow(F.sum(tokens), F.lit(power)).alias("raised")).where("raised > 0")
    total = own.agg(F.sum("raised")).scalar()
    return own.select(margin, (F.col("raised") / total).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], keep_share: float = KEEP_SHARE, rounds: int = ROUNDS) -> DataFrame:
    """Sampling rate per cell that brings every margin's expected tokens to its target share.

    ``cells`` has the margins' columns and ``tokens``; ``targets`` maps a margin to
    its (value, share).  Values without a target are dropped (rate 0), null is a
    value of its own, and a rate stops at 1: where a target asks for more tokens
    than there are, all are kept.  Every few rounds are stored.  Cells are far
    fewer than documents; where they fit one task, no round shuffles them.
    """
    goal = cells.agg(F.sum("tokens") * F.lit(keep_share)).first()[0] or 0.0
    for margin, target in targets.items():
        share = target.select(F.col(margin).alias("_value"), F.col("share").alias(f"_{margin}_goal"))
        cells = cells.join(share, F.col(margin).eqNullSafe(F.col("_value")), "left").drop("_value")
    cells = materialize(cells.withColumn("rate", F.lit(float(keep_share))))
    fits_task = fits_broadcast(cells)
    for done in range(1, rounds + 1):
        if fits_task:
            cells = cells.coalesce(1)
        for margin in targets:
            cells = cells.withColumn("_now", F.sum(F.col("tokens") * F.col("rate")).over(Window.partitionBy(margin)))
            factor = F.when(F.col("_now") > 0, F.coalesce(f"_{margin}_goal", F.lit(0.0)) * goal / F.col("_now")).otherwise(0.0)
            cells = cells.withColumn("rate", F.least(F.lit(1.0), F.col("rate") * factor)).drop("_now")
        if done % STORED_ROUNDS == 0 or done == rounds:
            cells = materialize(cells)
    return cells.drop(*(f"_{margin}_goal" for margin in targets))


def mix_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", lang: str = "lang",
                  keep_share: float = KEEP_SHARE, seed: int = 1, column: str = "mix") -> DataFrame:
    """Sample the documents to evened-out shares; the sample has a struct ``column`` (topic, n_tokens, rate) added.

    Rows with equal ids are kept or left together, and rows with a null id share
    one draw.  Texts without a word weigh nothing and are kept at their cell's
    rate.  A column named ``column`` is replaced, all others stay; an empty table
    gives an empty one.
    """
    profiles = materialize(docs.select(F.col(source).alias("source"), F.col(lang).alias("lang"), _profile(text).alias("p"))
                           .select("source", "lang", "p.n", "p.vector"))
    centres = learn_topics(profiles)
    assigned = profiles.withColumn("topic", _nearest("vector", centres))
    cells = materialize(assigned.groupBy("source", "lang", "topic").agg(F.sum("n").cast("double").alias("tokens")))
    raked = rake(cells, {margin: evened_shares(cells, margin) for margin in ("source", "lang", "topic")}, keep_share)
    own_source, own_lang, own_topic, rate = helpers = [unused_name(docs, name) for name in ("_source", "_lang", "_topic", "_rate")]
    rates = raked.select("source", "lang", "topic", "rate").toDF(*helpers)
    if fits_broadcast(rates):
        rates = F.broadcast(rates)
    joined = docs.withColumn(column, described(text, centres)).join(
        rates, F.col(source).eqNullSafe(F.col(own_source)) & F.col(lang).eqNullSafe(F.col(own_lang)) & (F.col(column)["topic"] == F.col(own_topic)))
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(doc_id)), F.lit(1 << 40)) / float(1 << 40)
    return joined.where(draw < F.col(rate)).withColumn(column, F.struct(f"{column}.*", F.col(rate).alias("rate"))).drop(*helpers)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sampled documents with their cell and sampling rate, without their texts."""
    return mix_documents(read_table(spark, data_dir, "documents", spread=False)).select("doc_id", "source", "lang", "mix.*")
