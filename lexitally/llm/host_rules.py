"""Quality rules per text, backed by a verdict on the host (source) that delivered it.

Two rules judge a text by itself.  Their failures are counted per host, the
hosts' failure rates are shrunk towards the rate of the whole corpus, and a host
whose rate is beyond doubt too high takes its remaining documents with it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lexitally.llm.columns import unused_name
from lexitally.llm.shrinkage import lower_bound, prior_moments, shrunk_rate
from lexitally.llm.wordscan import (WHITE_SPACE, Texts, counts_per_row, mix, over_slices, repeated, scan_words,
                                    separators, sums_per_text, window_hashes)
from lexitally.operators.stats import fits_broadcast
from lexitally.session import materialize
from lexitally.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

_FIELDS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_LINE_FEED = separators((0x0A, 0x0A))
_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_WORD_CHAR = ~WHITE_SPACE & ((np.arange(256) & 0xC0) != 0x80)


def _per_text(keys: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Keys that are equal only within one text."""
    return mix(keys + rows.astype(np.uint64))


def _measure(texts: Texts) -> list[np.ndarray]:
    n = len(texts)
    words = scan_words(texts, WHITE_SPACE)

    lines = scan_words(texts, _LINE_FEED)
    filled = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    rows = lines.rows[filled]
    _, first = np.unique(_per_text(lines.hashes[filled], rows), return_index=True)

    windows, starts = window_hashes(words, WINDOW)
    again = starts[repeated(_per_text(windows, words.rows[starts]))]
    cover = np.zeros(len(words.rows) + 1, dtype=np.int64)
    cover[again] += 1
    cover[again + WINDOW] -= 1
    covered = np.cumsum(cover)[:-1] > 0
    return [counts_per_row(words.rows, n), sums_per_text(_WORD_CHAR[texts.data], texts),
            sums_per_text(_SYMBOL[texts.data], texts), counts_per_row(rows, n) - counts_per_row(rows[first], n),
            counts_per_row(words.rows[covered], n)]


@F.arrow_udf(StructType([StructField(f, LongType()) for f in _FIELDS]))
def text_measures(text: pa.Array) -> pa.Array:
    """Words, code points in words, symbols, repeated lines and words in repeated windows of each text."""
    return over_slices(text, _FIELDS, _measure)


def fails(measures: Column) -> Column:
    """Whether a text has too few words or repeats itself too much."""
    n_words = measures["n_words"]
    return (n_words < MIN_WORDS) | (100 * measures["n_repeat_words"] > MAX_REPEATED_PERCENT * n_words)


def rejected_hosts(outcomes: DataFrame, host: str, failed: str, max_rate: float = 0.5,
                   deviations: float = 3.0) -> DataFrame:
    """Hosts whose failure rate is above ``max_rate`` by a posterior bound: host, n, failed, rate.

    ``outcomes`` has a row per document.  Counts are summed before the shuffle,
    so a host that holds most of the corpus costs one row per task.
    """
    hosts = outcomes.groupBy(F.col(host).alias("host")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col(failed).cast("long")).alias("failed"))
    hosts = materialize(hosts)
    prior = prior_moments(hosts).select(F.struct("rate", "strength")).scalar()
    strength = prior["strength"]
    rate = shrunk_rate(F.col("failed"), F.col("n"), prior["rate"], strength)
    return (hosts.withColumn("rate", rate)
            .where(lower_bound(F.col("rate"), F.col("n"), strength, deviations) > max_rate))


def judge_documents(docs: DataFrame, text: str = "text", host: str = "source", max_rate: float = 0.5,
                    deviations: float = 3.0, column: str = "rules") -> DataFrame:
    """Add a struct ``column`` of measures, ``base_failed`` and ``kept`` to every document.

    Null and empty texts have no words and fail; documents of a null host share
    one host.  Repeated rows are judged alike and all stay.  A column of that
    name is replaced, all others stay.  An empty table gives an empty table.
    """
    measured = docs.withColumn(column, text_measures(F.col(text)))
    outcomes = materialize(docs.select(F.col(host).alias("host"), text_measures(F.col(text)).alias("m"))
                           .select("host", fails(F.col("m")).alias("failed")))
    return _attach_verdict(measured, rejected_hosts(outcomes, "host", "failed", max_rate, deviations), host, column)


def _attach_verdict(measured: DataFrame, rejected: DataFrame, host: str, column: str) -> DataFrame:
    """Join the rejected hosts to measured documents and settle ``kept``."""
    name, mark = unused_name(measured, "_host"), unused_name(measured, "_rejected")
    rejected = materialize(rejected.select(F.col("host").alias(name), F.lit(True).alias(mark)))
    if fits_broadcast(rejected):
        rejected = F.broadcast(rejected)
    joined = measured.join(rejected, F.col(host).eqNullSafe(F.col(name)), "left")
    base_failed = fails(F.col(column))
    return joined.withColumn(column, F.struct(
        f"{column}.*", base_failed.alias("base_failed"),
        (~base_failed & F.col(mark).isNull()).alias("kept"))).drop(name, mark)


def document_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document, without its text."""
    docs = read_table(spark, data_dir, "documents", spread=False)
    measured = materialize(docs.select("doc_id", "source", text_measures("text").alias("rules")))
    failed = measured.select("source", fails(F.col("rules")).alias("failed"))
    judged = _attach_verdict(measured, rejected_hosts(failed, "source", "failed"), "source", "rules")
    return judged.select("doc_id", "rules.*")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass the rules and whose host is not rejected, with their columns as they were.

    Null and empty texts have no words and go; repeated rows stay or go alike.
    """
    column = unused_name(docs, "rules")
    return judge_documents(docs, column=column).where(F.col(column)["kept"]).select(*docs.columns)
