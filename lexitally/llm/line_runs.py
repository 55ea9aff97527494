"""Delete later copies of passages that repeat line by line across a corpus.

The corpus is one long sequence of line numbers.  Its suffixes are sorted by
prefix doubling: suffixes that share 2^k lines get one rank, from the order of
their first and second halves' ranks.  A rank thus names an interval of the
suffix array with a longest common prefix of at least 2^k lines, and two
overlapping ranks name one for any length between.  Runs with enough words that
also occur earlier are deleted, and overlapping ones add up to the maximal run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.llm.columns import unused_name
from lexitally.llm.wordscan import WHITE_SPACE, scan_words, separators, text_slices
from lexitally.operators.stats import fits_broadcast
from lexitally.session import materialize
from lexitally.sources.tables import read_table

# A run is a passage, and its later copies go, from so many words on.
MIN_WORDS = 50

_LINE_FEED = separators((0x0A, 0x0A))
_LINES = "doc_id bigint, doc bigint, seq bigint, line bigint, ahead bigint, behind bigint"


def _filled_lines(texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and number of words of each line that has a word."""
    lines, words = scan_words(texts, _LINE_FEED), scan_words(texts, WHITE_SPACE)
    n_words = np.searchsorted(words.starts, lines.ends) - np.searchsorted(words.starts, lines.starts)
    filled = n_words > 0
    return lines.rows[filled], lines.hashes[filled], n_words[filled]


def _split(min_words: int):
    """Mapper from texts to their lines, each with the fewest lines from it, and up to it, that have enough words."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, docs = batch.column(0), batch.column(1)
            for texts in text_slices(batch.column(2)):
                rows, hashes, n_words = _filled_lines(texts)
                place = np.arange(len(rows))
                begin, end = np.searchsorted(rows, rows), np.searchsorted(rows, rows, side="right")
                before = np.concatenate([[0], np.cumsum(n_words)])
                last = np.searchsorted(before, before[:-1] + min_words)
                first = np.searchsorted(before, before[1:] - min_words, side="right") - 1
                ahead, behind = np.where(last <= end, last - place, 0), np.where(first >= begin, place - first + 1, 0)
                at = pa.array(rows + texts.first)
                yield pa.RecordBatch.from_arrays(
                    [ids.take(at), docs.take(at), pa.array(place - begin), pa.array(hashes.view(np.int64)), pa.array(ahead), pa.array(behind)],
                    names=["doc_id", "doc", "seq", "line", "ahead", "behind"])
    return split


def _ranked(halves: DataFrame) -> DataFrame:
    """Rank of each suffix by its two halves (a, b), for halves that occur more than once."""
    repeated = halves.groupBy("a", "b").count().where("count > 1").orderBy("a", "b")
    ranks = materialize(repeated.select("a", "b", F.monotonically_increasing_id().alias("rank")))
    return materialize(halves.join(ranks, ["a", "b"]).select("doc", "seq", "rank"))


def suffix_ranks(lines: DataFrame, longest: int) -> DataFrame:
    """Ranks of all suffixes by their first 1, 2, 4, ... up to ``longest`` lines: (doc, seq, level, rank).

    Suffixes whose prefix occurs once are left out: they take part in no repeat.
    """
    ranks = _ranked(lines.select("doc", "seq", F.col("line").alias("a"), F.lit(0).alias("b")))
    out, level = ranks.withColumn("level", F.lit(0)), 0
    while 2 ** (level + 1) <= longest and ranks.take(1):
        second = ranks.select("doc", (F.col("seq") - 2 ** level).alias("seq"), F.col("rank").alias("b"))
        ranks = _ranked(ranks.withColumnRenamed("rank", "a").join(second, ["doc", "seq"]))
        level += 1
        out = out.union(ranks.withColumn("level", F.lit(level)))
    return out


def later_copies(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Runs of lines with ``min_words`` words that occur earlier too: (doc, start, length).

    ``docs`` has doc_id, doc (which tells rows of one id apart) and text.  The
    order of occurrences is that of doc_id, nulls first, and of lines.
    """
    lines = materialize(docs.select("doc_id", "doc", "text").mapInArrow(_split(min_words), _LINES))
    ranks = suffix_ranks(lines.select("doc", "seq", "line").distinct(), min_words)
    runs = lines.where("ahead > 0").select("doc_id", "doc", F.col("seq").alias("start"), F.col("ahead").alias("length")).union(
        lines.where("behind > 0").select("doc_id", "doc", (F.col("seq") - F.col("behind") + 1).alias("start"), F.col("behind").alias("length"))
    ).withColumn("level", F.floor(F.log2("length") + 1e-9).cast("int"))
    shifted = F.col("start") + F.col("length") - F.pow(F.lit(2), F.col("level")).cast("long")
    found = runs.join(ranks.select("doc", F.col("seq").alias("start"), "level", F.col("rank").alias("a")), ["doc", "start", "level"])
    found = materialize(found.withColumn("seq", shifted).join(
        ranks.select("doc", "seq", "level", F.col("rank").alias("b")), ["doc", "seq", "level"])
        .select("length", "a", "b", F.struct("doc_id", "doc", "start").alias("place")).distinct())
    # Stored, so that Spark can split a run that very many documents share.
    first = materialize(found.groupBy("length", "a", "b").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    return found.join(first, ["length", "a", "b"]).where("place > first").select("place.doc", "place.start", "length").distinct()


def _without_runs(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """Texts without the lines of their runs; (text, lines with a word, lines removed)."""
    kept, n_lines, n_removed = [], [], []
    for text, own in zip(texts, runs):
        lines = (text.as_py() or "").split("\n")
        filled = [i for i, line in enumerate(lines) if line.strip(" \t\n\v\f\r")]
        gone = {filled[i] for run in own.as_py() or () for i in range(run["start"], run["start"] + run["length"])}
        kept.append("\n".join(line for i, line in enumerate(lines) if i not in gone) if gone else None)
        n_lines.append(len(filled))
        n_removed.append(len(gone))
    return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_removed, pa.int64())],
                                      names=["text", "n_lines", "n_removed"])


def remove_later_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS,
                        column: str = "lines") -> DataFrame:
    """Cut later copies of repeated passages out of the texts and add a struct ``column`` (n_lines, n_removed).

    The first copy in the order of ids stays, also within one text.  Lines
    without a word separate nothing and stay; shorter repeats stay too.  Rows
    equal in id and text are one document and stay or lose lines alike; null and
    empty texts are left as they are.  A column named ``column`` is replaced, all
    others stay.
    """
    key = F.xxhash64(F.col(doc_id), F.col(text))
    runs = later_copies(docs.select(F.col(doc_id).cast("long").alias("doc_id"), key.alias("doc"), F.col(text).alias("text")), min_words)
    doc, own_runs = unused_name(docs, "_doc"), unused_name(docs, "_runs")
    cuts = materialize(runs.groupBy(F.col("doc").alias(doc)).agg(F.collect_list(F.struct("start", "length")).alias(own_runs)))
    if fits_broadcast(cuts):
        cuts = F.broadcast(cuts)

    @F.arrow_udf("struct<text:string,n_lines:bigint,n_removed:bigint>")
    def cut(texts: pa.Array, own: pa.Array) -> pa.Array:
        return _without_runs(texts, own)

    # Not repeatable in name only: a filter on the result would else run the cut a second time.
    joined = docs.join(cuts, key == F.col(doc), "left").withColumn(column, cut.asNondeterministic()(F.col(text), F.col(own_runs)))
    return (joined.withColumn(text, F.coalesce(f"{column}.text", text))
            .withColumn(column, F.struct(f"{column}.n_lines", f"{column}.n_removed")).drop(doc, own_runs))


def documents_without_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without later copies of repeated passages, and how many lines it lost."""
    cut = remove_later_copies(read_table(spark, data_dir, "documents", spread=False))
    return cut.select("doc_id", "text", "lines.n_lines", "lines.n_removed")


def keep_first_copies(docs: DataFrame) -> DataFrame:
    """The documents without later copies of passages; those of which no line is left are dropped.

    Null and empty texts stay, rows equal in id and text are treated alike, and
    all other columns are as they were.
    """
    column = unused_name(docs, "lines")
    lines = F.col(column)
    cut = remove_later_copies(docs, column=column)
    return cut.where((lines["n_removed"] == 0) | (lines["n_removed"] < lines["n_lines"])).select(*docs.columns)
