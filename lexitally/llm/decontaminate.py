"""Find benchmark passages in documents through an FM-index of every training shard.

The words of a shard (texts of one Arrow batch) that occur in the benchmark and
stand in a long enough unbroken run are indexed; no window can match elsewhere.
All benchmark windows are then searched backwards at once, their occurrences
are located, and overlapping ones merge into the spans to remove.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from lexitally.llm.fm_index import FMIndex
from lexitally.llm.wordscan import NON_WORD, counts_per_row, scan_words, text_slices
from lexitally.sources.tables import read_table, table_path

WINDOW = 10
MAX_BENCHMARK_BYTES = 256 << 20
# Indexed words per shard; a text that has more is one shard.
SHARD_WORDS = 1 << 20
_FILTER_BITS = np.uint64((1 << 20) - 1)

_SPAN = StructType([StructField("start", LongType()), StructField("end", LongType())])
MATCHES = StructType([StructField("n_words", LongType()), StructField("n_hit", LongType()),
                      StructField("items", ArrayType(StringType())), StructField("spans", ArrayType(_SPAN)),
                      StructField("clean", StringType())])


@dataclass
class Phrases:
    """Distinct benchmark windows as rows of word numbers, by length, with the items that hold them."""

    vocabulary: np.ndarray
    names: np.ndarray
    windows: dict[int, np.ndarray]
    owners: dict[int, tuple[np.ndarray, np.ndarray]]

    def __post_init__(self):
        self.maybe = np.zeros(int(_FILTER_BITS) + 1, dtype=bool)
        self.maybe[self.vocabulary & _FILTER_BITS] = True

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each word in the vocabulary, from 1; 0 for other words."""
        out = np.zeros(len(hashes), dtype=np.int64)
        near = np.flatnonzero(self.maybe[hashes & _FILTER_BITS])
        at = np.minimum(np.searchsorted(self.vocabulary, hashes[near]), len(self.vocabulary) - 1)
        same = self.vocabulary[at] == hashes[near]
        out[near[same]] = at[same] + 1
        return out


def phrases_of(names: list[str], texts: list[str], window: int = WINDOW) -> Phrases:
    """Windows of ``window`` words of every item; a shorter item is one window."""
    words = [(t, scan_words(t, NON_WORD, lower=True)) for t in text_slices(pa.array(texts, pa.string()))]
    hashes = [h for t, w in words for h in np.split(w.hashes, np.searchsorted(w.rows, np.arange(1, len(t))))]
    vocabulary = np.unique(np.concatenate(hashes)) if hashes else np.zeros(0, np.uint64)
    found: dict[int, dict[tuple, set]] = defaultdict(lambda: defaultdict(set))
    for item, own in enumerate(hashes):
        numbers = (np.searchsorted(vocabulary, own) + 1).tolist()
        size = min(window, len(numbers))
        for i in range(len(numbers) - size + 1) if size else ():
            found[size][tuple(numbers[i:i + size])].add(item)
    windows = {size: np.array(list(by), dtype=np.int64) for size, by in found.items()}
    owners = {size: (np.cumsum([0, *map(len, by.values())]), np.array([i for own in by.values() for i in sorted(own)]))
              for size, by in found.items()}
    return Phrases(vocabulary, np.array(names, dtype=object), windows, owners)


class _Shard:
    """Runs of vocabulary words, each closed by a separator, and what is found in them."""

    def __init__(self, phrases: Phrases):
        self.phrases, self.parts, self.size = phrases, [], 0

    def add(self, texts, words) -> None:
        """Keep the runs of the texts that are long enough for the shortest window."""
        numbers = self.phrases.numbers(words.hashes)
        known = np.flatnonzero(numbers)
        if not len(known):
            return
        breaks = (np.diff(known) > 1) | (np.diff(words.rows[known]) > 0)
        run = np.concatenate([[0], np.cumsum(breaks)])
        long = np.bincount(run) >= min(self.phrases.windows)
        known, run = known[long[run]], run[long[run]]
        if not len(known):
            return
        place = np.arange(len(known)) + np.concatenate([[0], np.cumsum(np.diff(run) > 0)])
        part = np.zeros((4, int(place[-1]) + 2), dtype=np.int64)
        points = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80, dtype=np.int64)])
        rows = words.rows[known]
        before = points[texts.offsets[rows]]
        part[:, place] = (numbers[known], rows + texts.first, points[words.starts[known]] - before,
                          points[words.ends[known]] - before)
        self.parts.append(part)
        self.size += part.shape[1]

    def matches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row of every hit word; pairs (row, item); spans (row, start, end) in code points."""
        symbols, rows, starts, ends = np.concatenate(self.parts, axis=1)
        index = FMIndex(symbols, len(self.phrases.vocabulary) + 1)
        cover = np.zeros(len(symbols) + 1, dtype=np.int64)
        pairs = []
        for size, windows in self.phrases.windows.items():
            low, high = index.search(windows)
            counts = high - low
            window = np.repeat(np.arange(len(windows)), counts)
            ranks = np.arange(int(counts.sum())) - np.repeat(np.cumsum(counts) - counts, counts)
            at = index.locate(low[window] + ranks)
            np.add.at(cover, at, 1)
            np.add.at(cover, at + size, -1)
            first, items = self.phrases.owners[size]
            seen = np.unique(np.stack([rows[at], window], axis=1), axis=0).reshape(-1, 2)
            shares = first[seen[:, 1] + 1] - first[seen[:, 1]]
            inner = np.arange(int(shares.sum())) - np.repeat(np.cumsum(shares) - shares, shares)
            pairs.append(np.stack([np.repeat(seen[:, 0], shares), items[np.repeat(first[seen[:, 1]], shares) + inner]], axis=1))
        hit = np.flatnonzero(np.cumsum(cover)[:-1] > 0)
        opens = np.concatenate([[True], np.diff(hit) > 1]) if len(hit) else np.zeros(0, bool)
        closes = np.append(opens[1:], True) if len(hit) else opens
        spans = np.stack([rows[hit[opens]], starts[hit[opens]], ends[hit[closes]]], axis=1)
        return rows[hit], np.unique(np.concatenate(pairs), axis=0), spans


def _find(column: pa.Array, phrases: Phrases, with_text: bool) -> pa.StructArray:
    n = len(column)
    n_words, n_hit = np.zeros(n, np.int64), np.zeros(n, np.int64)
    items: list[set] = [set() for _ in range(n)]
    spans: list[list] = [[] for _ in range(n)]

    def close(shard: _Shard) -> None:
        hit, pairs, found = shard.matches()
        n_hit[:] += counts_per_row(hit, n)
        for row, item in pairs.tolist():
            if phrases.names[item] is not None:
                items[row].add(phrases.names[item])
        for row, start, end in found.tolist():
            spans[row].append({"start": start, "end": end})

    shard = _Shard(phrases)
    for texts in text_slices(column):
        words = scan_words(texts, NON_WORD, lower=True)
        n_words[texts.first:texts.first + len(texts)] = counts_per_row(words.rows, len(texts))
        if phrases.windows:
            shard.add(texts, words)
        if shard.size > SHARD_WORDS:
            close(shard)
            shard = _Shard(phrases)
    if shard.size:
        close(shard)
    clean = [_without(column[i].as_py(), own) if own and with_text else None for i, own in enumerate(spans)]
    return pa.StructArray.from_arrays(
        [pa.array(n_words), pa.array(n_hit), pa.array([sorted(s) for s in items], pa.list_(pa.string())),
         pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
         pa.array(clean, pa.string())], names=MATCHES.names)


def _without(text: str, spans: list[dict]) -> str:
    ends = [0, *(s["end"] for s in spans)]
    return "".join(text[a:b] for a, b in zip(ends, [*(s["start"] for s in spans), len(text)]))


def benchmark_matches(text: Column | str, benchmark: DataFrame, item_id: str = "item_id", phrase: str = "text",
                      window: int = WINDOW, with_text: bool = False) -> Column:
    """What of a benchmark occurs in a text: struct (n_words, n_hit, items, spans, clean).

    An item occurs where ``window`` consecutive words of it do, or all of it if
    it has fewer; words are compared with A-Z lowered.  ``spans`` are merged
    ranges of code points, ``items`` the ids as strings in string order, and
    ``clean`` (only ``with_text``, null without a hit) the text without the
    spans.  A null text has no words; items of null text or without words never
    occur; hits of an item with a null id count, but it isn't listed.

    The benchmark is sent to every task, so it may have at most
    ``MAX_BENCHMARK_BYTES`` of text; a larger one raises ``ValueError``.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(phrase).alias("text")).where("text is not null")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes of text; at most {MAX_BENCHMARK_BYTES} can be sent to every task")
    rows = items.collect()
    phrases = phrases_of([r.id for r in rows], [r.text for r in rows], window)

    @F.arrow_udf(MATCHES)
    def find(column: pa.Array) -> pa.Array:
        return _find(column, phrases, with_text)

    return find(text)


def document_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark words and items found in every document."""
    docs = read_table(spark, data_dir, "documents", spread=False)
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    found = docs.select("doc_id", benchmark_matches("text", benchmark).alias("m"))
    return found.select("doc_id", "m.n_words", "m.n_hit", F.size("m.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("m.items", ","), 256).alias("items_sha256"),
                        (F.col("m.n_hit") > 0).alias("contaminated"))


def remove_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents with all benchmark passages cut out of their text; other columns as they were."""
    matched = docs.withColumn(text, F.struct(F.col(text).alias("text"), benchmark_matches(text, benchmark, with_text=True).alias("m")))
    return matched.withColumn(text, F.coalesce(F.col(text)["m"]["clean"], F.col(text)["text"]))
