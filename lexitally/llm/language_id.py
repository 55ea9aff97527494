"""Language identification by prediction by partial matching over bytes.

Each language has a tree of byte contexts up to a fixed depth.  The probability
of the next byte comes from the longest context that has seen it, times the
escape probabilities of the longer ones that have not (method C: as many escapes
as distinct followers).  Statistics are frozen after training, so the code
length of a text under a language is a sum over its bytes, and the language with
the shortest code wins.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from lexitally.llm.wordscan import Texts, text_slices
from lexitally.session import materialize
from lexitally.sources.tables import read_table

# Bytes of context; tables have an entry per language for every run of one byte more.
DEPTH = 2
UNKNOWN = "und"
MAX_LANGUAGES = 60
_SLICE = 256 << 10

PREDICTION = StructType([StructField("lang", StringType()), StructField("score", DoubleType())])

# Letters fold to lower case and everything that no word holds to a space.
_SYMBOL = np.full(256, 0x20, dtype=np.uint8)
_SYMBOL[0x61:0x7B] = np.arange(0x61, 0x7B)
_SYMBOL[0x41:0x5B] = np.arange(0x61, 0x7B)
_SYMBOL[0x80:] = np.arange(0x80, 0x100)
_ALPHABET = np.unique(_SYMBOL)
_NUMBER = np.searchsorted(_ALPHABET, _SYMBOL).astype(np.uint8)
_SIZE = len(_ALPHABET)


def _runs(texts: Texts) -> np.ndarray:
    """Number of the run of DEPTH + 1 bytes that ends at each byte; texts start after spaces."""
    data = np.frombuffer(texts.data.tobytes().translate(_NUMBER.tobytes()), np.uint8).astype(np.int32)
    out = data.copy()
    starts = texts.offsets[:-1][texts.offsets[:-1] < len(data)]
    for back in range(1, DEPTH + 1):
        before = np.zeros(len(data), np.int32)
        before[back:] = data[:-back] if len(data) > back else 0
        for k in range(back):
            at = starts + k
            at = at[at < np.append(starts[1:], len(data))]
            before[at] = 0
        out += before * _SIZE ** back
    return out


def count_runs(docs: DataFrame, text: str, lang: str) -> DataFrame:
    """Occurrences of every run of bytes per language, over all texts: (lang, run, n).

    Each task adds up its own texts first, so what is shuffled depends on the
    variety of runs and not on the amount of text.
    """
    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch.column(1).to_pylist(), dtype=object)
            for texts in text_slices(batch.column(0), _SLICE):
                runs = _runs(texts)
                own = names[texts.first:texts.first + len(texts)]
                for name in set(own.tolist()):
                    part = runs[np.repeat(own == name, np.diff(texts.offsets))]
                    found, n = np.unique(part, return_counts=True)
                    totals.setdefault(name, np.zeros(_SIZE ** (DEPTH + 1), np.int64))[found] += n
        for name, counts in totals.items():
            found = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(found), pa.string()), "run": pa.array(found),
                                              "n": pa.array(counts[found])})

    known = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(F.col(text).alias("t"), F.col(lang).alias("l"))
    return (known.mapInArrow(count, "lang string, run bigint, n bigint")
            .groupBy("lang", "run").agg(F.sum("n").alias("n")))


def _code_lengths(counts: np.ndarray) -> np.ndarray:
    """Bits for the last byte of each run given those before it, for one language."""
    table = np.full(_SIZE, 1.0 / _SIZE)
    for depth in range(DEPTH + 1):
        seen = counts.reshape((-1,) + (_SIZE,) * (depth + 1)).sum(axis=0).astype(np.float64)
        total, kinds = seen.sum(axis=-1, keepdims=True), (seen > 0).sum(axis=-1, keepdims=True)
        shorter = np.broadcast_to(table, seen.shape)
        # Bytes that this context has seen are excluded from what follows an escape.
        left = np.where(seen > 0, 0, shorter).sum(axis=-1, keepdims=True)
        with np.errstate(divide="ignore", invalid="ignore"):
            longer = np.where(seen > 0, seen, kinds * shorter / left) / (total + np.where(left > 0, kinds, 0))
        table = np.where(total > 0, longer, shorter)
    return -np.log2(np.maximum(table, 2.0 ** -60)).ravel()


class ContextTrees:
    """Frozen code lengths of every language."""

    def __init__(self, counts: DataFrame):
        names = sorted(r.lang for r in counts.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect())
        if len(names) > MAX_LANGUAGES:
            raise ValueError(f"more than {MAX_LANGUAGES} languages to learn")
        self.names, self.bits = names, np.zeros((len(names), _SIZE ** (DEPTH + 1)), np.float16)
        for i, name in enumerate(names):
            own = counts.where(F.col("lang") == name).select("run", "n").toPandas()
            dense = np.zeros(_SIZE ** (DEPTH + 1), np.int64)
            dense[own["run"]] = own["n"]
            self.bits[i] = _code_lengths(dense)

    def predict(self, column: pa.Array) -> pa.StructArray:
        """Language and its share of the posterior, tempered by the number of bytes."""
        langs, scores = [], []
        for texts in text_slices(column, _SLICE):
            runs = _runs(texts)
            length = np.diff(texts.offsets)
            lettered = _letters(column, texts)
            if not self.names:
                langs += [UNKNOWN] * len(texts)
                scores += [0.0] * len(texts)
                continue
            filled = texts.offsets[:-1][length > 0]
            cost = np.zeros((len(self.names), len(texts)))
            if len(filled):
                for i, bits in enumerate(self.bits):
                    cost[i, length > 0] = np.add.reduceat(bits[runs], filled, dtype=np.float64)
            best = cost.argmin(axis=0)
            gap = (cost - cost.min(axis=0)) / np.sqrt(np.maximum(length, 1))
            share = 1 / np.exp2(-gap).sum(axis=0)
            langs += [self.names[b] if ok else UNKNOWN for b, ok in zip(best, lettered)]
            scores += np.where(lettered, share, 0.0).tolist()
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], names=PREDICTION.names)


_ASCII_LETTER = np.isin(np.arange(256), [*range(0x41, 0x5B), *range(0x61, 0x7B)])


def _letters(column: pa.Array, texts: Texts) -> np.ndarray:
    """Whether each text has a letter; only texts without an ASCII one are looked at closely."""
    total = np.concatenate([[0], np.cumsum(_ASCII_LETTER[texts.data], dtype=np.int64)])
    found = total[texts.offsets[1:]] > total[texts.offsets[:-1]]
    for i in np.flatnonzero(~found & (np.diff(texts.offsets) > 0)):
        found[i] = any(c.isalpha() for c in column[texts.first + int(i)].as_py())
    return found


def train(docs: DataFrame, text: str = "text", lang: str = "lang") -> ContextTrees:
    """Learn the languages of labelled texts; rows with a null text or language teach nothing."""
    return ContextTrees(materialize(count_runs(docs, text, lang)))


def language_of(text: Column | str, trees: ContextTrees) -> Column:
    """Struct (lang, score) of a text, with a score of 0 to 1.

    Null texts and texts without a letter get ``und`` and 0, as all do if no
    language was learned.  Equal code lengths go to the first name in order.
    """
    names, bits = trees.names, trees.bits

    @F.arrow_udf(PREDICTION)
    def predict(column: pa.Array) -> pa.Array:
        frozen = ContextTrees.__new__(ContextTrees)
        frozen.names, frozen.bits = names, bits
        return frozen.predict(column)

    return predict(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the three quarters that are not held out."""
    docs = read_table(spark, data_dir, "documents", spread=False)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    trees = train(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language_of("text", trees).alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")
