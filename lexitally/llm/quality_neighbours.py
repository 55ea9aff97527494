"""Quality score by the vote of the nearest labelled texts in a latent space.

A text is described by its words, by its pairs of neighbouring words, which tell
sentences from the same words in disorder, and by short runs of character kinds
(letters by case, digits, white space, each punctuation mark); all are hashed and
counted over the whole text.  Latent-semantic analysis of the labelled texts turns
these counts into short vectors; every text is compared with all labelled vectors,
block by block, and the labels of its nearest ones are weighted by their cosine.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from lexitally.llm.wordscan import NON_WORD, Texts, scan_words, text_slices, window_hashes
from lexitally.sources.tables import read_table, table_path

# Labelled texts to learn from: those whose hashed ids come first, at most so many.
MAX_LABELLED = 4000
DIMENSIONS = 48
NEIGHBOURS = 15
# Hashed counts of words, of pairs of words and of runs of character kinds.
WORD_BUCKETS, PAIR_BUCKETS, KIND_BUCKETS = 2048, 1024, 1024
BUCKETS = WORD_BUCKETS + PAIR_BUCKETS + KIND_BUCKETS
# Rounds in which the main axes of the labelled texts are approached.
ROUNDS = 12
_SLICE, _BLOCK = 256 << 10, 256

_KIND = np.zeros(256, dtype=np.uint8)
_KIND[0x21:0x7F] = np.arange(0x21, 0x7F)
_KIND[0x30:0x3A], _KIND[0x41:0x5B], _KIND[0x61:0x7B], _KIND[0x80:] = 1, 2, 3, 3
_KIND[0x0A] = 4


def _kind_runs(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of each run of three character kinds."""
    kinds = np.frombuffer(texts.data.tobytes().translate(_KIND.tobytes()), np.uint8).astype(np.int64)
    rows = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))
    same = rows[2:] == rows[:-2]
    runs = (kinds[:-2] * 128 + kinds[1:-1]) * 128 + kinds[2:]
    return rows[2:][same], runs[same] * 2654435761 >> 12


def _frequencies(texts: Texts) -> np.ndarray:
    """Damped relative frequencies of each sort of feature, so that long and short texts are alike."""
    words = scan_words(texts, NON_WORD, lower=True)
    pairs, first = window_hashes(words, 2)
    found = [(words.rows, words.hashes >> np.uint64(20), WORD_BUCKETS), (words.rows[first], pairs >> np.uint64(20), PAIR_BUCKETS),
             (*_kind_runs(texts), KIND_BUCKETS)]
    parts = []
    for rows, hashes, size in found:
        at = rows * size + hashes.astype(np.int64) % size
        counts = np.bincount(at, minlength=len(texts) * size).reshape(len(texts), size).astype(np.float32)
        parts.append(np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)))
    return np.concatenate(parts, axis=1)


def _main_axes(matrix: np.ndarray) -> np.ndarray:
    """Right singular vectors of the largest singular values, by subspace iteration from a fixed start."""
    axes = np.random.default_rng(0).standard_normal((matrix.shape[1], 2 * DIMENSIONS)).astype(np.float32)
    for _ in range(ROUNDS):
        axes = np.linalg.qr(matrix.T @ (matrix @ axes))[0]
    _, turned = np.linalg.eigh((matrix @ axes).T @ (matrix @ axes))
    return axes @ turned[:, ::-1][:, :DIMENSIONS]


@F.arrow_udf(ArrayType(FloatType()))
def _described(column: pa.Array) -> pa.Array:
    rows = [row for texts in text_slices(column, _SLICE) for row in _frequencies(texts)]
    return pa.array(rows, pa.list_(pa.float32()))


@dataclass
class Neighbours:
    """Labelled vectors of unit length in the latent space, and the way into it."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def place(self, frequencies: np.ndarray) -> np.ndarray:
        """Latent vectors of unit length; a text without any run stays at the origin."""
        latent = (frequencies * self.weights) @ self.axes
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def vote(self, frequencies: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest labelled texts, weighted by similarity."""
        if not len(self.labels):
            return np.full(len(frequencies), 0.5)
        usual, k = self.labels.mean(), min(NEIGHBOURS, len(self.labels))
        out = np.empty(len(frequencies))
        for at in range(0, len(frequencies), _BLOCK):
            cosine = self.place(frequencies[at:at + _BLOCK]) @ self.vectors.T
            near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
            weight = np.maximum(np.take_along_axis(cosine, near, axis=1), 0).astype(np.float64) ** 8
            out[at:at + _BLOCK] = ((weight * self.labels[near]).sum(axis=1) + 0.01 * usual) / (weight.sum(axis=1) + 0.01)
        return out.clip(0, 1)


def train(labelled: DataFrame, text: str = "text", label: str = "label", order: str = "doc_id") -> Neighbours:
    """Learn from at most ``MAX_LABELLED`` texts, chosen by the hash of ``order``; null labels teach nothing."""
    known = labelled.where(F.col(label).isNotNull()).select(F.col(text).alias("t"), F.col(label).alias("l"), F.xxhash64(order).alias("h"))
    rows = known.orderBy("h", "l", F.length("t")).limit(MAX_LABELLED).select(_described("t").alias("f"), "l").toArrow()
    labels = rows["l"].to_numpy().astype(np.float64)
    if not len(labels):
        none = np.zeros((0, DIMENSIONS), np.float32)
        return Neighbours(np.ones(BUCKETS, np.float32), np.zeros((BUCKETS, DIMENSIONS), np.float32), none, labels)
    matrix = rows["f"].combine_chunks().flatten().to_numpy().reshape(len(labels), BUCKETS)
    weights = np.log((1 + len(labels)) / (1 + (matrix > 0).sum(axis=0))).astype(np.float32) + 1
    model = Neighbours(weights, _main_axes(matrix * weights), matrix, labels)
    model.vectors = model.place(matrix)
    return model


def quality_of(text: Column | str, model: Neighbours) -> Column:
    """Likelihood of label 1, from 0 to 1.  Null and empty texts get the labels' usual share."""
    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        parts = [model.vote(_frequencies(texts)) for texts in text_slices(column, _SLICE)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return score(text)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, data_dir, "documents", spread=False)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = spark.read.parquet(table_path(data_dir, "labels")).where(~held_out & F.col("quality").isNotNull())
    chosen = labels.select("doc_id", "quality").distinct().orderBy(F.xxhash64("doc_id"), "quality").limit(MAX_LABELLED)
    model = train(docs.join(F.broadcast(chosen), "doc_id"), label="quality")
    return docs.select("doc_id", held_out.alias("held_out"), quality_of("text", model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
