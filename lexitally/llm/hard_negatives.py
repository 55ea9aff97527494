"""Mine hard negatives: rows of other labels that score close below an anchor's positives.

Scores are inner products, searched for with coordinate pruning.  Every block of
rows is cut into buckets of similar length, whose directions are kept in one
sorted list per coordinate.  A score that an anchor still needs bounds the angle
to the rows that reach it, and so each coordinate's feasible range.  The ranges
of the coordinates in which the anchor is largest are intersected, and what is
left is scored exactly.  Where ranges exclude too little, the bucket is scored as
a whole.  Anchors are taken in bounded chunks, which all tasks see.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexitally.session import materialize, new_work_dir

POSITIVES, NEGATIVES = 5, 3
# A negative's score lies between these hundredths of the positive's.
LOW_PERCENT, HIGH_PERCENT = 50, 95
SCALE = 256

# Anchors searched for at once.
CHUNK = 8192
BUCKET_ROWS = 2048
FOCUS = 3
# A candidate of its own costs as much as so many rows of a bucket scored as a whole.
CANDIDATE_COST = 8
# Scores up to here are exact in floating point.
_EXACT = 2.0 ** 53
_LEAST, _MOST = -(2 ** 63), 2 ** 63 - 1


@dataclass
class Vectors:
    """Rows with their ids, labels and whole-number components."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    lengths: np.ndarray = field(init=False)

    def __post_init__(self):
        self.lengths = np.sqrt((self.values ** 2).sum(axis=1))

    @staticmethod
    def of(table, width: int) -> "Vectors":
        """From Arrow columns id, label, vector; shorter vectors are filled with zeros."""
        lists = table.column(2)
        lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
        sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        values = np.zeros((len(sizes), width))
        values[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
        return Vectors(table.column(0).to_numpy(), table.column(1).to_numpy(), values)

    def take(self, rows: np.ndarray) -> "Vectors":
        return Vectors(self.ids[rows], self.labels[rows], self.values[rows])


class Bucket:
    """Rows of similar length with a sorted list of directions per coordinate."""

    def __init__(self, rows: Vectors):
        self.rows = rows
        self.longest, self.shortest = rows.lengths.max(), rows.lengths.min()
        self.directions = rows.values / np.maximum(rows.lengths, 1e-300)[:, None]
        self.order = np.argsort(self.directions, axis=0)
        self.lists = np.take_along_axis(self.directions, self.order, axis=0)

    def reaching(self, anchors: Vectors, floors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Pairs (anchor, row, score) with at least the anchor's floor as score."""
        reach = anchors.lengths * np.where(floors > 0, self.longest, self.shortest)
        cosine = np.where(reach > 0, floors / np.maximum(reach, 1e-300), np.where(floors > 0, np.inf, -np.inf))
        asked = np.flatnonzero((cosine <= 1 + 1e-9) & (floors < np.inf))
        if not len(asked):
            return
        own = anchors.values[asked] / np.maximum(anchors.lengths[asked], 1e-300)[:, None]
        angle, spread = np.arccos(own.clip(-1, 1)), np.arccos(cosine[asked].clip(-1, 1))[:, None]
        low = np.cos(np.minimum(angle + spread, np.pi)) - 1e-7
        high = np.cos(np.maximum(angle - spread, 0)) + 1e-7
        focus = np.argsort(-np.abs(own), axis=1)[:, :FOCUS]
        first, size = np.zeros(focus.shape, np.int64), np.zeros(focus.shape, np.int64)
        for coordinate in np.unique(focus):
            at = np.nonzero(focus == coordinate)
            first[at] = np.searchsorted(self.lists[:, coordinate], low[at[0], coordinate])
            size[at] = np.searchsorted(self.lists[:, coordinate], high[at[0], coordinate], side="right") - first[at]
        best = size.argmin(axis=1)
        fewest = np.maximum(size[np.arange(len(asked)), best], 0)
        selective = fewest * CANDIDATE_COST < len(self.rows.ids)

        few = np.flatnonzero(selective)
        anchor = np.repeat(few, fewest[few])
        place = np.arange(len(anchor)) - np.repeat(np.cumsum(fewest[few]) - fewest[few], fewest[few]) + first[anchor, best[anchor]]
        row = self.order[place, focus[anchor, best[anchor]]]
        for k in range(focus.shape[1]):
            value = self.directions[row, focus[anchor, k]]
            inside = (value >= low[anchor, focus[anchor, k]]) & (value <= high[anchor, focus[anchor, k]])
            anchor, row = anchor[inside], row[inside]
        scores = (anchors.values[asked[anchor]] * self.rows.values[row]).sum(axis=1)
        enough = scores >= floors[asked[anchor]]
        yield asked[anchor[enough]], row[enough], scores[enough]

        for many in np.array_split(asked[~selective], -(-int((~selective).sum()) // 1024) or 1):
            scores = anchors.values[many] @ self.rows.values.T
            anchor, row = np.nonzero(scores >= floors[many][:, None])
            yield many[anchor], row, scores[anchor, row]


@dataclass
class Search:
    """The best ``k`` rows for every anchor and range of scores, all of the anchor's label or all of others.

    ``low`` and ``high`` have a row per anchor and a column per range.
    """

    anchors: Vectors
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    k: int

    def __post_init__(self):
        self.start = self.low.astype(np.float64)
        self.clear()

    def clear(self) -> None:
        self.slots, self.scores, self.ids = (np.zeros(0, np.int64) for _ in range(3))
        self.floors = self.start.copy()

    def look(self, rows: Vectors) -> None:
        """Take the rows into account."""
        if len(rows.ids) and len(self.anchors.ids) and rows.lengths.max() * self.anchors.lengths.max() >= _EXACT:
            raise ValueError("the vectors are too long for exact scores")
        order = np.argsort(-rows.lengths, kind="stable")
        for at in range(0, len(order), BUCKET_ROWS):
            bucket = Bucket(rows.take(order[at:at + BUCKET_ROWS]))
            needed = np.where(self.low <= self.high, self.floors, np.inf).min(axis=1, initial=np.inf)
            for anchor, row, score in bucket.reaching(self.anchors, needed):
                fits = (self.anchors.labels[anchor] == bucket.rows.labels[row]) == self.same_label
                fits &= self.anchors.ids[anchor] != bucket.rows.ids[row]
                self._add(anchor[fits], bucket.rows.ids[row[fits]], score[fits].astype(np.int64))

    def _add(self, anchor: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        ranges = self.low.shape[1]
        for i in range(ranges):
            own = (scores >= self.floors[anchor, i]) & (scores <= self.high[anchor, i])
            self.slots = np.concatenate([self.slots, anchor[own] * ranges + i])
            self.scores, self.ids = np.concatenate([self.scores, scores[own]]), np.concatenate([self.ids, ids[own]])
        order = np.lexsort((self.ids, -self.scores, self.slots))
        slots = self.slots[order]
        rank = np.arange(len(slots)) - np.searchsorted(slots, slots)
        kept, last = order[rank < self.k], order[rank == self.k - 1]
        self.floors.ravel()[self.slots[last]] = self.scores[last]
        self.slots, self.scores, self.ids = self.slots[kept], self.scores[kept], self.ids[kept]

    def over(self, rows: DataFrame) -> DataFrame:
        """Search a stored table (id, label, vector): (slot, rank, score, id), ranks from 1."""
        # What the anchors find among themselves bounds what is worth looking for elsewhere.
        self.look(self.anchors)
        self.start = np.maximum(self.start, self.floors)
        self.clear()
        width = self.anchors.values.shape[1]

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            self.clear()
            for batch in batches:
                self.look(Vectors.of(batch, width))
            yield pa.RecordBatch.from_arrays([pa.array(self.slots), pa.array(self.scores), pa.array(self.ids)], names=["slot", "score", "id"])

        found = rows.mapInArrow(find, "slot bigint, score bigint, id bigint")
        order = Window.partitionBy("slot").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= self.k).select("slot", "rank", "score", "id")


def whole_components(vector: Column | str, scale: int = SCALE) -> Column:
    """Vector of ``floor(scale * x)``; null for a null vector and one with a null or non-finite component."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int")))


def hard_negatives(rows: DataFrame, is_anchor: Column, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
                   positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """Best negatives for each positive of each anchor: (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    A score is the inner product of two vectors of whole numbers; higher ones
    come first, ties by id.  An anchor's positives are its first other rows of the
    same label, and a positive's negatives the first rows of other labels that
    score 50 to 95 hundredths of it.  Rows with a null id, label or vector, or a
    component that is null or not finite, take no part.  Missing components of
    shorter vectors count as 0.  Repeated rows count each, but no row is a partner
    of its own id.  An empty table gives an empty one; vectors too long for exact
    scores raise an error.
    """
    spark = rows.sparkSession
    stored = rows.select(F.col(vec_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), whole_components(vector).alias("vector"),
                         F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")).where("id is not null and label is not null and vector is not null")
    stored = materialize(stored)
    n, width = stored.agg(F.count_if("is_anchor"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    chunks, folder = max(1, -(-n // CHUNK)), new_work_dir(spark, "negatives")
    searched = stored.select("id", "label", "vector")
    for chunk in range(chunks):
        own = stored.where("is_anchor").where(F.pmod(F.xxhash64("id"), F.lit(chunks)) == chunk)
        anchors = Vectors.of(own.select("id", "label", "vector").orderBy("id").toArrow(), width)
        _negatives_of(anchors, searched, positives, negatives).write.mode("append").parquet(folder)
    return spark.read.parquet(folder)


def _negatives_of(anchors: Vectors, rows: DataFrame, positives: int, negatives: int) -> DataFrame:
    """Hard negatives of a chunk of anchors."""
    n = len(anchors.ids)
    found = Search(anchors, np.full((n, 1), _LEAST), np.full((n, 1), _MOST), True, positives).over(rows).toArrow()
    slot, rank, score, ids = (found.column(i).to_numpy().astype(np.int64) for i in range(4))
    # A range without a positive stays empty: its low end is above its high one.
    low, high = np.ones((n, positives), np.int64), np.zeros((n, positives), np.int64)
    low[slot, rank - 1], high[slot, rank - 1] = -(-LOW_PERCENT * score // 100), HIGH_PERCENT * score // 100
    best = Search(anchors, low, high, False, negatives).over(rows)
    known = rows.sparkSession.createDataFrame(pa.table({
        "slot": slot * positives + rank - 1, "anchor_id": anchors.ids[slot], "positive_id": ids, "positive_score": score}))
    return best.join(F.broadcast(known), "slot").select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
