"""What a document's terms add to the score of every class, summed where the document lies.

A few common terms make up most of any text and are used by most classes, so
joining them by shuffle would ship a row per document, term and class.  They go
to every executor instead, in a table of bounded size, and a document gets its
sums in its own row.  Only terms too rare to fit, which few documents and few
classes use, are joined by shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.operators import stats
from lexitally.session import materialize

# Largest size of the common terms that are sent to every executor.
COMMON_BYTES = 96 * 2 ** 20

# Logs that are added up at a time, which bounds the memory of a task.
LOGS_AT_ONCE = 2 ** 20

# Terms are told apart by their uses in steps of a quarter of a power of two.
_STEPS = 4


def class_places(classes: DataFrame) -> DataFrame:
    """(label, place): the labels of all models, numbered from 0 in their order."""
    return classes.agg(F.sort_array(F.collect_set("label")).alias("labels")).select(F.posexplode("labels").alias("place", "label"))


@dataclass
class TermLogs:
    """ln(n + 1) of every class that uses a term n times.

    Both tables have the model keys, ``term``, ``places`` (of its classes) and
    ``counts``, which has ``n_parts`` values for each place.  ``rare`` is None if
    all terms are common.
    """

    common: DataFrame
    rare: DataFrame | None
    keys: list[str]
    n_parts: int
    n_classes: int
    _sent: Broadcast | None = field(default=None, repr=False)

    def documents(self, docs: DataFrame, ids: list[str], part: str | None = None) -> DataFrame:
        """(keys, ids, ``_len``, ``_seen``) of every document (keys, ids, ``_terms``): its number of terms and their sums.

        ``_seen`` holds the sums of every class over the terms that it has seen,
        for each part or only for the document's own ``part``, an id column; read
        it with ``seen``.
        """
        own, sent, n_parts = [*self.keys, *ids], self._common_terms(), self.n_parts
        n_sums = max(1, self.n_classes * (n_parts if part is None else 1))

        @F.arrow_udf("array<double>")
        def sums(terms: pa.Array, parts: pa.Array) -> pa.Array:
            table = sent.value
            rows = pc.index_in(terms.flatten(), value_set=table["terms"], skip_nulls=True)
            known = rows.is_valid().to_numpy(zero_copy_only=False)
            rows = rows.fill_null(0).to_numpy()[known]
            of_doc = np.repeat(np.arange(len(terms)), terms.value_lengths().to_numpy())[known]
            own_part = None if part is None else parts.to_numpy()
            return _lists(_add_up(table, rows, of_doc, np.zeros(len(terms) * n_sums), n_sums, n_parts, own_part), n_sums)

        @F.arrow_udf("array<double>")
        def with_rare(seen: pa.Array, rare: pa.Array) -> pa.Array:
            at, logs = rare.flatten().field("at"), rare.flatten().field("logs")
            of_doc = np.repeat(np.arange(len(rare)), rare.value_lengths().fill_null(0).to_numpy())
            to = np.repeat(of_doc * n_sums, at.value_lengths().to_numpy()) + at.flatten().to_numpy()
            return _lists(seen.flatten().to_numpy() + np.bincount(to, logs.flatten().to_numpy(), len(seen) * n_sums), n_sums)

        # Not repeatable for Spark, which would otherwise run a function again for each use of its result.
        sums, with_rare = sums.asNondeterministic(), with_rare.asNondeterministic()
        named = F.transform("_terms", self._name) if self.keys else F.col("_terms")
        read = docs.select(*own, F.size("_terms").cast("long").alias("_len"), named.alias("_terms"))
        seen = sums("_terms", F.lit(0) if part is None else F.col(part)).alias("_seen")
        if self.rare is None:
            return read.select(*own, "_len", seen)
        # Documents that share their ids may differ in their texts.
        read, each = read.withColumn("_text", F.xxhash64("_terms")), [*own, "_text"]
        return (read.select(*each, "_len", seen).join(self._rare_logs(read, each, part), each, "left")
                .select(*own, "_len", with_rare("_seen", "_rare").alias("_seen")))

    def _rare_logs(self, docs: DataFrame, own: list[str], part: str | None) -> DataFrame:
        """(own, ``_rare``) of documents with rare terms: for each occurrence, where in ``_seen`` to add which logs."""
        sent, n = self._common_terms(), self.n_parts

        @F.arrow_udf("array<string>")
        def others(terms: pa.Array) -> pa.Array:
            flat = terms.flatten()
            rare = pc.invert(pc.is_in(flat, value_set=sent.value["terms"], skip_nulls=True))
            before = np.concatenate([[0], np.cumsum(rare.to_numpy(zero_copy_only=False))])
            ends = np.concatenate([[0], np.cumsum(terms.value_lengths().to_numpy())])
            return pa.ListArray.from_arrays(pa.array(before[ends], pa.int32()), flat.filter(rare))

        counted = self.rare.select(self._name("term").alias("_name"), "places", _logs("counts").alias("logs"))
        if part is None:
            at, logs = F.flatten(F.transform("places", lambda p: F.sequence(p * n, p * n + n - 1))), F.col("logs")
        else:
            at, logs = F.col("places"), F.transform("places", lambda p, i: F.get("logs", i * n + F.col(part)))
        found = docs.select(*own, F.posexplode(others.asNondeterministic()("_terms")).alias("_pos", "_name"))
        # A set, as copies of a document name the same positions.
        return found.join(counted, "_name").groupBy(*own).agg(F.collect_set(F.struct("_pos", at.alias("at"), logs.alias("logs"))).alias("_rare"))

    def _common_terms(self) -> Broadcast:
        """The common terms for Python functions, sent on first use.

        Few different counts occur, so each is sent once and named by a small number wherever it stands.
        """
        if self._sent is None:
            table = self.common.select(self._name("term").alias("term"), F.col("places").cast("array<int>").alias("places"), "counts").toArrow().combine_chunks()
            terms, places, counts = (c.chunk(0) if c.num_chunks else pa.array([], c.type) for c in table.columns)
            starts = np.concatenate([[0], np.cumsum(places.value_lengths().to_numpy())]).astype(np.int64)
            named = counts.flatten().dictionary_encode()
            self._sent = self.common.sparkSession.sparkContext.broadcast(
                {"terms": terms, "starts": starts, "places": _small(places.flatten(), self.n_classes),
                 "names": _small(named.indices, len(named.dictionary)), "logs": np.log1p(named.dictionary.to_numpy())})
        return self._sent

    def _name(self, term: Column | str) -> Column:
        """A term and the keys of its model as one string; each key comes with its length, so no two are alike."""
        term = F.col(term) if isinstance(term, str) else term
        keys = [F.col(k).cast("string") for k in self.keys]
        return F.concat(*[part for k in keys for part in (F.length(k).cast("string"), F.lit(":"), k)], term) if keys else term

    def seen(self, place: Column, part: Column | None = None) -> Column:
        """Sum of the class at ``place`` from ``_seen``; ``part`` if ``_seen`` has all parts."""
        return F.get("_seen", place if part is None else place * self.n_parts + part)

    def attached(self, terms: DataFrame) -> DataFrame:
        """Rows (keys, term, ...) with the ``places`` and ``logs`` of their term, NULL where no class uses it."""
        on = [*self.keys, "term"]
        if self.rare is None:
            found = terms.join(F.broadcast(self.common), on, "left")
        else:
            others = terms.join(F.broadcast(self.common.select(*on)), on, "left_anti")
            found = terms.join(F.broadcast(self.common), on).unionByName(others.join(self.rare, on, "left"))
        return found.withColumn("counts", _logs("counts")).withColumnRenamed("counts", "logs")


def _logs(counts: str) -> Column:
    return F.transform(counts, lambda n: F.log1p(n))


def _small(numbers: pa.Array, end: int) -> np.ndarray:
    """Numbers from 0 to below ``end`` in as few bytes as they need."""
    return numbers.to_numpy().astype(np.min_scalar_type(end))


def _add_up(table: dict, rows: np.ndarray, of_doc: np.ndarray, sums: np.ndarray, n_sums: int, n_parts: int, own_part: np.ndarray | None) -> np.ndarray:
    """Add the logs of ``rows`` of the table to the ``n_sums`` sums of their documents; ``of_doc`` is sorted."""
    n_logs = np.diff(table["starts"])[rows]
    ends = np.cumsum(n_logs)
    lo = done = 0
    while lo < len(rows):
        hi = max(lo + 1, int(np.searchsorted(ends, done + LOGS_AT_ONCE, "right")))
        n, docs = n_logs[lo:hi], of_doc[lo:hi]
        at = np.arange(done, ends[hi - 1]) + np.repeat(table["starts"][rows[lo:hi]] - ends[lo:hi] + n, n)
        first, place = docs[0] * n_sums, table["places"][at].astype(np.int64)
        to = np.repeat(docs * n_sums - first, n)
        if own_part is None:
            added = [(to + place * n_parts + part, at * n_parts + part) for part in range(n_parts)]
        else:
            added = [(to + place, at * n_parts + np.repeat(own_part[docs], n))]
        for where, log in added:
            found = np.bincount(where, table["logs"][table["names"][log]])
            sums[first:first + len(found)] += found
        lo, done = hi, ends[hi - 1]
    return sums


def _lists(values: np.ndarray, length: int) -> pa.Array:
    """``values`` as lists of equal length."""
    return pa.ListArray.from_arrays(pa.array(np.arange(0, len(values) + 1, length), pa.int32()), pa.array(values))


def term_logs(counts: DataFrame, places: DataFrame, keys=(), n_parts: int = 1) -> TermLogs:
    """Store the terms of ``counts`` (keys, label, term, and ``n``, an array of ``n_parts`` counts) for scoring."""
    k = list(keys)
    n_classes = places.count()
    if n_classes <= stats.BROADCAST_MAX_ENTRIES:
        places = F.broadcast(places)
    uses = F.aggregate("n", F.lit(0.0), lambda total, n: total + n)
    rows = (counts.join(places, "label").groupBy(*k, "term")
            .agg(F.collect_list(F.struct("place", "n")).alias("entries"), F.sum(uses).alias("uses")))
    table = materialize(rows.select(*k, "term", F.col("entries.place").alias("places"), F.flatten("entries.n").alias("counts"),
                                    F.floor(_STEPS * F.log2(F.col("uses") + 1)).alias("step")))
    size = 120 + F.octet_length("term") + F.size("places") * (2 + 2 * n_parts)
    steps = table.groupBy("step").agg(F.sum(size).alias("bytes"), F.max(F.array_max("counts")).alias("most")).orderBy(F.desc("step")).collect()
    total, lowest = 0, None
    for row in steps:
        total += row.bytes
        if total > COMMON_BYTES:
            break
        lowest = row.step
    kind = "int" if all(row.most < 2 ** 31 for row in steps) else "bigint"
    columns = [*k, "term", "places", F.col("counts").cast(f"array<{kind}>").alias("counts")]
    if total <= COMMON_BYTES:
        return TermLogs(table.select(*columns), None, k, n_parts, n_classes)
    common = F.col("step") >= lowest if lowest is not None else F.lit(False)
    return TermLogs(table.where(common).select(*columns), table.where(~common).select(*columns), k, n_parts, n_classes)
