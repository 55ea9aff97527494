"""Exact Jaccard join of documents on word shingles by blocked sparse matrix products.

The incidence matrix has a row per distinct shingle set and a column per
shingle.  Rows that can be similar enough must share a column among the first
few of each row, once all rows order their columns alike; rare columns come
first, so text that many documents share hardly ever brings two of them
together.  Rows that meet, and that survive bounds from their sizes and from a
parity bitmap, form clusters.  Within a cluster the matrix is multiplied with
its transpose, block of columns by block of columns; overlaps add up, and pairs
that can't reach the bound any more are discarded.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.llm.components import connected_components
from lexitally.llm.wordscan import WHITE_SPACE, mix, scan_words, text_slices, window_hashes
from lexitally.operators.stats import fits_broadcast
from lexitally.session import materialize
from lexitally.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_PERCENT = 75

# Buckets in which shingles are counted to tell common ones from rare ones.
SKETCH_BITS = 22
SKETCH_PARTS = 32
# Fewest bits of a parity bitmap; larger sets have about twice as many bits as shingles.
LEAST_PARITY_BITS = 256
# A cluster with more shingles or rows is multiplied in several blocks of rows.
BLOCK_SHINGLES, BLOCK_ROWS = 1 << 20, 1000
BLOCK_COLUMNS = 4096

_INFO = "doc_id bigint, text_hash bigint, node bigint, n bigint, parity array<bigint>, part int, counts binary"


def _shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    for texts in text_slices(column):
        words = scan_words(texts, WHITE_SPACE, lower=True)
        hashes, first = window_hashes(words, SHINGLE_WORDS)
        cuts = np.searchsorted(words.rows[first], np.arange(len(texts) + 1))
        ends = np.searchsorted(words.rows, np.arange(len(texts) + 1))
        for i in range(len(texts)):
            if cuts[i] < cuts[i + 1]:
                yield np.unique(hashes[cuts[i]:cuts[i + 1]])
            else:
                own = words.hashes[ends[i]:ends[i + 1]]
                yield _fold(own) if len(own) else own


def _fold(hashes: np.ndarray) -> np.ndarray:
    """One hash for a sequence of words shorter than a shingle."""
    total = np.array([len(hashes)], dtype=np.uint64)
    for word in hashes:
        total = mix(total) + word
    return mix(total)


def _node(shingles: np.ndarray) -> int:
    """Number of a shingle set, even, so that one bit is free for a flag."""
    total = mix(shingles).sum(dtype=np.uint64) ^ np.uint64(len(shingles))
    return int(mix(np.array([total]))[0] >> np.uint64(2)) * 2


def _parity(shingles: np.ndarray) -> list[int]:
    """Per bit, whether an odd number of shingles falls on it; the number of bits is a power of two."""
    n_bits = max(LEAST_PARITY_BITS, 1 << int(2 * len(shingles) - 1).bit_length())
    bits = np.bincount((shingles >> np.uint64(20)).astype(np.int64) & (n_bits - 1), minlength=n_bits) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64).tolist()


def _folded(parity: Column, size: Column) -> Column:
    """A parity bitmap with its upper half folded onto the lower one if it is longer than ``size``."""
    half = (F.size(parity) / 2).cast("int")
    return F.when(F.size(parity) > size, F.zip_with(
        F.slice(parity, F.lit(1), half), F.slice(parity, half + 1, half), lambda x, y: x.bitwiseXOR(y))).otherwise(parity)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each text, then the task's counts of all shingles in parts."""
    schema = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("node", pa.int64()), ("n", pa.int64()),
                        ("parity", pa.list_(pa.int64())), ("part", pa.int32()), ("counts", pa.binary())])
    counts = np.zeros(1 << SKETCH_BITS, dtype=np.uint32)
    for batch in batches:
        nodes, sizes, parities, pending = [], [], [], []
        for shingles in _shingle_sets(batch.column(1)):
            nodes.append(_node(shingles) if len(shingles) else None)
            sizes.append(len(shingles))
            parities.append(_parity(shingles) if len(shingles) else None)
            pending.append(shingles)
            if len(pending) == 4000:
                _count(counts, pending)
                pending = []
        _count(counts, pending)
        none = [None] * len(nodes)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).cast(pa.int64()), batch.column(2), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()),
             pa.array(parities, pa.list_(pa.int64())), pa.array(none, pa.int32()), pa.array(none, pa.binary())], schema=schema)
    if counts.any():
        none = [None] * SKETCH_PARTS
        parts = [zlib.compress(part.tobytes(), 1) for part in np.split(counts, SKETCH_PARTS)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(none, t) for t in schema.types[:5]] + [pa.array(range(SKETCH_PARTS), pa.int32()), pa.array(parts)], schema=schema)


def _count(counts: np.ndarray, sets: list[np.ndarray]) -> None:
    if sets:
        counts += np.bincount(_bucket(np.concatenate(sets)), minlength=len(counts)).astype(np.uint32)


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64((1 << SKETCH_BITS) - 1)).astype(np.int64)


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
            own = np.frombuffer(zlib.decompress(counts.as_buffer()), np.uint32)
            totals[part] = totals[part] + own if part in totals else own
    if totals:
        yield pa.RecordBatch.from_pydict({"part": pa.array(list(totals), pa.int32()),
                                          "counts": pa.array([zlib.compress(t.tobytes(), 1) for t in totals.values()], pa.binary())})


def _commonness(sketch: DataFrame) -> tuple[np.ndarray, int]:
    """Level per bucket, 0 for buckets filled by chance alone, else the higher the fuller;
    and how many rows a column of level 0 may have.

    The counts have a fixed size whatever the input's.  They only decide the
    order of columns, so a rough count costs time but never a result.
    """
    partial = sketch.mapInArrow(_add_counts, "part int, counts binary")
    merged = partial.repartition(SKETCH_PARTS, "part").mapInArrow(_add_counts, "part int, counts binary")
    counts = np.zeros((SKETCH_PARTS, (1 << SKETCH_BITS) // SKETCH_PARTS), dtype=np.float64)
    for row in merged.collect():
        counts[row.part] = np.frombuffer(zlib.decompress(row.counts), np.uint32)
    counts = counts.ravel()
    usual = np.median(counts)
    chance = 6 * np.sqrt(usual + 1)
    excess = counts - usual - chance
    levels = np.where(excess > 0, np.ceil(2 * np.log2(np.maximum(excess, 0) + 2)), 0).clip(0, 63).astype(np.uint8)
    return levels, int(2 * chance) + 16


def _prefix_lengths(n: int, percent: int) -> tuple[int, int]:
    """First columns of a row that meet those of any similar row, and of any that is no smaller."""
    any_row = n - -(-percent * n // 100) + 1
    larger = n - -(-2 * percent * n // (100 + percent)) + 1
    return any_row, larger


def _postings(levels: np.ndarray, percent: int):
    """Mapper to (column, node) for the first columns of each row; odd nodes are beyond the shorter prefix."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            columns, nodes = [], []
            for shingles in _shingle_sets(batch.column(0)):
                if not len(shingles) or (node := _node(shingles)) in seen:
                    continue
                seen.add(node)
                keys = (shingles >> np.uint64(7)) | (levels[_bucket(shingles)].astype(np.uint64) << np.uint64(57))
                longer, shorter = _prefix_lengths(len(keys), percent)
                columns.append(np.sort(keys)[:longer])
                flags = np.full(len(columns[-1]), node)
                flags[shorter:] += 1
                nodes.append(flags)
            if columns:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(columns).view(np.int64)),
                                                  pa.array(np.concatenate(nodes))], names=["column", "node"])
    return emit


def _meetings(paired_rows: int):
    """Mapper from postings sorted by column to pairs of rows that share one: (a, b, tied).

    Columns of up to ``paired_rows`` rows give all pairs in which a flag is off;
    in longer ones, only near-duplicate families are left, and each row is tied
    to the column's first.
    """
    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, nodes = np.zeros(0, np.int64), np.zeros(0, np.int64)
        hub: tuple[int, int] | None = None
        for batch in _with_end(batches):
            if batch is not None:
                keys = np.concatenate([keys, batch.column(0).to_numpy()])
                nodes = np.concatenate([nodes, batch.column(1).to_numpy()])
            starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
            sizes = np.diff(np.append(starts, len(keys)))
            # The last column may go on in the next batch; keep it unless it is a long one already.
            open_from = len(keys)
            if batch is not None and len(sizes) and sizes[-1] <= paired_rows and not (hub and hub[0] == keys[-1]):
                open_from = int(starts[-1])
                starts, sizes = starts[:-1], sizes[:-1]
            found = []
            if hub and len(starts) and keys[0] == hub[0]:
                rest = nodes[:sizes[0]]
                found.append((np.full(len(rest), hub[1]), rest, np.ones(len(rest), np.int64)))
                starts, sizes = starts[1:], sizes[1:]
            for size in np.unique(sizes[sizes > 1]).tolist():
                first = starts[sizes == size][:, None]
                if size > paired_rows:
                    a, b = nodes[(first + np.zeros(size - 1, np.int64)).ravel()], nodes[(first + np.arange(1, size)).ravel()]
                    found.append((a, b, np.ones(len(a), np.int64)))
                else:
                    i, j = np.triu_indices(size, 1)
                    a, b = nodes[(first + i).ravel()], nodes[(first + j).ravel()]
                    useful = (a & b & 1) == 0
                    found.append((a[useful], b[useful], np.zeros(int(useful.sum()), np.int64)))
            if open_from == len(keys) and len(sizes) and sizes[-1] > paired_rows:
                hub = int(keys[-1]), int(nodes[starts[-1]])
            keys, nodes = keys[open_from:], nodes[open_from:]
            if found:
                a, b, tied = (np.concatenate(part) for part in zip(*found))
                a, b = np.minimum(a & ~1, b & ~1), np.maximum(a & ~1, b & ~1)
                pairs = np.unique(np.stack([a, b, tied])[:, a != b], axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1]), pa.array(pairs[2] > 0)],
                                                 names=["a", "b", "tied"])
    return meet


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _overlaps(rows: np.ndarray, columns: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which different rows of an incidence matrix are similar enough, as a square of booleans."""
    g = len(sizes)
    total = sizes[:, None] + sizes[None, :]
    need = -(-percent * total // (100 + percent))
    alive = np.minimum(sizes[:, None], sizes[None, :]) >= need
    np.fill_diagonal(alive, False)
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    number = np.concatenate([[0], np.cumsum(columns[1:] != columns[:-1])])
    shared = np.bincount(number)[number] > 1
    rows, number = rows[shared], np.unique(number[shared], return_inverse=True)[1]
    left = np.bincount(rows, minlength=g)
    overlap = np.zeros((g, g), dtype=np.float32)
    for start in range(0, int(number[-1]) + 1 if len(number) else 0, BLOCK_COLUMNS):
        alive &= overlap + np.minimum(left[:, None], left[None, :]) >= need
        if not alive.any():
            break
        low, high = np.searchsorted(number, [start, start + BLOCK_COLUMNS])
        block = np.zeros((g, min(BLOCK_COLUMNS, int(number[-1]) + 1 - start)), dtype=np.float32)
        block[rows[low:high], number[low:high] - start] = 1
        overlap += block @ block.T
        left -= np.bincount(rows[low:high], minlength=g)
    return alive & (overlap >= need)


def _roots(linked: np.ndarray) -> np.ndarray:
    """First row reachable from each row."""
    root = np.full(len(linked), -1)
    for i in range(len(linked)):
        if root[i] < 0:
            front = np.array([i])
            while len(front):
                root[front] = i
                front = np.flatnonzero(linked[front].any(axis=0) & (root < 0))
    return root


def _products(percent: int):
    """Mapper from shingle sets sorted by group to a tie of each row to the first of its component."""
    def close(nodes: list[int], sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        ids, first = np.unique(np.array(nodes), return_index=True)
        own = [sets[i] for i in first]
        sizes = np.array([len(s) for s in own])
        linked = _overlaps(np.repeat(np.arange(len(own)), sizes), np.concatenate(own), sizes, percent)
        root = _roots(linked)
        moved = np.flatnonzero(root != np.arange(len(root)))
        return ids[moved], ids[root[moved]]

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, nodes, sets = None, [], []
        for batch in _with_end(batches):
            found = []
            rows = zip(*(c.to_pylist() for c in batch.columns[:5]), batch.column(5)) if batch is not None else [(None,) * 6]
            for *key, node, shingles in rows:
                if key != group:
                    if len(nodes) > 1:
                        found.append((*close(nodes, sets), group[-1] > 1))
                    group, nodes, sets = key, [], []
                if node is not None:
                    nodes.append(node)
                    sets.append(shingles.values.to_numpy())
            for a, b, split in found:
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(np.full(len(a), split))], names=["a", "b", "split"])
    return multiply


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingle set of each text that still is the one its node stands for."""
    for batch in batches:
        names = ["cluster", "blocks", "node", "shingles"]
        for at in range(0, len(batch), 500):
            part = batch.slice(at, 500)
            sets = [s.view(np.int64) for s in _shingle_sets(part.column(3))]
            same = [i for i, node in enumerate(part.column(2).to_pylist()) if len(sets[i]) and _node(sets[i].view(np.uint64)) == node]
            columns = [part.column(i).take(pa.array(same, pa.int64())) for i in range(3)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([sets[i] for i in same], pa.list_(pa.int64()))], names=names)


def _candidate_pairs(texts: DataFrame, info: DataFrame, levels: np.ndarray, paired_rows: int, percent: int) -> DataFrame:
    """Pairs of nodes that may be similar: they share a column of their prefixes and pass the size bounds."""
    postings = texts.mapInArrow(_postings(levels, percent), "column bigint, node bigint")
    ordered = postings.repartition("column").sortWithinPartitions("column", "node")
    met = ordered.mapInArrow(_meetings(paired_rows), "a bigint, b bigint, tied boolean").groupBy("a", "b").agg(F.max("tied").alias("tied"))
    met = materialize(met)
    # Sizes rule out most pairs, so the wide bitmaps are joined to the rest only.
    for side in ("a", "b"):
        met = met.join(info.select(F.col("node").alias(side), F.col("n").alias(f"{side}_n")), side)
    met = met.where(F.col("tied") | (100 * F.least("a_n", "b_n") >= percent * F.greatest("a_n", "b_n")))
    near = met.where("not tied")
    for side in ("a", "b"):
        near = near.join(info.select(F.col("node").alias(side), F.col("parity").alias(f"{side}_parity")), side)
    # Sets of similar sizes have bitmaps that differ by one doubling at most.
    shorter = F.least(F.size("a_parity"), F.size("b_parity"))
    apart = F.aggregate(F.zip_with(_folded(F.col("a_parity"), shorter), _folded(F.col("b_parity"), shorter),
                                   lambda x, y: F.bit_count(x.bitwiseXOR(y)).cast("long")),
                        F.lit(0).cast("long"), lambda x, y: x + y)
    near = near.where(apart * (100 + percent) <= (F.col("a_n") + F.col("b_n")) * (100 - percent))
    return met.where("tied").select("a", "b").union(near.select("a", "b"))


def _similar_pairs(docs: DataFrame, nodes: DataFrame, clusters: DataFrame, percent: int) -> DataFrame:
    """Ties between similar nodes of each cluster, enough to connect all that are linked."""
    members = materialize(clusters.join(nodes.select("node", "n", "first"), "node"))
    blocks = F.ceil(F.greatest(F.sum("n") / BLOCK_SHINGLES, F.count(F.lit(1)) / BLOCK_ROWS)).cast("int")
    members = materialize(members.join(members.groupBy("component").agg(blocks.alias("blocks")), "component")
                          .select(F.col("first.doc_id").alias("first_id"), F.col("first.text_hash").alias("first_hash"),
                                  F.col("component").alias("cluster"), "blocks", "node"))
    if fits_broadcast(members):
        members = F.broadcast(members)
    first = docs["doc_id"].eqNullSafe(members["first_id"]) & (docs["text_hash"] == members["first_hash"])
    sets = (docs.join(members, first).select("cluster", "blocks", "node", "text")
            .mapInArrow(_sets, "cluster bigint, blocks int, node bigint, shingles array<bigint>"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    grouped = (sets.select("*", own.alias("own"), other.alias("other"))
               .select("cluster", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "blocks",
                       "node", "shingles")
               .repartition("cluster", "low", "high").sortWithinPartitions("cluster", "low", "high", "node"))
    return materialize(grouped.mapInArrow(_products(percent), "a bigint, b bigint, split boolean"))


def _grouped(docs: DataFrame, percent: int) -> DataFrame:
    """A row per document: (doc_id, text_hash, n_shingles, first), where ``first`` is what its group is named after.

    ``first`` is null for texts without shingles; else it holds the smallest id
    of the group, known ones before null, and the hash of a text that has it.
    """
    docs = docs.withColumn("text_hash", F.xxhash64("text"))
    described = materialize(docs.mapInArrow(_describe, _INFO))
    info = described.where("part is null").select("doc_id", "text_hash", "node", "n", "parity")
    levels, paired_rows = _commonness(described.where("part is not null").select("part", "counts"))
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    nodes = info.where("node is not null").groupBy("node").agg(
        F.min(place).alias("first"), F.first("n").alias("n"), F.first("parity").alias("parity"))
    nodes = materialize(nodes)

    pairs = _candidate_pairs(docs.select("text"), nodes, levels, paired_rows, percent)
    ties = _similar_pairs(docs, nodes, connected_components(pairs), percent)
    whole = ties.where("not split").select(F.col("a").alias("node"), F.col("b").alias("component"))
    split = ties.where("split").select("a", "b")
    stars = whole.union(connected_components(split)) if split.take(1) else whole

    named = nodes.join(stars, "node", "left").select("node", "first", F.coalesce("component", "node").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first").alias("smallest"))
    found = named.join(smallest, "component").select("node", F.col("smallest").alias("first"))
    return info.join(found, "node", "left").select("doc_id", "text_hash", F.col("n").alias("n_shingles"), "first")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = MIN_PERCENT) -> DataFrame:
    """Group documents linked by similar shingle sets: (doc_id, n_shingles, component_id), a row per document.

    A set holds the distinct runs of five words, A-Z lowered; a text of fewer
    words is one shingle.  Two documents link when their sets' intersection is at
    least ``percent`` hundredths of their union, and ``component_id`` is the
    smallest id that links lead to.  A null or empty text has no shingles and its
    own id; rows with a null id are grouped too, but never name a group that has
    an id.  Repeated rows each get a row.  An empty table gives an empty table.
    """
    groups = _grouped(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")), percent)
    return groups.select("doc_id", "n_shingles", F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_duplicates(read_table(spark, data_dir, "documents", spread=False))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents without those that are near-duplicates of one with a smaller id; columns as they were.

    Rows are told apart by id and text, so different texts with one id are
    different documents, and a row that repeats both is kept once.
    """
    groups = materialize(_grouped(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), MIN_PERCENT))
    own = [F.col("doc_id").alias("row_id"), F.col("text_hash").alias("row_hash")]
    is_first = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))
    surplus = materialize(groups.where(F.col("first").isNotNull() & ~is_first).select(*own).distinct())
    repeated = materialize(groups.where("doc_id is not null or first is not null").groupBy(*own).count().where("count > 1").drop("count"))

    def same(rows: DataFrame, others: DataFrame) -> Column:
        return rows["doc_id"].cast("long").eqNullSafe(others["row_id"]) & (F.xxhash64(rows["text"]) == others["row_hash"])

    if fits_broadcast(surplus):
        surplus = F.broadcast(surplus)
    kept = docs.join(surplus, same(docs, surplus), "left_anti").select(*docs.columns)
    if repeated.take(1):
        once = kept.join(repeated, same(kept, repeated), "left_semi").dropDuplicates(["doc_id", "text"])
        kept = kept.join(repeated, same(kept, repeated), "left_anti").union(once.select(*docs.columns))
    return kept
