"""Output that appears whole or not at all, and tables that are updated by key."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _store(spark: SparkSession, path: str):
    """The file system of a path and a maker of its paths."""
    make = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return make(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), make


def _move(spark: SparkSession, source: str, target: str) -> None:
    fs, make = _store(spark, source)
    if make(target).getParent() is not None:
        fs.mkdirs(make(target).getParent())
    if not fs.rename(make(source), make(target)):
        raise OSError(f"could not move {source} to {target}")


def publish(spark: SparkSession, path: str, write: Callable[[str], None], overwrite: bool = False) -> str:
    """Let ``write`` fill a folder beside ``path`` and move it there when all of it is written.

    A failure leaves ``path`` as it was.  An existing folder is refused unless
    ``overwrite`` is set; it is then moved aside to ``<path>.replaced-<id>``, where
    the caller may delete it or move it back.
    """
    path, mark = path.rstrip("/"), uuid.uuid4().hex[:12]
    fs, make = _store(spark, path)
    if fs.exists(make(path)) and not overwrite:
        raise FileExistsError(f"{path} exists; ask to overwrite it to replace it")
    aside = f"{path}.unfinished-{mark}"
    try:
        write(aside)
    except BaseException:
        fs.delete(make(aside), True)
        raise
    if fs.exists(make(path)):
        _move(spark, path, f"{path}.replaced-{mark}")
    _move(spark, aside, path)
    return path


class KeyedTable:
    """A table that batches are merged into, stored as numbered versions of which the last is current.

    A version is written aside and appears by one rename, so readers see the old
    or the new state and a failed merge leaves no trace.  Older versions stay for
    readers that have begun; nothing here deletes them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def version(self) -> int:
        """Number of the current version, 0 before the first batch."""
        fs, make = _store(self.spark, self.path)
        if not fs.exists(make(self.path)):
            return 0
        names = [status.getPath().getName() for status in fs.listStatus(make(self.path))]
        return max((int(name[1:]) for name in names if name[0] == "v" and name[1:].isdigit()), default=0)

    def read(self) -> DataFrame | None:
        """The current rows, None before the first batch."""
        version = self.version()
        return self.spark.read.parquet(f"{self.path}/v{version}") if version else None

    def upsert(self, batch: DataFrame, merge: Callable[[DataFrame | None, DataFrame], DataFrame]) -> DataFrame:
        """Merge a batch and return the table; a batch that changes nothing leaves the disk as it is.

        ``merge`` gets the current rows (None at first) and the batch.
        """
        current, version = self.read(), self.version()
        merged = merge(current, batch)
        aside = f"{self.path}/_unfinished-{uuid.uuid4().hex[:12]}"
        merged.write.parquet(aside)
        if current is not None and _digest(self.spark.read.parquet(aside)) == _digest(current):
            fs, make = _store(self.spark, aside)
            fs.delete(make(aside), True)
            return current
        _move(self.spark, aside, f"{self.path}/v{version + 1}")
        return self.read()


def _digest(rows: DataFrame) -> tuple:
    """Number of rows and the sum of their hashes, whatever their order."""
    hashed = F.xxhash64(*[F.struct(F.col(c).isNull(), c) for c in sorted(rows.columns)])
    return tuple(rows.agg(F.count(F.lit(1)), F.sum(hashed.cast("decimal(38,0)"))).first())
