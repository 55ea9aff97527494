"""Folder-per-class corpus trees: listing files and reading them as labelled documents.

A tree is ``<root>/<class>/<document>``.  Its files are represented as a
DataFrame shaped like Spark's ``binaryFile`` source, with the path relative to
the root: ``(path, modification_time, length, content)``.  The same rules then
apply whether the files come from a folder scan or from a table of files.
"""

from __future__ import annotations

import gzip
import re
import zlib

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.text import decode_utf8

FILES_SCHEMA = "path string, modification_time timestamp, length bigint, content binary"


def _segments():
    return F.split(F.col("path"), "/", -1)


def _visible():
    """A file whose name does not start with '_' or '.'."""
    name = F.try_element_at(_segments(), F.lit(-1))
    return ~name.startswith("_") & ~name.startswith(".")


def _visible_document():
    """A visible file inside at least one folder."""
    return (F.size(_segments()) >= 2) & _visible()


def _gunzip_bytes(b):
    """Decompress gzip bytes (all members); input that is not valid gzip is kept as it is."""
    if b is None:
        return None
    try:
        return gzip.decompress(bytes(b))
    except (OSError, EOFError, zlib.error):
        return bytes(b)


def _gunzip_series(content: pd.Series) -> pd.Series:
    return content.map(_gunzip_bytes)


def gunzip(content):
    """Column of decompressed gzip bytes (an Arrow-batched pandas UDF, built on first use)."""
    return F.pandas_udf(_gunzip_series, "binary")(content)


def document_rows(files: DataFrame) -> DataFrame:
    """Documents of a tree: (doc_id, label, text), the label being the first folder.

    ``.gz`` files are decompressed first (on the Python side, only those rows);
    everything else is decoded inside the JVM: UTF-8 with each ill-formed
    subsequence replaced by U+FFFD and one leading byte order mark removed.
    """
    return _with_text(files.where(_visible_document())).select(
        F.col("path").alias("doc_id"), F.try_element_at(_segments(), F.lit(1)).alias("label"), "text", "modification_time")


def unfiled_rows(files: DataFrame) -> DataFrame:
    """All visible files of a tree, those in its root included: (doc_id, text)."""
    return _with_text(files.where(_visible())).select(F.col("path").alias("doc_id"), "text")


def top_folder(path: Column | str) -> Column:
    """Name of a path's first folder as stored, null for a file in the root."""
    segments = F.split(path, "/", -1)
    return F.when(F.size(segments) >= 2, segments[0])


def _with_text(docs: DataFrame) -> DataFrame:
    """Files with their decoded ``text`` instead of their bytes."""
    is_gz = F.col("path").endswith(".gz")
    plain = docs.where(~is_gz).select("path", "modification_time", "content")
    packed = docs.where(is_gz).select("path", "modification_time", gunzip("content").alias("content"))
    both = plain.unionByName(packed)
    return both.select("path", "modification_time", F.coalesce(decode_utf8("content"), F.lit("")).alias("text"))


def listing_rows(files: DataFrame) -> DataFrame:
    """Documents of a tree without contents: (doc_id, label), the label being the parent folder."""
    return (files.select("path").where(_visible_document())
            .select(F.col("path").alias("doc_id"), F.try_element_at(_segments(), F.lit(-2)).alias("label")))


def qualified(spark: SparkSession, root: str) -> str:
    """A folder's path with the scheme and host of its store."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(p).toString().rstrip("/")


# Scheme, host and leading slashes of an absolute path.
_STORE = r"^([A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?)?/*"


def relative_path(path: Column | str, root: str) -> Column:
    """Path of a file below ``root``, both absolute and in one store of any scheme."""
    prefix = re.sub(_STORE, "/", root).rstrip("/") + "/"
    return F.substring(F.regexp_replace(path, _STORE, "/"), len(prefix) + 1, 2**31 - 1)


def decoded_uri(uri: Column | str) -> Column:
    """A file's URI without percent escapes; a plus sign in it stands for itself."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def scan_tree(spark: SparkSession, root: str, with_content: bool = True) -> DataFrame:
    """Files under ``root`` as (path, modification_time, length, content), path relative to root.

    ``root`` may lie in any store Spark reads.  Non-empty files come from the
    ``binaryFile`` source (its ``content`` column is not read unless selected).
    That source skips zero-byte files, so those are taken from its file index
    (which Spark holds on the driver) and added with empty content: an empty
    document still counts.
    """
    base = qualified(spark, root)
    scan = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    found = scan.select(relative_path("path", base).alias("path"), F.col("modificationTime").alias("modification_time"),
                        "length", *(["content"] if with_content else []))
    index = spark.createDataFrame([(uri,) for uri in scan.inputFiles()], "uri string")
    listed = index.select(relative_path(decoded_uri("uri"), base).alias("path"))
    empty = listed.join(found.select("path"), "path", "left_anti").select(
        "path", F.lit(None).cast("timestamp").alias("modification_time"), F.lit(0).cast("long").alias("length"),
        *([F.lit(b"").cast("binary").alias("content")] if with_content else []))
    return found.unionByName(empty)
