"""Readers for the Parquet tables the jobs consume, each with a declared schema.

Declaring the schema keeps a job from depending on whatever a writer happened
to infer, and lets the Parquet scan prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # Labelled corpus export: one row per document revision.
    "labelled_docs": "doc_id bigint, revision int, label string, text string, "
                     "is_test boolean, source string, added_at timestamp",
    # Files of a folder-per-class corpus tree.
    "corpus_files": "path string, modification_time timestamp, length bigint, content binary",
    # Documents sent for classification, in arrival order.
    "score_requests": "request_id bigint, channel string, text string, "
                      "sent_at timestamp, received_at timestamp",
    # Reviewed true labels of requests.
    "request_outcomes": "request_id bigint, label string, reviewer string, labelled_at timestamp",
    # Lines of count files written by earlier training runs.
    "count_lines": "path string, line_no bigint, line string",
    # Shared multi-language documents and their binary labels.
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# Column by which each table is first grouped or joined; used to spread a scan
# that yields too few tasks.
SPREAD_KEYS = {
    "labelled_docs": "doc_id",
    "documents": "doc_id",
    "labels": "doc_id",
    "score_requests": "request_id",
    "request_outcomes": "request_id",
    "corpus_files": "path",
    "count_lines": "path",
}


def read_table(spark: SparkSession, data_dir: str, name: str, spread: bool = True) -> DataFrame:
    """Read table ``name`` from the folder ``data_dir`` with its declared schema.

    A table stored in few large row groups scans as few tasks, which would
    leave most cores idle through tokenizing and map-side aggregation.  When
    the scan has fewer partitions than ``spark.sql.shuffle.partitions``, the
    rows are hash-partitioned by the table's key: the first aggregation or
    join on that key then reuses this partitioning instead of shuffling
    again.  Inputs of many files already scan in parallel and are left as
    they are.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(table_path(data_dir, name))
    key = SPREAD_KEYS.get(name)
    if spread and key:
        target = int(spark.conf.get("spark.sql.shuffle.partitions"))
        if df.rdd.getNumPartitions() < target:
            df = df.repartition(target, key)
    return df


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of the Parquet files that appear for it.

    A table stored as a folder streams the files added to that folder; a
    table stored as a single file streams the data folder restricted to that
    file name, so the same job runs on either layout.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    path = table_path(data_dir, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))
