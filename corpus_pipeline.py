"""Prepare a corpus for language-model training: filter, deduplicate, decontaminate and mix.

Each stage reads what the one before it wrote, so a lost executor costs a part
of one stage and no more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexitally.llm.decontaminate import remove_benchmark
from lexitally.llm.host_rules import keep_good_documents
from lexitally.llm.jaccard_join import keep_one_of_each_group
from lexitally.llm.line_runs import keep_first_copies
from lexitally.llm.mixing import mix_documents
from lexitally.session import new_work_dir
from lexitally.sources.tables import read_table, table_path


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or whose host does."""
    return keep_good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut later copies of repeated passages."""
    return keep_first_copies(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut benchmark passages out."""
    return remove_benchmark(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample to evened-out shares of sources, languages and topics."""
    return mix_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("mixing", mixing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each written as Parquet and read again."""
    docs = read_table(spark, data_dir, "documents", spread=False)
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
