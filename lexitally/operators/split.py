"""Reproducible train/test split: a per-document hash draw, no shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.functions.text import hash_bucket

DEFAULT_SEED = 42
DEFAULT_TEST_FRACTION = 0.1


def holdout_flag(key: str = "doc_id", seed: int = DEFAULT_SEED,
                 test_fraction: float = DEFAULT_TEST_FRACTION) -> F.Column:
    """True when the key's bucket (md5 of '<seed>:<key>' mod 10000) is below 10000 x fraction.

    Each document is one independent draw, so class shares are about the
    fraction only on average.  The result depends only on the key, never on
    partitioning or row order.
    """
    return hash_bucket(F.col(key), seed) < F.lit(int(round(10000 * test_fraction)))


def holdout_split(docs: DataFrame, key: str = "doc_id", seed: int = DEFAULT_SEED,
                  test_fraction: float = DEFAULT_TEST_FRACTION,
                  caller_split: str | None = "is_test") -> DataFrame:
    """Add ``is_test``: the caller's own flag where present, otherwise the hash draw."""
    drawn = holdout_flag(key, seed, test_fraction)
    if caller_split and caller_split in docs.columns:
        flagged = docs.withColumn("_is_test", F.coalesce(F.col(caller_split), drawn))
        return flagged.drop(caller_split).withColumnRenamed("_is_test", "is_test")
    return docs.withColumn("is_test", drawn)
