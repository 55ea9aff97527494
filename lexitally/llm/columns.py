"""Names for helper columns that leave a caller's own columns alone."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` is called so in any case of letters."""
    taken = set(map(str.lower, df.columns))
    while name.lower() in taken:
        name = "_" + name
    return name
