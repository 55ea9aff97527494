"""Positions in a global order, for groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexitally.operators.stats import fits_broadcast
from lexitally.session import materialize

_IN_PARTITION = (1 << 33) - 1


def with_positions(rows: DataFrame, order: list[Column], by: Column | None = None, name: str = "position") -> DataFrame:
    """Add each row's position in ``order``, from 1 without gaps, within its value of ``by`` (null is one too).

    Rows are range-partitioned by group and order, so a group that holds most rows
    is spread over many tasks, and each task numbers its own part.  What lies
    before a part is known from the parts' sizes, one row per group and task.
    """
    group = F.lit(0) if by is None else by
    placed = rows.select(F.struct(*rows.columns).alias("row"), group.alias("group"), F.struct(*order).alias("order"))
    placed = materialize(placed.orderBy("group", "order").select("row", "group", F.monotonically_increasing_id().alias("place")))
    placed = placed.select("row", "group", F.shiftright("place", 33).alias("part"), F.col("place").bitwiseAND(_IN_PARTITION).alias("place"))
    parts = placed.groupBy("group", "part").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size"))
    earlier = F.sum("size").over(Window.partitionBy("group").orderBy("part")) - F.col("size")
    parts = materialize(parts.select(F.col("group").alias("own_group"), F.col("part").alias("own_part"), (earlier - F.col("first") + 1).alias("shift")))
    if fits_broadcast(parts):
        parts = F.broadcast(parts)
    joined = placed.join(parts, F.col("group").eqNullSafe(F.col("own_group")) & (F.col("part") == F.col("own_part")))
    return joined.select("row.*", (F.col("place") + F.col("shift")).alias(name))
