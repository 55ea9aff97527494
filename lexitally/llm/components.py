"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node that has an edge: (node, component).

    ``edges`` has two columns of one integer type.  Each round first ties every
    node's larger neighbours, then its smaller ones, to its smallest neighbour,
    until all that is left is a star around each component's smallest node.
    Minima are pre-aggregated, so a node with very many neighbours is not
    gathered in one task.  Every round is stored, which cuts the lineage.
    """
    a, b = edges.columns
    stars = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).where("node > component")
    stars, before = materialize(stars.distinct()), None
    while True:
        after = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
        stars = materialize(_tie_smaller(_tie_larger(stars)).distinct())
    roots = stars.select(F.col("component").alias("node"), "component").distinct()
    return stars.union(roots)


def _tie_larger(stars: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the smallest of its neighbours and itself."""
    least = stars.groupBy("node").agg(F.min("component").alias("least"))
    joined = stars.join(least.withColumnRenamed("node", "component"), "component", "left")
    return joined.select("node", F.coalesce("least", "component").alias("component")).union(
        least.select("node", F.col("least").alias("component"))).distinct()


def _tie_smaller(stars: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    least = stars.groupBy("node").agg(F.min("component").alias("least"))
    moved = stars.join(least, "node").where("component > least").select(F.col("component").alias("node"), F.col("least").alias("component"))
    return moved.union(least.select("node", F.col("least").alias("component")))
