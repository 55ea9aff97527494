"""Beta-binomial shrinkage of failure rates, as DataFrame expressions.

A group with few members says little about its own rate, so its posterior
starts from a beta prior whose mean is the rate of the level above and whose
strength is estimated from how much the groups of one level differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEAKEST, STRONGEST = 1.0, 10_000.0


def prior_moments(groups: DataFrame, n: str = "n", failed: str = "failed") -> DataFrame:
    """One row (rate, strength): the beta prior that fits the groups' rates by moments.

    ``strength`` counts pseudo-observations, within [1, 10000].  Groups that
    all fail alike give the strongest prior; no groups at all give (0, 10000).
    """
    sums = groups.agg(
        F.coalesce(F.sum(n), F.lit(0)).cast("double").alias("total"),
        F.coalesce(F.sum(failed), F.lit(0)).cast("double").alias("bad"),
        F.count(F.when(F.col(n) > 0, 1)).cast("double").alias("k"),
        F.coalesce(F.sum(F.col(n).cast("double") * F.col(n)), F.lit(0.0)).alias("squares"),
        F.coalesce(F.sum(F.when(F.col(n) > 0, F.col(failed).cast("double") * F.col(failed) / F.col(n))),
                   F.lit(0.0)).alias("spread"))
    rate = F.when(F.col("total") > 0, F.col("bad") / F.col("total")).otherwise(0.0)
    noise = F.col("rate") * (1 - F.col("rate"))
    between = F.col("spread") - F.col("bad") * F.col("rate") - (F.col("k") - 1) * noise
    scale = noise * (F.col("total") - F.col("squares") / F.col("total") - F.col("k") + 1)
    share = F.when((F.col("total") > 0) & (scale > 0), between / scale)
    strength = F.when(share > 0, F.least(F.lit(STRONGEST), F.greatest(F.lit(WEAKEST), 1 / share - 1)))
    return sums.withColumn("rate", rate).select("rate", F.coalesce(strength, F.lit(STRONGEST)).alias("strength"))


def shrunk_rate(failed: Column, n: Column, prior_rate: Column, strength: Column) -> Column:
    """Posterior mean of a failure rate."""
    return (failed + prior_rate * strength) / (n + strength)


def lower_bound(mean: Column, n: Column, strength: Column, deviations: float) -> Column:
    """Posterior mean less so many standard deviations of the beta posterior."""
    return mean - F.lit(deviations) * F.sqrt(mean * (1 - mean) / (n + strength + 1))
