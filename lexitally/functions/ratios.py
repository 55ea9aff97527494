"""Ratios that give NULL, never NaN or an error, on a zero denominator."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or either side is NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def harmonic_mean(a: Column | str, b: Column | str) -> Column:
    """``2ab / (a + b)``; NULL when either is NULL or both are 0."""
    a, b = _col(a), _col(b)
    return F.when(a + b > 0, F.lit(2.0) * a * b / (a + b))


def f1_score(precision: Column | str, recall: Column | str) -> Column:
    return harmonic_mean(precision, recall)
