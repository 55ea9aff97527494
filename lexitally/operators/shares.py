"""How a set of texts really divides into classes, when a model can only say how well each class explains each text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_STEPS = 10_000
TOLERANCE = 1e-10

# Newton steps need a class x class matrix from every task; beyond this many classes the plain, slower steps are used.
MAX_NEWTON_CLASSES = 1000


def class_shares(texts: DataFrame, n_classes: int) -> list[float]:
    """Most probable shares of the classes, each class counting as if one more text were certainly its own.

    ``texts`` (stored, as it is read once per step) has one column, an array
    with the text's log likelihood in each class.  The shares solve
    ``share = (1 + sum of posteriors) / (texts + classes)`` and are unique, as
    the objective is concave.  Tasks reduce their texts to sums; only those
    reach the driver.  Without texts all shares are equal.
    """
    total = texts.count() + n_classes
    newton = n_classes <= MAX_NEWTON_CLASSES
    shares, best, plain = np.full(n_classes, 1 / n_classes), -np.inf, None
    for _ in range(MAX_STEPS):
        fit, ratios, curvature = _sums(texts, shares, newton)
        objective = fit + np.log(shares).sum() - total * shares.sum()
        if plain is not None and objective < best - 1e-9 * abs(best):
            shares, plain = plain, None
            continue
        expected = (1 + shares * ratios) / total
        if np.abs(expected / shares - 1).max() < TOLERANCE:
            return [float(s) for s in expected / expected.sum()]
        best, plain = objective, expected
        if newton:
            step = np.linalg.solve(curvature + np.diag(shares ** -2), ratios + 1 / shares - total)
            shrinking = step < 0
            room = (shares[shrinking] / -step[shrinking]).min(initial=np.inf)
            shares = shares + min(1.0, 0.9 * room) * step
        else:
            shares, plain = expected, None
    raise RuntimeError(f"class shares did not settle in {MAX_STEPS} steps")


def _sums(texts: DataFrame, shares: np.ndarray, newton: bool) -> tuple[float, np.ndarray, np.ndarray]:
    """Over all texts: log of the mixed likelihood, likelihood ratios to the mix, and products of those ratios."""
    k = len(shares)

    def reduce_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1 + k + (k * k if newton else 0))
        for batch in batches:
            logs = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, k)
            likelihoods = np.exp(logs - logs.max(axis=1, keepdims=True))
            mixed = likelihoods @ shares
            ratios = likelihoods / mixed[:, None]
            sums[0] += np.log(mixed).sum()
            sums[1:k + 1] += ratios.sum(axis=0)
            if newton:
                sums[k + 1:] += (ratios.T @ ratios).ravel()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)], ["place", "value"])

    rows = texts.mapInArrow(reduce_task, "place long, value double").groupBy("place").agg(F.sum("value")).collect()
    sums = np.zeros(1 + k + k * k)
    for place, value in rows:
        sums[place] = value
    return sums[0], sums[1:k + 1], sums[k + 1:].reshape(k, k)
