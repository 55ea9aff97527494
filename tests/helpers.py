"""Comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v, places):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def normalise(rows, places=6):
    """Rows as sorted tuples, floats rounded, aware datetimes as naive UTC."""
    out = [tuple(_norm(v, places) for v in r) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def assert_same_rows(actual, expected, places=6):
    a, e = normalise(actual, places), normalise(expected, places)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for x, y in zip(a, e):
        assert x == y, f"{x} != {y}"
