"""Comparison helpers for the tests."""

from __future__ import annotations

import math
from datetime import datetime, timezone
from decimal import Decimal


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    return v


def _split(row):
    """Exact part (everything but floats) and float part of a row."""
    row = [_norm(v) for v in row]
    exact = tuple(("float",) if isinstance(v, float) else (type(v).__name__, v) for v in row)
    floats = tuple(v for v in row if isinstance(v, float))
    return exact, floats


def _sort_key(row):
    exact, floats = _split(row)
    return (repr(exact), tuple((math.isnan(f), 0.0 if math.isnan(f) else f) for f in floats))


def _close(a: float, b: float, rel: float) -> bool:
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b or math.isclose(a, b, rel_tol=rel, abs_tol=rel)


def assert_same_rows(actual, expected, rel: float = 1e-9) -> None:
    """Same multiset of rows; floats equal within ``rel``, NaN equal to NaN."""
    a = sorted((tuple(r) for r in actual), key=_sort_key)
    e = sorted((tuple(r) for r in expected), key=_sort_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for x, y in zip(a, e):
        (xe, xf), (ye, yf) = _split(x), _split(y)
        assert xe == ye and len(xf) == len(yf), f"row {x} != {y}"
        assert all(_close(p, q, rel) for p, q in zip(xf, yf)), f"row {x} != {y}"
