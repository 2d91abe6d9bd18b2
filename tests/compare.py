"""Order-insensitive comparison of Spark results with expected rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, decimal.Decimal):
        return ("f", float(v))
    if isinstance(v, dict):
        return ("m", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None))
    if hasattr(v, "asDict"):
        return _norm(tuple(v))
    return ("v", v)


def _key(row):
    return tuple(repr(x) if x[0] != "f" else ("f", round(x[1], 6)) for x in row)


def _close(a, b, rel=1e-9, abs_=1e-6):
    if a[0] == "f" and b[0] == "f":
        if a[1] is None or b[1] is None:
            return a[1] is b[1]
        if math.isnan(a[1]) and math.isnan(b[1]):
            return True
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_)
    if a[0] in ("l", "m") and b[0] == a[0]:
        return len(a[1]) == len(b[1]) and all(_close(x, y) if isinstance(x, tuple) and len(x) == 2 and isinstance(x[0], str) else x == y for x, y in zip(a[1], b[1]))
    return a == b


def normalize_rows(rows):
    out = []
    for r in rows:
        out.append(tuple(_norm(x) for x in r))
    return sorted(out, key=_key)


def assert_same_rows(actual, expected, columns=None):
    a = normalize_rows(actual)
    e = normalize_rows(expected)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}; first actual {a[:3]} expected {e[:3]}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y), f"width differs at row {i}: {x} vs {y}"
        for j, (p, q) in enumerate(zip(x, y)):
            assert _close(p, q), f"row {i} col {columns[j] if columns else j}: {p} != {q}\n{x}\n{y}"
