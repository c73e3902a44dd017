"""Row comparison between a Spark result and a DuckDB result."""

from __future__ import annotations

import datetime
import decimal
import math


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("num", float(v))
    if isinstance(v, bool) or v is None:
        return ("raw", v)
    if isinstance(v, (int, float)):
        return ("num", float(v))
    if isinstance(v, datetime.datetime):
        return ("raw", v.date() if v.time() == datetime.time() else v)
    return ("raw", v)


def _close(a, b) -> bool:
    (ka, va), (kb, vb) = a, b
    if ka == "num" and kb == "num":
        if math.isnan(va) and math.isnan(vb):
            return True
        return va == vb or abs(va - vb) <= 1e-9 * max(abs(va), abs(vb), 1e-300)
    return va == vb


def _key(row):
    return tuple((k, (v is None, str(v))) for k, v in row)


def rows_match(spark_rows, duck_rows, ordered: bool = False):
    """(ok, message). Unordered results compare as multisets."""
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in duck_rows]
    if len(a) != len(b):
        return False, f"row count {len(a)} != {len(b)}"
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    for i, (ra, rb) in enumerate(zip(a, b)):
        if len(ra) != len(rb) or not all(_close(x, y) for x, y in zip(ra, rb)):
            return False, f"row {i}: {[v for _, v in ra]} != {[v for _, v in rb]}"
    return True, ""
