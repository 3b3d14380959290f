"""Order-insensitive comparison of result rows with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

DIGITS = 6


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, DIGITS) + 0.0
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]


def same_rows(a: list[tuple], b: list[tuple]) -> tuple[bool, str]:
    ca, cb = Counter(map(repr, a)), Counter(map(repr, b))
    if ca == cb:
        return True, ""
    only_a = list((ca - cb).elements())[:5]
    only_b = list((cb - ca).elements())[:5]
    return False, f"{len(a)} vs {len(b)} rows; only left: {only_a}; only right: {only_b}"
