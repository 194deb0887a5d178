"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def normalize(value, digits: int = 9):
    """A hashable, engine-independent form of a result value."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float(f"{value:.{digits}g}")
    if isinstance(value, Decimal):
        return normalize(float(value), digits)
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return ("ts", (value - EPOCH) // dt.timedelta(microseconds=1))
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    if isinstance(value, dict):
        return tuple((k, normalize(v, digits)) for k, v in value.items())
    if hasattr(value, "asDict"):
        return tuple((k, normalize(v, digits)) for k, v in value.asDict(recursive=False).items())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, digits) for v in value)
    return value


def spark_rows(df, digits: int = 9):
    return sorted((normalize(tuple(r), digits) for r in df.collect()), key=repr)


def duck_rows(con, sql: str, digits: int = 9):
    rel = con.sql(sql)
    return sorted((normalize(tuple(r), digits) for r in rel.fetchall()), key=repr), rel.columns


def diff(left, right, limit: int = 5) -> str:
    """A short description of how two sorted row lists differ."""
    from collections import Counter
    a, b = Counter(left), Counter(right)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (f"{len(left)} vs {len(right)} rows; only in first ({sum((a - b).values())}): {only_a}; "
            f"only in second ({sum((b - a).values())}): {only_b}")
