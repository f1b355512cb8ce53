"""Order-insensitive comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import numpy as np


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, np.generic):
        return _norm(v.item())
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df):
    return [tuple(_norm(x) for x in row) for row in df.collect()]


def duck_rows(con, sql):
    return [tuple(_norm(x) for x in row) for row in con.sql(sql).fetchall()]


def diff(spark_result, duck_result, limit=5):
    """Empty string when equal as multisets, else a short description of the differences."""
    a, b = Counter(spark_result), Counter(duck_result)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (f"{sum((a - b).values())} rows only in spark, {sum((b - a).values())} only in reference\n"
            f"spark: {only_a}\nreference: {only_b}")
