"""Comparing a Spark result with the expected rows, as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def rows_of_duck(con, sql: str) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in con.sql(sql).fetchall())


def assert_same(spark_rows: Counter, ref_rows: Counter, label: str = "") -> None:
    if spark_rows == ref_rows:
        return
    only_spark = list((spark_rows - ref_rows).elements())[:10]
    only_ref = list((ref_rows - spark_rows).elements())[:10]
    raise AssertionError(
        f"{label}: {sum(spark_rows.values())} rows vs {sum(ref_rows.values())} expected rows\n"
        f"only in result: {only_spark}\nonly expected: {only_ref}"
    )
