"""Laying out rows across partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def partition_by_key(df: DataFrame, keys: list[str], partitions: int) -> DataFrame:
    """Hash-partition into ``partitions`` so rows with equal keys share a partition.

    Aggregations and joins shuffle on their keys by themselves; this is for laying out
    output (a fixed file count, one key per file group).
    """
    return df.repartition(partitions, *keys)


def route_column(column: str, routes: dict[str, int], default: int):
    """The partition a routing rule names for each row: exact matches, else ``default``."""
    expr = None
    for value, part in routes.items():
        cond = F.col(column) == F.lit(value)
        expr = F.when(cond, F.lit(part)) if expr is None else expr.when(cond, F.lit(part))
    return (expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)).cast("int")


def partition_by_rule(df: DataFrame, column: str, routes: dict[str, int], default: int) -> DataFrame:
    """Place each row in exactly the partition the rule names (no hashing)."""
    partitions = max([default, *routes.values()]) + 1
    return df.repartitionById(partitions, route_column(column, routes, default))
