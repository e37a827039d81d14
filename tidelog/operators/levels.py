"""Levels of a series: stretches in which values stay near their median."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.session import ship_package


def level_starts(values: list[int], price: int) -> list[int]:
    """Where the levels of the cheapest division start.

    A division costs the distance of every value from its level's median, and ``price`` for each level. Among
    equals, that with the fewest levels counts, then that whose second level starts first, and so on.

    A median is one of the values, so each place needs the least cost from there on for each value that the
    current level may have: it goes on, or the best division of what follows begins.
    """
    heights, end = np.unique(np.array(values, dtype=np.int64)), len(values)
    rest = [(0, 0)] * (end + 1)  # cost and number of levels from each place on, if a level starts there
    cost, levels = np.zeros_like(heights), np.zeros_like(heights)
    for at in range(end - 1, -1, -1):
        if at + 1 < end:
            begun, number = rest[at + 1]
            cut = (cost > begun) | (cost == begun) & (levels > number)
            cost, levels = np.where(cut, begun, cost), np.where(cut, number, levels)
        cost = cost + np.abs(heights - values[at])
        least = cost.min()
        rest[at] = (int(least) + price, int(levels[cost == least].min()) + 1)
    starts, at = [], 0
    while at < end:
        starts.append(at)
        wanted, inside = rest[at], np.zeros_like(heights)
        while True:
            inside, at = inside + np.abs(heights - values[at]), at + 1
            if (int(inside.min()) + price + rest[at][0], rest[at][1] + 1) == wanted:
                break
    return starts


def _levels(series: pd.Series) -> pd.Series:
    """First and last place and median of each level, for each series."""
    found = []
    for values in series:
        values = [int(v) for v in values]
        starts = level_starts(values, max(map(abs, values)))
        stretches = zip(starts, [*starts[1:], len(values)])
        found.append([[start, end - 1, sorted(values[start:end])[(end - start - 1) // 2]] for start, end in stretches])
    return pd.Series(found)


def find_levels(series: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """``(key, level_start, level_end, hours, level)`` of each key's series, which has one row for each hour.

    ``value`` is an integer; the largest absolute value of a key is the price of each of its levels. A series is
    held in one row, so sum up raw rows by hour first.
    """
    ship_package(series.sparkSession)
    levels = F.pandas_udf(_levels, "array<array<bigint>>")
    whole = series.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(F.col(time).alias("at"), F.col(value).alias("value")))).alias("series"))
    found = whole.select(key, "series", F.explode(levels(F.col("series.value"))).alias("found"))
    first, last = F.col("found")[0], F.col("found")[1]
    return found.select(
        key, F.col("series")[first]["at"].alias("level_start"), F.col("series")[last]["at"].alias("level_end"),
        (last - first + 1).alias("hours"), F.col("found")[2].alias("level"),
    )
