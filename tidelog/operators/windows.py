"""Time windows: tumbling and sliding windows, and event-time sessions.

Windows are epoch-aligned and half-open; a window with no rows emits nothing. Window
aggregates are ordinary grouped aggregates with the window as part of the key, so they
are combined map-side and run the same on batch and streaming input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def window_aggregate(
    df: DataFrame,
    time_col: str,
    size: str,
    keys: list[str],
    aggs: list[Column],
    slide: str | None = None,
) -> DataFrame:
    """Aggregate per (window, keys); adds ``window_start`` and ``window_end``."""
    w = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    out = df.groupBy(w.alias("_w"), *keys).agg(*aggs)
    return out.select(
        F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), *keys,
        *[c for c in out.columns if c not in ("_w", *keys)],
    )


def window_reduce(
    df: DataFrame,
    time_col: str,
    size: str,
    keys: list[str],
    value: str,
    reducer: Callable[[Column], Column] = F.sum,
    out: str = "v",
) -> DataFrame:
    """Fold ``value`` per (window, keys) with an associative reducer given as an
    aggregate (``F.sum``, ``F.max``, ...), applied incrementally; a window with one row
    yields that row's value."""
    return window_aggregate(df, time_col, size, keys, [reducer(F.col(value)).alias(out)])


def window_apply(
    df: DataFrame,
    time_col: str,
    size: str,
    keys: list[str],
    fn: Callable,
    schema: str,
) -> DataFrame:
    """Hand all rows of each (window, keys) group to ``fn`` as one pandas DataFrame.

    ``fn(pdf)`` returns a pandas DataFrame matching ``schema``; the group's rows carry
    ``window_start`` and ``window_end``. This is the general form for window logic that
    no aggregate expresses; a group's rows meet in one task, so prefer
    :func:`window_aggregate` whenever an aggregate will do.
    """
    from tidelog.session import ship_package

    ship_package(df.sparkSession)
    w = F.window(time_col, size)
    rows = df.withColumn("_w", w).withColumn("window_start", F.col("_w.start")).withColumn(
        "window_end", F.col("_w.end")
    ).drop("_w")
    return rows.groupBy("window_start", *keys).applyInPandas(fn, schema)


def window_start_ms(ms: Column | str, size_ms: int) -> Column:
    """Start of the epoch-aligned window holding ``ms`` (floor, also for negatives)."""
    ms = F.col(ms) if isinstance(ms, str) else ms
    return ms - F.pmod(ms, F.lit(size_ms))


def session_sums(df: DataFrame, keys: list[str], ms: str, gap_ms: int, sums: dict[str, Column]) -> DataFrame:
    """``(keys, first_ms, last_ms, *sums)`` of every session.

    Consecutive rows of a key (by ``ms``) at most ``gap_ms`` apart share a session; ``sums`` names
    the columns to add up. Rows within one stretch of ``gap_ms`` always belong together, so
    they are summed first, combined map-side however many a key has. Only one row for each
    key and stretch is then put in order to find the gaps.
    """
    # Division rounds towards zero; the sign keeps the two stretches around it apart.
    stretch = [(F.col(ms) < 0).alias("_negative"), F.expr(f"`{ms}` div {gap_ms}").alias("_stretch")]
    parts = df.groupBy(*keys, *stretch).agg(
        F.min(ms).alias("first_ms"), F.max(ms).alias("last_ms"), *(F.sum(c).alias(name) for name, c in sums.items())
    )
    in_order = Window.partitionBy(*keys).orderBy("first_ms")
    # Decimals, since the distance of two longs may not fit a long.
    away = F.col("first_ms").cast("decimal(20,0)") - F.lag("last_ms").over(in_order)
    opened = parts.withColumn("_opened", F.when(away.isNull() | (away > gap_ms), F.col("first_ms")))
    return (
        opened.withColumn("_session", F.max("_opened").over(in_order)).groupBy(*keys, "_session")
        .agg(F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"), *(F.sum(n).alias(n) for n in sums))
        .drop("_session")
    )
