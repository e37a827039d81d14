"""Running (prefix) aggregates in arrival order, without one task per key or per table.

A rolling stream emits, for every row, the aggregate of its key's rows up to that row.
``Window.partitionBy(key).orderBy(...)`` computes that, but sends all of a key's rows to
one task, and a global order (no key) sends the whole table to one task. Here the order
is cut into ``buckets`` ranges of about equal size on its first column:

1. per (key, bucket) partial aggregates, combined map-side;
2. a prefix over the buckets of each key, on that small partial table;
3. the rows, shuffled by (key, bucket), finish the prefix inside their bucket.

No task holds more than one bucket of one key, so a key with a third of all rows is
spread over ``buckets`` tasks. The result is exact.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import accumulate, groupby

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelog.session import materialize, ship_package

_AGGS = {"sum": F.sum, "max": F.max, "min": F.min}


def _as_double(c: Column, dtype: str) -> Column:
    if dtype == "timestamp" or dtype == "timestamp_ntz":
        return F.unix_micros(c.cast("timestamp")).cast("double")
    return c.cast("double")


def cut_points(df: DataFrame, column: str, buckets: int | None = None) -> list[float]:
    """Approximate quantile cut points of ``column`` (a number or timestamp).

    Only the column is read, and only ``buckets - 1`` numbers reach the driver. Any cut
    points give exact results; quantiles keep the buckets about equal in size.
    """
    dtype = dict(df.dtypes)[column]
    buckets = buckets or default_buckets(df.sparkSession)
    if buckets <= 1:
        return []
    probs = [i / buckets for i in range(1, buckets)]
    row = df.select(
        F.percentile_approx(_as_double(F.col(column), dtype), probs, 10_000).alias("q")
    ).first()
    qs = row["q"] if row and row["q"] else []
    return sorted(set(float(q) for q in qs if q is not None))


def bucket_of(value: Column, splits: list[float]) -> Column:
    """The number of sorted ``splits`` at or below ``value`` (0 for null).

    The place is found by halving, so that buckets are as even as the cut points, however
    far apart these lie.
    """
    if not splits:
        return F.lit(0)
    steps = [1 << i for i in reversed(range(len(splits).bit_length()))]
    points = F.array(*map(F.lit, splits + [float("inf")] * (2 * steps[0] - 1 - len(splits))))
    found = F.aggregate(
        F.array(*map(F.lit, steps)), F.lit(0),
        lambda at, step: F.when(value >= F.element_at(points, at + step), at + step).otherwise(at),
    )
    return F.coalesce(found, F.lit(0))


def default_buckets(spark) -> int:
    """Buckets for a running aggregate: twice the shuffle partitions, within [16, 16384],
    so a global order or a hot key is spread over every reducer."""
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(16, min(16384, 2 * parts))


def _null_safe_join(left: DataFrame, right: DataFrame, cols: list[str], how: str) -> DataFrame:
    r = right.select([F.col(c).alias(f"_r_{c}") for c in cols] + [c for c in right.columns if c not in cols])
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(r[f"_r_{c}"])
        cond = e if cond is None else cond & e
    return left.join(r, cond, how).drop(*[f"_r_{c}" for c in cols])


def running_aggregate(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    value: Column | None,
    agg: str = "sum",
    out: str = "running",
    inclusive: bool = True,
    buckets: int | None = None,
    splits: list[float] | None = None,
    materialize_input: bool = False,
) -> DataFrame:
    """Add ``out`` = ``agg`` of ``value`` over the rows of the same ``keys`` that come
    before this row in ``order`` (and this row itself when ``inclusive``).

    ``order`` must be a total order of the rows (for example arrival time then ``seq``).
    ``value=None`` counts rows. Keys compare null-safely. With ``inclusive=False`` the
    first row of a key gets null. ``splits`` are cut points for the first order column;
    they are computed from ``df`` when not given. ``materialize_input`` checkpoints the
    rows first, for an input that is expensive to compute twice.
    """
    if agg not in _AGGS and value is not None:
        raise ValueError(f"agg must be one of {sorted(_AGGS)}")
    if value is None:
        value, agg = F.lit(1).cast("bigint"), "sum"
    fn = _AGGS[agg]
    first = order[0]
    dtype = dict(df.dtypes)[first]
    if splits is None:
        splits = cut_points(df, first, buckets)
    rows = df.withColumn("_v", value).withColumn("_b", bucket_of(_as_double(F.col(first), dtype), splits))
    if materialize_input:
        rows = materialize(rows)

    gkeys = list(keys) + ["_b"]
    partial = rows.groupBy(*gkeys).agg(fn("_v").alias("_p"))
    prior_w = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    prior = partial.select(*gkeys, fn("_p").over(prior_w).alias("_before"))
    if keys:
        joined = _null_safe_join(rows, prior, gkeys, "left")
    else:
        # One row per bucket: bounded by ``buckets``, so it is safe to broadcast.
        joined = rows.join(F.broadcast(prior), "_b", "left")

    end = 0 if inclusive else -1
    inner_w = Window.partitionBy(*gkeys).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    inner = fn("_v").over(inner_w)
    if agg == "sum":
        total = F.coalesce(F.col("_before"), F.lit(0)) + F.coalesce(inner, F.lit(0))
        if not inclusive:
            total = F.when(F.col("_before").isNull() & inner.isNull(), F.lit(None)).otherwise(total)
    else:
        total = F.when(F.col("_before").isNull(), inner).when(inner.isNull(), F.col("_before")).otherwise(
            F.greatest(F.col("_before"), inner) if agg == "max" else F.least(F.col("_before"), inner)
        )
    return joined.withColumn(out, total).drop("_v", "_b", "_before")


def fold_in_order(
    df: DataFrame, key: str, order: list[str], value: str, reducer: Callable[[float, float], float], out: str
) -> DataFrame:
    """Add ``out``: the values of a key up to this row, folded pairwise in ``order``.

    ``reducer`` takes the result so far and the next value; a key's first result is its first
    value. For reducers that depend on order, which can't be split: a key's rows pass through
    one task, batch by batch, so memory is bounded but a hot key takes as long as it is. Use
    :func:`running_aggregate` for sums, minima and maxima.
    """
    ship_package(df.sparkSession)

    def run(batches):
        last = None  # the key and result that the previous batch ended with
        for pdf in batches:
            folded: list[float] = []
            for k, rows in groupby(zip(pdf[key], pdf[value]), key=lambda row: row[0]):
                values = (float(v) for _, v in rows)
                if last and last[0] == k:
                    folded += list(accumulate(values, reducer, initial=last[1]))[1:]
                else:
                    folded += accumulate(values, reducer)
                last = (k, folded[-1])
            yield pdf.assign(**{out: pd.Series(folded, index=pdf.index, dtype="float64")})

    schema = T.StructType([*df.schema.fields, T.StructField(out, T.DoubleType())])
    return df.repartition(key).sortWithinPartitions(key, *order).mapInPandas(run, schema)
