"""The bucketed running aggregate equals a plain per-key window, whatever the buckets."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidelog.operators.running import bucket_of, running_aggregate


@pytest.fixture(scope="module")
def rows(spark):
    rnd = random.Random(7)
    data = []
    for seq in range(600):
        # A hot key with a third of the rows, a null key, and repeated arrival times.
        key = "hot" if seq % 3 == 0 else (None if seq % 17 == 0 else f"k{rnd.randint(0, 9)}")
        t = rnd.randint(0, 50)
        data.append((seq, t, key, rnd.randint(-5, 100)))
    return spark.createDataFrame(data, "seq bigint, t bigint, k string, v bigint")


def brute(df, agg, inclusive):
    w = Window.partitionBy("k").orderBy("t", "seq").rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    fn = {"sum": F.sum, "max": F.max, "min": F.min}[agg]
    return {r.seq: r.x for r in df.select("seq", fn("v").over(w).alias("x")).collect()}


@pytest.mark.parametrize("buckets", [1, 2, 7, 64])
@pytest.mark.parametrize("agg,inclusive", [("sum", True), ("max", False), ("min", True), ("sum", False)])
def test_running_matches_window(spark, rows, buckets, agg, inclusive):
    got = running_aggregate(rows, ["k"], ["t", "seq"], F.col("v"), agg, out="x", inclusive=inclusive, buckets=buckets)
    assert {r.seq: r.x for r in got.select("seq", "x").collect()} == brute(rows, agg, inclusive)


def test_running_count_without_keys(spark, rows):
    got = running_aggregate(rows, [], ["t", "seq"], None, out="n", buckets=5)
    w = Window.orderBy("t", "seq")
    want = {r.seq: r.n for r in rows.select("seq", F.row_number().over(w).alias("n")).collect()}
    assert {r.seq: r.n for r in got.collect()} == want


def test_bucket_of_bisects(spark):
    splits = [1.0, 5.0, 9.0]
    df = spark.createDataFrame([(x,) for x in [-3.0, 1.0, 4.9, 5.0, 8.0, 9.0, 100.0]], "x double")
    got = [r.b for r in df.select(bucket_of(F.col("x"), splits).alias("b")).collect()]
    assert got == [0, 1, 1, 2, 2, 3, 3]
