"""Approximate jobs stay within their stated error against brute-force answers."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from sample_tables import data_dir
from tidelog.plans import app_events, traffic, words


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_approx_top_words_bounds(spark, scale):
    folder = data_dir(scale)
    exact = Counter({r.word: r.n for r in words.count_words(words.non_empty_words(spark, folder)).collect()})
    total = sum(exact.values())
    got = {r.word: r.n_est for r in words.approx_top_words(spark, folder).collect()}
    for w, n in exact.items():
        if n >= 0.01 * total:
            assert w in got
    for w, est in got.items():
        assert exact[w] >= 0.005 * total
        assert exact[w] <= est <= exact[w] + 0.001 * total


def test_user_estimate_of_many_small_groups(spark):
    from tidelog.operators.launches import approx_users_by

    rows = spark.range(40_000).selectExpr("id % 2000 as g", "concat('u', id % 2000, '-', id div 2000 % (10 + id % 2000 % 11)) as uid")
    exact = {r.g: r.n for r in rows.groupBy("g").agg(F.count_distinct("uid").alias("n")).collect()}
    got = {r.g: r.users_est for r in approx_users_by(rows, ["g"]).collect()}
    assert all(abs(got[g] - n) <= 0.05 * n for g, n in exact.items())
    none = spark.createDataFrame([("a", None)], "g string, uid string")
    assert approx_users_by(none, ["g"]).first().users_est == 0


def _rank_ok(values, q, band, est):
    """The estimate's rank range meets q*n within band*n, plus one rank: a percentile of
    n values is a rank, so for small n no rank may lie within band*n of q*n itself."""
    values = sorted(values)
    n = len(values)
    lo = values.index(est) + 1
    hi = n - values[::-1].index(est)
    slack = band * n + 1
    return lo - slack <= q * n + 1e-9 and hi + slack >= q * n - 1e-9


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_consume_quantiles_rank_band(spark, scale):
    folder = data_dir(scale)
    rows = traffic.accepted_traffic(spark, folder, ["seq", "website", "consume"]).collect()
    by_site = {}
    for r in rows:
        by_site.setdefault(r.website, []).append(r.consume)
    for r in traffic.consume_quantiles_by_site(spark, folder).collect():
        vals = by_site[r.website]
        assert r.rows == len(vals)
        assert _rank_ok(vals, 0.5, 0.01, r.p50) and _rank_ok(vals, 0.95, 0.01, r.p95)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_arrival_lag_quantiles_rank_band(spark, scale):
    folder = data_dir(scale)
    ev = app_events.accepted_events(spark, folder, ["seq", "source", "arrived_at", "time"]).where("time is not null")
    lag = (F.floor(F.unix_micros("arrived_at") / 1000) - F.col("time")).cast("bigint")
    by_src = {}
    for r in ev.select("source", lag.alias("lag")).collect():
        by_src.setdefault(r.source, []).append(r.lag)
    for r in app_events.arrival_lag_quantiles(spark, folder).collect():
        vals = by_src[r.source]
        assert r.rows == len(vals) and r.max_lag == max(vals)
        assert _rank_ok(vals, 0.5, 0.005, r.p50) and _rank_ok(vals, 0.99, 0.005, r.p99)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_approx_distinct_users_error(spark, scale):
    folder = data_dir(scale)
    exact = {(r.province, r.nu): (r.launches, r.users) for r in app_events.distinct_users_by_province(spark, folder).collect()}
    approx = {(r.province, r.nu): (r.launches, r.users_est) for r in app_events.approx_distinct_users_by_province(spark, folder).collect()}
    assert set(exact) == set(approx)
    for g, (launches, users) in exact.items():
        assert approx[g][0] == launches
        assert abs(approx[g][1] - users) <= 0.05 * users
        assert (approx[g][1] == 0) == (users == 0)
