"""Small hand-built inputs with the awkward cases each job must get right."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tidelog.operators.ingest import parse_app_events, parse_measures, parse_timed, parse_traffic
from tidelog.operators.lateness import assign_watermark, flag_late, window_sums
from tidelog.operators.launches import hide_other_lines, keep_event_type
from tidelog.operators.transforms import (
    co_map_scalar,
    keyed_reduce,
    project_map,
    tokenize_normalized,
    tokenize_raw,
    union_lines,
    unwrap,
)
from tidelog.operators.windows import session_sums, window_aggregate, window_apply

T0 = dt.datetime(2025, 6, 2, 0, 0, 0)


def lines_df(spark, lines, start=T0, step_ms=1000):
    rows = [(i, start + dt.timedelta(milliseconds=i * step_ms), line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "seq bigint, arrived_at timestamp, line string")


def test_tokens_keep_inner_empties_and_drop_trailing(spark):
    df = lines_df(spark, ["a,,b,,", "", ",,", ",a", " A ,\tb\t, "])
    raw = {(r.seq, r.pos): r.token for r in tokenize_raw(df).collect()}
    assert [raw[(0, i)] for i in range(3)] == ["a", "", "b"] and (0, 3) not in raw
    assert raw[(1, 0)] == "" and not any(k[0] == 2 for k in raw)
    assert [raw[(3, 0)], raw[(3, 1)]] == ["", "a"]
    assert [raw[(4, i)] for i in range(3)] == [" A ", "\tb\t", " "]
    norm = {(r.seq, r.pos): r.word for r in tokenize_normalized(df).collect()}
    assert [norm[(4, i)] for i in range(3)] == ["a", "b", ""]


def test_normalisation_trims_controls_but_not_nbsp(spark):
    df = lines_df(spark, ["\x01Straße\x1f, CAFÉ ,ǅemal"])
    words = [r.word for r in tokenize_normalized(df).orderBy("pos").collect()]
    assert words == ["straße", "café ", "ǆemal"]


def test_traffic_parse_rules(spark):
    df = lines_df(spark, ["1,a.com,5,extra", "1,a.com", "1,a.com, 5", "1,a.com,2147483648",
                          "date,website,consume", "", "1,,7", "+3,b.com,-4"])
    ing = parse_traffic(df)
    acc = {r.seq: (r.date, r.website, r.consume) for r in ing.accepted.collect()}
    assert acc == {0: (1, "a.com", 5), 6: (1, "", 7), 7: (3, "b.com", -4)}
    assert sorted(r.seq for r in ing.rejected.collect()) == [1, 2, 3, 4, 5]


def test_traffic_fail_mode_raises(spark):
    df = lines_df(spark, ["1,a.com,5", "n/a"])
    with pytest.raises(Exception):
        parse_traffic(df, on_error="fail").accepted.collect()


def test_measure_parse_rules(spark):
    df = lines_df(spark, ["hadoop,1", "7", "k,", "k,many", "", "x,3,9", ",4", "99999999999", "-2"])
    acc = {r.seq: (r.k, r.v) for r in parse_measures(df).accepted.collect()}
    assert acc == {0: ("hadoop", 1), 1: (None, 7), 5: ("x", 3), 6: ("", 4), 8: (None, -2)}


def test_timed_parse_rules(spark):
    df = lines_df(spark, ["1000,a,1", "1.0,a,1", "1000,a", "1000, A ,x", "5000, A ,2"])
    acc = {r.seq: (r.ms, r.k, r.v) for r in parse_timed(df).accepted.collect()}
    assert acc == {0: (1000, "a", 1), 4: (5000, " A ", 2)}


# App events, including a quoted integer, a resend and a bad line (made up for the test).
APP_LINES = [
    '{"event":"startup","uid":"u1","os":"Android","nu":1,"ip":"192.0.2.1"}',
    '{"event":"startup","uid":"u1","os":"Android","nu":"1","ip":"192.0.2.1"}',
    '{"event":"startup","uid":"u2","os":"iOS","nu":0,"ip":"192.0.2.2","province":"Old"}',
    '{"event":"startup","uid":"u3","os":"iOS","nu":1,"ip":""}',
    '{"event":"startup","uid":"u4","os":"iOS","nu":1,"ip":"192.0.2.2"}',
    '{"event":"browse","uid":"u2","os":"iOS","nu":0,"ip":"192.0.2.1","product":{"category":"c","name":"n"}}',
    "{bad",
    "[1, 2]",
    '{"Event":"startup","nu":true}',
]


@pytest.fixture
def app_events(spark):
    return parse_app_events(lines_df(spark, APP_LINES))


@pytest.fixture
def geo(spark):
    return spark.createDataFrame([("192.0.2.1", "North"), ("192.0.2.2", "")], "ip string, province string")


def test_app_ingest_accepts_objects_only(app_events):
    acc = app_events.accepted.collect()
    assert len(acc) == 7
    assert sorted(r.seq for r in app_events.rejected.collect()) == [6, 7]
    by_seq = {r.seq: r for r in acc}
    assert by_seq[1].nu == 1 and by_seq[8].event is None and by_seq[8].nu is None
    assert by_seq[5].product.category == "c"


def test_text_after_an_object_is_no_part_of_it(spark):
    good = [' {"event":"a","event":"b"}\r\n', '{"product":{"name":"}]"},"tags":[{"a":1}],"os":"x"}', "{}"]
    bad = ['{"event":"startup"}}', '{"event":"startup"},"os":"x"}', '{"event":"startup"}]}', '{"a":1},"b":{"c":2}', '{"a":1}],[{"b":1}', "{} {}", "[{}]"]
    found = parse_app_events(lines_df(spark, good + bad))
    assert [r.event for r in found.accepted.orderBy("seq").collect()] == ["b", None, None]
    assert found.rejected.count() == len(bad)


def test_only_lines_that_may_hold_a_launch_are_parsed(spark):
    # Launches and lookalikes (made up for the test); the last four can't be launches.
    lines = [
        '{"event":"startup","os":"a"}', '{"event":"\\u0073tart\\u0075p","os":"b"}', '{"event":"browse","event":"startup","os":null}',
        '{"event":["startup"]}', '{"event":"startup"}}', '{"event":"browse","os":"startup"}', '{"Event":"startup"}', "startup",
        '{"event":"Startup"}', '{"event":"start up"}', "", None,
    ]
    df = lines_df(spark, [*lines, *lines])
    hidden = hide_other_lines(df)
    assert [r.line for r in hidden.orderBy("seq").collect()] == [*lines[:8], *[None] * 4] * 2
    found = [sorted(tuple(r) for r in keep_event_type(parse_app_events(x).accepted).select("seq", "os").collect()) for x in (df, hidden)]
    assert found[0] == found[1] == [(0, "a"), (1, "b"), (2, None), (12, "a"), (13, "b"), (14, None)]


# The lateness example: (seq, ms, k, v); 5-second windows.
LATE_ROWS = [(1, 1000, "a", 1), (2, 4999, "a", 2), (3, 3000, "a", 4), (4, 6000, "b", 8),
             (5, 2000, "a", 16), (6, 7000, "b", 32), (7, 4000, "a", 64), (8, 4500, "a", 128),
             (9, 20000, "z", 0)]


@pytest.mark.parametrize("delay,a_sum,late", [(0, 3, 4), (2000, 23, 2)])
def test_exact_lateness(spark, delay, a_sum, late):
    rows = spark.createDataFrame(
        [(s, T0 + dt.timedelta(seconds=s), ms, k, v) for s, ms, k, v in LATE_ROWS],
        "seq bigint, arrived_at timestamp, ms bigint, k string, v int",
    )
    flagged = flag_late(assign_watermark(rows, delay, splits=[float(T0.timestamp() * 1e6 + 4.5e6)]), 5000)
    assert flagged.where("is_late").count() == late
    sums = {(r.k, r.window_start): r.v_sum for r in window_sums(flagged.where(~F.col("is_late")), 5000).collect()}
    assert sums[("a", dt.datetime(1970, 1, 1, 0, 0, 0))] == a_sum
    assert sums[("b", dt.datetime(1970, 1, 1, 0, 0, 5))] == 40
    assert sums[("z", dt.datetime(1970, 1, 1, 0, 0, 20))] == 0


def test_processing_time_windows(spark):
    rows = spark.createDataFrame(
        [(0, T0, "a", 1), (1, T0 + dt.timedelta(seconds=1), "b", 5),
         (2, T0 + dt.timedelta(milliseconds=4999), "a", 2), (3, T0 + dt.timedelta(seconds=5), "a", -7)],
        "seq bigint, arrived_at timestamp, k string, v int",
    )
    total = [r.s for r in window_aggregate(rows, "arrived_at", "5 seconds", [], [F.sum("v").alias("s")])
             .orderBy("window_start").collect()]
    assert total == [8, -7]
    keyed = {(r.window_start, r.k): r.s for r in
             window_aggregate(rows, "arrived_at", "5 seconds", ["k"], [F.sum("v").alias("s")]).collect()}
    assert keyed == {(T0, "a"): 3, (T0, "b"): 5, (T0 + dt.timedelta(seconds=5), "a"): -7}
    mx = [r.m for r in window_aggregate(rows, "arrived_at", "5 seconds", [], [F.max("v").alias("m")])
          .orderBy("window_start").collect()]
    assert mx == [5, -7]


def test_union_and_co_map(spark):
    a = spark.createDataFrame([("x",), ("y",)], "line string")
    b = spark.createDataFrame([("y",)], "line string")
    assert sorted(r.line for r in union_lines(a, b).collect()) == ["x", "y", "y"]
    texts = spark.createDataFrame([("ab",), ("straße",)], "line string")
    nums = spark.createDataFrame([(3,), (None,), (-2,)], "v bigint")
    assert sorted(r.value for r in co_map_scalar(texts, nums).collect()) == ["-20", "30", "AB", "STRASSE"]


def test_project_map_round_trips_through_the_record(spark):
    pairs = spark.createDataFrame([(1, 2, 21), (2, None, None), (3, 5, -4)], "seq bigint, k bigint, v bigint")
    out = project_map(pairs)
    assert sorted((r.seq, r.doubled, r.one) for r in out.collect()) == [(1, 42, 1), (2, None, 1), (3, -8, 1)]
    back = {r.seq: (r.k, r.v) for r in out.select("seq", *[f"rec.{c}" for c in ("k", "v")]).collect()}
    assert back == {1: (2, 21), 2: (None, None), 3: (5, -4)}
    assert unwrap(out).columns == ["k", "v"]


def test_window_apply_matches_the_built_in_maximum(spark):
    rows = spark.createDataFrame(
        [(i, T0 + dt.timedelta(milliseconds=700 * i), (i * 37) % 11 - 5) for i in range(40)],
        "seq bigint, arrived_at timestamp, v int",
    )

    def labelled_max(pdf):
        import pandas as pd

        return pd.DataFrame({"window_start": [pdf["window_start"].iloc[0]], "max_v": [int(pdf["v"].max())]})

    got = {(r.window_start, r.max_v) for r in window_apply(rows, "arrived_at", "5 seconds", [], labelled_max,
                                                            "window_start timestamp, max_v int").collect()}
    want = {(r.window_start, r.m) for r in
            window_aggregate(rows, "arrived_at", "5 seconds", [], [F.max("v").alias("m")]).collect()}
    assert got == want


def test_keyed_reduce_counts_raw_tokens_and_exclusion(spark):
    from tidelog.operators.launches import drop_value

    tokens = tokenize_raw(lines_df(spark, ["Kiln, kiln,,Kiln", "kiln ,"])).withColumn("one", F.lit(1))
    counts = {r.token: r.one for r in keyed_reduce(tokens, ["token"], "one").collect()}
    assert counts == {"Kiln": 2, " kiln": 1, "": 1, "kiln ": 1}
    kept = sorted(r.token for r in drop_value(tokens, "token", "Kiln").collect())
    assert kept == ["", " kiln", "kiln "]


ZONE_DEPENDENT = ["daily_active_users", "new_user_share_by_os_daily", "launches_by_channel_version",
                  "hourly_launches_by_province", "traffic_by_site_hour", "event_window_report"]


# Event lines made up for the test, each with what the parser must make of it.
def test_json_lines_must_be_one_object_and_fields_keep_their_types(spark):
    from tidelog.operators.ingest import parse_app_events

    rejected = ["{'event':'startup'}", '{"event":"a"}{"event":"b"}', '{"event":"a"},{"event":"b"}', '{"event":"a"} junk }',
                '{"nu":NaN}', "[]", '[{"event":"a"}]', "5", "", '{"event":"a"']
    accepted = ['{"uid":{"x":1},"event":"{a} b"}', '{"time":"123","uid":5}', '{"time":123,"nu":"1"}', '{"product":"{\\"name\\":\\"n\\"}"}',
                '{"event":"a","event":"b","product":{"name":"n"}}', ' {"uid":"[x]","os":[1]} ']
    rows = parse_app_events(lines_df(spark, rejected + accepted)).tagged.orderBy("seq").collect()
    assert [r.accepted for r in rows] == [False] * len(rejected) + [True] * len(accepted)
    got = rows[len(rejected):]
    assert (got[0].uid, got[0].event) == (None, "{a} b")
    assert (got[1].time, got[1].uid) == (None, "5")
    assert (got[2].time, got[2].nu) == (123, 1)
    assert got[3].product is None
    assert (got[4].event, got[4].product.name) == ("b", "n")
    assert (got[5].uid, got[5].os) == ("[x]", None)


def test_times_beyond_any_timestamp_are_null(spark):
    from tidelog.functions.text import utc_date, utc_hour_start
    from tidelog.operators.ingest import parse_timed

    row = parse_timed(lines_df(spark, ["9223372036854775807,a,1"])).accepted.first()
    assert (row.ms, row.event_time, row.v) == (2**63 - 1, None, 1)
    day = spark.range(1).select(utc_date(F.lit(2**62)).alias("d"), utc_hour_start(F.lit(2**62)).alias("h")).first()
    assert (day.d, day.h) == (None, None)


def test_carriage_returns_stay_inside_lines(spark, tmp_path):
    from tidelog.sinks.text import read_lines, write_lines

    lines = ["a\rb", "c\r", ""]
    write_lines(spark.createDataFrame([(x,) for x in lines], "line string"), str(tmp_path / "out"))
    assert sorted(r.line for r in read_lines(spark, str(tmp_path / "out")).collect()) == sorted(lines)


def test_buckets_stay_even_with_outliers(spark):
    from tidelog.operators.running import bucket_of, cut_points

    rows = spark.range(10_000).selectExpr("case when id % 50 = 0 then 0 else 1750000000000 + id end as ms")
    splits = cut_points(rows, "ms", 40)
    sizes = [r["count"] for r in rows.groupBy(bucket_of(F.col("ms"), splits).alias("b")).count().collect()]
    assert len(sizes) >= 38 and max(sizes) <= 4 * 10_000 / 40


def test_sessions_split_at_gaps_only(spark):
    # Key a crosses zero and the ends of stretches; b has the widest gap that two longs can have.
    times = {"a": [-25, -9, -1, 0, 9, 19, 30, 40, 40, 61], "b": [-(2**63), 2**63 - 1], None: [5]}
    rows = spark.createDataFrame([(k, t) for k, ts in times.items() for t in ts], "k string, ms long")
    got = {tuple(r) for r in session_sums(rows, ["k"], "ms", 10, {"n": F.lit(1)}).collect()}
    assert got == {
        ("a", -25, -25, 1), ("a", -9, 19, 5), ("a", 30, 40, 3), ("a", 61, 61, 1),
        ("b", -(2**63), -(2**63), 1), ("b", 2**63 - 1, 2**63 - 1, 1), (None, 5, 5, 1),
    }
