"""Streams over logs: the same result however these are cut, and after restarts. All events are made up."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import pytest
from pyarrow import parquet
from tidelog.plans import sql, timed

START = dt.datetime(2025, 6, 2, tzinfo=dt.timezone.utc)
HOUR = 3_600_000
SCHEMA = "seq bigint, arrived_at timestamp, source string, line string"


def event(rng, seq, arrived_ms, uid, kind):
    """An event that is late now and then, or dated in the future."""
    lag = rng.choice([0, 0, 5000, HOUR, 6 * HOUR, 6 * HOUR + 1, -9 * HOUR, -HOUR // 2])
    at = START + dt.timedelta(milliseconds=arrived_ms, microseconds=rng.randrange(1000))
    fields = {"uid": uid, "event": kind, "time": int(at.timestamp() * 1000) - lag, "product": {"category": "c", "name": f"p{seq}"}}
    return seq, at, "g", json.dumps(fields)


@pytest.fixture
def log():
    rng = random.Random(12)
    rows, arrived = [], 0
    for seq in range(1500):
        arrived += rng.randrange(0, 500_000)
        uid = rng.choice(["busy"] * 6 + [f"u{seq // 100}", f"u{seq // 300}", None])
        rows.append(event(rng, seq, arrived, uid, rng.choice(["browse", "purchase", "startup", None])))
    far = json.dumps({"uid": "u1", "event": "browse", "time": 2**63 - 1})
    return rows[:700] + [(9000, rows[700][1], "g", far), (9001, rows[700][1], "g", far.replace("browse", "purchase"))] + rows[700:]


def test_native_windows_take_rows_that_are_late_for_the_exact_ones(spark, tmp_path):
    lines = ["1000,a,1", "9000,a,2", "2000,a,4", "3000,b,8"]  # the last two arrive after their window has closed
    rows = [(i, START + dt.timedelta(seconds=i), line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "seq bigint, arrived_at timestamp, line string").coalesce(1).write.parquet(f"{tmp_path}/timed_log.parquet")
    exact, native = (
        {(r.k, r.window_start.second): r.v_sum for r in job(spark, str(tmp_path)).collect()}
        for job in (timed.event_window_sum, timed.event_window_sum_native)
    )
    assert exact == {("a", 0): 1, ("a", 5): 2}
    assert native == {("a", 0): 5, ("a", 5): 2, ("b", 0): 8}
