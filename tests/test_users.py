"""Reports on single users, on events made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tidelog.plans import quality

DAY = 86_400_000
START = 20_000 * DAY


def write_log(spark, folder, name, lines):
    rows = [(i, dt.datetime(2025, 6, 2, tzinfo=dt.timezone.utc), "g", line) for i, line in enumerate(lines)]
    rows += rows[:2]  # delivered twice
    spark.createDataFrame(rows, "seq bigint, arrived_at timestamp, source string, line string").write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture
def events(spark, tmp_path):
    def write(rows):
        keys = ("uid", "event", "time", "nu", "channel")
        write_log(spark, tmp_path, "app_log", [json.dumps(dict(zip(keys, r))) for r in rows])
        return str(tmp_path)

    return write


def test_each_rejected_line_has_its_first_reason(spark, tmp_path):
    write_log(spark, tmp_path, "app_log", ["{}", "", "x"])
    write_log(spark, tmp_path, "access_log", ["1,a,2", "1,a", "x,a,1", "1,a,9999999999", "", ",,"])
    write_log(spark, tmp_path, "timed_log", ["1,a,2", "1.0,a,2"])
    write_log(spark, tmp_path, "pair_lines", ["a,1", "5", "99999999999", "a", "a,x", "a,99999999999"])
    got = {tuple(r) for r in quality.quarantine_reasons(spark, str(tmp_path)).collect()}
    assert got == {
        ("app_log", "empty", 1), ("app_log", "not_json_object", 1),
        ("access_log", "too_few_fields", 2), ("access_log", "non_integer", 1), ("access_log", "overflow", 1), ("access_log", "empty", 1),
        ("timed_log", "non_integer", 1),
        ("pair_lines", "overflow", 2), ("pair_lines", "too_few_fields", 1), ("pair_lines", "non_integer", 1),
    }
