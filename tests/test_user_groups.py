"""Households, rolling user counts and IP suggestions, on events made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from tidelog.operators.prefixes import nearest_addresses

HOUR = 3_600_000


@pytest.fixture
def log(spark, tmp_path):
    def write(events):
        at = dt.datetime(2025, 6, 2, tzinfo=dt.timezone.utc)
        rows = [(i, at, "g", json.dumps(event)) for i, event in enumerate(events)]
        schema = "seq bigint, arrived_at timestamp, source string, line string"
        spark.createDataFrame(rows + rows[:3], schema).write.parquet(f"{tmp_path}/app_log.parquet")
        return str(tmp_path)

    return write


def test_nearest_addresses_equal_a_plain_search(spark):
    rng = random.Random(7)
    known = {".".join(str(rng.choice([0, 1, 10, 127, 128, 255])) for _ in range(4)): rng.choice("AB") for _ in range(60)}
    asked = {".".join(str(rng.choice([0, 1, 2, 10, 128, 254])) for _ in range(4)) for _ in range(80)}
    odd = {"1.2.3", "1.2.3.4.5", "01.2.3.4", "1.2.3.256", " 1.2.3.4", "1.2.3.4\n", "a.b.c.d", ""}

    def bits(address):
        return "".join(f"{int(part):08b}" for part in address.split("."))

    def shared(a, b):
        return next((i for i, (x, y) in enumerate(zip(bits(a), bits(b))) if x != y), 32)

    want = set()
    for a in asked:
        best = max(shared(a, k) for k in known)
        values = [v for k, v in known.items() if shared(a, k) == best]
        want.add((a, best, len(values), values[0] if len(set(values)) == 1 else None))
    table = spark.createDataFrame([*known.items(), ("1.2.3", "C")], "ip string, province string")
    one_column = spark.createDataFrame([(a,) for a in asked | odd], "ip string")
    assert {tuple(r) for r in nearest_addresses(one_column, table, "ip", "province").collect()} == want
    assert nearest_addresses(one_column, table.where("false"), "ip", "province").count() == 0
