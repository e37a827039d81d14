"""As-of joins against a plain search, on rows made up for the tests."""

from __future__ import annotations

import random

import pytest

from tidelog.operators.asof import as_of_join


def latest(at, key, rights, including):
    before = [r for r in rights if r[0] is not None and r[3] == key and (r[0] < at or including and r[0] == at)] if at is not None else []
    return max(before, key=lambda r: (r[0], r[1]), default=None)


@pytest.mark.parametrize("keyed", [False, True])
@pytest.mark.parametrize("including", [False, True])
def test_as_of_join_equals_a_plain_search(spark, keyed, including):
    rng = random.Random(4)
    keys = ["hot"] * 6 + ["a", None] if keyed else ["one"]
    lefts = [(i, rng.choice([None, *range(60)]), rng.choice(keys)) for i in range(300)]
    rights = [(rng.choice([None, *range(5, 70)]), i, rng.choice([None, "x", "y"]), rng.choice(keys)) for i in range(150)]
    left = spark.createDataFrame(lefts * 2, "id long, at long, k string")
    right = spark.createDataFrame(rights, "at long, n long, v string, k string")
    found = as_of_join(left, right, "at", "at", "match", ties=["n"], keys=["k"] if keyed else None, including=including)
    want = {i: latest(at, k, rights, including) for i, at, k in lefts}
    rows = found.collect()
    assert found.columns == ["id", "at", "k", "match"] and len(rows) == 600
    assert all((tuple(r.match) if r.match else None) == want[r.id] for r in rows)


def test_empty_sides(spark):
    left, right = (spark.createDataFrame([(1, 5)], "id long, at long") for _ in "ab")
    assert as_of_join(left, right.where("false"), "at", "at", "m").first().m is None
    assert as_of_join(left.where("false"), right, "at", "at", "m").count() == 0
