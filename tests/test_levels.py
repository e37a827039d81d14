"""Levels of a series against all of its divisions, on numbers made up for the tests."""

from __future__ import annotations

import random
from itertools import combinations

from tidelog.operators.levels import find_levels, level_starts


def cheapest(values, price):
    def rank(starts):
        cost = 0
        for start, end in zip(starts, [*starts[1:], len(values)]):
            level = sorted(values[start:end])
            cost += price + sum(abs(v - level[(len(level) - 1) // 2]) for v in level)
        return cost, len(starts), starts

    inner = range(1, len(values))
    return min(rank([0, *cuts]) for n in range(len(values)) for cuts in combinations(inner, n))[2]


def test_levels_equal_the_best_of_all_divisions():
    rng = random.Random(8)
    for _ in range(400):
        values = [rng.choice([0, 1, 2, 5, 9, -4]) for _ in range(rng.randint(1, 9))]
        price = rng.choice([0, 1, 3, max(map(abs, values))])
        assert level_starts(values, price) == cheapest(values, price), (values, price)


def test_a_long_series_has_its_shifts_found():
    rng = random.Random(9)
    values = [level + rng.randint(-20, 20) for level in (100, 900, 400) for _ in range(1500)]
    assert level_starts(values, 920) == [0, 1500, 3000]


def test_each_key_has_its_own_levels(spark):
    rows = [("a", i, v) for i, v in enumerate([1, 1, 50, 52, 51])] + [(None, 7, -3), ("b", 9, 0), ("b", 3, 0)]
    found = find_levels(spark.createDataFrame(rows[::-1], "k string, at long, v long"), "k", "at", "v")
    assert {tuple(r) for r in found.collect()} == {("a", 0, 1, 2, 1), ("a", 2, 4, 3, 51), (None, 7, 7, 1, -3), ("b", 3, 9, 2, 0)}
