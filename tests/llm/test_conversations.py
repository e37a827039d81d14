"""Conversation repair against exhaustive search. All chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

from tidelog.llm.conversations import Prices, cheapest_edits, inspect, plan_repairs, repaired_digests, repaired_messages


def all_repairs(rows, prices, inserts):
    """Price and edits of every way to a sound conversation."""
    ways = [(0, "", "", 0, 0)]
    while ways:
        price, edits, roles, at, inserted = ways.pop()
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            yield price, edits
        if inserted < inserts:
            ways += [(price + prices.insert, edits + "I", roles + role, at, inserted + 1) for role in "ua"]
        if at < len(rows):
            extra = prices.truncated if rows[at].isupper() else 0
            ways.append((price + prices.delete, edits + "D", roles, at + 1, inserted))
            if rows[at] != "-":
                ways.append((price + extra, edits + "K", roles + rows[at].lower(), at + 1, inserted))
                ways += [(price + extra + prices.rerole, edits + "R", roles + role, at + 1, inserted) for role in "ua"]


def test_edits_equal_the_best_of_all_repairs():
    for rows in map("".join, (row for n in range(4) for row in product("suax-SU", repeat=n))):
        assert cheapest_edits(rows) == min(all_repairs(rows, Prices(), 2)), rows


def test_cheap_insertions_are_used():
    rng = random.Random(1)
    for _ in range(60):
        rows, prices = "".join(rng.choices("suaxA-", k=3)), Prices(rng.randint(1, 3), 2, rng.randint(2, 4), rng.randint(0, 5))
        assert cheapest_edits(rows, prices) == min(all_repairs(rows, prices, 3)), (rows, prices)
    assert cheapest_edits("u", Prices(delete=9, insert=1)) == (1, "KI")


TURNS = "conv_id long, turn int, role string, text string, place string, audit int"


def test_faults_and_repairs_of_odd_rows(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 1, "user", "Why?"), (1, 4, "assistant", "So.\n"),
        (2, None, None, None), (2, 3, "user", "no end"), (2, 3, "tool", "Odd role!"), (2, 4, "user", "Yes."),
        (3, 0, "user", " \t"), (4, 5, "user", "x" * 200_000 + "."), (4, 6, "user", "Hm."),
    ]
    inspected = inspect(spark.createDataFrame([(*r, "kept out", 7) for r in rows], TURNS))
    plans = plan_repairs(inspected)
    assert {tuple(r) for r in plans.collect()} == {
        (1, 2, 0, 1, 0, 1, 2, "KKDK"), (2, 0, 1, 0, 1, 3, 6, "DRDR"),
        (3, 0, 1, 0, 0, 0, 2, "D"), (4, 0, 0, 0, 0, 1, 1, "KR"),
    }
    messages = [tuple(r) for r in repaired_messages(inspected, plans).orderBy("conv_id", "turn").collect()]
    assert [m for m in messages if m[0] < 4] == [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So.\n"),
        (2, 0, "user", "Odd role!"), (2, 1, "assistant", "Yes."),
    ]
    digests = {r.conv_id: r.repaired_sha256 for r in repaired_digests(inspected, plans).collect()}
    lines = {c: "\n".join(f"{role}:{text}" for i, _, role, text in messages if i == c) for c in (1, 2, 3, 4)}
    assert digests == {c: hashlib.sha256(text.encode()).hexdigest() for c, text in lines.items()}


def test_a_long_conversation_and_an_empty_table(spark):
    turns = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.", None, None) for i in range(3001)]
    inspected = inspect(spark.createDataFrame(turns, TURNS))
    plan = plan_repairs(inspected).first()
    assert (plan.cost, plan.audit) == (2, "K" * 3000 + "D")
    empty = inspect(spark.createDataFrame([], TURNS))
    assert repaired_digests(empty, plan_repairs(empty)).count() == 0
