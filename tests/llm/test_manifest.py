"""Manifest of a corpus against a plain tree built in memory. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tidelog.llm import manifest


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes):
    """All levels, from the leaves to the root."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][i : i + 3])) for i in range(0, len(levels[-1]), 3)])
    return levels


def path(levels, i):
    steps = []
    for level in levels[:-1]:
        first = i - i % 3
        steps.append(("".join(level[first:i]), "".join(level[i + 1 : first + 3])))
        i //= 3
    return steps


@pytest.mark.parametrize("leaves", [1, 2, 3, 4, 9, 10, 28, 100])
def test_positions_follow_the_order_of_completion(leaves):
    nodes = [digest(str(i)) for i in range(leaves)]
    levels = tree(nodes)
    log = manifest.append_log(nodes, manifest.height(leaves))
    assert len(log) == sum(map(len, levels))
    for level, row in enumerate(levels):
        assert [log[manifest.position(level, i, leaves)] for i in range(len(row))] == row


def expected(rows):
    sources = defaultdict(list)
    for key, source, text in rows:
        values = ("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (key, text))
        sources[source].append((key is not None, key or 0, digest("".join(values))))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf for *_, leaf in sorted(sources[s])]) for s in names}
    top = tree([trees[s][-1][0] for s in names])
    return sorted(
        (leaf, trees[s][-1][0], top[-1][0], tuple(path(trees[s], i) + path(top, n)))
        for n, s in enumerate(names) for i, leaf in enumerate(trees[s][0])
    )


def prove(spark, rows, schema="key long, source string, text string"):
    table = spark.createDataFrame(rows, schema).withColumn("leaf", manifest.leaf_digest(F.col("key"), F.col("text")))
    return manifest.prove(table, "leaf", "source", ["key"])


def test_proofs_equal_those_of_a_plain_tree(spark):
    many = [(i * 7919 % 2000, "many", f"text {i}") for i in range(2000)]
    odd = [(None, None, None), (None, None, None), (1, None, ""), (5, "", "ß\n"), (5, "", "other"), (5, "é", "x" * 100_000)]
    got = [(r.row.leaf, r.subroot, r.root, tuple(map(tuple, r.proof))) for r in prove(spark, many + odd).collect()]
    assert sorted(got) == expected(many + odd)


def test_a_changed_row_folds_to_another_root(spark):
    found = prove(spark, [(i, "a", f"text {i}") for i in range(5)])
    changed = F.when(F.col("row.key") == 3, manifest.leaf_digest(F.col("row.key"), F.lit("new"))).otherwise(F.col("row.leaf"))
    same = found.select("row.key", (manifest.fold(changed, F.col("proof")) == F.col("root")).alias("same"))
    assert {r.key: r.same for r in same.collect()} == {0: True, 1: True, 2: True, 3: False, 4: True}


def test_empty_tables_and_clashing_columns(spark):
    assert prove(spark, []).count() == 0
    clash = spark.createDataFrame([(1, "a", "x", "y", 3)], "key long, source string, root string, tree string, place int")
    row = manifest.prove(clash.withColumn("leaf", F.lit("0" * 64)), "leaf", "source", ["key"]).first()
    assert (row.row.root, row.row.tree, row.row.place, row.root, row.proof) == ("x", "y", 3, "0" * 64, [])
