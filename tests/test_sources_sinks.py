"""Sources, sinks and layout operators on small inputs built by the tests."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from tidelog.operators.partition import partition_by_key, partition_by_rule
from tidelog.sources.kafka import decode_lines
from tidelog.sources.text import scan_text

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def test_rule_partitioning_places_rows_exactly(spark):
    rows = spark.createDataFrame([(i, s) for i, s in enumerate(["x.com", "a.example", "kettle-market.example", "A.EXAMPLE"] * 5)],
                                 "seq bigint, website string")
    placed = partition_by_rule(rows, "website", {"kettle-market.example": 0, "a.example": 1}, 2)
    got = {(r.website, r.p) for r in placed.select("website", F.spark_partition_id().alias("p")).collect()}
    assert got == {("kettle-market.example", 0), ("a.example", 1), ("x.com", 2), ("A.EXAMPLE", 2)}


def test_key_partitioning_colocates_keys(spark):
    rows = spark.createDataFrame([(i, f"s{i % 13}") for i in range(400)], "seq bigint, website string")
    laid = partition_by_key(rows, ["website"], 8).select("website", F.spark_partition_id().alias("p"))
    parts = {}
    for r in laid.collect():
        parts.setdefault(r.website, set()).add(r.p)
    assert all(len(p) == 1 for p in parts.values()) and laid.rdd.getNumPartitions() == 8


def test_kafka_shaped_records_decode(spark):
    records = spark.createDataFrame(
        [(None, bytearray("1,a.com,5".encode()), "t", 0, 11), (None, bytearray("ünï".encode()), "t", 1, 3)],
        "key binary, value binary, topic string, partition int, offset bigint",
    )
    assert sorted(r.line for r in decode_lines(records).collect()) == ["1,a.com,5", "ünï"]


def test_text_scan_reads_every_line(spark, tmp_path):
    folder = tmp_path / "txt"
    folder.mkdir()
    (folder / "a.txt").write_text("x\n\ny,z\n", encoding="utf-8")
    (folder / "b.txt").write_text("x\n", encoding="utf-8")
    assert sorted(r.value for r in scan_text(spark, str(folder)).collect()) == ["", "x", "x", "y,z"]


def test_keyed_log_compacts_and_keeps_replays_exact(spark, tmp_path):
    from tidelog.sinks.snapshots import KeyedTable

    schema = "k string, v bigint"
    base = spark.createDataFrame([("a", -1), ("z", 9)], schema)
    table = KeyedTable(spark, str(tmp_path / "t"), base.schema, ["k"], base, compact_every=2)
    for version in range(7):
        table.upsert(spark.createDataFrame([("a", version), (f"k{version}", version), (None, version)], schema), version)
        if version == 5:
            as_of_5 = {r.k: r.v for r in table.read().collect()}
    want = {"a": 6, "z": 9, None: 6, **{f"k{i}": i for i in range(7)}}
    assert {r.k: r.v for r in table.read().collect()} == want
    # The state before the newest version stays readable (a replay starts from it).
    assert {r.k: r.v for r in table.read(before=6).collect()} == as_of_5
    # A replayed last version reads the state before it and rewrites the same rows.
    table.upsert(spark.createDataFrame([("a", 6), ("k6", 6), (None, 6)], schema), 6)
    assert {r.k: r.v for r in table.read().collect()} == want
    assert len(table.log.committed()) <= 3
