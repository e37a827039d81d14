"""Streaming jobs: results independent of micro-batch cuts, restarts resume without loss
or double counting, and replays change nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_same, rows_of_duck, rows_of_spark
from sample_tables import data_dir, duck_for
from tidelog.plans import app_events, words
from tidelog.plans import sql

STATIC = ["ip_geo", "kv_store", "site_totals"]


def land(spark, src, dest, name, waves, order="arrived_at", files_per_wave=3):
    """Copy table ``name`` into ``dest`` as a folder of parquet files, in ``waves`` waves
    cut along ``order``; returns a function that lands wave ``i``. Copies of a line share
    its ``order`` value, so they land in the same wave."""
    df = spark.read.parquet(f"{src}/{name}.parquet")
    values = sorted({r[0] for r in df.select(F.col(order).cast("double")).distinct().collect()})
    bounds = [values[len(values) * i // waves] for i in range(waves)] + [float("inf")]

    def wave(i):
        part = df.where((F.col(order).cast("double") >= bounds[i]) & (F.col(order).cast("double") < bounds[i + 1]))
        part.repartitionByRange(files_per_wave, order).write.mode("append").parquet(f"{dest}/{name}.parquet")

    return wave


def copy_static(spark, src, dest):
    for t in STATIC:
        spark.read.parquet(f"{src}/{t}.parquet").write.mode("overwrite").parquet(f"{dest}/{t}.parquet")


@pytest.fixture
def small():
    return data_dir("sf0.001")


def expected(folder, name):
    return rows_of_duck(duck_for(folder), sql.load(name))


def test_word_count_stream_restarts_and_cuts(spark, small, tmp_path):
    dest, work = str(tmp_path / "tables"), str(tmp_path / "work")
    wave = land(spark, small, dest, "word_lines", 3)
    for i in range(3):
        wave(i)
        result = words.word_count_stream(spark, dest, work_dir=work, max_files_per_trigger=1)
    assert_same(rows_of_spark(result), expected(small, "word_count_stream"), "word_count_stream")
    again = words.word_count_stream(spark, dest, work_dir=work, max_files_per_trigger=1)
    assert_same(rows_of_spark(again), expected(small, "word_count_stream"), "replay")


def test_word_count_trace_stream_equals_batch_trace(spark, small, tmp_path):
    dest, work = str(tmp_path / "tables"), str(tmp_path / "work")
    wave = land(spark, small, dest, "word_lines", 3, files_per_wave=1)
    for i in range(3):
        wave(i)
        out = words.word_count_trace_stream(spark, dest, work_dir=work, max_files_per_trigger=1)
    assert_same(rows_of_spark(out), expected(small, "word_count_trace"), "word_count_trace stream")


def test_province_count_trace_stream_equals_batch_trace(spark, small, tmp_path):
    dest, work = str(tmp_path / "tables"), str(tmp_path / "work")
    copy_static(spark, small, dest)
    wave = land(spark, small, dest, "app_log", 2, files_per_wave=1)
    for i in range(2):
        wave(i)
        out = app_events.province_count_trace_stream(spark, dest, work_dir=work, max_files_per_trigger=1)
    assert_same(rows_of_spark(out), expected(small, "province_count_trace"), "province_count_trace stream")


def test_redelivered_batch_after_restart_is_not_counted_twice(spark, small, tmp_path):
    dest, work = str(tmp_path / "tables"), str(tmp_path / "work")
    wave = land(spark, small, dest, "word_lines", 2, files_per_wave=1)
    wave(0)
    wave(1)
    words.word_count_stream(spark, dest, work_dir=work, max_files_per_trigger=1)
    # The first wave lands again, as a delivery that is repeated after a stop.
    wave(0)
    again = words.word_count_stream(spark, dest, work_dir=work, max_files_per_trigger=1)
    assert_same(rows_of_spark(again), expected(small, "word_count_stream"), "after redelivery")
