"""Live window reports across restarts, and folds that depend on the order of rows."""

from __future__ import annotations

from compare import assert_same, rows_of_spark
from sample_tables import data_dir
from test_streaming import expected, land
from tidelog.operators.running import fold_in_order
from tidelog.plans import measures, timed


def test_window_monitor_gives_the_same_after_restarts_and_redelivery(spark, tmp_path):
    small, dest, work = data_dir("sf0.001"), str(tmp_path / "tables"), str(tmp_path / "work")
    wave = land(spark, small, dest, "pair_lines", 3)
    for i in (0, 1, 2, 0):
        wave(i)
        found = measures.measure_window_monitor(spark, dest, work_dir=work, max_files_per_trigger=2)
    assert_same(rows_of_spark(found), expected(small, "measure_window_monitor"), "monitor")


def test_window_corrections_give_the_same_after_restarts(spark, tmp_path):
    small, dest, work = data_dir("sf0.001"), str(tmp_path / "tables"), str(tmp_path / "work")
    wave = land(spark, small, dest, "timed_log", 3, files_per_wave=1)
    for i in range(3):
        wave(i)
        found = timed.window_report_corrections(spark, dest, work_dir=work, max_files_per_trigger=1)
    assert_same(rows_of_spark(found), expected(small, "window_report_corrections"), "corrections")


def test_fold_follows_the_order_and_carries_over_batches(spark):
    rows = [(i, "ab"[i % 7 == 0], (i * 37) % 11) for i in range(200)]
    df = spark.createDataFrame(rows[::-1], "seq int, k string, v int")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
    try:
        found = {r.seq: r.f for r in fold_in_order(df, "k", ["seq"], "v", lambda a, b: a - 2 * b, "f").collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want, last = {}, {}
    for seq, k, v in rows:
        want[seq] = last[k] = last[k] - 2 * v if k in last else float(v)
    assert found == want


def test_smoothed_trace_covers_every_accepted_row(spark):
    folder = data_dir("odd")
    found = {r.seq: r for r in timed.smoothed_measure_trace(spark, folder).collect()}
    last = {}
    for r in sorted(timed.accepted_timed(spark, folder).collect(), key=lambda r: (r.arrived_at, r.seq)):
        last[r.k] = (last[r.k] + r.v) / 2 if r.k in last else float(r.v)
        assert found.pop(r.seq).smoothed == last[r.k]
    assert not found
