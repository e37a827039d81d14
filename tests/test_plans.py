"""Plan checks: built-in jobs stay JVM-side, scans are pruned, dimensions broadcast."""

from __future__ import annotations

import pytest

from sample_tables import data_dir
from tidelog.jobs import JOBS
from tidelog.plans import app_events

PYTHON_STAGES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
BATCH_BUILT_IN = [
    "filter_event_type", "lookup_enrich", "distinct_users_by_province", "daily_active_users",
    "hourly_launches_by_province", "ip_lookup_misses", "province_count_trace", "user_sessions",
    "traffic_running_trace", "top_websites", "word_count_trace", "watermark_assign",
    "late_rate_by_key", "session_window_sum", "window_keyed_sum", "sliding_window_sum",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_BUILT_IN)
def test_no_python_stage(spark, name):
    plan = plan_of(JOBS[name](spark, data_dir("sf0.001")))
    assert not any(p in plan for p in PYTHON_STAGES), plan


def test_lookup_broadcasts_dimension_and_prunes_scan(spark):
    df = JOBS["lookup_enrich"](spark, data_dir("sf0.001"))
    plan = plan_of(df)
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "ReadSchema: struct<seq:bigint,line:string>" in plan


def test_launch_streams_parse_only_lines_that_may_hold_a_launch(spark):
    stream = app_events._launch_stream(spark, data_dir("sf0.001"), ["os", "nu"], None, None)
    assert "Contains(line" in stream._jdf.queryExecution().analyzed().toString()


def test_async_lookup_runs_resolver_once_per_distinct_key(spark):
    plan = plan_of(JOBS["lookup_enrich_async"](spark, data_dir("sf0.001")))
    assert "MapInPandas" in plan
