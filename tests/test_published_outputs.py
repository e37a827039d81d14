"""What the jobs write besides their result: hash fields, quarantine tables, layouts."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import rows_of_spark
from sample_tables import data_dir
from tidelog.plans import app_events, traffic
from tidelog.plans import sql


def _null(v):
    return "null" if v is None else str(v)


def test_new_user_and_os_counts_are_published_as_hash_fields(spark, tmp_path):
    folder = data_dir("sf0.001")
    for job, hash_name, field in [
        (app_events.launches_by_new_user, "launches_new_user", lambda r: _null(r.nu)),
        (app_events.launches_by_os, "launches_os", lambda r: _null(r.os) + _null(r.nu)),
    ]:
        work = str(tmp_path / hash_name)
        counts = job(spark, folder, work_dir=work).collect()
        store = app_events.published_store(spark, work, folder)
        published = {r.field: r.value for r in store.where(F.col("hash") == hash_name).collect()}
        for r in counts:
            assert published[field(r)] == str(r.n)
        before = spark.read.parquet(f"{folder}/kv_store.parquet")
        untouched = before.where(F.col("hash") != hash_name)
        assert rows_of_spark(store.where(F.col("hash") != hash_name)) == rows_of_spark(untouched)


def test_partition_layout_is_written_with_one_website_per_partition(spark, tmp_path):
    folder = data_dir("sf0.001")
    out = traffic.partition_by_key_job(spark, folder, partitions=8, work_dir=str(tmp_path / "layout"))
    parts = {}
    for r in out.collect():
        parts.setdefault(r.website, set()).add(r.part)
    assert all(len(p) == 1 for p in parts.values())
    assert {p for ps in parts.values() for p in ps} <= set(range(8))
    assert out.count() == traffic.accepted_traffic(spark, folder, ["seq"]).count()
