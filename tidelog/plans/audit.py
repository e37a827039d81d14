"""Comparing the published key-value store with what the raw logs say."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions.text import null_text
from tidelog.operators.enrich import lookup_enrich
from tidelog.operators.launches import keep_event_type, os_field, province_field
from tidelog.plans.app_events import IP_GEO, KV_STORE, accepted_events
from tidelog.plans.traffic import website_totals
from tidelog.sinks.kv import hash_entries
from tidelog.sources.tables import read_table

HASHES = ["traffic_total", "launches_new_user", "launches_os", "launches_province"]


def expected_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Every field that the publishing jobs write, recomputed from the whole logs.

    The three launch counts come from one pass over the events: each launch counts once for
    every hash that it belongs to.
    """
    events = accepted_events(spark, folder, ["seq", "event", "os", "ip", "province", "nu"])
    launches = lookup_enrich(keep_event_type(events), read_table(spark, folder, IP_GEO, spread=False))
    has_ip = F.col("ip").isNotNull() & (F.col("ip") != "")

    def entry(name: str, group):
        return F.struct(F.lit(name).alias("hash"), group.alias("name"), "nu")

    counted = F.array(
        entry("launches_new_user", F.lit(None).cast("string")),
        entry("launches_os", F.col("os")),
        F.when(has_ip, entry("launches_province", F.col("province"))),
    )
    counts = (
        launches.select(F.explode(F.array_compact(counted)).alias("e")).groupBy("e.hash", "e.name", "e.nu").agg(F.count("*").alias("n"))
    )
    field = (
        F.when(F.col("hash") == "launches_new_user", null_text("nu"))
        .when(F.col("hash") == "launches_os", os_field("name"))
        .otherwise(province_field("name"))
    )
    totals = hash_entries(website_totals(spark, folder), "traffic_total", F.col("website"), F.col("consume"))
    return counts.select("hash", field.alias("field"), F.col("n").cast("string").alias("value")).unionByName(totals)


def published_store_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Fields of the published hashes that match the logs, differ, are missing or are stale.

    ``kv_store`` is only read. Where groups share a field's text (a null and the text
    ``null``), the larger count as text is expected.
    """
    stored = read_table(spark, folder, KV_STORE, spread=False).where(F.col("hash").isin(HASHES))
    both = stored.select("hash", "field", F.col("value").alias("stored"), F.lit(None).cast("string").alias("expected")).unionByName(
        expected_entries(spark, folder).select("hash", "field", F.lit(None).cast("string").alias("stored"), F.col("value").alias("expected"))
    )
    found = both.groupBy("hash", "field").agg(F.max("stored").alias("stored"), F.max("expected").alias("expected"))
    status = (
        F.when(F.col("stored").isNull(), "missing").when(F.col("expected").isNull(), "stale")
        .when(F.col("stored") == F.col("expected"), "match").otherwise("differs")
    )
    return found.withColumn("status", status)
