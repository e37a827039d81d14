"""Jobs over the JSON app-event log: ingestion, launch counts, lookups and reports.

Every job takes the Spark session and the folder holding the tables (``app_log``,
``ip_geo``, ``kv_store``) and returns a DataFrame. Jobs that publish (the launch counts)
run as checkpointed streams over ``app_log`` and return what they published.

Batch jobs narrow each event to the columns they need before dropping redelivered
copies, so the deduplicating shuffle moves a few short columns rather than raw JSON.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelog.functions.text import in_range_ms, null_text, utc_date, utc_hour_start
from tidelog.operators.enrich import (
    BROADCAST_MAX_ROWS,
    fits_broadcast,
    join_dimension,
    lookup_enrich,
    lookup_enrich_async,
    lookup_enrich_live,
)
from tidelog.operators.ingest import distinct_lines, parse_app_events, read_ingested, write_ingested
from tidelog.operators.launches import (
    approx_users_by,
    count_by,
    distinct_users_by,
    hide_other_lines,
    keep_event_type,
    keep_non_empty,
    os_field,
    province_field,
)
from tidelog.operators.running import cut_points, running_aggregate
from tidelog.operators.windows import session_sums
from tidelog.session import new_work_dir
from tidelog.sinks.kv import HashStore, hash_entries
from tidelog.sinks.snapshots import KeyedTable
from tidelog.sources.tables import read_table, stream_table
from tidelog.streaming.dedup import distinct_seq_stream
from tidelog.streaming.keyed import hash_publisher, run_native_aggregate
from tidelog.streaming.runner import run_available
from tidelog.streaming.traces import running_trace

APP_LOG, IP_GEO, KV_STORE = "app_log", "ip_geo", "kv_store"


def accepted_events(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """Accepted events, one per ``seq``, narrowed to ``columns`` (which include seq)."""
    raw = read_table(spark, folder, APP_LOG)
    keep = ["source"] if "source" in columns else []
    ing = parse_app_events(raw, keep=keep)
    return distinct_lines(ing.tagged.where(F.col("accepted")).select(*columns))


def _kept_launches(events: DataFrame, geo: DataFrame, max_broadcast_rows: int | None = BROADCAST_MAX_ROWS) -> DataFrame:
    """Launches with a non-empty IP, province resolved with fallback to the event's own."""
    launches = keep_non_empty(keep_event_type(events), "ip")
    return lookup_enrich(launches, geo, max_broadcast_rows=max_broadcast_rows)


# ---------------------------------------------------------------- ingestion and filters


def json_event_ingest(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Typed app events; non-object lines go to a quarantine table written alongside.

    Both outputs are written in one pass to ``work_dir`` (``status=accepted`` and
    ``status=rejected``); the accepted rows are returned.
    """
    work_dir = work_dir or new_work_dir(spark, "json_event_ingest")
    ing = parse_app_events(distinct_lines(read_table(spark, folder, APP_LOG)))
    write_ingested(ing, f"{work_dir}/events")
    accepted, _ = read_ingested(spark, f"{work_dir}/events", ing.columns)
    return accepted


def app_event_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected app-event lines (``seq``, ``line``), one per seq."""
    ing = parse_app_events(read_table(spark, folder, APP_LOG))
    return distinct_lines(ing.rejected)


def filter_event_type(spark: SparkSession, folder: str, event_type: str = "startup") -> DataFrame:
    """Accepted events of exactly one type."""
    ev = accepted_events(spark, folder, ["seq", "event", "uid", "os", "nu", "ip", "province"])
    return keep_event_type(ev, event_type).select("seq", "uid", "os", "nu", "ip", "province")


def filter_non_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted events whose IP is neither null nor empty."""
    ev = accepted_events(spark, folder, ["seq", "ip", "event"])
    return keep_non_empty(ev, "ip")


def lookup_enrich_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every accepted event with its province resolved through ``ip_geo``."""
    ev = accepted_events(spark, folder, ["seq", "ip", "province"])
    out = lookup_enrich(ev, read_table(spark, folder, IP_GEO, spread=False))
    return out.select("seq", "ip", "province_before", "province")


def ip_answers(spark: SparkSession, folder: str) -> DataFrame:
    """What the lookup service answers for each IP; ``ip_geo`` stands in for it."""
    return read_table(spark, folder, IP_GEO, spread=False).select(F.col("ip").alias("key"), F.col("province").alias("answer"))


def lookup_enrich_async_job(
    spark: SparkSession,
    folder: str,
    capacity: int = 100,
    timeout_ms: int = 1000,
    null_on_failure: bool = False,
) -> DataFrame:
    """Every accepted event with the resolver's answer, always overwriting."""
    ev = accepted_events(spark, folder, ["seq", "ip", "province"])
    out = lookup_enrich_async(
        ev, ip_answers(spark, folder), capacity=capacity, timeout_ms=timeout_ms, null_on_failure=null_on_failure
    )
    return out.select("seq", "ip", "province")


# ---------------------------------------------------------------- published launch counts


def _launch_stream(spark: SparkSession, folder: str, columns: list[str], horizon: str | None, max_files: int | None) -> DataFrame:
    """Launches arriving in ``app_log``, one per ``seq``, narrowed to ``seq`` and ``columns``.

    Copies are dropped last, so that the state store remembers launches only.
    """
    lines = hide_other_lines(stream_table(spark, folder, APP_LOG, max_files))
    events = parse_app_events(lines).tagged.where(F.col("accepted"))
    return distinct_seq_stream(keep_event_type(events).select("seq", *columns), horizon)


def _publish_launch_counts(
    spark: SparkSession, folder: str, work_dir: str, launches: DataFrame, keys: list[str], hash_name: str, field
) -> DataFrame:
    """Count a stream of ``launches`` by ``keys``, publishing the counts that each micro-batch changes.

    Counts live in Spark's state store, so a micro-batch costs what it brings, however many
    keys there are.
    """
    store = HashStore(spark, f"{work_dir}/kv", read_table(spark, folder, KV_STORE, spread=False))
    publisher = hash_publisher(store, lambda b: hash_entries(b, hash_name, field, F.col("n")))
    counts = count_by(launches, keys)
    return run_native_aggregate(spark, counts, keys, counts.schema, work_dir, [publisher])


def _quarantine_stream(spark: SparkSession, folder: str, work_dir: str, max_files: int | None) -> None:
    """Append the ``app_log`` lines that aren't JSON objects to ``quarantine`` in ``work_dir``, as they are delivered."""
    rejected = parse_app_events(stream_table(spark, folder, APP_LOG, max_files)).tagged.where(~F.col("accepted"))
    run_available(
        rejected.select("seq", "arrived_at", "line"), f"{work_dir}/quarantine_checkpoint", output_mode="append", sink_path=f"{work_dir}/quarantine"
    )


def quarantined_lines(spark: SparkSession, work_dir: str) -> DataFrame:
    """What a launch-count job set aside in ``work_dir``, one row per ``seq``.

    Copies are dropped here rather than on the stream, which then needs no state for them.
    """
    schema = "seq bigint, arrived_at timestamp, line string"
    return distinct_lines(spark.read.schema(schema).parquet(f"{work_dir}/quarantine"))


def launches_by_new_user(
    spark: SparkSession,
    folder: str,
    work_dir: str | None = None,
    horizon: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Launch counts per new-user flag, published to hash ``launches_new_user``."""
    work_dir = work_dir or new_work_dir(spark, "launches_by_new_user")
    launches = _launch_stream(spark, folder, ["nu"], horizon, max_files_per_trigger)
    return _publish_launch_counts(spark, folder, work_dir, launches, ["nu"], "launches_new_user", null_text("nu"))


def launches_by_os(
    spark: SparkSession,
    folder: str,
    work_dir: str | None = None,
    horizon: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Launch counts per (os, nu), published to hash ``launches_os``."""
    work_dir = work_dir or new_work_dir(spark, "launches_by_os")
    launches = _launch_stream(spark, folder, ["os", "nu"], horizon, max_files_per_trigger)
    return _publish_launch_counts(spark, folder, work_dir, launches, ["os", "nu"], "launches_os", os_field())


def launches_by_province(
    spark: SparkSession,
    folder: str,
    work_dir: str | None = None,
    horizon: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Launch counts per (resolved province, nu), published to ``launches_province``.

    Redelivered lines are dropped, launches with a non-empty IP kept and their province
    resolved through ``ip_geo`` (broadcast after a size check) before counting. A second
    stream quarantines lines that aren't JSON objects (see :func:`quarantined_lines`).
    """
    work_dir = work_dir or new_work_dir(spark, "launches_by_province")
    geo = read_table(spark, folder, IP_GEO, spread=False)
    # Decided once for the whole stream rather than in every micro-batch.
    if fits_broadcast(geo):
        geo = F.broadcast(geo)
    _quarantine_stream(spark, folder, work_dir, max_files_per_trigger)
    launches = keep_non_empty(_launch_stream(spark, folder, ["ip", "province", "nu"], horizon, max_files_per_trigger), "ip")
    resolved = lookup_enrich(launches, geo, max_broadcast_rows=None)
    return _publish_launch_counts(spark, folder, work_dir, resolved, ["province", "nu"], "launches_province", province_field())


def launches_by_province_async(
    spark: SparkSession,
    folder: str,
    work_dir: str | None = None,
    horizon: str | None = None,
    capacity: int = 100,
    timeout_ms: int = 1000,
    null_on_failure: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Launch counts per province from the always-overwriting concurrent resolver.

    No empty-IP filter. Tasks ask the resolver while the stream runs, with at most
    ``capacity`` lookups in flight per task, each within ``timeout_ms``.
    """
    work_dir = work_dir or new_work_dir(spark, "launches_by_province_async")
    launches = _launch_stream(spark, folder, ["ip", "nu"], horizon, max_files_per_trigger)
    resolved = lookup_enrich_live(
        launches, ip_answers(spark, folder), capacity=capacity, timeout_ms=timeout_ms, null_on_failure=null_on_failure
    )
    return _publish_launch_counts(spark, folder, work_dir, resolved, ["province", "nu"], "launches_province", province_field())


def published_store(spark: SparkSession, work_dir: str, folder: str) -> DataFrame:
    """The hash store as a publishing job left it in ``work_dir``."""
    return HashStore(spark, f"{work_dir}/kv", read_table(spark, folder, KV_STORE, spread=False)).read()


# ---------------------------------------------------------------- batch reports


def launch_counts_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """Batch form of :func:`launches_by_province` (no publishing)."""
    ev = accepted_events(spark, folder, ["seq", "event", "ip", "province", "nu"])
    return count_by(_kept_launches(ev, read_table(spark, folder, IP_GEO, spread=False)), ["province", "nu"])


def province_count_trace(spark: SparkSession, folder: str, buckets: int | None = None) -> DataFrame:
    """Running launch count per (province, nu) after each kept launch, in arrival order."""
    splits = cut_points(read_table(spark, folder, APP_LOG, spread=False), "arrived_at", buckets)
    ev = accepted_events(spark, folder, ["seq", "arrived_at", "event", "ip", "province", "nu"])
    kept = _kept_launches(ev, read_table(spark, folder, IP_GEO, spread=False))
    out = running_aggregate(
        kept, ["province", "nu"], ["arrived_at", "seq"], None, out="n", splits=splits
    )
    return out.select("seq", "province", "nu", "n")


def distinct_users_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """Launches and exact distinct users per (province, nu)."""
    ev = accepted_events(spark, folder, ["seq", "event", "ip", "province", "nu", "uid"])
    kept = _kept_launches(ev, read_table(spark, folder, IP_GEO, spread=False))
    return distinct_users_by(kept, ["province", "nu"])


def approx_distinct_users_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """Launches and estimated distinct users per (province, nu), in bounded memory."""
    ev = accepted_events(spark, folder, ["seq", "event", "ip", "province", "nu", "uid"])
    kept = _kept_launches(ev, read_table(spark, folder, IP_GEO, spread=False))
    return approx_users_by(kept, ["province", "nu"])


def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users and events per UTC day of event time."""
    ev = accepted_events(spark, folder, ["seq", "uid", "time"])
    ev = ev.where(F.col("uid").isNotNull() & F.col("time").isNotNull())
    day = utc_date("time")
    return ev.groupBy(day.alias("day")).agg(
        F.count_distinct("uid").alias("users"), F.count(F.lit(1)).alias("events")
    )


def hourly_launches_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """Launch counts per event-time hour, province and nu."""
    ev = accepted_events(spark, folder, ["seq", "event", "ip", "province", "nu", "time"])
    kept = _kept_launches(ev, read_table(spark, folder, IP_GEO, spread=False)).where(F.col("time").isNotNull())
    hour = utc_hour_start("time")
    return count_by(kept.withColumn("hour_start", hour), ["hour_start", "province", "nu"])


def ip_lookup_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Event IPs that ``ip_geo`` cannot resolve, with their volume."""
    ev = accepted_events(spark, folder, ["seq", "ip", "uid", "arrived_at"])
    ev = keep_non_empty(ev, "ip")
    geo = read_table(spark, folder, IP_GEO, spread=False).select("ip")
    misses = join_dimension(ev, geo, "ip", "left_anti")
    return misses.groupBy("ip").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("uid").alias("users"),
        F.min("arrived_at").alias("first_arrived"),
    )


def new_user_share_by_os_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day and OS: launches, launches by new users and their share."""
    ev = accepted_events(spark, folder, ["seq", "event", "os", "nu", "time"])
    launches = keep_event_type(ev).where(F.col("time").isNotNull())
    day = utc_date("time")
    out = launches.groupBy(day.alias("day"), "os").agg(
        F.count(F.lit(1)).alias("launches"),
        F.count(F.when(F.col("nu") == 1, F.lit(1))).alias("new_launches"),
    )
    return out.withColumn("new_share", F.col("new_launches") / F.col("launches"))


def user_sessions(spark: SparkSession, folder: str, gap_ms: int = 1_800_000) -> DataFrame:
    """Per-user sessions of event time split by more than ``gap_ms`` of inactivity.

    A start or end beyond what a timestamp holds is null.
    """
    ev = accepted_events(spark, folder, ["seq", "uid", "time", "event"])
    ev = ev.where(F.col("uid").isNotNull() & F.col("time").isNotNull())
    launch = F.when(F.col("event") == "startup", 1).otherwise(0)
    found = session_sums(ev, ["uid"], "time", gap_ms, {"events": F.lit(1), "launches": launch})
    return found.select(
        "uid", F.timestamp_millis(in_range_ms("first_ms")).alias("session_start"),
        F.timestamp_millis(in_range_ms("last_ms")).alias("session_end"), "events", "launches",
    )


def app_event_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Resent events merged: one row per event identity, the first arrival kept.

    Identity is (uid, device, event, time), all non-null; events with a null identity
    field stay alone (their group key also holds their own ``seq``). One hash aggregate
    with partial aggregation, so a hot identity is combined map-side; ``min_by`` picks
    the first arrival.
    """
    ev = accepted_events(spark, folder, ["seq", "arrived_at", "uid", "device", "event", "time"])
    return _dedup_aggregate(ev).select("seq", "uid", "device", "event", "time", "copies")


def arrival_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per gateway: delivery lag (arrival minus event time) median, p99 and maximum."""
    ev = accepted_events(spark, folder, ["seq", "source", "arrived_at", "time"]).where(F.col("time").isNotNull())
    lag = (F.floor(F.unix_micros("arrived_at") / 1000) - F.col("time")).cast("bigint")
    ev = ev.withColumn("lag_ms", lag)
    return ev.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("lag_ms", 0.5, 10_000).cast("bigint").alias("p50"),
        F.percentile_approx("lag_ms", 0.99, 10_000).cast("bigint").alias("p99"),
        F.max("lag_ms").alias("max_lag"),
    )


def launches_by_channel_version(spark: SparkSession, folder: str) -> DataFrame:
    """Daily launches per distribution channel and app version, with the new-user share.

    Launches as everywhere (event exactly ``startup``) with a known event time; the day
    is the UTC date of that time. Null channel or version form their own groups.
    """
    ev = accepted_events(spark, folder, ["seq", "event", "channel", "version", "nu", "time"])
    launches = keep_event_type(ev).where(F.col("time").isNotNull())
    day = utc_date("time")
    out = launches.groupBy(day.alias("day"), "channel", "version").agg(
        F.count(F.lit(1)).alias("launches"),
        F.count(F.when(F.col("nu") == 1, F.lit(1))).alias("new_launches"),
    )
    return out.withColumn("new_share", F.col("new_launches") / F.col("launches"))


DEDUP_SCHEMA = T.StructType(
    [
        T.StructField("uid", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("time", T.LongType()),
        T.StructField("_alone", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("copies", T.LongType()),
    ]
)


def _dedup_aggregate(events: DataFrame) -> DataFrame:
    ident = ["uid", "device", "event", "time"]
    complete = F.lit(True)
    for c in ident:
        complete = complete & F.col(c).isNotNull()
    keyed = events.withColumn("_alone", F.when(~complete, F.col("seq")))
    return keyed.groupBy(*ident, "_alone").agg(
        F.min_by("seq", F.struct("arrived_at", "seq")).alias("seq"),
        F.count(F.lit(1)).alias("copies"),
    )


def app_event_dedup_stream(
    spark: SparkSession,
    folder: str,
    work_dir: str | None = None,
    horizon: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming form of :func:`app_event_dedup`; the deduplicated events are a table.

    The first arrival and copy count of every identity live in Spark's state store, so
    identities are remembered across micro-batches and restarts. Each micro-batch logs
    the identities it changed (a keyed table, compacted now and then); the table is the
    newest entry of each identity.
    """
    work_dir = work_dir or new_work_dir(spark, "app_event_dedup")
    raw = distinct_seq_stream(stream_table(spark, folder, APP_LOG, max_files_per_trigger), horizon)
    events = parse_app_events(raw).tagged.where(F.col("accepted"))
    table = KeyedTable(spark, f"{work_dir}/events", DEDUP_SCHEMA, ["uid", "device", "event", "time", "_alone"])

    def on_batch(changed: DataFrame, batch_id: int) -> None:
        table.upsert(changed, batch_id)

    run_available(_dedup_aggregate(events), f"{work_dir}/checkpoint", on_batch, "update")
    return table.read().select("seq", "uid", "device", "event", "time", "copies")


def province_count_trace_stream(
    spark: SparkSession,
    folder: str,
    work_dir: str | None = None,
    horizon: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming form of :func:`province_count_trace`: each kept launch with its
    (province, nu) running count, emitted as lines arrive (checkpointed)."""
    work_dir = work_dir or new_work_dir(spark, "province_count_trace")
    raw = distinct_seq_stream(stream_table(spark, folder, APP_LOG, max_files_per_trigger), horizon)
    ev = parse_app_events(raw).tagged.where(F.col("accepted")).select("seq", "arrived_at", "event", "ip", "province", "nu")
    geo = read_table(spark, folder, IP_GEO, spread=False)
    if fits_broadcast(geo):
        geo = F.broadcast(geo)
    kept = _kept_launches(ev, geo, None).select("seq", "arrived_at", "province", "nu")
    trace = running_trace(kept, ["province", "nu"], ["arrived_at", "seq"], ["seq", "province", "nu"], out="n")
    run_available(trace, f"{work_dir}/checkpoint", output_mode="append", sink_format="parquet",
                  sink_path=f"{work_dir}/trace")
    return spark.read.schema(trace.schema).parquet(f"{work_dir}/trace")
