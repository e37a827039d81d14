"""Jobs over the traffic log (``date,website,consume`` lines in ``access_log``).

Running totals per website are published as absolute values to a hash store and to a
relational table (``site_totals`` is its content before the run), from one streaming
aggregate. Reports (hourly totals, top websites, quantiles) are batch jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelog.functions.text import utc_hour_start, utc_minute_ms
from tidelog.operators.asof import as_of_join
from tidelog.operators.ingest import distinct_lines, parse_traffic, read_ingested, write_ingested
from tidelog.operators.levels import find_levels
from tidelog.operators.partition import partition_by_key, partition_by_rule
from tidelog.operators.running import cut_points, running_aggregate
from tidelog.operators.transforms import render_record, tagged_render
from tidelog.plans.measures import accepted_measures
from tidelog.session import new_work_dir
from tidelog.sinks.kv import HashStore, hash_entries
from tidelog.sinks.table import UpsertTable
from tidelog.sources.tables import read_table, stream_table
from tidelog.streaming.dedup import distinct_seq_stream
from tidelog.streaming.keyed import Publisher, hash_publisher, run_native_aggregate
from tidelog.streaming.runner import run_available
from tidelog.streaming.traces import running_trace

ACCESS_LOG, SITE_TOTALS, KV_STORE = "access_log", "site_totals", "kv_store"

TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("website", T.StringType()),
        T.StructField("date", T.LongType()),
        T.StructField("consume", T.LongType()),
    ]
)
SITE_TABLE_SCHEMA = T.StructType(
    [T.StructField("domain", T.StringType()), T.StructField("consume", T.LongType())]
)


def accepted_traffic(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """Accepted traffic rows, one per ``seq``, narrowed before the dedup shuffle."""
    columns = columns or ["seq", "arrived_at", "date", "website", "consume"]
    ing = parse_traffic(read_table(spark, folder, ACCESS_LOG))
    return distinct_lines(ing.tagged.where(F.col("accepted")).select(*columns))


def traffic_ingest(
    spark: SparkSession, folder: str, work_dir: str | None = None, on_error: str = "quarantine"
) -> DataFrame:
    """Typed traffic rows; malformed lines go to a quarantine table (or fail the job)."""
    work_dir = work_dir or new_work_dir(spark, "traffic_ingest")
    ing = parse_traffic(distinct_lines(read_table(spark, folder, ACCESS_LOG)), on_error)
    write_ingested(ing, f"{work_dir}/traffic")
    accepted, _ = read_ingested(spark, f"{work_dir}/traffic", ing.columns)
    return accepted


# ---------------------------------------------------------------- running totals, published


def _totals_aggregate(stream: DataFrame) -> DataFrame:
    """Per website: total consume and the date of its first line in arrival order."""
    ok = parse_traffic(stream).tagged.where(F.col("accepted"))
    return ok.groupBy("website").agg(
        F.min_by("date", F.struct("arrived_at", "seq")).alias("date"),
        F.sum(F.col("consume").cast("bigint")).alias("consume"),
    )


def publish_traffic_totals(
    spark: SparkSession,
    folder: str,
    work_dir: str,
    publishers: list[Publisher] | None = None,
    horizon: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Totals per website from one checkpointed stream, which hands those that a micro-batch
    changed to each of ``publishers``."""
    raw = distinct_seq_stream(stream_table(spark, folder, ACCESS_LOG, max_files_per_trigger), horizon)
    return run_native_aggregate(spark, _totals_aggregate(raw), ["website"], TOTALS_SCHEMA, work_dir, publishers)


def run_traffic_totals(
    spark: SparkSession,
    folder: str,
    work_dir: str,
    horizon: str | None = None,
    max_files_per_trigger: int | None = None,
) -> tuple[DataFrame, HashStore, UpsertTable]:
    """One streaming aggregate of totals per website feeding both the hash store
    (hash ``traffic_total``) and the site table; returns the three outputs."""
    store = HashStore(spark, f"{work_dir}/kv", read_table(spark, folder, KV_STORE, spread=False))
    sites = UpsertTable(
        spark, f"{work_dir}/site_totals", SITE_TABLE_SCHEMA, "domain", "consume",
        read_table(spark, folder, SITE_TOTALS, spread=False),
    )
    to_hash = hash_publisher(store, lambda b: hash_entries(b, "traffic_total", F.col("website"), F.col("consume")))

    def to_table(changed: DataFrame, batch_id: int) -> None:
        sites.upsert(changed.select(F.col("website").alias("domain"), "consume"), batch_id)

    totals = publish_traffic_totals(spark, folder, work_dir, [to_hash, to_table], horizon, max_files_per_trigger)
    return totals, store, sites


def traffic_running_sum(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Total consume per website with its first date, from the checkpointed stream."""
    return publish_traffic_totals(spark, folder, work_dir or new_work_dir(spark, "traffic_totals"))


def traffic_publish(
    spark: SparkSession,
    folder: str,
    publishers: list[Publisher],
    work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Sends every website's running total to outside stores and reports what changed in them.

    ``publishers`` write to the caller's stores, for example those of ``jdbc_publisher`` and
    ``client_publisher``. ``site_totals`` and ``kv_store`` hold what the database table and the
    key-value store contained before the first run, so restarts don't alter the report:
    ``db_change`` and ``kv_change`` are ``inserted``, ``updated`` or ``unchanged``.
    """
    work_dir = work_dir or new_work_dir(spark, "traffic_publish")
    totals = publish_traffic_totals(spark, folder, work_dir, publishers, None, max_files_per_trigger)
    totals = totals.select("website", F.col("consume").alias("total"))
    rows = read_table(spark, folder, SITE_TOTALS, spread=False).select(F.col("domain").alias("website"), F.col("consume").cast("string").alias("held"))
    fields = read_table(spark, folder, KV_STORE, spread=False).where("hash = 'traffic_total'")
    for before, change in [(rows, "db_change"), (fields.select(F.col("field").alias("website"), F.col("value").alias("held")), "kv_change")]:
        known = before.groupBy("website").agg(
            F.min("held").alias("least"), F.max("held").alias("most"), F.count(F.when(F.col("held").isNull(), 1)).alias("nulls")
        )
        total = F.col("total").cast("string")
        same = (F.col("nulls") == 0) & (F.col("least") == total) & (F.col("most") == total)
        totals = totals.join(known, "website", "left").withColumn(
            change, F.when(F.col("nulls").isNull(), "inserted").when(same, "unchanged").otherwise("updated")
        ).drop("least", "most", "nulls")
    return totals


def traffic_totals_kv(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """The hash store after publishing every website's total."""
    _, store, _ = run_traffic_totals(spark, folder, work_dir or new_work_dir(spark, "traffic_totals"))
    return store.read()


def traffic_totals_db(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """The site table after upserting every website's total by domain."""
    _, _, sites = run_traffic_totals(spark, folder, work_dir or new_work_dir(spark, "traffic_totals"))
    return sites.read()


def traffic_running_trace(spark: SparkSession, folder: str, buckets: int | None = None) -> DataFrame:
    """Each website's running total after every accepted line, in arrival order."""
    splits = cut_points(read_table(spark, folder, ACCESS_LOG, spread=False), "arrived_at", buckets)
    rows = accepted_traffic(spark, folder)
    first = rows.groupBy("website").agg(F.min_by("date", F.struct("arrived_at", "seq")).alias("first_date"))
    running = running_aggregate(
        rows, ["website"], ["arrived_at", "seq"], F.col("consume").cast("bigint"), "sum",
        out="running", splits=splits,
    )
    return running.join(first, "website").select(
        "seq", "website", F.col("first_date").alias("date"), F.col("running").alias("consume")
    )


# ---------------------------------------------------------------- filters and layout


def filter_threshold(spark: SparkSession, folder: str, bound: int = 4000) -> DataFrame:
    """Accepted rows with consume strictly above ``bound``."""
    rows = accepted_traffic(spark, folder, ["seq", "website", "consume"])
    return rows.where(F.col("consume") > F.lit(bound))


def partition_by_key_job(
    spark: SparkSession, folder: str, partitions: int = 8, work_dir: str | None = None
) -> DataFrame:
    """Rows laid out so each website sits in one of ``partitions`` partitions, written
    as that many files; returns the rows with the partition that holds them."""
    work_dir = work_dir or new_work_dir(spark, "partition_by_key")
    rows = accepted_traffic(spark, folder, ["seq", "website", "consume"])
    laid = partition_by_key(rows, ["website"], partitions)
    laid.withColumn("part", F.spark_partition_id()).write.parquet(f"{work_dir}/rows")
    return spark.read.parquet(f"{work_dir}/rows")


# Routing rule of the custom partitioner: website -> partition; others go to the last.
ROUTES = {"kettle-market.example": 0, "a.example": 1}
OTHER_ROUTE = 2


def partition_custom(spark: SparkSession, folder: str) -> DataFrame:
    """Rows placed in the partition named by the fixed website rule."""
    rows = accepted_traffic(spark, folder, ["seq", "website"])
    placed = partition_by_rule(rows, "website", ROUTES, OTHER_ROUTE)
    return placed.withColumn("part", F.spark_partition_id())


# ---------------------------------------------------------------- reports


def traffic_by_site_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly lines and consume per website, from the minute stamp of each line."""
    rows = accepted_traffic(spark, folder, ["seq", "date", "website", "consume"])
    rows = rows.withColumn("minute_ms", utc_minute_ms("date")).where(F.col("minute_ms").isNotNull())
    return rows.groupBy(utc_hour_start("minute_ms").alias("hour_start"), "website").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("consume").cast("bigint")).alias("consume")
    )


def website_totals(spark: SparkSession, folder: str) -> DataFrame:
    rows = accepted_traffic(spark, folder, ["seq", "website", "consume"])
    return rows.groupBy("website").agg(F.sum(F.col("consume").cast("bigint")).alias("consume"))


def top_websites(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` websites with the most traffic, ranked (ties by website)."""
    top = website_totals(spark, folder).orderBy(F.desc("consume"), F.asc("website")).limit(k)
    # ``k`` rows at most: ranking them in one partition is free.
    w = Window.orderBy(F.desc("consume"), F.asc("website"))
    return top.select(F.row_number().over(w).alias("rank"), "website", "consume")


def consume_quantiles_by_site(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Per website: row count and approximate median and 95th percentile of consume.

    ``percentile_approx`` keeps a mergeable sketch per group (rank error 1/accuracy),
    combined map-side, so a website with a third of the rows is never sorted in one task.
    """
    rows = accepted_traffic(spark, folder, ["seq", "website", "consume"])
    q = F.percentile_approx("consume", [0.5, 0.95], accuracy)
    return rows.groupBy("website").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        "website", "rows", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p95")
    )


def co_map_record(spark: SparkSession, folder: str, tag: str = "src2") -> DataFrame:
    """Accepted rows as two text streams: the record, and the tagged record."""
    rows = accepted_traffic(spark, folder, ["seq", "date", "website", "consume"])
    plain = rows.select(render_record().alias("value"))
    tagged = rows.select(tagged_render(F.lit(tag), render_record()).alias("value"))
    return plain.unionByName(tagged)


def traffic_running_trace_stream(
    spark: SparkSession,
    folder: str,
    work_dir: str | None = None,
    horizon: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming form of :func:`traffic_running_trace`: every accepted line with its
    website's running total and first date, emitted as lines arrive (checkpointed)."""
    work_dir = work_dir or new_work_dir(spark, "traffic_running_trace")
    raw = distinct_seq_stream(stream_table(spark, folder, ACCESS_LOG, max_files_per_trigger), horizon)
    rows = parse_traffic(raw).tagged.where(F.col("accepted")).select(
        "seq", "arrived_at", "website", "date", F.col("consume").cast("bigint").alias("consume")
    )
    trace = running_trace(
        rows, ["website"], ["arrived_at", "seq"], ["seq", "website", "date"], value="consume", out="consume",
        first="date",
    )
    run_available(trace, f"{work_dir}/checkpoint", output_mode="append", sink_format="parquet",
                  sink_path=f"{work_dir}/trace")
    return spark.read.schema(trace.schema).parquet(f"{work_dir}/trace")


def traffic_with_measure(spark: SparkSession, folder: str) -> DataFrame:
    """Every accepted traffic row with the measure that was current when it arrived.

    That is the latest measure of any key before the row, the one with the highest ``seq`` among equals.
    """
    measures = accepted_measures(spark, folder).withColumnsRenamed({"seq": "measure_seq", "arrived_at": "measured_at"})
    rows = accepted_traffic(spark, folder, ["seq", "arrived_at", "website", "consume"])
    found = as_of_join(rows, measures, "arrived_at", "measured_at", "measure", ties=["measure_seq"])
    return found.select(
        "seq", "website", "consume", "measure.measure_seq", "measure.measured_at", "measure.k", "measure.v"
    )


def traffic_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """The levels of each website's hourly traffic, to tell lasting shifts from noise.

    A new level costs as much as the website's busiest hour, so it has to explain at least that much.
    """
    return find_levels(traffic_by_site_hour(spark, folder), "website", "hour_start", "consume")
