"""Jobs over processing-time measure lines (``k,v`` or a bare integer, in ``pair_lines``).

Processing time is the arrival time of each line (``arrived_at``), so results are
reproducible; windows are 5-second tumbling windows on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.operators.ingest import distinct_lines, parse_measures, read_ingested, write_ingested
from tidelog.operators.windows import window_aggregate, window_reduce
from tidelog.session import new_work_dir
from tidelog.sources.tables import read_table, stream_table
from tidelog.streaming.dedup import distinct_seq_stream
from tidelog.streaming.keyed import run_native_aggregate

PAIR_LINES = "pair_lines"
SIZE = "5 seconds"

# Label that prefixes the maximum in the per-window report ("maximum over all: ").
MAX_LABEL = "全量最大数为："


def accepted_measures(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    columns = columns or ["seq", "arrived_at", "k", "v"]
    ing = parse_measures(read_table(spark, folder, PAIR_LINES))
    return distinct_lines(ing.tagged.where(F.col("accepted")).select(*columns))


def measure_ingest(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Keyed values (key null for a bare integer); malformed lines quarantined."""
    work_dir = work_dir or new_work_dir(spark, "measure_ingest")
    ing = parse_measures(distinct_lines(read_table(spark, folder, PAIR_LINES)))
    write_ingested(ing, f"{work_dir}/measures")
    accepted, _ = read_ingested(spark, f"{work_dir}/measures", ing.columns)
    return accepted


def _measures(spark: SparkSession, folder: str, work_dir: str | None, max_files: int | None = None) -> DataFrame:
    """Accepted measures, one per ``seq``: as a stream if there is a ``work_dir`` to keep its progress in."""
    if not work_dir:
        return accepted_measures(spark, folder)
    raw = distinct_seq_stream(stream_table(spark, folder, PAIR_LINES, max_files))
    return parse_measures(raw).tagged.where(F.col("accepted")).select("seq", "arrived_at", "k", "v")


def _windows(spark: SparkSession, windows: DataFrame, keys: list[str], work_dir: str | None) -> DataFrame:
    """``windows`` as they are; those of a stream after all input that is there."""
    return run_native_aggregate(spark, windows, ["window_start", *keys], windows.schema, work_dir) if work_dir else windows


def window_all_sum(
    spark: SparkSession, folder: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Sum of all values per 5-second processing-time window.

    This and the other window jobs run in one batch. Given a ``work_dir``, they run as a
    checkpointed stream instead, which takes up only new lines when it is called again.
    """
    rows = _measures(spark, folder, work_dir, max_files_per_trigger)
    sums = window_aggregate(rows, "arrived_at", SIZE, [], [F.sum(F.col("v").cast("bigint")).alias("v_sum")])
    return _windows(spark, sums, [], work_dir)


def window_keyed_sum(
    spark: SparkSession, folder: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Sum per key and 5-second processing-time window (keyed rows only)."""
    rows = _measures(spark, folder, work_dir, max_files_per_trigger).where(F.col("k").isNotNull())
    sums = window_aggregate(rows, "arrived_at", SIZE, ["k"], [F.sum(F.col("v").cast("bigint")).alias("v_sum")])
    return _windows(spark, sums, ["k"], work_dir)


def window_keyed_reduce(
    spark: SparkSession, folder: str, reducer=F.sum, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Values folded per key and window by an associative reducer (addition here)."""
    rows = _measures(spark, folder, work_dir, max_files_per_trigger).where(F.col("k").isNotNull())
    rows = rows.withColumn("v", F.col("v").cast("bigint"))
    return _windows(spark, window_reduce(rows, "arrived_at", SIZE, ["k"], "v", reducer, out="v"), ["k"], work_dir)


def window_process_max(
    spark: SparkSession, folder: str, label: str = MAX_LABEL, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per window, over all rows under one constant key: the maximum and a labelled line."""
    rows = _measures(spark, folder, work_dir, max_files_per_trigger)
    out = window_aggregate(rows, "arrived_at", SIZE, [], [F.max("v").alias("max_v")])
    return _windows(spark, out.withColumn("text", F.concat(F.lit(label), F.col("max_v").cast("string"))), [], work_dir)


def measure_window_monitor(
    spark: SparkSession, folder: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Volume, total, peak and leading key of every 5-second processing-time window.

    A checkpointed stream keeps the sums per window and key in ``result`` under ``work_dir``;
    bare values have no key there. The leading key has the largest sum, the first by code point of equals.
    """
    work_dir = work_dir or new_work_dir(spark, "measure_window_monitor")
    rows = _measures(spark, folder, work_dir, max_files_per_trigger)
    sums = window_aggregate(
        rows, "arrived_at", SIZE, ["k"],
        [F.count(F.lit(1)).alias("rows"), F.sum(F.col("v").cast("bigint")).alias("total"), F.max("v").alias("max_v")],
    )
    keyed = _windows(spark, sums, ["k"], work_dir)
    lead = F.min(F.when(F.col("k").isNotNull(), F.struct((-F.col("total")).alias("below"), "k")))
    return keyed.groupBy("window_start", "window_end").agg(
        F.sum("rows").alias("rows"), F.sum("total").alias("total"), F.max("max_v").alias("max_v"), lead.alias("lead")
    ).select("window_start", "window_end", "rows", "total", "max_v", F.col("lead.k").alias("top_k"), (-F.col("lead.below")).alias("top_sum"))
