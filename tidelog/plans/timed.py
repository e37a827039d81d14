"""Jobs over event-time measure lines (``ms,k,v`` in ``timed_log``).

Windows are 5-second tumbling windows in event time unless stated. Lateness follows the
arrival-order definition (:mod:`tidelog.operators.lateness`): exact, independent of
micro-batch cuts. :func:`event_window_sum_native` shows Spark's own watermark path for
comparison; it tolerates more late rows and depends on the cuts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions.text import in_range_ms, utc_text
from tidelog.operators.ingest import distinct_lines, parse_timed, read_ingested, write_ingested
from tidelog.operators.lateness import assign_watermark, flag_late, window_sums
from tidelog.operators.running import cut_points, fold_in_order
from tidelog.operators.windows import session_sums, window_aggregate, window_start_ms
from tidelog.session import new_work_dir
from tidelog.sources.tables import read_table, stream_table
from tidelog.streaming.dedup import distinct_seq_stream
from tidelog.streaming.event_windows import ExactEventWindows
from tidelog.streaming.keyed import run_native_aggregate

TIMED_LOG = "timed_log"
WINDOW_MS = 5000


def accepted_timed(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """Accepted timed rows, one per ``seq``."""
    columns = columns or ["seq", "arrived_at", "ms", "event_time", "k", "v"]
    ing = parse_timed(read_table(spark, folder, TIMED_LOG))
    return distinct_lines(ing.tagged.where(F.col("accepted")).select(*columns))


def timed_ingest(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Typed timed rows; malformed lines go to a quarantine table written alongside."""
    work_dir = work_dir or new_work_dir(spark, "timed_ingest")
    ing = parse_timed(distinct_lines(read_table(spark, folder, TIMED_LOG)))
    write_ingested(ing, f"{work_dir}/timed")
    accepted, _ = read_ingested(spark, f"{work_dir}/timed", ing.columns)
    return accepted


def _with_lateness(spark: SparkSession, folder: str, delay_ms: int, size_ms: int = WINDOW_MS) -> DataFrame:
    splits = cut_points(read_table(spark, folder, TIMED_LOG, spread=False), "arrived_at")
    rows = accepted_timed(spark, folder, ["seq", "arrived_at", "ms", "k", "v"])
    return flag_late(assign_watermark(rows, delay_ms, splits), size_ms)


def watermark_assign(spark: SparkSession, folder: str, delay_ms: int = 2000) -> DataFrame:
    """Each row with the watermark in force when it arrived (null for the first row)."""
    splits = cut_points(read_table(spark, folder, TIMED_LOG, spread=False), "arrived_at")
    rows = accepted_timed(spark, folder, ["seq", "arrived_at", "ms"])
    return assign_watermark(rows, delay_ms, splits).select("seq", "ms", "watermark")


def event_window_sum(
    spark: SparkSession,
    folder: str,
    delay_ms: int = 2000,
    work_dir: str | None = None,
    horizon: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per (5-second event-time window, key) sums of on-time rows, from the exact
    checkpointed stream; late rows are left out (and kept in the job's late table)."""
    job = ExactEventWindows(spark, work_dir or new_work_dir(spark, "event_window_sum"), WINDOW_MS, delay_ms)
    job.run(distinct_seq_stream(stream_table(spark, folder, TIMED_LOG, max_files_per_trigger), horizon))
    return job.window_sums()


def late_side_output(
    spark: SparkSession,
    folder: str,
    delay_ms: int = 0,
    work_dir: str | None = None,
    horizon: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The late rows (window already closed on arrival), from the exact checkpointed
    stream, which writes them to their own table."""
    job = ExactEventWindows(spark, work_dir or new_work_dir(spark, "late_side_output"), WINDOW_MS, delay_ms)
    job.run(distinct_seq_stream(stream_table(spark, folder, TIMED_LOG, max_files_per_trigger), horizon))
    return job.late_rows()


def window_report_corrections(
    spark: SparkSession,
    folder: str,
    work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Window sums as reported when each window closed, and as corrected by late rows.

    One checkpointed stream keeps the sums of on-time rows (watermark delay 0) and writes late
    rows to their own table. ``reported`` is null for a window that only late rows fell into.
    """
    job = ExactEventWindows(spark, work_dir or new_work_dir(spark, "window_report_corrections"), WINDOW_MS, 0)
    job.run(distinct_seq_stream(stream_table(spark, folder, TIMED_LOG, max_files_per_trigger)))
    none = F.lit(None).cast("long")
    on_time = job.sums.read().select("window_start_ms", "k", F.col("v_sum").alias("reported"), none.alias("late"))
    late = job.late_rows().select(
        window_start_ms("ms", WINDOW_MS).alias("window_start_ms"), "k", none.alias("reported"), F.col("v").cast("long").alias("late")
    )
    return on_time.unionByName(late).groupBy("window_start_ms", "k").agg(
        F.sum("reported").alias("reported"), F.count("late").alias("late_rows"), F.sum("late").alias("late_sum")
    ).select(
        F.timestamp_millis("window_start_ms").alias("window_start"),
        F.timestamp_millis(F.col("window_start_ms") + F.lit(WINDOW_MS)).alias("window_end"),
        "k", "reported", "late_rows",
        (F.coalesce("reported", F.lit(0)) + F.coalesce("late_sum", F.lit(0))).alias("corrected"),
    )


def halfway(result: float, value: float) -> float:
    """The mean of the result so far and a new value."""
    return (result + value) / 2


def smoothed_measure_trace(spark: SparkSession, folder: str, reducer: Callable[[float, float], float] = halfway) -> DataFrame:
    """Every key's values folded by a pairwise ``reducer`` in arrival order, after each row."""
    rows = accepted_timed(spark, folder, ["seq", "arrived_at", "k", "v"])
    return fold_in_order(rows, "k", ["arrived_at", "seq"], "v", reducer, "smoothed").select("seq", "k", "v", "smoothed")


def event_window_sums_batch(spark: SparkSession, folder: str, delay_ms: int) -> DataFrame:
    """Batch form of :func:`event_window_sum`."""
    flagged = _with_lateness(spark, folder, delay_ms)
    return window_sums(flagged.where(~F.col("is_late")), WINDOW_MS)


def event_window_report(spark: SparkSession, folder: str, delay_ms: int = 0) -> DataFrame:
    """Each window's sum per key with its bounds formatted as text (UTC)."""
    flagged = _with_lateness(spark, folder, delay_ms).where(~F.col("is_late"))
    sums = flagged.groupBy("window_start_ms", "k").agg(F.sum(F.col("v").cast("bigint")).alias("v_sum"))
    return sums.select(
        utc_text("window_start_ms").alias("start"),
        utc_text(F.col("window_start_ms") + F.lit(WINDOW_MS)).alias("end"),
        "k",
        "v_sum",
    )


def late_rate_by_key(spark: SparkSession, folder: str, delay_ms: int = 0) -> DataFrame:
    """Per key: rows, late rows and their share."""
    flagged = _with_lateness(spark, folder, delay_ms)
    out = flagged.groupBy("k").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("is_late"), F.lit(1))).alias("late")
    )
    return out.withColumn("late_share", F.col("late") / F.col("rows"))


def event_window_sum_native(
    spark: SparkSession,
    folder: str,
    delay: str = "2 seconds",
    work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Spark's own watermark path: ``withWatermark`` and a stateful windowed sum.

    The watermark advances only between micro-batches and Spark drops a row only when its
    window is older than the watermark, so fewer rows count as late than by the exact
    definition. Copies of a line are dropped by ``seq`` first. Windows still open when the
    input ends are reported with the sum they have.
    """
    work_dir = work_dir or new_work_dir(spark, "event_window_sum_native")
    raw = distinct_seq_stream(stream_table(spark, folder, TIMED_LOG, max_files_per_trigger))
    rows = parse_timed(raw).tagged.where(F.col("accepted")).select("event_time", "k", "v")
    sums = window_aggregate(
        rows.withWatermark("event_time", delay), "event_time", "5 seconds", ["k"],
        [F.sum(F.col("v").cast("bigint")).alias("v_sum")],
    )
    return run_native_aggregate(spark, sums, ["window_start", "k"], sums.schema, work_dir)


def sliding_window_sum(spark: SparkSession, folder: str, size: str = "10 seconds", slide: str = "5 seconds") -> DataFrame:
    """Sums and counts per key over overlapping event-time windows."""
    rows = accepted_timed(spark, folder, ["seq", "event_time", "k", "v"])
    return window_aggregate(
        rows, "event_time", size, ["k"],
        [F.sum(F.col("v").cast("bigint")).alias("v_sum"), F.count(F.lit(1)).alias("rows")],
        slide=slide,
    )


def session_window_sum(spark: SparkSession, folder: str, gap_ms: int = 30_000) -> DataFrame:
    """Per-key sessions of event time that close after ``gap_ms`` without rows."""
    rows = accepted_timed(spark, folder, ["seq", "ms", "k", "v"])
    found = session_sums(rows, ["k"], "ms", gap_ms, {"rows": F.lit(1), "v_sum": F.col("v").cast("bigint")})
    end = F.timestamp_millis(in_range_ms("last_ms") + F.lit(gap_ms))
    return found.select(
        "k", F.timestamp_millis(in_range_ms("first_ms")).alias("session_start"), end.alias("session_end"), "rows", "v_sum"
    )


def late_rows_by_window(spark: SparkSession, folder: str, delay_ms: int = 0) -> DataFrame:
    """Per 5-second event-time window and key: rows, late rows and the largest lateness.

    ``max_late_ms`` is how far the watermark had passed the window's last millisecond
    when its latest late row arrived (null when no row was late): the extra delay that
    would have kept every row of the window.
    """
    flagged = _with_lateness(spark, folder, delay_ms)
    behind = F.col("watermark") - (F.col("window_start_ms") + F.lit(WINDOW_MS - 1))
    out = flagged.groupBy("window_start_ms", "k").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("is_late"), F.lit(1))).alias("late"),
        F.max(F.when(F.col("is_late"), behind)).alias("max_late_ms"),
    )
    return out.select(
        F.timestamp_millis("window_start_ms").alias("window_start"),
        F.timestamp_millis(F.col("window_start_ms") + F.lit(WINDOW_MS)).alias("window_end"),
        "k", "rows", "late", "max_late_ms",
    )
