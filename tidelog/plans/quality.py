"""Data-quality report over all raw logs: accepted and rejected lines per log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions.text import INT_PATTERN, split_fields
from tidelog.operators.ingest import parse_app_events, parse_measures, parse_timed, parse_traffic
from tidelog.session import new_work_dir
from tidelog.sources.tables import read_table

PARSERS = {
    "app_log": parse_app_events,
    "access_log": parse_traffic,
    "timed_log": parse_timed,
    "pair_lines": parse_measures,
}


def ingest_reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw log: distinct lines, accepted and rejected, by each log's own parser.

    Each log is scanned once; only ``seq`` and the accept flag reach the shuffle.
    """
    parts = []
    for name, parse in PARSERS.items():
        tagged = parse(read_table(spark, folder, name)).tagged.select("seq", "accepted")
        per_line = tagged.groupBy("seq").agg(F.max(F.col("accepted").cast("int")).alias("ok"))
        parts.append(
            per_line.agg(
                F.count(F.lit(1)).alias("lines"),
                F.sum("ok").cast("bigint").alias("accepted"),
            ).select(F.lit(name).alias("source"), "lines", "accepted",
                     (F.col("lines") - F.col("accepted")).alias("rejected"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected line of every raw log, once per ``seq``: ``source``, ``seq``, ``line``.

    The combined quarantine, for inspecting what the ingestion jobs set aside.
    """
    parts = []
    for name, parse in PARSERS.items():
        tagged = parse(read_table(spark, folder, name)).tagged
        rejected = tagged.where(~F.col("accepted")).select("seq", "line").distinct()
        parts.append(rejected.select(F.lit(name).alias("source"), "seq", "line"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


#: The integer fields of each delimited log (position and bits) and how many fields a line needs.
NUMBERS = {
    "access_log": ([(0, 64), (2, 32)], 3),
    "timed_log": ([(0, 64), (2, 32)], 3),
    "pair_lines": ([(1, 32)], 2),
}


def reject_reason(source: str) -> Column:
    """The first rule that a rejected ``line`` of a log breaks."""
    line = F.col("line")
    reason = F.when(line == "", "empty")
    if source not in NUMBERS:
        return reason.otherwise("not_json_object")
    numbers, least = NUMBERS[source]
    fields = split_fields("line")
    if source == "pair_lines":
        reason = reason.when(line.rlike(INT_PATTERN), "overflow")
    reason = reason.when(F.size(fields) < least, "too_few_fields")
    for at, _ in numbers:
        reason = reason.when(~F.get(fields, at).rlike(INT_PATTERN), "non_integer")
    return reason.otherwise("overflow")


def quarantine_reasons(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Rejected lines per raw log and rule, to find the sender or format at fault.

    The lines themselves, with their reasons, are written to ``lines`` in ``work_dir``.
    """
    path = f"{work_dir or new_work_dir(spark, 'quarantine_reasons')}/lines"
    rejected = rejected_lines(spark, folder)
    reason = F.coalesce(*(F.when(F.col("source") == name, reject_reason(name)) for name in PARSERS))
    rejected.withColumn("reason", reason).write.parquet(path)
    return spark.read.parquet(path).groupBy("source", "reason").agg(F.count(F.lit(1)).alias("lines"))
