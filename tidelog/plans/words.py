"""Jobs over comma-separated word lines (``word_lines``): tokens, counts, traces.

Three token flavours: raw tokens (exact text), normalised words (lower-cased, trimmed,
empty word included) and non-empty normalised words (as a rolling word count sees
them). Counting is a partial-then-final hash aggregate, so a hot word is combined
inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelog.functions.text import tuple_text
from tidelog.operators.ingest import distinct_lines
from tidelog.operators.launches import drop_value
from tidelog.operators.running import cut_points, running_aggregate
from tidelog.operators.transforms import co_map_scalar as connect_scalar
from tidelog.operators.transforms import tokenize_normalized as normalized_tokens
from tidelog.operators.transforms import tokenize_raw as raw_tokens
from tidelog.operators.transforms import union_lines
from tidelog.session import materialize, new_work_dir
from tidelog.sinks.text import read_lines, write_lines
from tidelog.sources.tables import read_table, stream_table
from tidelog.streaming.dedup import distinct_seq_stream
from tidelog.streaming.keyed import run_native_aggregate
from tidelog.streaming.runner import run_available
from tidelog.streaming.traces import running_trace

WORD_LINES = "word_lines"

COUNTS_SCHEMA = T.StructType([T.StructField("word", T.StringType()), T.StructField("n", T.LongType())])


def word_lines(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_lines(read_table(spark, folder, WORD_LINES).select("seq", "arrived_at", "line"))


def tokenize_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Raw comma-separated tokens with their line and position."""
    return raw_tokens(word_lines(spark, folder))


def tokenize_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised words (lower-cased, trimmed) with their line and position."""
    return normalized_tokens(word_lines(spark, folder))


def count_words(words: DataFrame, column: str = "word") -> DataFrame:
    return words.groupBy(column).agg(F.count(F.lit(1)).alias("n"))


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of normalised words, the empty word included."""
    return count_words(tokenize_normalized(spark, folder))


def word_count_batch(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Counts of normalised words, also written as tuple text lines ``(word,n)``."""
    work_dir = work_dir or new_work_dir(spark, "word_count_batch")
    counts = materialize(word_counts(spark, folder))
    write_lines(counts.select(tuple_text("word", "n").alias("line")), f"{work_dir}/lines")
    return counts


def text_sink(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Word counts written as tuple text lines to a folder; returns the lines read back."""
    work_dir = work_dir or new_work_dir(spark, "text_sink")
    lines = word_counts(spark, folder).select(tuple_text("word", "n").alias("line"))
    write_lines(lines, f"{work_dir}/lines")
    return read_lines(spark, f"{work_dir}/lines")


def raw_token_count(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of raw tokens by exact text, the empty token included."""
    return count_words(tokenize_raw(spark, folder), "token")


def filter_exclude(spark: SparkSession, folder: str, excluded: str = "spark") -> DataFrame:
    """Raw tokens other than one exact token."""
    return drop_value(tokenize_raw(spark, folder), "token", excluded)


def non_empty_words(spark: SparkSession, folder: str) -> DataFrame:
    words = tokenize_normalized(spark, folder)
    return words.where(F.col("word") != F.lit(""))


def word_count_stream(
    spark: SparkSession,
    folder: str,
    work_dir: str | None = None,
    horizon: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Rolling count of non-empty normalised words over the lines read as a stream.

    Counts live in the state store and are upserted per micro-batch into the result
    table, so any cut of the input into micro-batches gives the same final counts.
    """
    work_dir = work_dir or new_work_dir(spark, "word_count_stream")
    lines = distinct_seq_stream(stream_table(spark, folder, WORD_LINES, max_files_per_trigger), horizon)
    words = normalized_tokens(lines).where(F.col("word") != F.lit(""))
    return run_native_aggregate(spark, count_words(words), ["word"], COUNTS_SCHEMA, work_dir)


def top_words(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent non-empty words, ranked (ties by word)."""
    top = count_words(non_empty_words(spark, folder)).orderBy(F.desc("n"), F.asc("word")).limit(k)
    w = Window.orderBy(F.desc("n"), F.asc("word"))
    return top.select(F.row_number().over(w).alias("rank"), "word", "n")


def word_count_trace(spark: SparkSession, folder: str, buckets: int | None = None) -> DataFrame:
    """Running count of each word at every occurrence, in arrival order."""
    splits = cut_points(read_table(spark, folder, WORD_LINES, spread=False), "arrived_at", buckets)
    words = normalized_tokens(word_lines(spark, folder), keep=["arrived_at"]).where(F.col("word") != F.lit(""))
    out = running_aggregate(words, ["word"], ["arrived_at", "seq", "pos"], None, out="n", splits=splits)
    return out.select("seq", "pos", "word", "n")


def approx_top_words(spark: SparkSession, folder: str, share: float = 0.01, tracked: int = 100_000) -> DataFrame:
    """Words holding at least ``share`` of all word occurrences, found in bounded memory.

    Spark's frequent-items sketch keeps ``tracked`` counters; a count is exact as long as
    there are no more distinct words, and otherwise too high by a small part of the total at most.
    """
    most = int(1 / share)
    top = non_empty_words(spark, folder).agg(
        F.expr(f"approx_top_k(word, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("total"))
    found = top.select("total", F.explode("top").alias("t")).where(F.col("t.count") >= F.lit(share) * F.col("total"))
    return found.select(F.col("t.item").alias("word"), F.col("t.count").alias("n_est"))


def co_map_scalar(spark: SparkSession, folder: str) -> DataFrame:
    """Word lines upper-cased and pair values times ten, connected into one text output."""
    lines = word_lines(spark, folder)
    values = distinct_lines(read_table(spark, folder, "long_pairs"))
    return connect_scalar(lines, values, "line", "v")


def stream_union(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Lines of two streams (word lines and traffic lines) merged, duplicates kept."""
    work_dir = work_dir or new_work_dir(spark, "stream_union")
    a = distinct_seq_stream(stream_table(spark, folder, WORD_LINES))
    b = distinct_seq_stream(stream_table(spark, folder, "access_log"))
    merged = union_lines(a, b)
    run_available(merged, f"{work_dir}/checkpoint", output_mode="append", sink_format="parquet",
                  sink_path=f"{work_dir}/lines")
    return spark.read.schema("line string").parquet(f"{work_dir}/lines")


def word_count_trace_stream(
    spark: SparkSession,
    folder: str,
    work_dir: str | None = None,
    horizon: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming form of :func:`word_count_trace`: every occurrence of a word with the
    word's running count, emitted as the lines arrive (checkpointed; resumes after a stop)."""
    work_dir = work_dir or new_work_dir(spark, "word_count_trace")
    lines = distinct_seq_stream(stream_table(spark, folder, WORD_LINES, max_files_per_trigger), horizon)
    words = normalized_tokens(lines, keep=["arrived_at"]).where(F.col("word") != F.lit(""))
    trace = running_trace(words, ["word"], ["arrived_at", "seq", "pos"], ["seq", "pos", "word"], out="n")
    run_available(trace, f"{work_dir}/checkpoint", output_mode="append", sink_format="parquet",
                  sink_path=f"{work_dir}/trace")
    return spark.read.schema(trace.schema).parquet(f"{work_dir}/trace")
