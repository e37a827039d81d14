"""Text files as lines, in batch or as an unbounded stream of landing files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every text file in ``folder``, as ``value``. A line ends at a line feed;
    a carriage return is part of it.

    Files are split across tasks by size, so a folder of any size reads in parallel.
    """
    return spark.read.text(folder, lineSep="\n")


def stream_text_lines(spark: SparkSession, folder: str, max_files_per_trigger: int = 100) -> DataFrame:
    """Lines of text files as they land in ``folder``, as an unbounded ``value`` stream.

    At most ``max_files_per_trigger`` new files per micro-batch; which files were read is
    recorded in the query's checkpoint, so a restart reads no file twice and skips none.
    """
    return spark.readStream.option("maxFilesPerTrigger", str(max_files_per_trigger)).text(folder, lineSep="\n")
