"""Text-file output: one line per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a one-column DataFrame as UTF-8 text files to the new folder ``path``."""
    lines.write.text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of text files back as ``line`` rows (terminators removed)."""
    return spark.read.text(path, lineSep="\n").withColumnRenamed("value", "line")
