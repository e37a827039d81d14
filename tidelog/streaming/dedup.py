"""Dropping redelivered copies of raw lines from a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_seq_stream(stream: DataFrame, horizon: str | None = None) -> DataFrame:
    """One row per ``seq`` across micro-batches and restarts.

    Every ``seq`` is remembered for as long as the stream's checkpoint lives, so a copy is
    dropped however late it comes. The state holds one number per line and grows with the
    log; it is kept on disk by the RocksDB state store, about 30 bytes a line over all
    state partitions. A caller who knows that copies come soon may give a ``horizon``, such
    as ``"7 days"``: a ``seq`` is then forgotten that long after it was first processed, and
    a later copy counts as a new line.
    """
    if horizon is None:
        return stream.dropDuplicates(["seq"])
    # Processing time is fixed per micro-batch, so first deliveries are never behind it.
    stamped = stream.withColumn("_processed_at", F.current_timestamp())
    return stamped.withWatermark("_processed_at", horizon).dropDuplicatesWithinWatermark(["seq"]).drop("_processed_at")
