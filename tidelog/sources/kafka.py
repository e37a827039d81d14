"""Message-topic input: subscribe to a topic and decode record values as text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def subscribe(
    spark: SparkSession,
    servers: str,
    topic: str,
    group_id: str | None = None,
    starting_offsets: str = "latest",
) -> DataFrame:
    """A stream of the topic's records (needs the Spark Kafka connector on the classpath)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    return reader.load()


def decode_lines(records: DataFrame) -> DataFrame:
    """Record values decoded as UTF-8 text, one ``line`` per record, with their offsets."""
    return records.select(
        F.col("topic"), F.col("partition"), F.col("offset"),
        F.col("value").cast("string").alias("line"),
    )
