"""Running a streaming query to the end of its available input, checkpointed."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
DEFAULT_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# State settings for the library's streams, applied only where the session keeps
# Spark's defaults: RocksDB keeps large state off the JVM heap and commits changelogs
# instead of full snapshots. Spark records them in the checkpoint at first start, and a
# restart keeps what the checkpoint says. Session windows are merged before the shuffle as
# well, so that a busy key's rows don't all go to one task.
STATE_SETTINGS = {
    PROVIDER_KEY: (DEFAULT_PROVIDER, ROCKSDB_PROVIDER),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": ("false", "true"),
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": ("false", "true"),
}


NO_DATA_KEY = "spark.sql.streaming.noDataMicroBatches.enabled"


@contextmanager
def _state_settings(spark: SparkSession, idle_batches: bool):
    settings = dict(STATE_SETTINGS)
    if not idle_batches:
        settings[NO_DATA_KEY] = ("true", "false")
    previous = {}
    for key, (default, wanted) in settings.items():
        current = spark.conf.get(key, None)
        if current is None or current == default:
            previous[key] = current
            spark.conf.set(key, wanted)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_available(
    stream: DataFrame,
    checkpoint: str,
    on_batch: Callable[[DataFrame, int], None] | None = None,
    output_mode: str = "update",
    sink_format: str | None = None,
    sink_path: str | None = None,
    query_name: str | None = None,
    idle_batches: bool = False,
) -> None:
    """Process everything available now, in one or more micro-batches, then stop.

    Progress is kept in ``checkpoint``: running again with the same folder resumes after
    the last committed micro-batch, so input is neither skipped nor counted twice.
    Either ``on_batch`` (a ``foreachBatch`` function) or a file sink is used.
    ``idle_batches`` keeps Spark's extra micro-batches that run with no new input only to
    advance watermarks; only queries that emit on a watermark (windows in append mode)
    need them, so they are off by default.
    """
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if on_batch is not None:
        writer = writer.foreachBatch(on_batch)
    else:
        writer = writer.format(sink_format or "parquet").option("path", sink_path)
    with _state_settings(stream.sparkSession, idle_batches):
        query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"streaming query failed: {exc}")
