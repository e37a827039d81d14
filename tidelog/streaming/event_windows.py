"""Exact event-time windows on a stream, with late rows diverted to their own table.

Spark's native watermark moves only between micro-batches, so which rows it drops
depends on how the input was cut. This job instead applies the arrival-order definition
of :mod:`tidelog.operators.lateness` inside ``foreachBatch``: each micro-batch is
classified with the highest event time of all earlier batches carried in, its on-time
window partials are added to the running window totals, and its late rows are written
to the late table. Every table is versioned by batch id, so a replayed batch rewrites
the same versions and a restart continues after the last committed batch.

Requires batches to arrive in arrival order (all rows of a batch after those of earlier
batches), as a folder of landing files processed in order provides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelog.operators.ingest import parse_timed
from tidelog.operators.lateness import assign_watermark, flag_late
from tidelog.sinks.snapshots import KeyedTable, SnapshotTable, VersionFolders, _null_safe_keys
from tidelog.streaming.runner import run_available

PARTIALS_SCHEMA = T.StructType(
    [
        T.StructField("window_start_ms", T.LongType()),
        T.StructField("k", T.StringType()),
        T.StructField("v_sum", T.LongType()),
    ]
)
MAX_SCHEMA = T.StructType([T.StructField("max_ms", T.LongType())])
LATE_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("ms", T.LongType()),
        T.StructField("k", T.StringType()),
        T.StructField("v", T.IntegerType()),
    ]
)


def add_totals(prev: DataFrame, delta: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Totals of ``prev`` plus ``delta`` per key (null-safe keys)."""
    d = delta.select([F.col(k).alias(f"_d_{k}") for k in keys] + [F.col(value).alias("_d_v")])
    cond = None
    for k in keys:
        e = prev[k].eqNullSafe(d[f"_d_{k}"])
        cond = e if cond is None else cond & e
    j = prev.join(d, cond, "full_outer")
    return j.select(
        *[F.coalesce(F.col(k), F.col(f"_d_{k}")).alias(k) for k in keys],
        (F.coalesce(F.col(value), F.lit(0)) + F.coalesce(F.col("_d_v"), F.lit(0))).alias(value),
    )


class ExactEventWindows:
    """Tables of one exact event-window job under ``work_dir``."""

    def __init__(self, spark: SparkSession, work_dir: str, size_ms: int, delay_ms: int):
        self.spark, self.work_dir, self.size_ms, self.delay_ms = spark, work_dir, size_ms, delay_ms
        self.sums = KeyedTable(spark, f"{work_dir}/sums", PARTIALS_SCHEMA, ["window_start_ms", "k"])
        self.max_seen = SnapshotTable(spark, f"{work_dir}/max_seen", MAX_SCHEMA)
        self.late = VersionFolders(spark, f"{work_dir}/late", LATE_SCHEMA)

    def process(self, lines: DataFrame, batch_id: int) -> None:
        rows = parse_timed(lines).tagged.where(F.col("accepted")).select("seq", "arrived_at", "ms", "k", "v")
        # Computed once (the stateful dedup runs once per micro-batch), then reused.
        rows = rows.persist()
        try:
            if rows.count() == 0:
                return
            carried = self.max_seen.read(before=batch_id).agg(F.max("max_ms").alias("m")).first()["m"]
            carried_col = F.lit(carried).cast("bigint")
            flagged = flag_late(assign_watermark(rows, self.delay_ms, carried_max=carried_col), self.size_ms)
            flagged = flagged.persist()
            partial = (
                flagged.where(~F.col("is_late"))
                .groupBy("window_start_ms", "k")
                .agg(F.sum(F.col("v").cast("bigint")).alias("v_sum"))
            )
            keys = ["window_start_ms", "k"]
            prev = self.sums.read(before=batch_id)
            touched = prev.join(partial.select(keys), _null_safe_keys(prev, partial.select(keys), keys), "left_semi")
            self.sums.upsert(add_totals(touched, partial, keys, "v_sum"), batch_id)
            self.late.write(flagged.where(F.col("is_late")), batch_id)
            batch_max = rows.agg(F.max("ms").alias("m")).first()["m"]
            new_max = max([m for m in (carried, batch_max) if m is not None], default=None)
            self.max_seen.commit(self.spark.createDataFrame([(new_max,)], MAX_SCHEMA), batch_id)
            flagged.unpersist()
        finally:
            rows.unpersist()

    def run(self, stream: DataFrame) -> None:
        run_available(stream, f"{self.work_dir}/checkpoint", self.process, "append")

    def window_sums(self) -> DataFrame:
        s = self.sums.read()
        return s.select(
            F.timestamp_millis("window_start_ms").alias("window_start"),
            F.timestamp_millis(F.col("window_start_ms") + F.lit(self.size_ms)).alias("window_end"),
            "k",
            "v_sum",
        )

    def late_rows(self) -> DataFrame:
        return self.late.read()
