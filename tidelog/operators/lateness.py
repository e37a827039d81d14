"""Event-time watermarks and late rows, defined exactly by arrival order.

The watermark in force when a row arrives is the highest event time of all earlier rows
(any key) minus a delay. A row is late when its window had already closed, i.e. the
window's last millisecond is at or below that watermark; the first row is never late.

This is deterministic: it depends on the arrival order (``arrived_at``, then ``seq``),
not on how input is cut into micro-batches. The global prefix maximum is computed with
:func:`tidelog.operators.running.running_aggregate` (bucketed by arrival time), so no
task ever holds the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.operators.running import running_aggregate
from tidelog.operators.windows import window_start_ms

ARRIVAL_ORDER = ["arrived_at", "seq"]


def assign_watermark(
    rows: DataFrame,
    delay_ms: int,
    splits: list[float] | None = None,
    carried_max: Column | None = None,
    out: str = "watermark",
    materialize_input: bool = False,
) -> DataFrame:
    """Add ``out``: max ``ms`` of strictly earlier rows (arrival order) minus ``delay_ms``.

    ``carried_max`` is the highest event time seen before these rows (for example in
    earlier micro-batches); null when there is none.
    """
    prior = running_aggregate(
        rows, [], ARRIVAL_ORDER, F.col("ms"), "max", out="_prior", inclusive=False, splits=splits,
        materialize_input=materialize_input,
    )
    if carried_max is not None:
        prior = prior.withColumn(
            "_prior",
            F.when(F.col("_prior").isNull(), carried_max)
            .when(carried_max.isNull(), F.col("_prior"))
            .otherwise(F.greatest(F.col("_prior"), carried_max)),
        )
    return prior.withColumn(out, (F.col("_prior") - F.lit(delay_ms)).cast("bigint")).drop("_prior")


def flag_late(rows_with_watermark: DataFrame, size_ms: int, watermark: str = "watermark") -> DataFrame:
    """Add ``window_start_ms`` and ``is_late`` (window closed before the row arrived)."""
    start = window_start_ms("ms", size_ms)
    wm = F.col(watermark)
    return rows_with_watermark.withColumn("window_start_ms", start).withColumn(
        "is_late", F.coalesce(start + F.lit(size_ms - 1) <= wm, F.lit(False))
    )


def window_sums(on_time: DataFrame, size_ms: int) -> DataFrame:
    """Sum of ``v`` per (window, k) over on-time rows, bounds as UTC timestamps."""
    agg = on_time.groupBy("window_start_ms", "k").agg(F.sum(F.col("v").cast("bigint")).alias("v_sum"))
    return agg.select(
        F.timestamp_millis("window_start_ms").alias("window_start"),
        F.timestamp_millis(F.col("window_start_ms") + F.lit(size_ms)).alias("window_end"),
        "k",
        "v_sum",
    )
