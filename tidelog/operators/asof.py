"""As-of joins: beside every row, the latest row of another table at its time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.operators.running import running_aggregate


def as_of_join(
    left: DataFrame, right: DataFrame, left_time: str, right_time: str,
    match: str, ties: list[str] | None = None, keys: list[str] | None = None, including: bool = False,
) -> DataFrame:
    """``left`` with a struct column ``match``: the latest row of ``right`` before the row's time.

    Of right rows with equal times, that with the greatest ``ties`` counts; give enough columns to tell
    all of them apart. With ``keys``, both rows must agree in these, null with null. A right row at
    exactly the left row's time counts only if ``including``. Rows without a match, or without a time, get a
    null struct; right rows without a time match nothing.

    Both tables are put into one order, which is cut into ranges of about equal size; the latest right row of
    each range is carried over to the next ones. So a task holds one range, however few keys there are.
    """
    keys = keys or []
    first = [right_time, *(ties or [])]

    def side(rows: DataFrame, time: str, turn: int, name: str) -> DataFrame:
        return rows.select(
            *(F.col(c).alias(f"key_{i}") for i, c in enumerate(keys)),
            F.col(time).alias("at"), F.lit(turn).alias("turn"), F.struct("*").alias(name),
        )

    latest = side(right.select(*first, *(c for c in right.columns if c not in first)), right_time, 0 if including else 1, "latest")
    rows = side(left, left_time, 1 if including else 0, "row").unionByName(latest.where("at is not null"), allowMissingColumns=True)
    joined = running_aggregate(
        rows, [f"key_{i}" for i in range(len(keys))], ["at", "turn"], F.col("latest"), "max", "found", materialize_input=True
    )
    return joined.where("row is not null").select("row.*", F.col("found").alias(match))
