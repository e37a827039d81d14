"""App-launch selection and counting.

A launch is an event whose ``event`` equals the launch type exactly. Counts are of events,
not users: a line resent under a new ``seq`` counts again. Grouping keys may be null; a
null forms its own group. Aggregations are partial then final, so a hot key (a province
or a two-valued ``nu``) is combined inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.functions.text import null_text

LAUNCH = "startup"


def keep_event_type(events: DataFrame, event_type: str = LAUNCH) -> DataFrame:
    """Events whose type equals ``event_type`` exactly (case-sensitive, untrimmed)."""
    return events.where(F.col("event") == F.lit(event_type))


def hide_other_lines(lines: DataFrame, event_type: str = LAUNCH) -> DataFrame:
    """``lines`` with a null text wherever it can't hold a JSON event of type ``event_type``.

    A text holds its event's type as it is, unless it writes characters as backslash escapes.
    Null texts cost no parsing. A filter would save less: Spark joins it to the later ones,
    and parses for these before it tests any condition.
    """
    line = F.col("line")
    return lines.withColumn("line", F.when(line.contains(event_type) | line.contains("\\"), line))


def keep_non_empty(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is neither null nor the empty string (spaces are kept)."""
    return df.where(F.col(column).isNotNull() & (F.col(column) != F.lit("")))


def drop_value(df: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose ``column`` differs from ``value`` exactly; nulls are kept."""
    c = F.col(column)
    return df.where(c.isNull() | (c != F.lit(value)))


def count_by(df: DataFrame, keys: list[str], name: str = "n") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def distinct_users_by(df: DataFrame, keys: list[str], user: str = "uid") -> DataFrame:
    """Launches and exact distinct non-null users per group."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("launches"), F.count_distinct(F.col(user)).alias("users")
    )


def approx_users_by(df: DataFrame, keys: list[str], user: str = "uid", precision: int = 14) -> DataFrame:
    """Launches and a HyperLogLog estimate of distinct users per group.

    A sketch has ``2 ** precision`` registers; 14 keeps the standard error below 1%, and
    small groups are counted as they are. Sketches merge map-side, so a hot group never gathers its users in one task.
    """
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("launches"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(user), precision)), F.lit(0)).alias("users_est"),
    )


def province_field(province: Column | str = "province", nu: Column | str = "nu") -> Column:
    """Hash field of a province count: ``<province>_<nu>``, nulls written ``null``."""
    return F.concat(null_text(province), F.lit("_"), null_text(nu))


def os_field(os: Column | str = "os", nu: Column | str = "nu") -> Column:
    """Hash field of an OS count: OS text then ``nu`` text with no separator."""
    return F.concat(null_text(os), null_text(nu))
