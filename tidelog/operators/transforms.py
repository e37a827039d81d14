"""Row-level transforms: tokenising, one-to-one mapping, rendering, connecting streams.

All are built-in expressions (``posexplode``, ``format_string``, ``concat``), usable on
batch and streaming DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.functions.text import normalize_word, split_fields


def tokenize_raw(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per comma-separated token: ``seq``, ``pos`` (0-based), ``token``.

    Trailing empty tokens are dropped, an all-comma line gives none, an empty line one
    empty token; tokens keep case and surrounding white space.
    """
    keep = keep or []
    return lines.select("seq", *keep, F.posexplode(split_fields("line")).alias("pos", "token"))


def tokenize_normalized(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """As :func:`tokenize_raw`, with tokens lower-cased and trimmed into ``word``."""
    keep = keep or []
    return tokenize_raw(lines, keep).select("seq", *keep, "pos", normalize_word("token").alias("word"))


def project_map(pairs: DataFrame) -> DataFrame:
    """``seq``, ``doubled = v * 2``, a constant ``one``, and ``rec`` wrapping (k, v)."""
    return pairs.select(
        "seq",
        (F.col("v") * F.lit(2)).cast("bigint").alias("doubled"),
        F.lit(1).alias("one"),
        F.struct("k", "v").alias("rec"),
    )


def unwrap(df: DataFrame, column: str = "rec") -> DataFrame:
    """The fields of a record column as top-level columns."""
    return df.select(f"{column}.*")


def render_record(date: str = "date", website: str = "website", consume: str = "consume") -> Column:
    """A traffic record as ``Access(date=…, website=…, consume=…)``."""
    return F.concat(
        F.lit("Access(date="), F.coalesce(F.col(date).cast("string"), F.lit("null")),
        F.lit(", website="), F.coalesce(F.col(website), F.lit("null")),
        F.lit(", consume="), F.coalesce(F.col(consume).cast("string"), F.lit("null")),
        F.lit(")"),
    )


def tagged_render(tag: Column, text: Column) -> Column:
    """A tagged line: the tag, eight ``=`` and the text."""
    return F.concat(tag, F.lit("========"), text)


def co_map_scalar(texts: DataFrame, numbers: DataFrame, text: str = "line", number: str = "v") -> DataFrame:
    """Two differently typed inputs into one text output: upper-cased text and ten times
    each number in decimal. No key matching or state."""
    a = texts.select(F.upper(F.col(text)).alias("value"))
    b = numbers.where(F.col(number).isNotNull()).select(
        (F.col(number).cast("bigint") * F.lit(10)).cast("string").alias("value")
    )
    return a.unionByName(b)


def union_lines(a: DataFrame, b: DataFrame, column: str = "line") -> DataFrame:
    """Two line inputs merged, duplicates kept."""
    return a.select(F.col(column).alias("line")).unionByName(b.select(F.col(column).alias("line")))


def keyed_reduce(df: DataFrame, keys: list[str], value: str, reducer=F.sum, out: str | None = None) -> DataFrame:
    """Fold ``value`` per key with an associative reducer given as an aggregate
    (``F.sum``, ``F.max``, ...): the final value a rolling keyed reduce reaches. Combined
    map-side, so a hot key is reduced inside each task before the shuffle."""
    return df.groupBy(*keys).agg(reducer(F.col(value)).alias(out or value))
