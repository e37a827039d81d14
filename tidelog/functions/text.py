"""Column expressions for delimited text: splitting, integer checks, trimming, rendering.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole-field decimal integer with an optional sign and nothing else (no spaces, no
# decimal point); ``\z`` rather than ``$`` so a trailing newline does not match.
INT_PATTERN = r"^[+-]?[0-9]+\z"

# Characters that a Java-style trim removes: every code point up to U+0020.
_TRIM_PATTERN = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: Column | str, sep: str = ",") -> Column:
    """Split on a literal separator, dropping trailing empty fields.

    An empty line gives one empty field; a line made only of separators gives none;
    empty fields inside the line stay.
    """
    line = _col(line)
    s = "\\" + sep
    return F.when(line.rlike(f"^(?:{s})+\\z"), F.array().cast("array<string>")).otherwise(
        F.split(F.regexp_replace(line, f"(?:{s})+\\z", ""), s, -1)
    )


def int_or_null(text: Column | str, bits: int = 32) -> Column:
    """The integer written in ``text``, or null unless it is a plain decimal that fits."""
    text = _col(text)
    target = "int" if bits == 32 else "bigint"
    # try_cast yields null on overflow instead of failing the task under ANSI mode.
    return F.when(text.rlike(INT_PATTERN), text.try_cast(target))


def java_trim(text: Column | str) -> Column:
    """Remove leading and trailing code points up to U+0020 (spaces, tabs, controls)."""
    return F.regexp_replace(_col(text), _TRIM_PATTERN, "")


def normalize_word(token: Column | str) -> Column:
    """Lower-case by the Unicode default mapping, then trim as ``java_trim``."""
    return java_trim(F.lower(_col(token)))


def tuple_text(*cols: Column | str) -> Column:
    """Render fields as a tuple line: ``(a,b)``; a null field prints as ``null``."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit("null")) for c in cols]
    return F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")"))


def null_text(c: Column | str) -> Column:
    """Decimal or plain text of a value, with null written as ``null``."""
    return F.coalesce(_col(c).cast("string"), F.lit("null"))


MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000
#: Epoch milliseconds from the year 1 to the end of the year 9999, the range of timestamps and dates.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def in_range_ms(ms: Column | str) -> Column:
    """``ms``, or null if no timestamp can hold it."""
    return F.when(_col(ms).between(FIRST_MS, LAST_MS), _col(ms))


def utc_date(ms: Column | str) -> Column:
    """The UTC calendar date of epoch milliseconds, whatever the session time zone; null out of range."""
    return F.date_from_unix_date(F.floor(in_range_ms(ms) / F.lit(MS_PER_DAY)).cast("int"))


def utc_hour_start(ms: Column | str) -> Column:
    """The start of the UTC hour holding epoch milliseconds, as a timestamp; null out of range."""
    ms = in_range_ms(ms)
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(MS_PER_HOUR)))


def utc_text(ms: Column | str) -> Column:
    """Epoch milliseconds as ``yyyy-MM-dd HH:mm:ss`` in UTC, whatever the session zone."""
    ms = _col(ms)
    of_day = F.pmod(ms, F.lit(MS_PER_DAY))
    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    return F.concat(
        F.date_format(utc_date(ms), "yyyy-MM-dd"), F.lit(" "),
        two(F.floor(of_day / 3_600_000)), F.lit(":"),
        two(F.floor(F.pmod(of_day, F.lit(3_600_000)) / 60_000)), F.lit(":"),
        two(F.floor(F.pmod(of_day, F.lit(60_000)) / 1000)),
    )


def utc_minute_ms(stamp: Column | str) -> Column:
    """Epoch milliseconds of a ``yyyyMMddHHmm`` number read in UTC, or null when it is
    not a valid minute (wrong length, no such date, hour over 23, minute over 59)."""
    text = _col(stamp).cast("string")
    ok = text.rlike(r"^[0-9]{12}\z")
    day = F.try_to_date(F.substring(text, 1, 8), "yyyyMMdd")
    hour = F.substring(text, 9, 2).try_cast("int")
    minute = F.substring(text, 11, 2).try_cast("int")
    valid = ok & day.isNotNull() & (hour <= 23) & (minute <= 59)
    return F.when(
        valid,
        F.unix_date(day).cast("bigint") * F.lit(MS_PER_DAY) + hour * F.lit(MS_PER_HOUR) + minute * F.lit(60_000),
    )
