"""Ingestion: raw log lines in, typed rows plus quarantined lines out.

Every parser tags each line with ``accepted`` and keeps the typed columns next to the raw
text, so one pass over the input can feed both outputs (see :func:`write_ingested`).
Parsing is built-in expressions only: no Python runs per line.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.functions.schemas import (
    APP_EVENT_JSON,
    APP_STRING_FIELDS,
    APP_TAIL_STRING_FIELDS,
    CORRUPT,
    PRODUCT_JSON,
)
from tidelog.functions.text import in_range_ms, INT_PATTERN, int_or_null, split_fields

ON_ERROR = ("quarantine", "fail")


@dataclass
class Ingested:
    """A tagged parse: ``tagged`` has every input line with an ``accepted`` flag."""

    tagged: DataFrame
    columns: list[str]
    source: str

    @property
    def accepted(self) -> DataFrame:
        return self.tagged.where(F.col("accepted")).select(*self.columns)

    @property
    def rejected(self) -> DataFrame:
        return self.tagged.where(~F.col("accepted")).select("seq", "line")


def distinct_lines(rows: DataFrame) -> DataFrame:
    """One row per ``seq``: a batch delivered twice repeats its rows exactly.

    Rows with equal ``seq`` are equal in every column, so grouping by all (already
    narrowed) columns keeps one of each. As every column is a grouping key, filters on
    any of them are pushed below the shuffle, and the hash aggregate combines a heavily
    repeated batch map-side.
    """
    return rows.distinct()


def _finish(tagged: DataFrame, ok: Column, columns: list[str], source: str, on_error: str) -> Ingested:
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}")
    tagged = tagged.withColumn("accepted", ok)
    if on_error == "fail":
        tagged = tagged.withColumn(
            "accepted",
            F.when(
                F.col("accepted"),
                F.lit(True),
            ).otherwise(
                F.raise_error(F.concat(F.lit(f"malformed {source} line, seq="), F.col("seq").cast("string")))
            ).cast("boolean"),
        )
    return Ingested(tagged, columns, source)


def parse_traffic(lines: DataFrame, on_error: str = "quarantine") -> Ingested:
    """``date,website,consume`` lines: split on commas with no quoting or trimming.

    Accepted when there are at least three fields, the first is a 64-bit and the third a
    32-bit plain decimal integer; later fields are ignored.
    """
    f = split_fields("line")
    tagged = lines.select(
        "seq",
        "arrived_at",
        "line",
        int_or_null(F.get(f, 0), 64).alias("date"),
        F.get(f, 1).alias("website"),
        int_or_null(F.get(f, 2), 32).alias("consume"),
        F.size(f).alias("_n"),
    )
    ok = (F.col("_n") >= 3) & F.col("date").isNotNull() & F.col("consume").isNotNull()
    return _finish(tagged, ok, ["seq", "arrived_at", "date", "website", "consume"], "traffic", on_error)


def parse_timed(lines: DataFrame, on_error: str = "quarantine") -> Ingested:
    """``ms,k,v`` lines: epoch milliseconds, key kept exactly, 32-bit value.

    ``event_time`` is null if ``ms`` is beyond what a timestamp holds."""
    f = split_fields("line")
    tagged = lines.select(
        "seq",
        "arrived_at",
        "line",
        int_or_null(F.get(f, 0), 64).alias("ms"),
        F.get(f, 1).alias("k"),
        int_or_null(F.get(f, 2), 32).alias("v"),
        F.size(f).alias("_n"),
    ).withColumn("event_time", F.timestamp_millis(in_range_ms("ms")))
    ok = (F.col("_n") >= 3) & F.col("ms").isNotNull() & F.col("v").isNotNull()
    return _finish(tagged, ok, ["seq", "arrived_at", "ms", "event_time", "k", "v"], "timed", on_error)


def parse_measures(lines: DataFrame, on_error: str = "quarantine") -> Ingested:
    """``k,v`` lines, or a bare integer with no key (``k`` null)."""
    f = split_fields("line")
    bare = F.col("line").rlike(INT_PATTERN)
    bare_v = int_or_null(F.col("line"), 32)
    pair_v = F.when(F.size(f) >= 2, int_or_null(F.get(f, 1), 32))
    tagged = lines.select(
        "seq",
        "arrived_at",
        "line",
        F.when(bare & bare_v.isNotNull(), F.lit(None).cast("string")).otherwise(F.get(f, 0)).alias("k"),
        F.when(bare & bare_v.isNotNull(), bare_v).otherwise(pair_v).alias("v"),
    )
    ok = F.col("v").isNotNull()
    return _finish(tagged, ok, ["seq", "arrived_at", "k", "v"], "measure", on_error)


JSON_OPTIONS = {
    "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
}

def json_object_ok(parsed: Column, line: Column) -> Column:
    """True when the text parsed into ``parsed`` is one JSON object (white space around
    it allowed): it parsed, the parser flagged nothing, and it ends with the object.

    Spark's parser stops after the first object. Where more follows a closing brace, which may be
    that of a nested object, the line has to be the single element of a JSON array. An
    end of an array could hide behind the object there, so the line also has to be the value of a JSON field.
    """
    text = F.rtrim(line, F.lit(" \t\r\n"))
    element = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    value = F.size(F.json_object_keys(F.concat(F.lit('{"x":'), text, F.lit("}")))) == 1
    return F.coalesce(
        parsed.isNotNull() & parsed[CORRUPT].isNull() & F.endswith(text, F.lit("}"))
        & ((F.instr(text, "}") == F.length(text)) | element)
        & (~F.contains(text, F.lit("]")) | value),
        F.lit(False),
    )


def _json_type(line: Column, field: str) -> Column:
    """The JSON type of a field, such as ``STRING`` or ``BIGINT``."""
    return F.schema_of_variant(F.from_json(line, f"`{field}` variant", JSON_OPTIONS)[field])


def _text_field(field: str) -> Column:
    """A string field's text. Objects and arrays, which come as their text too, give null.

    Only a text that begins like one is parsed again for its type.
    """
    text = F.col(f"_j.{field}")
    return F.when(~text.rlike(r"^[\[{]"), text).when(_json_type(F.col("line"), field) == "STRING", text)


def _unquoted(field: str) -> Column:
    """A field's text unless the value is a JSON string."""
    text, quoted = F.col(f"_j.{field}"), F.col("line").rlike(f'"{field}"[ \\t\\r\\n]*:[ \\t\\r\\n]*"')
    return F.when(~quoted, text).when(_json_type(F.col("line"), field) != "STRING", text)


def parse_object(text: Column, schema) -> Column:
    """A JSON object held in ``text`` as a struct, or null when it is not one."""
    p = F.from_json(text, schema, JSON_OPTIONS)
    fields = [f.name for f in schema.fields if f.name != CORRUPT]
    return F.when(p.isNotNull() & p[CORRUPT].isNull(), F.struct(*[p[f].alias(f) for f in fields]))


def parse_app_events(lines: DataFrame, keep: list[str] | None = None) -> Ingested:
    """JSON app-event lines bound to the declared event schema.

    Field names match case-sensitively; a missing field or JSON null gives null; ``nu``
    and ``nu2`` accept a bare or quoted integer, ``time`` a bare one. A value of another type gives
    null for its field only. ``keep`` names extra input columns (such as ``source``) to carry along.
    """
    keep = keep or []
    j = F.from_json("line", APP_EVENT_JSON, JSON_OPTIONS)
    parsed = lines.select(
        "seq",
        "arrived_at",
        *keep,
        "line",
        j.alias("_j"),
    )
    cols = (
        [_text_field(f).alias(f) for f in APP_STRING_FIELDS]
        + [
            int_or_null(F.col("_j.nu"), 32).alias("nu"),
            int_or_null(F.col("_j.nu2"), 32).alias("nu2"),
            _text_field("ip").alias("ip"),
            int_or_null(_unquoted("time"), 64).alias("time"),
        ]
        + [_text_field(f).alias(f) for f in APP_TAIL_STRING_FIELDS]
        + [parse_object(_unquoted("product"), PRODUCT_JSON).alias("product")]
    )
    ok = json_object_ok(F.col("_j"), F.col("line"))
    tagged = parsed.select("seq", "arrived_at", *keep, "line", *cols, ok.alias("accepted"))
    columns = ["seq", "arrived_at", *keep] + [
        *APP_STRING_FIELDS, "nu", "nu2", "ip", "time", *APP_TAIL_STRING_FIELDS, "product"
    ]
    return Ingested(tagged, columns, "app event")


def write_ingested(ing: Ingested, path: str) -> None:
    """Write accepted and quarantined rows in one pass, as ``status=`` partitions.

    Accepted rows keep their typed columns (not the raw text); quarantined rows keep
    ``seq`` and the raw ``line``. ``path`` must not exist yet.
    """
    out = ing.tagged.select(
        *ing.columns,
        F.when(~F.col("accepted"), F.col("line")).alias("line"),
        F.when(F.col("accepted"), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
    )
    out.write.partitionBy("status").parquet(path)


def read_ingested(spark, path: str, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Read back what :func:`write_ingested` wrote: ``(accepted, rejected)``."""
    df = spark.read.parquet(path)
    accepted = df.where(F.col("status") == "accepted").select(*columns)
    rejected = df.where(F.col("status") == "rejected").select("seq", "line")
    return accepted, rejected
