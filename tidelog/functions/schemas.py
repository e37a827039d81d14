"""Declared schemas of the records the jobs work on. Nothing is inferred from data."""

from __future__ import annotations

from pyspark.sql import types as T

# Top-level string fields of an app event, in record order.
APP_STRING_FIELDS = ["device", "deviceType", "os", "event", "net", "channel", "uid"]
APP_TAIL_STRING_FIELDS = ["version", "province", "city"]

PRODUCT = T.StructType(
    [T.StructField("category", T.StringType()), T.StructField("name", T.StringType())]
)

# Name of the field that holds a line's text when the line is not valid JSON.
CORRUPT = "_corrupt"

# How an app-event line is read. Every field is read as its JSON text: a quoted integer
# ("1") and a bare one (1) both reach the typed conversion, a value of the wrong type
# nulls only that field, and the corrupt-record field is set only for text that is not
# one JSON object. ``product`` is parsed from its own text afterwards.
APP_EVENT_JSON = T.StructType(
    [T.StructField(f, T.StringType()) for f in APP_STRING_FIELDS]
    + [
        T.StructField("nu", T.StringType()),
        T.StructField("nu2", T.StringType()),
        T.StructField("ip", T.StringType()),
        T.StructField("time", T.StringType()),
    ]
    + [T.StructField(f, T.StringType()) for f in APP_TAIL_STRING_FIELDS]
    + [T.StructField("product", T.StringType()), T.StructField(CORRUPT, T.StringType())]
)
PRODUCT_JSON = T.StructType(PRODUCT.fields + [T.StructField(CORRUPT, T.StringType())])
