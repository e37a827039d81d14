"""Where the test tables lie, and DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb

RAW_TABLES = [
    "app_log", "ip_geo", "access_log", "timed_log", "pair_lines", "word_lines",
    "long_pairs", "student", "site_totals", "kv_store",
]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
