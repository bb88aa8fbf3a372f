"""DuckDB over the landed tables, for comparing jobs with the statements of their results."""

from __future__ import annotations

import os

import duckdb


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every landed table of ``folder`` registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{folder}/{f}'")
    return con
