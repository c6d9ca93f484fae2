"""Compare a Spark DataFrame with a DuckDB statement over the same saved tables."""

from __future__ import annotations

import collections
import datetime as dt
import glob
import math
import os

import duckdb


def connect(table_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(table_dir, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalize(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}") + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)) or hasattr(v, "asDict"):
        return tuple(normalize(x) for x in v)
    return v


def bags(df, sql: str, table_dir: str):
    got = collections.Counter(tuple(normalize(x) for x in r) for r in df.collect())
    cols = ", ".join(f'"{c}"' for c in df.columns)
    rows = connect(table_dir).execute(f"SELECT {cols} FROM ({sql}) q").fetchall()
    return got, collections.Counter(tuple(normalize(x) for x in r) for r in rows)
