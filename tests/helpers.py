"""Comparison helpers for tests."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["bars", "specimens", "digits", "image_classes", "images", "run_polls", "run_logs", "run_metrics",
          "trials", "payloads", "objects", "responses"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, dict):
        if set(v) == {"key", "value"} and isinstance(v["key"], list):
            v = dict(zip(v["key"], v["value"]))
        return tuple(sorted((k, _norm_value(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        if v and isinstance(v[0], tuple) and len(v[0]) == 2 and all(isinstance(p, tuple) for p in v):
            return tuple(sorted((k, _norm_value(x)) for k, x in v))
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, pd.Timestamp) or hasattr(v, "tzinfo"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if pd.isna(v) if not isinstance(v, (bytes, bytearray, str, bool)) else False:
        return None
    return v


def rows_of(records: list[dict], cols: list[str]) -> list[tuple]:
    out = [tuple(_norm_value(r[c]) for c in cols) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, repr(x)) for x in t))


def spark_rows(df, cols=None) -> list[tuple]:
    cols = cols or df.columns
    return rows_of([r.asDict(recursive=True) for r in df.select(*cols).collect()], cols)


def duck_rows(con, sql: str, cols: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    records = [dict(zip(names, row)) for row in rel.fetchall()]
    return rows_of(records, cols)
