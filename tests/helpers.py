"""Comparison helpers: Spark results against DuckDB SQL or Python brute force."""

from __future__ import annotations

import math
import os
from decimal import Decimal


def norm(v):
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) if abs(v) < 1e12 else float(f"{v:.10e}")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows(records):
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


def duck(data_dir: str, sql: str):
    import duckdb

    con = duckdb.connect()
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')")
    return rows(con.execute(sql).fetchall())


def spark_rows(df):
    return rows([tuple(r) for r in df.collect()])
