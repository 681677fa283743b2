"""Order-insensitive comparison of a Spark result with DuckDB rows."""

import math
import os
from decimal import Decimal

import duckdb


def duck(folder):
    con = duckdb.connect()
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"create view {f[:-8]} as select * from read_parquet('{folder}/{f}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "isoformat"):
        return v.isoformat().replace("T", " ")
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, f"{v:.4f}" if isinstance(v, float) else str(v)) for v in row)


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= 1e-6 + 1e-9 * max(abs(a), abs(b))
    return a == b


def assert_same(df, con, sql):
    rel = con.execute(sql)
    assert df.columns == [d[0] for d in rel.description]
    left = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_key)
    assert len(left) == len(right)
    for x, y in zip(left, right):
        assert all(_close(p, q) for p, q in zip(x, y)), (x, y)
