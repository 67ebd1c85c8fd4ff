"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("daily_bars", "bar_messages", "tick_lines", "dashboard_requests")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.8g}"))
        else:
            out.append((2, repr(v)))
    return tuple(out)


def same_rows(spark_rows, duck_rows, rel=1e-9):
    """Return a description of the first difference, or None when the row multisets agree."""
    a = sorted(([_norm(v) for v in r] for r in spark_rows), key=_key)
    b = sorted(([_norm(v) for v in r] for r in duck_rows), key=_key)
    if len(a) != len(b):
        return f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        for j, (u, w) in enumerate(zip(x, y)):
            if isinstance(u, float) or isinstance(w, float):
                if u is None or w is None:
                    if u is not w:
                        return f"row {i} col {j}: {x} vs {y}"
                elif not math.isclose(u, w, rel_tol=rel, abs_tol=1e-12):
                    return f"row {i} col {j}: {x} vs {y}"
            elif u != w:
                return f"row {i} col {j}: {x} vs {y}"
    return None


def check(spark, fn, sql: str, data_dir: str):
    df = fn(spark, data_dir)
    cols = df.columns
    got = [tuple(r) for r in df.collect()]
    con = duck(data_dir)
    rel = con.sql(sql)
    assert list(rel.columns) == cols, f"columns differ: {cols} vs {rel.columns}"
    want = rel.fetchall()
    diff = same_rows(got, want)
    assert diff is None, diff
    return got
