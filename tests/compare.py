"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import decimal
import math
import os
from collections import Counter

import duckdb


def duck(sql: str, data_dir: str):
    con = duckdb.connect()
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 3)) if isinstance(v, float) else repr(v)) for v in row)


def assert_same_rows(spark_df, sql: str, data_dir: str, digits: int = 6, ignore=()):
    """Same columns, and the same rows as multisets (floats compared with a relative tolerance)."""
    cols, drows = duck(sql, data_dir)
    scols = spark_df.columns
    assert [c.lower() for c in scols] == [c.lower() for c in cols], (scols, cols)
    keep = [i for i, c in enumerate(scols) if c not in ignore]
    s = sorted((tuple(_norm(r[i], 12) for i in keep) for r in rows_of(spark_df)), key=_sort_key)
    d = sorted((tuple(_norm(r[i], 12) for i in keep) for r in drows), key=_sort_key)
    assert len(s) == len(d), f"{len(s)} spark rows, {len(d)} duckdb rows"
    bad = [(a, b) for a, b in zip(s, d) if not _close(a, b)]
    if bad:
        sc, dc = Counter(s), Counter(d)
        raise AssertionError(f"spark-only {list((sc - dc).items())[:5]} duckdb-only {list((dc - sc).items())[:5]}")
    return len(s)
