"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in ("invoices", "line_items", "description_fixes"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(x) if isinstance(x, float) else str(x)) for x in row)


def _close(a, b, rel=1e-9, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, con, sql: str, key_cols=None, min_rows: int = 1):
    cols = spark_df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    rel = con.sql(sql)
    dcols = rel.columns
    missing = [c for c in dcols if c not in cols]
    assert not missing, f"oracle columns not in result: {missing}"
    idx = [cols.index(c) for c in dcols]
    got = [tuple(r[i] for i in idx) for r in got]
    want = [tuple(_norm(x) for x in r) for r in rel.fetchall()]
    assert len(got) >= min_rows, "result is empty"
    assert len(got) == len(want), f"row count {len(got)} != oracle {len(want)}"
    if key_cols:
        k = [dcols.index(c) for c in key_cols]
        g = sorted(got, key=lambda r: _key([r[i] for i in k]))
        w = sorted(want, key=lambda r: _key([r[i] for i in k]))
    else:
        g = sorted(got, key=_key)
        w = sorted(want, key=_key)
    bad = [(a, b) for a, b in zip(g, w) if not all(_close(x, y) for x, y in zip(a, b))]
    assert not bad, f"{len(bad)} rows differ, first: spark={bad[0][0]} oracle={bad[0][1]}"
