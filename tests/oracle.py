"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import re

import duckdb


def duckdb_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            table = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW \"{table}\" AS SELECT * FROM read_parquet('{os.path.join(data_dir, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def sort_key(row):
    return tuple((x is None, repr(x)) for x in row)


def spark_rows(df):
    return [tuple(norm(v) for v in r) for r in df.collect()]


def assert_same(df, sql: str, data_dir: str, ordered: bool = False, float_tol: float = 1e-6):
    cols, expected = duckdb_rows(sql, data_dir)
    got = spark_rows(df)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    expected = [tuple(norm(v) for v in r) for r in expected]
    assert len(got) == len(expected), f"{len(got)} rows vs {len(expected)} expected"
    if not ordered:
        got = sorted(got, key=sort_key)
        expected = sorted(expected, key=sort_key)
    for g, e in zip(got, expected):
        if g != e:
            assert len(g) == len(e)
            for a, b in zip(g, e):
                if isinstance(a, float) and isinstance(b, float):
                    assert math.isclose(a, b, rel_tol=float_tol, abs_tol=float_tol), (g, e)
                else:
                    assert a == b, (g, e)
