"""Helpers that compare a Spark result with DuckDB or with plain Python."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np


def normalize(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, (np.generic,)):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(normalize(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, normalize(x, digits)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def spark_rows(df, columns=None, digits: int = 9):
    columns = columns or df.columns
    return sorted(
        (tuple(normalize(r[c], digits) for c in columns) for r in df.select(*columns).collect()),
        key=_key,
    )


def duck_rows(sql: str, data_dir: str, columns, digits: int = 9):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(
                f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')"
            )
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    out = []
    for r in rel.fetchall():
        rec = dict(zip(names, r))
        out.append(tuple(normalize(rec[c], digits) for c in columns))
    return sorted(out, key=_key)


def assert_same_as_sql(df, sql: str, data_dir: str, digits: int = 9, columns=None):
    columns = columns or df.columns
    got = spark_rows(df, columns, digits)
    want = duck_rows(sql, data_dir, columns, digits)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"\n got  {a}\n want {b}"
