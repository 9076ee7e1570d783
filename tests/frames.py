"""Comparison helpers: a Spark result against DuckDB expected-result SQL, as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

LANDED = ("suppliers", "warehouses", "store_locations", "products", "inventories", "sales_shards", "shipments")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}.parquet')")
    return con


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return Decimal(v).normalize() + Decimal(0)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _rows(rows, columns):
    return sorted(((tuple(_canon(r[c]) for c in columns), tuple(r[c] for c in columns)) for r in rows), key=lambda p: repr(p[0]))


def _close(a, b) -> bool:
    if a == b:
        return True
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return False


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return _rows([r.asDict() for r in df.select(*columns).collect()], columns)


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    rows = [dict(zip(names, r)) for r in rel.fetchall()]
    return _rows(rows, columns)


def assert_same(df, con, sql, drop=()):
    columns = [c for c in df.columns if c not in drop]
    got = spark_rows(df, columns)
    want = duck_rows(con, sql, columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for (ca, ra), (cb, rb) in zip(got, want):
        if ca == cb:
            continue
        same = all(_close(x, y) or _canon(x) == _canon(y) for x, y in zip(ra, rb))
        assert same, f"first difference:\n spark {ca}\n duck  {cb}"
