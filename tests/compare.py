"""Helpers that compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb

TABLES = ("raw_bars", "downloads", "ticks", "instruments", "orders", "events", "sessions")


def duck(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[:-8]
        if name in TABLES:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        b = dt.datetime(b.year, b.month, b.day)
    if isinstance(b, dt.datetime) and isinstance(a, dt.date) and not isinstance(a, dt.datetime):
        a = dt.datetime(a.year, a.month, a.day)
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(spark_df, sql: str, tables_dir: str, keys: list[str], tol: float = 1e-9):
    scols, srows = spark_rows(spark_df)
    dcols, drows = duck(sql, tables_dir)
    assert [c.lower() for c in scols] == [c.lower() for c in dcols], (scols, dcols)
    idx = [scols.index(k) for k in keys]

    def key(row):
        return tuple((v is None, str(_norm(v))) for v in (row[i] for i in idx))

    srows = sorted((tuple(_norm(v) for v in r) for r in srows), key=key)
    drows = sorted((tuple(_norm(v) for v in r) for r in drows), key=key)
    assert len(srows) == len(drows), (len(srows), len(drows))
    for s, d in zip(srows, drows):
        for c, a, b in zip(scols, s, d):
            assert _close(a, b, tol), (c, s, d)
