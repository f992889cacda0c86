"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("purchases", "customer_profiles", "engagement", "customer_archetypes")


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return ("n", v)
    if isinstance(v, (int, decimal.Decimal)):
        return ("n", float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("t", v.isoformat())
    return ("s", str(v))


def sorted_rows(records: list[dict], cols: list[str]) -> list[tuple]:
    rows = [tuple(norm(r[c]) for c in cols) for r in records]
    return sorted(rows, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same(df, con, sql: str, ordered: bool = False) -> None:
    """The Spark frame equals the SQL result: same columns, rows and values."""
    cols = df.columns
    got = [r.asDict() for r in df.collect()]
    rel = con.sql(sql)
    names = rel.columns
    want = [dict(zip(names, r)) for r in rel.fetchall()]
    assert set(cols) <= set(names), (cols, names)
    if ordered:
        a = [tuple(norm(r[c]) for c in cols) for r in got]
        b = [tuple(norm(r[c]) for c in cols) for r in want]
    else:
        a, b = sorted_rows(got, cols), sorted_rows(want, cols)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert x == y, (cols, x, y)


def duck(folder: str):
    """DuckDB connection with the input tables of a folder as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
